"""SimHash near-duplicate classes, linked by multi-index hashing.

Fingerprints are cut into segments, so many that two fingerprints within the allowed distance
differ by at most one bit in some segment. Each fingerprint looks up that Hamming ball of every
segment in a table of segments; the pairs found are linked if the whole fingerprints are close
enough, and linked documents form a class. Equal fingerprints are one entry of the table, so
groups of copies cost one row, however large they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.tables import saved
from riskledger.operators.components import connected_components

BITS = 64
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of one text; see :func:`fingerprint`."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - shingle_words + 1)]
    ends = ends[min(shingle_words, len(words)) - 1 :] - 1
    hashed = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 1 << 16):  # a very long text is counted in parts
        spans = zip(starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist())
        hashes = np.array([hashed(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles, repeats included, as a long.

    Words are runs without ASCII white space, A-Z lower-cased. A shingle is hashed with XXH64;
    a bit is set if it is set in over half of the hashes. A shorter text is one shingle; a null
    text or one without words has the fingerprint 0.
    """

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(text.as_py(), shingle_words) for text in texts), pa.int64())

    return prints(text)


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` holds distinct longs in the column print.
    """
    segments = max_bits // 2 + 1
    bounds = [BITS * i // segments for i in range(segments + 1)]
    parts = [
        (number, last - first, F.shiftrightunsigned("print", first).bitwiseAND((1 << (last - first)) - 1))
        for number, (first, last) in enumerate(zip(bounds, bounds[1:]))
        if last - first < BITS
    ] or [(0, BITS, F.col("print"))]

    def key(number: int, part: Column) -> Column:
        return F.struct(F.lit(number).alias("segment"), part.alias("part"))

    table = prints.select(F.explode(F.array(*[key(n, part) for n, _, part in parts])).alias("key"), F.col("print").alias("b"))
    # Two parts that differ in one bit meet when the part that lacks the bit adds it.
    balls = [
        F.array(key(number, part), *[
            F.when(part.bitwiseAND(F.lit(_bit(at))) == 0, key(number, part.bitwiseOR(F.lit(_bit(at)))))
            for at in range(width)
        ])
        for number, width, part in parts
    ]
    probes = prints.select(F.explode(F.array_compact(F.concat(*balls))).alias("key"), F.col("print").alias("a"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return probes.join(table, "key").filter((F.col("a") != F.col("b")) & (distance <= max_bits)).select("a", "b")


def _bit(at: int) -> int:
    return 1 << at if at < BITS - 1 else -(1 << (BITS - 1))


def duplicate_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Return ``key``, print (the fingerprint) and component for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; component
    is the smallest key that can be reached over links, the document's own included. Null keys
    are passed over when the smallest is taken.
    """
    prints = saved(docs.select(F.col(key), fingerprint(F.col(text), shingle_words).alias("print")))
    classes = saved(prints.groupBy("print").agg(F.min(key).alias("first")))
    pairs = close_pairs(classes.select("print"), max_bits)
    reached = connected_components(pairs).withColumnRenamed("node", "print")
    linked = classes.join(reached, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    named = linked.join(smallest, "component").select("print", F.col("smallest").alias("component"))
    return prints.join(named, "print").select(key, "print", "component")


def drop_near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep one document of each class of near copies, the one with the smallest key.

    Of repeated rows with that key one stays. Rows without a key cannot be told apart by it, so
    they all stay. Columns are unchanged.
    """
    named = docs.filter(F.col(key).isNotNull())
    classes = duplicate_classes(named, key, text, shingle_words, max_bits)
    first = classes.filter(F.col(key) == F.col("component")).select(key)
    return named.join(first, key, "left_semi").dropDuplicates([key]).union(docs.filter(F.col(key).isNull()))
