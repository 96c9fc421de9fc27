"""Language-model scores of texts: a context-tree model beside a plain word model.

A text is its lower-cased words and one end mark, the empty word. The context-tree model reads it
byte by byte, with one space behind each word, and its contexts are the bytes before, whatever
words they belong to. So the score depends on the order of the words.

Documents are dealt into blocks of bounded size. Each block names its distinct words and its
distinct pairs of context and next byte; their corpus counts and probabilities come back to the
blocks that asked, and every text is summed there. Neither the vocabulary nor the tree is ever
held in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.context_tree import NOTHING, Levels, log10_chances, upper_sums
from riskledger.llm.tables import stored
from riskledger.llm.words import Words, map_bytes, split_words, text_slices

SPACE = 0x20
BLOCK_BYTES = 16 << 20
SLICE_BYTES = 1 << 19
WORD_SLICE_BYTES = 4 << 20
GRAMS_PER_LOT = 1 << 16

#: Grams are grouped by this many of their nearest bytes; the nodes above are few.
SHARED_BYTES = 2


def _folded_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    table[0x09:0x0E] = SPACE
    return table


FOLDED = _folded_table()


def _tokens(texts: pa.Array) -> Words:
    """Lower-case words and, for each text, the end mark, which is the empty word."""
    words = split_words(pc.ascii_lower(texts))
    distinct = pa.concat_arrays([words.distinct, pa.array([""], words.distinct.type)])
    ends = np.cumsum(words.per_text())
    code = np.insert(words.code.astype(np.int64), ends, len(words.distinct))
    return Words(code, np.insert(words.text, ends, np.arange(len(texts))), distinct, len(texts))


def _spelled(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Context and next byte, packed in one number, for every byte of the texts; and each one's text.

    The context of a text's first byte is a space, with zeros before it.
    """
    head, tail, between = (pa.scalar(x, pa.large_string()) for x in ("\0" * (depth - 1) + " ", "  ", ""))
    framed = map_bytes(pc.binary_join_element_wise(head, texts, tail, between), FOLDED)
    _, offsets, data = framed.buffers()
    bounds = np.frombuffer(offsets, np.int64)[: len(framed) + 1]
    letters = np.frombuffer(data, np.uint8)[: bounds[-1]]
    is_space = letters == SPACE
    kept = np.ones(len(letters), bool)
    kept[1:] = ~(is_space[1:] & is_space[:-1])
    kept[bounds[:-1]] = kept[bounds[1:] - 1] = True  # the last space is the end mark
    counted = np.ones(len(letters), bool)
    counted[np.add.outer(bounds[:-1], np.arange(depth))] = False
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))[kept]
    letters, counted = letters[kept], counted[kept]
    grams = letters.astype(np.int64)
    for back in range(1, depth + 1):
        grams[back:] |= letters[:-back].astype(np.int64) << 8 * back
    return grams[counted], text[counted]


def _summed(parts: list[pa.Table]) -> pa.Table:
    """Counts of equal words or grams added up."""
    name = parts[0].column_names[0]
    summed = pa.concat_tables(parts).group_by(name, use_threads=False).aggregate([("count", "sum")])
    return summed.rename_columns([name, "count"])


def _seen(texts: pa.Array, training: np.ndarray, depth: int) -> pa.Table:
    """Distinct words and grams of some texts, with their counts in the training texts.

    Slices are added up once they hold twice as many rows as what they are added to, so that memory
    follows the distinct grams and not the text.
    """
    tables: dict[str, list[pa.Table]] = {"word": [], "gram": []}

    def add(kind: str, distinct: pa.Array, code: np.ndarray) -> None:
        parts = tables[kind]
        parts.append(pa.table({kind: distinct, "count": np.bincount(code, minlength=len(distinct))}))
        if sum(map(len, parts[1:])) > 2 * len(parts[0]):
            parts[:] = [_summed(parts)]

    for first, part in text_slices(texts, WORD_SLICE_BYTES):
        tokens = _tokens(part)
        add("word", tokens.distinct.cast(pa.string()), tokens.code[training[first:][tokens.text]])
    for first, part in text_slices(texts, SLICE_BYTES):
        grams, text = _spelled(part, depth)
        coded = pa.array(grams).dictionary_encode()
        add("gram", coded.dictionary, coded.indices.to_numpy()[training[first:][text]])
    both = pa.concat_tables([_summed(parts) for parts in tables.values()], promote_options="default")
    pa.default_memory_pool().release_unused()
    return both


def gram_chances(grams: DataFrame, depth: int) -> DataFrame:
    """Rows of (block, gram, log10_chance) from rows of (gram, count, blocks)."""
    top = min(depth, SHARED_BYTES)
    nearest = F.shiftright("gram", 8).bitwiseAND((1 << 8 * top) - 1)
    lot = F.pmod(F.xxhash64(nearest), F.lit(1 + grams.count() // GRAMS_PER_LOT))
    lots = grams.select(lot.alias("lot"), "gram", "count").groupBy("lot")

    def summary(rows: pa.Table) -> pa.Table:
        sums = upper_sums(rows["gram"].to_numpy(), rows["count"].to_numpy(), depth, top)
        return pa.table(list(sums), ["node", "zeros", "ones", "below"])

    # Contexts of one byte: at most 65,280 rows come to the driver, whatever the corpus.
    sums = lots.applyInArrow(summary, "node long, zeros double, ones double, below double")
    sums = sums.groupBy("node").agg(*[F.sum(x).alias(x) for x in ("zeros", "ones", "below")]).orderBy("node").toArrow()
    nodes, *counted = (column.to_numpy() for column in sums.columns)
    upper = Levels(nodes, *counted, top - 1, 0).forecast(NOTHING)

    def chances(rows: pa.Table) -> pa.Table:
        found = log10_chances(rows["gram"].to_numpy(), rows["count"].to_numpy(), depth, top, nodes, upper)
        return pa.table({"gram": rows["gram"], "log10_chance": found})

    # The lists of blocks grow with the corpus, so they stay out of the lots.
    known = lots.applyInArrow(chances, "gram long, log10_chance double").join(grams.select("gram", "blocks"), "gram")
    return known.select(F.explode("blocks").alias("block"), "gram", "log10_chance")


def score_texts(
    docs: DataFrame, is_training: Column, key: str = "doc_id", text: str = "text", depth: int = 5
) -> DataFrame:
    """Score every text by models learned from the rows for which ``is_training`` holds.

    Returns ``key``, is_training, n_tokens (words and the end mark), n_known (those seen in
    training), n_bytes (letters and a space for each token), train_tokens, base_score, score
    and bits_per_byte. Scores are log10 probabilities: base_score of the word model with one added to
    each count, score of the context-tree model. A null text counts as empty, a null ``is_training`` as
    false. Repeated rows are scored each. Words are runs without ASCII white space, A-Z lower-cased.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    rows = docs.select(
        F.pmod(F.xxhash64(F.col(key).cast("string"), F.length(text)), F.lit(n_blocks)).alias("block"),
        F.col(key).alias("key"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
        F.col(text).alias("text"),
    )

    def seen_in(rows: pa.Table) -> pa.Table:
        both = _seen(rows["text"].combine_chunks(), rows["is_training"].to_numpy(), depth)
        return both.add_column(0, "block", pa.repeat(rows["block"][0], len(both)))

    in_blocks = rows.groupBy("block").applyInArrow(seen_in, "block long, word string, gram long, count long")
    seen = in_blocks.groupBy("word", "gram").agg(F.sum("count").alias("count"), F.collect_list("block").alias("blocks"))
    seen = stored(seen, "vocabulary")
    vocabulary = seen.filter("word is not null")
    n_learned, train_tokens = vocabulary.agg(F.count_if(F.col("count") > 0), F.coalesce(F.sum("count"), F.lit(0))).first()
    chances = gram_chances(seen.filter("gram is not null").drop("word"), depth)
    asked = vocabulary.select(F.explode("blocks").alias("block"), "word", "count").unionByName(chances, True)
    n_base = float(train_tokens + n_learned + 1)

    def score(rows: pa.Table, asked: pa.Table) -> pa.Table:
        of_words, of_grams = asked.filter(pc.field("word").is_valid()), asked.filter(pc.field("gram").is_valid())
        words, count = of_words["word"].combine_chunks().cast(pa.large_string()), of_words["count"].to_numpy()
        known, chance = pd.Index(of_grams["gram"].to_numpy()), of_grams["log10_chance"].to_numpy()
        base = np.log10((count + 1) / n_base)
        texts, of_texts, sums = rows["text"].combine_chunks(), [], []
        # Each look at the words goes through the block's whole vocabulary, so there are few.
        for _, part in text_slices(texts, WORD_SLICE_BYTES):
            tokens = _tokens(part)
            place = pc.index_in(tokens.distinct, words).to_numpy(zero_copy_only=False)
            weights = [np.ones(len(place)), count[place] > 0, base[place]]
            of_texts.append(np.stack([tokens.per_text(weight[tokens.code]) for weight in weights], 1))
        for _, part in text_slices(texts, SLICE_BYTES):
            grams, text = _spelled(part, depth)
            total = np.bincount(text, chance[known.get_indexer(grams)], len(part))
            sums.append(np.stack([np.bincount(text, minlength=len(part)), total], 1))
        (n_tokens, n_known, base_score), (n_bytes, total) = np.concatenate(of_texts).T, np.concatenate(sums).T
        pa.default_memory_pool().release_unused()
        whole = [pa.array(x.astype(np.int64)) for x in (n_tokens, n_known, n_bytes)]
        return pa.table(
            [rows["key"], rows["is_training"], *whole, pa.array(base_score), pa.array(total)],
            ["key", "is_training", "n_tokens", "n_known", "n_bytes", "base_score", "score"],
        )

    schema = f"key {docs.schema[key].dataType.simpleString()}, is_training boolean, n_tokens long, n_known long"
    schema += ", n_bytes long, base_score double, score double"
    found = rows.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(score, schema)
    return found.select(
        F.col("key").alias(key),
        "is_training",
        "n_tokens",
        "n_known",
        "n_bytes",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") * F.lit(float(np.log2(10))) / F.col("n_bytes")).alias("bits_per_byte"),
    )
