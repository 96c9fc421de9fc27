"""Packing of documents into sequences of a fixed number of tokens.

Pieces of documents are dealt into lots of bounded size. Several islands work on each lot with a
population of their own; after each season an island's best packing moves on to its
neighbour. The emptiest sequences of all lots are then packed anew together, so that the room
left over in the lots is used up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.llm.bin_evolution import evolve
from riskledger.llm.encoding import token_pieces
from riskledger.llm.tables import saved

#: Emptiest sequences of a lot that are packed anew with those of other lots.
REPACKED = 4


def document_pieces(
    docs: DataFrame, size: int = 4096, key: str = "doc_id", text: str = "text", tokenizer: str | None = None
) -> DataFrame:
    """Cut each document's tokens into pieces: ``key``, piece, start, length, ids_crc32."""
    cut = docs.select(key, F.posexplode(token_pieces(F.col(text), size, tokenizer)).alias("piece", "part"))
    start = (F.col("piece") * F.lit(size)).cast("long")
    return cut.select(
        key,
        "piece",
        start.alias("start"),
        F.col("part.length").cast("long").alias("length"),
        F.col("part.crc32").alias("ids_crc32"),
    )


def pack_pieces(pieces: DataFrame, capacity: int = 4096, lot: int = 16_384, islands: int = 2, seasons: int = 2) -> DataFrame:
    """Add sequence_id and offset to pieces with a length from 1 to ``capacity``.

    Offsets in a sequence start at 0 and leave no gap. Pieces may be repeated rows. Existing
    columns of these names are replaced. A lot holds about ``lot`` pieces, or as many short ones
    as fill a dozen sequences.
    """
    kept = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = saved(pieces.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("item")))
    waiting = rows.select("item", F.col("row.length").alias("length"))
    finished, turn, lots = [], 0, 2
    while lots > 1:
        count, tokens = waiting.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        # A lot of very short pieces is larger, so that it fills some sequences too.
        lots = max(1, min(-(-count // lot), tokens // (3 * REPACKED * capacity)))
        packed = _pack_lots(waiting, lots, capacity, islands, seasons)
        number = F.lit(turn).cast("long") * (1 << 56) + F.col("lot") * (1 << 24) + F.col("bin")
        packed = packed.withColumn("sequence", number)
        if lots > 1:
            room = packed.groupBy("lot", "sequence").agg(F.sum("length").alias("filled"))
            emptiest = Window.partitionBy("lot").orderBy("filled", "sequence")
            again = room.withColumn("place", F.row_number().over(emptiest)).filter(F.col("place") <= REPACKED)
            marked = saved(packed.join(again.select("sequence", F.lit(True).alias("again")), "sequence", "left"))
            waiting = marked.filter("again").select("item", "length")
            packed = marked.filter("again is null")
        finished.append(packed.select("item", "sequence", "offset"))
        turn += 1
    placed = finished[0]
    for more in finished[1:]:
        placed = placed.union(more)
    return rows.join(placed, "item").select("row.*", F.col("sequence").alias("sequence_id"), "offset")


def _pack_lots(waiting: DataFrame, lots: int, capacity: int, islands: int, seasons: int) -> DataFrame:
    """Return item, length, lot, bin and offset; a bin's number is unique within its lot."""
    island = F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))
    state = (
        waiting.withColumn("lot", F.pmod(F.xxhash64("item"), F.lit(lots)))
        .groupBy("lot")
        .agg(F.sort_array(F.collect_list(F.struct("length", "item"))).alias("items"))
        .select("lot", "items", island.alias("island"))
        .withColumn("elites", F.array().cast("array<array<int>>"))
    )

    @F.arrow_udf("array<int>")
    def season(lengths: pa.Array, elites: pa.Array, seeds: pa.Array) -> pa.Array:
        best = [
            evolve(sizes.as_py(), capacity, [np.array(e, np.int32) for e in known.as_py()], seed.as_py())
            for sizes, known, seed in zip(lengths, elites, seeds)
        ]
        return pa.array(best, pa.list_(pa.int32()))

    for number in range(seasons):
        seed = F.hash("lot", "island", F.lit(number))
        best = season(F.col("items.length"), F.col("elites"), seed)
        state = saved(state.repartition(lots * islands, "lot", "island").withColumn("best", best))
        if number + 1 < seasons:
            neighbour = state.select(
                "lot", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("best").alias("migrant")
            )
            state = state.join(neighbour, ["lot", "island"]).select(
                "lot", "items", "island", F.array_distinct(F.array("best", "migrant")).alias("elites")
            )
    winner = state.groupBy("lot").agg(F.min_by(F.struct("items", "best"), F.struct(F.array_max("best"), "island")).alias("won"))
    items = winner.select("lot", F.explode(F.arrays_zip("won.items", "won.best")).alias("one"))
    items = items.select("lot", F.col("one.items.item").alias("item"), F.col("one.items.length").alias("length"), F.col("one.best").alias("bin"))
    before = Window.partitionBy("lot", "bin").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    return items.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
