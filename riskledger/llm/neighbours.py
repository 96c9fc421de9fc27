"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

Fast Hadamard pseudo-rotations turn a vector; its bucket is the signed axis it then lies nearest
to. Every table has rotations of its own. A query probes its few nearest axes in each table,
and the vectors found are ranked by their exact cosine. Equal vectors are indexed once, with
their smallest ids, so that a vector repeated very often costs one entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.llm.tables import saved

ROUNDING = 1e-9
#: Over so many buckets the vectors are taken to be spread evenly.
CROWDED = 16


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, probes: int, seed: int = 0) -> np.ndarray:
    """For each row, the ``probes`` nearest signed axes after the table's rotation.

    Axis i is numbered i, its negative i plus the padded width. More probes than axes give all.
    """
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    rotated = np.zeros((len(vectors), width))
    rotated[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, table, width]).choice([-1.0, 1.0], (3, width))
    for sign in signs:
        rotated = hadamard(rotated * sign)
    along = np.concatenate([rotated, -rotated], 1)
    return np.argsort(-along, axis=1, kind="stable")[:, :probes]


def _matrix(lists: pa.Array) -> np.ndarray:
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(lists), -1)


def buckets(vector: Column, tables: int, probes: int) -> Column:
    """Array of (table, axis) that a vector belongs to, or that a query probes."""

    @F.arrow_udf("array<struct<table int, axis int>>")
    def hashed(vectors: pa.Array) -> pa.Array:
        sizes = np.diff(vectors.offsets.to_numpy())
        found: list = [None] * len(vectors)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            matrix = _matrix(vectors.take(pa.array(rows)))
            matrix /= np.abs(matrix).max(1, keepdims=True)
            axes = np.stack([nearest_axes(matrix, table, probes) for table in range(tables)], 1)
            for row, per_table in zip(rows.tolist(), axes.tolist()):
                found[row] = [{"table": t, "axis": a} for t, picked in enumerate(per_table) for a in picked]
        return pa.array(found, pa.list_(pa.struct([("table", pa.int32()), ("axis", pa.int32())])))

    return hashed(vector)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _rank(index: pa.Table, queries: pa.Table, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The best ``k`` index rows for each query: query rows, index rows, cosines."""
    rows, wanted = _unit(_matrix(index["vector"].combine_chunks())), _unit(_matrix(queries["vector"].combine_chunks()))
    first_id = index["first"].to_numpy()
    block = max(1, (1 << 21) // len(rows))
    for start in range(0, len(wanted), block):
        part = wanted[start : start + block]
        rough = part @ rows.T
        least = np.partition(rough, max(0, len(rows) - k), axis=1)[:, max(0, len(rows) - k)]
        query, row = np.nonzero(rough >= least[:, None] - ROUNDING)
        # Summed row by row, equal vectors get equal cosines, so that ties are ties.
        cosine = np.einsum("ij,ij->i", part[query], rows[row])
        order = np.lexsort((first_id[row], -cosine, query))
        query, row, cosine = query[order], row[order], cosine[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        yield query[place < k] + start, row[place < k], cosine[place < k]


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    tables: int = 12,
    probes: int = 8,
    rows_per_block: int = 4096,
) -> DataFrame:
    """The ``k`` nearest rows found for every query row: query_id, rank, ``key`` and score.

    Queries are the rows for which ``is_query`` holds; a query's own row is no candidate, others
    with an equal vector are. The score is the cosine in double precision, ties go to the
    smaller key. Vectors that are null, empty, all zero or hold null or non-finite numbers take no
    part, nor do rows without a key; vectors of different lengths are never compared. A query that
    finds fewer than ``k`` rows in its buckets is ranked against all rows.

    Buckets are cut into blocks of about ``rows_per_block`` index rows and as many queries.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & usable & F.exists("vector", lambda x: x != 0)
    )
    # Adding 0 turns -0.0 into 0.0, so that equal vectors are grouped together.
    rows = saved(rows.withColumn("vector", F.transform("vector", lambda x: x.cast("double") + F.lit(0.0))))

    # One id more than asked for, as a query may meet its own.
    by_vector = Window.partitionBy("vector").orderBy("id")
    smallest = rows.withColumn("place", F.row_number().over(by_vector)).filter(F.col("place") <= k + 1)
    index = saved(
        smallest.groupBy("vector").agg(F.min("id").alias("first"), F.sort_array(F.collect_list("id")).alias("ids"))
    )
    asked = rows.filter("is_query").select("id", "vector")
    queries = asked.select("vector").distinct()
    n_index, n_queries = index.count(), queries.count()

    def search(queries: DataFrame, tables: int, probes: int) -> DataFrame:
        width = F.size("vector")
        # Real vectors crowd: count on a few buckets to hold most of them.
        index_blocks = 1 + n_index // (rows_per_block * CROWDED)
        query_blocks = 1 + n_queries // (rows_per_block * CROWDED)

        def dealt(frame: DataFrame, probes: int, own: int, others: int, is_index: bool) -> DataFrame:
            own_block = F.pmod(F.xxhash64("vector"), F.lit(own)).cast("int")
            other_block = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
            placed = frame.withColumn("bucket", F.explode(buckets(F.col("vector"), tables, probes)))
            return placed.withColumn("width", width).withColumn("i", own_block if is_index else other_block).withColumn(
                "j", other_block if is_index else own_block
            )

        group = ["width", "bucket", "i", "j"]
        held = dealt(index, 1, index_blocks, query_blocks, True).groupBy(*group)
        probing = dealt(queries, probes, query_blocks, index_blocks, False).groupBy(*group)

        def ranked(index: pa.Table, queries: pa.Table) -> pa.Table:
            parts = [pa.table({"query": [], "ids": [], "score": []}, result)]
            if len(index) and len(queries):
                for query, row, cosine in _rank(index, queries, k + 1):
                    columns = queries["vector"].take(pa.array(query)), index["ids"].take(pa.array(row)), pa.array(cosine)
                    parts.append(pa.table([c.cast(t) for c, t in zip(columns, result.types)], result))
            return pa.concat_tables(parts)

        result = pa.schema(
            [("query", pa.list_(pa.float64())), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]
        )
        found = held.cogroup(probing).applyInArrow(ranked, "query array<double>, ids array<long>, score double")
        per_id = found.distinct().select("query", F.explode("ids").alias("other"), "score")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "other")
        per_id = per_id.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
        return per_id.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "other", "score"))).alias("found"))

    found = saved(search(queries, tables, probes))
    short = saved(
        queries.join(found.filter(F.size("found") > k).select(F.col("query").alias("vector")), "vector", "left_anti")
    )
    if not short.isEmpty():
        every_axis = 1 << 30
        again = search(short, 1, every_axis)
        found = found.join(short.select(F.col("vector").alias("query")), "query", "left_anti").union(again)
    others = F.filter("found", lambda x: x["other"] != F.col("id"))
    return (
        asked.join(found.withColumnRenamed("query", "vector"), "vector")
        .select("id", F.posexplode(F.slice(others, 1, k)).alias("at", "row"))
        .select(F.col("id").alias("query_id"), (F.col("at") + 1).alias("rank"), F.col("row.other").alias(key), "row.score")
    )
