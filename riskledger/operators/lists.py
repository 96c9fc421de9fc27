"""Membership joins between the transfer log, account lists and the alert list.

Ids compare exactly as stored here; the routing jobs clean them first. Lists are
deduplicated before joining so a repeated id never multiplies a row. Lists grow with the log,
so a join of both can mean to shuffle the whole log. A bitmap of the listed ids, which has a bounded size and
is sent to every task, first finds the few transfers that can touch the list; only these are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap of listed ids, 64 to a row. With a million ids, 1.5% of all others share a bit with one.
BITMAP_BITS = 1 << 26


def distinct_ids(ids: DataFrame, col: str = "acct") -> DataFrame:
    """The distinct non-null values of one id column, as ``acct``."""
    return ids.select(F.col(col).alias("acct")).where(F.col("acct").isNotNull()).distinct()


def _flagged(txns: DataFrame, ids: DataFrame, end: str, flag: str) -> DataFrame:
    right = ids.select(F.col("acct").alias(f"_{flag}_id"), F.lit(True).alias(flag))
    return txns.join(right, txns[end] == right[f"_{flag}_id"], "left").drop(f"_{flag}_id")


def _bit_of(acct: Column) -> Column:
    return F.pmod(F.xxhash64(acct), F.lit(BITMAP_BITS))


def _with_maybe_listed(txns: DataFrame, distinct: DataFrame) -> DataFrame:
    """Adds ``_maybe``: false where neither end can be in the list, true for all that touch it and a few more."""
    bit = _bit_of(F.col("acct"))
    word = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")))
    bitmap = distinct.groupBy(F.floor(bit / 64).alias("_at")).agg(word.alias("_word"))
    out, maybe = txns, F.lit(False)
    for end in ("from_acct", "to_acct"):
        words = F.broadcast(bitmap.toDF(f"_at_{end}", f"_word_{end}"))
        out = out.join(words, F.floor(_bit_of(txns[end]) / 64) == words[f"_at_{end}"], "left")
        is_set = F.getbit(F.col(f"_word_{end}"), (_bit_of(F.col(end)) % 64).cast("int")) == 1
        maybe = maybe | F.coalesce(is_set, F.lit(False))
    return out.select(*txns.columns, maybe.alias("_maybe"))


def keep_touching(txns: DataFrame, ids: DataFrame) -> DataFrame:
    """Transfers with the sender or the receiver in the list, each row once.

    Two left joins against the distinct list and one OR filter: an OR join condition
    would plan as a nested loop.
    """
    distinct = distinct_ids(ids)
    txns = _with_maybe_listed(txns, distinct).where("_maybe").drop("_maybe")
    flagged = _flagged(_flagged(txns, distinct, "from_acct", "_from_in"), distinct, "to_acct", "_to_in")
    keep = F.coalesce(F.col("_from_in"), F.lit(False)) | F.coalesce(F.col("_to_in"), F.lit(False))
    return flagged.where(keep).drop("_from_in", "_to_in")


def exclude_touching(txns: DataFrame, ids: DataFrame) -> DataFrame:
    """Transfers with neither end in the list; a null end counts as outside the list."""
    distinct = distinct_ids(ids)
    marked = _with_maybe_listed(txns, distinct)
    unsure = marked.where("_maybe").drop("_maybe")
    out = unsure.join(distinct, unsure["from_acct"] == distinct["acct"], "left_anti")
    out = out.join(distinct, out["to_acct"] == distinct["acct"], "left_anti")
    return marked.where("not _maybe").drop("_maybe").union(out)


def restrict_accounts(df: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Rows whose ``acct`` is (keep) or is not (not keep) in the list."""
    distinct = distinct_ids(ids)
    return df.join(distinct, "acct", "left_semi" if keep else "left_anti")


def label_accounts(accounts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Adds ``label``: 1 when ``acct`` equals a flagged id exactly, else 0."""
    flagged = distinct_ids(alerts).withColumn("_flagged", F.lit(1))
    joined = accounts.join(flagged, "acct", "left")
    return joined.withColumn("label", F.coalesce(F.col("_flagged"), F.lit(0)).cast("int")).drop("_flagged")


def log_accounts(txns: DataFrame) -> DataFrame:
    """Distinct non-null account ids at either end of the log."""
    ends = txns.select(F.explode(F.array("from_acct", "to_acct")).alias("acct"))
    return ends.where(F.col("acct").isNotNull()).distinct()


def complete_accounts(requested: DataFrame, features: DataFrame) -> DataFrame:
    """One row per requested row (repeats kept); accounts without features get nulls."""
    return requested.select("acct").join(features, "acct", "left")
