"""Counts of the kinds of dirty rows in the transfer log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions.codes import is_valid_time
from riskledger.functions.ids import clean_id

ISSUES = [
    "rows",
    "repeated_row",
    "null_from_acct",
    "null_to_acct",
    "bad_amount",
    "null_date",
    "bad_time",
    "bad_self_flag",
    "unknown_currency",
    "self_loop",
    "unclean_id",
]


def transfer_quality(raw: DataFrame, known_currencies: DataFrame) -> DataFrame:
    """One row per issue with the number of rows that have it (repeats counted).

    ``raw`` is the log as stored (NaN amounts not yet nulled); ``known_currencies``
    holds the codes of the rate table in column ``currency``. 'repeated_row' is rows
    minus distinct rows, where nulls and NaN compare equal.
    """
    codes = known_currencies.select(F.col("currency").alias("_code"), F.lit(True).alias("_known")).distinct()
    # One row per distinct log row with its multiplicity: the distinct count and every
    # per-row issue come out of one aggregation over this grain.
    grain = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    def unclean(c: str):
        return F.col(c).isNotNull() & (F.col(c) != clean_id(F.col(c)))

    # The id check runs in a projection: the Unicode normaliser is a reflective call,
    # which Spark does not allow inside an aggregate.
    marked = grain.join(codes, grain["currency_type"] == codes["_code"], "left").withColumn(
        "_unclean", unclean("from_acct") | unclean("to_acct")
    )

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))).cast("long")

    counts = marked.agg(
        F.sum("_n").cast("long").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeated_row"),
        rows_where(F.col("from_acct").isNull()).alias("null_from_acct"),
        rows_where(F.col("to_acct").isNull()).alias("null_to_acct"),
        rows_where(F.col("txn_amt").isNull() | F.isnan("txn_amt")).alias("bad_amount"),
        rows_where(F.col("txn_date").isNull()).alias("null_date"),
        rows_where(~is_valid_time(F.col("txn_time"))).alias("bad_time"),
        rows_where(~F.coalesce(F.col("is_self_txn").isin("Y", "N"), F.lit(False))).alias("bad_self_flag"),
        rows_where(F.col("_known").isNull()).alias("unknown_currency"),
        rows_where(F.coalesce(F.col("from_acct") == F.col("to_acct"), F.lit(False))).alias("self_loop"),
        rows_where(F.col("_unclean")).alias("unclean_id"),
    )
    stack = "stack({}, {}) as (issue, rows)".format(len(ISSUES), ", ".join(f"'{n}', `{n}`" for n in ISSUES))
    return counts.selectExpr(stack)
