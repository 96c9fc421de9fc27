"""The day on which an account's activity changed most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _information(count: Column, days: Column) -> Column:
    """count × ln(count / days), which is 0 for no transfers."""
    return F.when(count > 0, count * F.log(count / days)).otherwise(0.0)


def activity_changes(legs: DataFrame) -> DataFrame:
    """Per account with a possible change: the best split of its days into two steady rates.

    ``legs`` name acct and txn_date; rows without either are skipped. An account's days run from its first
    leg to the last day of the whole table. The score of a day is the log-likelihood ratio of
    two Poisson rates, before it and from it on, against one. Returns acct, change_day (the earliest of
    equally good ones), score, before_per_day and after_per_day.

    Between two days with legs the score is highest at an end, so only the days with legs and
    those right after them are tried.
    """
    days = legs.where("acct is not null and txn_date is not null").groupBy("acct", "txn_date").count()
    last = legs.agg(F.max("txn_date")).first()[0]
    account = Window.partitionBy("acct")
    upto = account.orderBy("txn_date")
    known = days.select(
        "acct",
        F.sum("count").over(account).alias("n"),
        F.sum("count").over(upto).alias("n_upto"),
        "count",
        "txn_date",
        F.min("txn_date").over(account).alias("first_day"),
    )
    on_day = F.struct(F.col("txn_date").alias("day"), (F.col("n_upto") - F.col("count")).alias("n1"))
    day_after = F.struct((F.col("txn_date") + 1).alias("day"), F.col("n_upto").alias("n1"))
    end = F.lit(last).cast("int")
    tried = known.select("acct", "n", "first_day", F.inline(F.array(on_day, day_after))).where(
        (F.col("day") > F.col("first_day")) & (F.col("day") <= end)
    )
    n1, n2 = F.col("n1"), F.col("n") - F.col("n1")
    d1, d2 = F.col("day") - F.col("first_day"), end - F.col("day") + 1
    score = _information(n1, d1) + _information(n2, d2) - _information(F.col("n"), d1 + d2)
    scored = tried.select("acct", "day", score.alias("score"), (n1 / d1).alias("before"), (n2 / d2).alias("after"))
    best = scored.groupBy("acct").agg(
        F.max_by(F.struct("day", "score", "before", "after"), F.struct("score", -F.col("day"))).alias("best")
    )
    return best.select(
        "acct",
        F.col("best.day").alias("change_day"),
        "best.score",
        F.col("best.before").alias("before_per_day"),
        F.col("best.after").alias("after_per_day"),
    )
