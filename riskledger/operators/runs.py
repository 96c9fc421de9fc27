"""Runs of transfers just under a reporting limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def near_limit_runs(
    legs: DataFrame, limit: float = 500_000.0, nearness: float = 0.1, max_gap: int = 3, least: int = 3
) -> DataFrame:
    """Runs of at least ``least`` near-limit legs of one account and direction.

    A leg is near the limit if its amount lies below it by at most the share ``nearness``. In a run each
    leg is at most ``max_gap`` days after the one before. Returns acct, direction (out or in), first_day,
    last_day, transfers, total_twd and partners, the distinct accounts at the other end. Legs without a
    day count nowhere.

    Runs are found on one row for each account, direction and day, so a hub's legs are added up before
    they meet; only legs of runs found are read again for the partners.
    """
    amount = F.col("amt_twd")
    near = legs.where((amount >= limit * (1 - nearness)) & (amount < limit) & F.col("txn_date").isNotNull()).select(
        "acct", F.when(F.col("is_out") == 1, "out").otherwise("in").alias("direction"), "txn_date", "partner", "amt_twd"
    )
    side = ["acct", "direction"]
    days = near.groupBy(*side, "txn_date").agg(F.count(F.lit(1)).alias("_n"), F.sum("amt_twd").alias("_sum"))
    in_order = Window.partitionBy(*side).orderBy("txn_date")
    starts = F.coalesce(F.col("txn_date") - F.lag("txn_date").over(in_order) > max_gap, F.lit(True))
    days = days.withColumn("_start", F.when(starts, F.col("txn_date")))
    days = days.withColumn("first_day", F.max("_start").over(in_order))
    run = Window.partitionBy(*side, "first_day")
    days = days.withColumn("transfers", F.sum("_n").over(run)).where(F.col("transfers") >= least)
    partners = (
        near.join(days.select(*side, "txn_date", "first_day"), [*side, "txn_date"])
        .groupBy(*side, "first_day")
        .agg(F.count_distinct("partner").alias("partners"))
    )
    runs = days.groupBy(*side, "first_day").agg(
        F.max("txn_date").alias("last_day"), F.sum("_n").alias("transfers"), F.sum("_sum").alias("total_twd")
    )
    return runs.join(partners, [*side, "first_day"]).select(
        *side, "first_day", "last_day", "transfers", "total_twd", "partners"
    )
