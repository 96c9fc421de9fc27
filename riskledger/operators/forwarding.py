"""Money that an account sends on soon after it came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _spend(state: Column, day: Column) -> Column:
    """Cover one day's sent money with the oldest money still at hand.

    The state holds the last day, what is left of the money received then and on the day before it, and
    the sum covered so far.
    """
    gap = day["day"] - state["day"]
    oldest = F.when(gap == 1, state["left_before"]).when(gap == 2, state["left"]).otherwise(0.0)
    middle = F.when(gap == 1, state["left"]).otherwise(0.0)
    from_oldest = F.least(day["sent"], oldest)
    from_middle = F.least(day["sent"] - from_oldest, middle)
    from_today = F.least(day["sent"] - from_oldest - from_middle, day["received"])
    return F.struct(
        day["day"].alias("day"),
        (middle - from_middle).alias("left_before"),
        (day["received"] - from_today).alias("left"),
        (state["forwarded"] + from_oldest + from_middle + from_today).alias("forwarded"),
    )


def forwarded_money(legs: DataFrame) -> DataFrame:
    """Money received, sent and forwarded per account.

    Sent money counts as forwarded as far as money received on the same day, or one or two days before,
    covers it. Days are taken in order, the oldest money is spent first, and none is spent twice. Legs
    count if they have a day, another account at the other end and a finite amount above 0.

    A hub's legs are first added up by day. The days of an account then follow one another in an array,
    which is as long as the log has days, however many legs there are.
    """
    amount = F.col("amt_twd")
    used = legs.where(
        F.col("txn_date").isNotNull() & (F.col("acct") != F.col("partner")) & (amount > 0) & (amount < float("inf"))
    )
    days = used.groupBy("acct", "txn_date").agg(
        F.sum(F.when(F.col("is_in") == 1, amount).otherwise(0.0)).alias("received"),
        F.sum(F.when(F.col("is_out") == 1, amount).otherwise(0.0)).alias("sent"),
    )
    day = F.struct(F.col("txn_date").alias("day"), "received", "sent")
    accounts = days.groupBy("acct").agg(
        F.sum("received").alias("received_twd"), F.sum("sent").alias("sent_twd"), F.sort_array(F.collect_list(day)).alias("_days")
    )
    nothing = F.struct(
        F.lit(None).cast("int").alias("day"),
        F.lit(0.0).alias("left_before"),
        F.lit(0.0).alias("left"),
        F.lit(0.0).alias("forwarded"),
    )
    covered = F.aggregate("_days", nothing, _spend, lambda state: state["forwarded"])
    return accounts.select(
        "acct", "received_twd", "sent_twd", F.least(covered, "received_twd", "sent_twd").alias("forwarded_twd")
    )
