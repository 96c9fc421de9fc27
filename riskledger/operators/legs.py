"""Account legs: every transfer seen from both of its ends.

A leg carries the account, its counterparty, the direction flags and the measures the
features need. Legs are built with one ``inline`` over a two-element array, so the log
is scanned once and no union or self-join is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions.codes import hour_of, self_flag

LEG_COLUMNS = [
    "acct",
    "partner",
    "is_out",
    "is_in",
    "amt_twd",
    "txn_date",
    "hour",
    "self_flag",
    "channel_type",
    "currency_type",
]


# Direction codes of a leg: the sender's outgoing leg, the receiver's incoming leg, and
# the single leg of a self-loop counted once (both directions).
OUT, IN, BOTH = 1, 0, 2


def account_legs(converted: DataFrame, self_loop_once: bool = False) -> DataFrame:
    """Legs of a log that already carries ``amt_twd``.

    Each row gives an outgoing leg (acct = from_acct, partner = to_acct) and an
    incoming leg (acct = to_acct, partner = from_acct). Legs with a null account are
    dropped. With ``self_loop_once`` a self-loop (from_acct = to_acct) yields a single
    leg that is both incoming and outgoing, which is how on-demand features count it;
    otherwise it yields two legs.

    Only a direction code is exploded; every other leg column is computed after the
    explode from the row's own columns, so a job that uses a few leg columns reads
    only those columns of the log.
    """
    if self_loop_once:
        loop = F.coalesce(F.col("from_acct") == F.col("to_acct"), F.lit(False))
        codes = F.when(loop, F.array(F.lit(BOTH))).otherwise(F.array(F.lit(OUT), F.lit(IN)))
    else:
        codes = F.array(F.lit(OUT), F.lit(IN))
    exploded = converted.select("*", F.explode(codes).alias("_dir"))
    incoming = F.col("_dir") == IN
    legs = exploded.select(
        F.when(incoming, F.col("to_acct")).otherwise(F.col("from_acct")).alias("acct"),
        F.when(incoming, F.col("from_acct")).otherwise(F.col("to_acct")).alias("partner"),
        (F.col("_dir") != IN).cast("int").alias("is_out"),
        (F.col("_dir") != OUT).cast("int").alias("is_in"),
        F.col("amt_twd"),
        F.col("txn_date"),
        hour_of(F.col("txn_time")).alias("hour"),
        self_flag(F.col("is_self_txn")).alias("self_flag"),
        F.col("channel_type"),
        F.col("currency_type"),
    )
    return legs.where(F.col("acct").isNotNull())
