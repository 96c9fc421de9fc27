"""Jobs for alert analysts: money between flagged accounts, whom they deal with, how early
their transfers gave a sign, and account features as they stood on past days.

Ids are compared in their cleaned routing form, except for the past-day features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.functions.codes import hour_of
from riskledger.functions.ids import clean_id
from riskledger.operators.components import connected_components
from riskledger.operators.features import NIGHT_LAST_HOUR, USD
from riskledger.operators.fx import fx_factors, with_amt_twd
from riskledger.operators.lists import exclude_touching
from riskledger.operators.routing import clean_alert_ids, route_by_alert
from riskledger.plans.features import build_account_features
from riskledger.schemas import ROUTES
from riskledger.session import checkpoint_root
from riskledger.sources.tables import Tables

BOTH, FROM_ONLY, TO_ONLY, _ = ROUTES


def _routed(t: Tables, keep: list[str]) -> DataFrame:
    """The log with TWD amounts, cleaned ids and its alert route."""
    converted = with_amt_twd(t.transfers(), fx_factors(t.fx_rates()))
    return route_by_alert(converted, clean_alert_ids(t.alerts()), keep=keep)


def route_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers and TWD per day and alert route; every day has all four routes."""
    routed = _routed(Tables(spark, folder), ["txn_date", "amt_twd"])
    on = {r: F.col("route") == r for r in ROUTES}
    days = routed.groupBy("txn_date").agg(
        *[F.count_if(here).alias(f"{r}_n") for r, here in on.items()],
        *[F.coalesce(F.sum(F.when(here, F.col("amt_twd"))), F.lit(0.0)).alias(f"{r}_amt") for r, here in on.items()],
    )
    parts = ", ".join(f"'{r}', {r}_n, {r}_amt" for r in ROUTES)
    return days.selectExpr("txn_date", f"stack({len(ROUTES)}, {parts}) as (route, transfers, amt_twd_sum)")


def flagged_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per account that dealt with flagged accounts: how often, with how many and for how much.

    A dealing is a transfer between two different, known accounts.
    """
    dealings = _routed(Tables(spark, folder), ["from_acct", "to_acct", "amt_twd", "txn_date"]).where(
        (F.col("from_acct") != "") & (F.col("to_acct") != "") & (F.col("from_acct") != F.col("to_acct"))
    )
    sender, receiver = F.col("route").isin(BOTH, FROM_ONLY), F.col("route").isin(BOTH, TO_ONLY)

    def end(own: str, other: str, is_flagged, other_flagged, received: bool):
        return F.struct(
            F.col(own).alias("acct"),
            F.when(other_flagged, F.col(other)).alias("partner"),
            is_flagged.cast("int").alias("is_flagged"),
            F.lit(received).alias("received"),
            F.col("amt_twd"),
        )

    ends = dealings.select(
        F.inline(
            F.array(
                end("from_acct", "to_acct", sender, receiver, False), end("to_acct", "from_acct", receiver, sender, True)
            )
        )
    )
    # First per partner, so that a hub's partners are counted in many tasks.
    got, gave = F.col("received"), ~F.col("received")
    per_partner = ends.groupBy("acct", "partner").agg(
        F.max("is_flagged").alias("is_flagged"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(got).alias("got"),
        F.count_if(gave).alias("gave"),
        F.sum(F.when(got, F.col("amt_twd"))).alias("got_amt"),
        F.sum(F.when(gave, F.col("amt_twd"))).alias("gave_amt"),
    )
    flagged = F.col("partner").isNotNull()

    def total(column: str, zero):
        return F.coalesce(F.sum(F.when(flagged, F.col(column))), F.lit(zero))

    exposed = per_partner.groupBy("acct").agg(
        F.max("is_flagged").alias("is_flagged"),
        F.sum("n").alias("dealings"),
        F.count("partner").alias("flagged_partners"),
        total("got", 0).alias("received_count"),
        total("got_amt", 0.0).alias("received_amt_twd"),
        total("gave", 0).alias("sent_count"),
        total("gave_amt", 0.0).alias("sent_amt_twd"),
    )
    share = (F.col("received_count") + F.col("sent_count")) / F.col("dealings")
    return exposed.where("flagged_partners > 0").withColumn("flagged_share", share)


def alert_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per flagged account: days from its first transfer and its first night-time or USD
    transfer to its alert. Accounts without transfers keep their row."""
    t = Tables(spark, folder)
    alerts = t.alerts().select(clean_id(F.col("acct")).alias("acct"), "event_date").where("acct != ''")
    alerts = alerts.groupBy("acct").agg(F.min("event_date").alias("alert_day"))
    ids = alerts.select("acct")
    routed = route_by_alert(t.transfers(), ids, keep=["from_acct", "to_acct", "txn_date", "txn_time", "currency_type"])
    night = F.coalesce(hour_of(F.col("txn_time")) <= NIGHT_LAST_HOUR, F.lit(False))
    sign = night | F.coalesce(F.col("currency_type") == USD, F.lit(False))
    ends = F.array_distinct(F.array("from_acct", "to_acct"))
    days = (
        routed.where(F.col("route").isin(BOTH, FROM_ONLY, TO_ONLY))
        .select(F.explode(ends).alias("acct"), "txn_date", sign.alias("sign"))
        .groupBy("acct")
        .agg(F.min("txn_date").alias("first_day"), F.min(F.when(F.col("sign"), F.col("txn_date"))).alias("signal_day"))
    )
    return alerts.join(days, "acct", "left").select(
        "acct",
        "alert_day",
        "first_day",
        "signal_day",
        (F.col("signal_day") - F.col("first_day")).alias("first_to_signal_days"),
        (F.col("alert_day") - F.col("signal_day")).alias("signal_to_alert_days"),
        (F.col("alert_day") - F.col("first_day")).alias("first_to_alert_days"),
    )


def flagged_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged accounts that send money to one another, directly or through other flagged ones.

    Each gets the lowest account of its ring, the ring's size and its transfers.
    """
    t = Tables(spark, folder)
    routed = route_by_alert(t.transfers(), clean_alert_ids(t.alerts()), keep=["from_acct", "to_acct"])
    between = routed.where((F.col("route") == BOTH) & (F.col("from_acct") != F.col("to_acct")))
    links = between.groupBy(F.col("from_acct").alias("a"), F.col("to_acct").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    checkpoint_root(spark)
    links = links.checkpoint()
    members = connected_components(links.select("a", "b"))
    transfers = links.join(members, links["a"] == members["node"]).groupBy("component").agg(F.sum("n").alias("n"))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes.join(transfers, "component"), "component").select(
        F.col("node").alias("acct"),
        F.col("component").alias("ring_id"),
        F.col("size").alias("ring_accounts"),
        F.col("n").alias("ring_transfers"),
    )


def features_as_of(
    t: Tables, day: int, history: int = 60, horizon: int = 30
) -> DataFrame:
    """Features of unflagged accounts from the ``history`` days up to ``day``, with label 1
    where an alert followed within ``horizon`` days."""
    known = exclude_touching(t.transfers(), t.predict_accounts())
    window = known.where(F.col("txn_date").between(day - history + 1, day))
    alerts = t.alerts().where(F.col("event_date") <= day + horizon)
    alerts = alerts.groupBy("acct").agg(F.min("event_date").alias("_first"))
    features = build_account_features(window, t.fx_rates()).join(alerts, "acct", "left")
    label = F.col("_first").isNotNull().cast("int")
    unflagged = features.where(F.col("_first").isNull() | (F.col("_first") > day))
    return unflagged.select(F.lit(day).alias("snapshot_day"), *[c for c in features.columns if c != "_first"], label.alias("label"))


def point_in_time_features(spark: SparkSession, folder: str, days: tuple[int, ...] = (60, 90)) -> DataFrame:
    """Training rows free of hindsight: features as known on past days, and what followed."""
    t = Tables(spark, folder)
    snapshots = [features_as_of(t, day) for day in days]
    rows = snapshots[0]
    for more in snapshots[1:]:
        rows = rows.union(more)
    return rows
