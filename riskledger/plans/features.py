"""Feature jobs over the transfer log: legs, single feature groups, the full feature
table in bulk and on-demand form, and the per-currency and per-hour profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.functions.codes import hour_of
from riskledger.functions.ids import packed_id, unpacked_id
from riskledger.operators import features as feats
from riskledger.operators.feature_store import add_delivery, stored_features
from riskledger.operators.fx import fx_factors, with_amt_twd
from riskledger.operators.legs import account_legs as make_legs
from riskledger.operators.lists import (
    complete_accounts,
    distinct_ids,
    keep_touching,
    label_accounts,
    restrict_accounts,
)
from riskledger.session import fresh_folder
from riskledger.sources.tables import Tables


def converted_transfers(tables: Tables) -> DataFrame:
    """The log with ``amt_twd``."""
    return with_amt_twd(tables.transfers(), fx_factors(tables.fx_rates()))


def bulk_legs(tables: Tables) -> DataFrame:
    return make_legs(converted_transfers(tables))


def build_account_features(
    txns: DataFrame,
    fx_rates: DataFrame,
    accounts: DataFrame | None = None,
    alerts: DataFrame | None = None,
) -> DataFrame:
    """The 28 bulk features per account; optionally only for listed accounts, and
    labelled from the alert list when it is given."""
    if accounts is not None:
        txns = keep_touching(txns, accounts)
    legs = make_legs(with_amt_twd(txns, fx_factors(fx_rates)))
    if accounts is not None:
        legs = restrict_accounts(legs, accounts)
    features = feats.account_features(legs)
    if alerts is not None:
        features = label_accounts(features, alerts)
    return features


def build_on_demand_features(txns: DataFrame, fx_rates: DataFrame, requested: DataFrame) -> DataFrame:
    """The 28 features for requested accounts with on-demand rules.

    One row per non-null requested row, repeats kept. A self-loop counts once, in
    both directions. A requested account without transfers gets an all-null row.
    The whole list is served by one job: the log is cut to transfers touching the
    list, then aggregated per account.
    """
    requested = requested.where(F.col("acct").isNotNull())
    legs = on_demand_legs(txns, fx_rates, requested)
    features = feats.account_features(legs, semantics=feats.ON_DEMAND)
    return complete_accounts(requested, features)


def on_demand_legs(txns: DataFrame, fx_rates: DataFrame, requested: DataFrame) -> DataFrame:
    touching = keep_touching(txns, requested)
    legs = make_legs(with_amt_twd(touching, fx_factors(fx_rates)), self_loop_once=True)
    return restrict_accounts(legs, requested)


# ---------------------------------------------------------------- jobs

def account_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfer seen from both ends, with the TWD amount and the parsed hour."""
    legs = bulk_legs(Tables(spark, folder))
    return legs.select(
        "acct", "partner", "is_out", "amt_twd", "txn_date", "hour", "self_flag", "channel_type", "currency_type"
    )


def account_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: legs, and total, mean, maximum and sample deviation of TWD amounts."""
    return feats.amount_stats(bulk_legs(Tables(spark, folder)))


def account_self_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: share of same-owner legs among legs with a clear Y/N flag."""
    return feats.self_ratio(bulk_legs(Tables(spark, folder)))


def account_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: incoming and outgoing counts and TWD sums, and their count ratio."""
    return feats.directional_flows(bulk_legs(Tables(spark, folder)))


def account_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: distinct counterparties over both directions."""
    return feats.unique_counterparties(bulk_legs(Tables(spark, folder)))


def account_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: mean hour of day and the share of legs at night."""
    return feats.hour_profile(bulk_legs(Tables(spark, folder)))


def account_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: distinct channels and the most frequent channel."""
    return feats.channel_usage(bulk_legs(Tables(spark, folder)))


def account_currency_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: shares of legs in TWD, USD and other currencies."""
    return feats.currency_mix(bulk_legs(Tables(spark, folder)))


def account_interarrival(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: mean and sample deviation of day gaps between consecutive legs."""
    return feats.interarrival_stats(bulk_legs(Tables(spark, folder)))


def account_recent_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: counts and TWD sums in the trailing 7, 30 and 90 days."""
    return feats.trailing_activity(bulk_legs(Tables(spark, folder)))


def account_big_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: legs at or above median + 3 standard deviations."""
    return feats.big_amount_count(bulk_legs(Tables(spark, folder)))


def account_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 28 features for every account in the log, labelled from the alert list."""
    t = Tables(spark, folder)
    return build_account_features(t.transfers(), t.fx_rates(), alerts=t.alerts())


def incremental_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 28 features of every account, stored for the log and then brought up to date with its next delivery."""
    t = Tables(spark, folder)
    store, factors = fresh_folder(spark, "feature_store"), fx_factors(t.fx_rates())
    deliveries = [t.transfers(), t.recent_transfers()]
    for number, txns in enumerate(deliveries):
        add_delivery(make_legs(with_amt_twd(txns, factors)), store, number)
    return stored_features(spark, store, len(deliveries) - 1)


def account_features_on_demand(spark: SparkSession, folder: str) -> DataFrame:
    """The 28 on-demand features for every row of the predict list."""
    t = Tables(spark, folder)
    return build_on_demand_features(t.transfers(), t.fx_rates(), t.predict_accounts())


def on_demand_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """On-demand amount features (with the big-amount count) for every predict-list row."""
    t = Tables(spark, folder)
    requested = t.predict_accounts().where(F.col("acct").isNotNull())
    legs = on_demand_legs(t.transfers(), t.fx_rates(), requested)
    stats = feats.amount_stats(legs, semantics=feats.ON_DEMAND)
    return complete_accounts(requested, feats.with_big_amounts(feats.amount_counts(legs), stats, feats.ON_DEMAND))


def on_demand_flows(spark: SparkSession, folder: str) -> DataFrame:
    """On-demand flow and counterparty features for every predict-list row."""
    t = Tables(spark, folder)
    requested = t.predict_accounts().where(F.col("acct").isNotNull())
    legs = on_demand_legs(t.transfers(), t.fx_rates(), requested)
    flows = feats.directional_flows(legs, semantics=feats.ON_DEMAND)
    per_acct = flows.join(feats.unique_counterparties(legs), "acct")
    return complete_accounts(requested, per_acct)


def account_history(spark: SparkSession, folder: str, acct: str | None = None) -> DataFrame:
    """All transfers with the given account at either end (default: the busiest receiver).

    The two equality tests reach the Parquet scan as pushed filters.
    """
    t = Tables(spark, folder)
    txns = t.raw_transfers()
    if acct is None:
        top = (
            txns.where(F.col("to_acct").isNotNull())
            .groupBy("to_acct")
            .count()
            .orderBy(F.desc("count"), "to_acct")
            .first()
        )
        if top is None:
            return txns.limit(0)
        acct = top["to_acct"]
    return transfers_of(txns, acct)


def transfers_of(txns: DataFrame, acct: str) -> DataFrame:
    """Transfers in which ``acct`` is sender or receiver, compared exactly; a self-loop once."""
    return txns.where((F.col("from_acct") == F.lit(acct)) | (F.col("to_acct") == F.lit(acct)))


def predict_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed account: how often it is listed and how many transfers it has."""
    t = Tables(spark, folder)
    requested = t.predict_accounts().where(F.col("acct").isNotNull())
    listed = requested.groupBy(packed_id(F.col("acct")).alias("acct")).agg(F.count(F.lit(1)).alias("listed"))
    ends = make_legs(t.transfers().withColumn("amt_twd", F.col("txn_amt")), self_loop_once=True)
    # Counted before the join, so that a busy account meets the list as one row.
    rows = ends.groupBy(packed_id(F.col("acct")).alias("acct")).count()
    return listed.join(rows, "acct", "left").select(
        unpacked_id(F.col("acct")).alias("acct"), "listed", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("transfer_rows")
    )


def twd_volume_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency code: transfers, amounts, and amounts converted to TWD."""
    t = Tables(spark, folder)
    converted = with_amt_twd(t.transfers(), fx_factors(t.fx_rates()), keep_factor=True)
    return converted.groupBy("currency_type").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.first("fx_factor").alias("factor"),
        F.count("txn_amt").alias("amount_rows"),
        F.sum("txn_amt").alias("txn_amt_sum"),
        F.sum("amt_twd").alias("amt_twd_sum"),
    )


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers per hour of day; unparseable or missing times form the null group."""
    txns = Tables(spark, folder).transfers()
    return txns.groupBy(hour_of(F.col("txn_time")).alias("hour")).agg(F.count(F.lit(1)).alias("transfers"))


def approx_counterparties(spark: SparkSession, folder: str, lg_size: int = 12) -> DataFrame:
    """Approximate distinct counterparties per account by HyperLogLog sketches.

    The standard error is about 1.04 / sqrt(2^``lg_size``), 1.6% by default. A sketch holds the few
    partners of an ordinary account as a short list and takes its full size only for hubs;
    sketches merge before the shuffle.
    """
    legs = bulk_legs(Tables(spark, folder))
    return legs.groupBy("acct").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("partner", lg_size)), F.lit(0))
        .cast("long")
        .alias("unique_counterparty_approx")
    )


def approx_amount_median(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median TWD amount per account (rank error at most n / ``accuracy``).

    The quantile sketch is merged map-side, so no task buffers every amount of a hub.
    """
    legs = bulk_legs(Tables(spark, folder))
    return legs.groupBy("acct").agg(
        F.percentile_approx("amt_twd", 0.5, accuracy).alias("median_amt_twd_approx")
    )
