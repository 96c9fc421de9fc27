"""Jobs over the account lists, the alert list, the rate table, the feature spec and
the raw log: reading, cleaning, coverage, membership filters and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.functions.ids import clean_id, is_blank
from riskledger.operators.fx import fx_factors as make_factors
from riskledger.operators.lists import (
    distinct_ids,
    exclude_touching,
    keep_touching,
    label_accounts,
    log_accounts,
)
from riskledger.operators.quality import transfer_quality
from riskledger.operators.routing import clean_alert_ids
from riskledger.operators.spec import resolve_specs
from riskledger.schemas import FEATURE_COLUMNS
from riskledger.sources.tables import Tables


def load_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log with its fixed schema; NaN amounts become null, nothing else changes."""
    return Tables(spark, folder).transfers()


def predict_list(spark: SparkSession, folder: str) -> DataFrame:
    """The account list to score or exclude, as a distinct set of ids exactly as stored."""
    return distinct_ids(Tables(spark, folder).predict_accounts())


def alert_list(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged ids as stored (the labelling form), without nulls and blank values."""
    alerts = Tables(spark, folder).alerts()
    return alerts.where(~is_blank(F.col("acct"))).select("acct").distinct()


def clean_alert_list(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged ids after cleaning (the routing form); warns when the list is empty."""
    return clean_alert_ids(Tables(spark, folder).alerts())


def fx_factors(spark: SparkSession, folder: str) -> DataFrame:
    """One multiplication factor to TWD per currency code."""
    return make_factors(Tables(spark, folder).fx_rates())


def clean_account_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw id spelling in the log and the alert list with its cleaned form."""
    t = Tables(spark, folder)
    raw = t.transfers().select(F.explode(F.array("from_acct", "to_acct")).alias("raw_id"))
    raw = raw.unionByName(t.alerts().select(F.col("acct").alias("raw_id")))
    ids = raw.where(F.col("raw_id").isNotNull()).distinct()
    return ids.select("raw_id", clean_id(F.col("raw_id")).alias("clean_id"))


def alert_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many flagged ids can label (exact match) or route (cleaned match) transfers."""
    t = Tables(spark, folder)
    alerts = t.alerts()
    raw_ids = alerts.where(~is_blank(F.col("acct"))).select("acct").distinct()
    clean_ids = clean_alert_ids(alerts, warn=False)
    ends = log_accounts(t.transfers())
    raw_found = raw_ids.join(ends, "acct", "left_semi")
    clean_ends = ends.select(clean_id(F.col("acct")).alias("acct")).distinct()
    clean_found = clean_ids.join(clean_ends, "acct", "left_semi")
    one = [
        alerts.agg(F.count(F.lit(1)).alias("alert_rows")),
        raw_ids.agg(F.count(F.lit(1)).alias("raw_ids")),
        clean_ids.agg(F.count(F.lit(1)).alias("clean_ids")),
        raw_found.agg(F.count(F.lit(1)).alias("raw_in_transfers")),
        clean_found.agg(F.count(F.lit(1)).alias("clean_in_transfers")),
    ]
    keyed = [df.withColumn("_k", F.lit(0)) for df in one]
    out = keyed[0]
    for df in keyed[1:]:
        out = out.join(df, "_k")
    return out.drop("_k")


def transfers_touching_list(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers with either end in the predict list, each once, columns unchanged."""
    t = Tables(spark, folder)
    return keep_touching(t.raw_transfers(), t.predict_accounts())


def transfers_excluding_list(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers with neither end in the predict list, as used for training features."""
    t = Tables(spark, folder)
    return exclude_touching(t.raw_transfers(), t.predict_accounts())


def account_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every account of the log with label 1 when it is flagged (exact id), else 0."""
    t = Tables(spark, folder)
    return label_accounts(log_accounts(t.transfers()), t.alerts())


def transfer_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of dirty rows by kind: what the feature and routing jobs silently absorb."""
    t = Tables(spark, folder)
    report = transfer_quality(t.raw_transfers(), t.fx_rates())
    return report.select("issue", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def resolve_feature_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature spec resolved against the feature table into ordered input columns."""
    return resolve_specs(Tables(spark, folder).feature_spec(), ["acct", *FEATURE_COLUMNS, "label"])

