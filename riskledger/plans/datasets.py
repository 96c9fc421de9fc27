"""Training-set jobs: eligible accounts, the train/valid split, the labelled feature
sets and the unlabelled predict set, their sizes, and the positive-class weight."""

from __future__ import annotations

import logging
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.operators.lists import distinct_ids, exclude_touching, label_accounts, log_accounts
from riskledger.operators.routing import clean_alert_ids
from riskledger.operators.split import assign_split
from riskledger.plans.features import build_account_features, build_on_demand_features
from riskledger.schemas import CATEGORICAL_FEATURES, FEATURE_COLUMNS
from riskledger.session import fresh_folder
from riskledger.sources.sinks import read_back, write_table
from riskledger.sources.tables import Tables, read_features

log = logging.getLogger(__name__)

VALID_RATIO = 0.2
SPLIT_SEED = 42
SPLITS = ("train", "valid", "predict")


def _require_list(listed: DataFrame) -> DataFrame:
    ids = distinct_ids(listed)
    if ids.limit(1).count() == 0:
        raise ValueError("the account list is empty")
    return ids


def split_accounts(
    txns: DataFrame, listed: DataFrame, alerts: DataFrame, ratio: float = VALID_RATIO, seed: int = SPLIT_SEED
) -> DataFrame:
    """(acct, split, label) for every eligible and every predict account.

    Eligible accounts are the ends of transfers with neither end listed; they go to
    train or valid and are labelled from the alerts (exact id). Predict accounts are
    listed ids that occur in the full log; their label is null.
    """
    ids = distinct_ids(listed)
    eligible = log_accounts(exclude_touching(txns, ids))
    labelled = label_accounts(assign_split(eligible, ratio, seed), alerts)
    present = ids.join(log_accounts(txns), "acct", "left_semi")
    predict = present.select("acct", F.lit("predict").alias("split"), F.lit(None).cast("int").alias("label"))
    return labelled.select("acct", "split", "label").unionByName(predict)


def build_datasets_to(
    txns: DataFrame,
    fx_rates: DataFrame,
    alerts: DataFrame,
    listed: DataFrame,
    out_dir: str,
    ratio: float = VALID_RATIO,
    seed: int = SPLIT_SEED,
    fmt: str = "parquet",
) -> dict[str, int]:
    """Writes account_features_{train,valid,predict} under ``out_dir``, replacing earlier output.

    Train and valid come from the log minus transfers touching a listed account; the
    predict set comes from the full log, limited to the listed accounts. Fails when the
    list is empty. Returns the row count of each set.
    """
    ids = _require_list(listed)
    training = build_account_features(exclude_touching(txns, ids), fx_rates, alerts=alerts)
    training = assign_split(training, ratio, seed).persist(StorageLevel.MEMORY_AND_DISK)
    predict = build_account_features(txns, fx_rates, accounts=ids)
    sizes = {}
    try:
        for split in ("train", "valid"):
            part = training.where(F.col("split") == split).select("acct", *FEATURE_COLUMNS, "label")
            write_table(part, os.path.join(out_dir, f"account_features_{split}"), fmt)
        write_table(predict, os.path.join(out_dir, "account_features_predict"), fmt)
        counts = training.groupBy("split").count().collect()
        sizes = {r["split"]: int(r["count"]) for r in counts}
    finally:
        training.unpersist()
    sizes.setdefault("train", 0)
    sizes.setdefault("valid", 0)
    sizes["predict"] = read_back(txns.sparkSession, os.path.join(out_dir, "account_features_predict"), fmt).count()
    log.info("datasets written to %s: %s", out_dir, sizes)
    return sizes


def dataset_folder(spark: SparkSession, folder: str) -> str:
    """Builds the three feature sets for a table folder into a fresh folder and returns it."""
    t = Tables(spark, folder)
    out_dir = fresh_folder(spark, "datasets")
    build_datasets_to(t.transfers(), t.fx_rates(), t.alerts(), t.predict_accounts(), out_dir)
    return out_dir


def read_dataset(spark: SparkSession, out_dir: str, split: str, fmt: str = "parquet") -> DataFrame:
    """One written feature set (train, valid or predict), typed."""
    return read_features(spark, os.path.join(out_dir, f"account_features_{split}"), fmt)


def build_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Builds and writes the train, valid and predict feature sets; returns
    (acct, split, label) read back from what was written."""
    out_dir = dataset_folder(spark, folder)
    parts = []
    for split in SPLITS:
        df = read_dataset(spark, out_dir, split)
        label = F.col("label").cast("int") if split != "predict" else F.lit(None).cast("int")
        parts.append(df.select("acct", F.lit(split).alias("split"), label.alias("label")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def train_valid_split(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible training accounts with their split, train or valid."""
    t = Tables(spark, folder)
    ids = distinct_ids(t.predict_accounts())
    eligible = log_accounts(exclude_touching(t.transfers(), ids))
    return assign_split(eligible)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the train, valid and predict sets and of the cleaned alert list."""
    t = Tables(spark, folder)
    sets = split_accounts(t.transfers(), t.predict_accounts(), t.alerts())
    sizes = sets.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    alerts = clean_alert_ids(t.alerts()).agg(F.lit("alerts").alias("split"), F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame([(s,) for s in ("train", "valid", "predict", "alerts")], "split string")
    return names.join(F.broadcast(sizes.unionByName(alerts)), "split", "left").select(
        "split", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def feature_profile(features: DataFrame, prefix: str) -> DataFrame:
    """One row per feature: how many rows have it, the share without it, and its mean.

    The share is null for a table without rows, the mean for text.
    """
    text = set(CATEGORICAL_FEATURES)
    sums = features.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(c).alias(f"{c}_n") for c in FEATURE_COLUMNS],
        *[F.avg(c).alias(f"{c}_mean") for c in FEATURE_COLUMNS if c not in text],
    )
    parts = ", ".join(
        f"'{c}', {c}_n, 1 - {c}_n / nullif(n, 0), " + ("double(null)" if c in text else f"{c}_mean") for c in FEATURE_COLUMNS
    )
    names = f"feature, {prefix}_count, {prefix}_null_share, {prefix}_mean"
    return sums.selectExpr(f"stack({len(FEATURE_COLUMNS)}, {parts}) as ({names})")


def account_features_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature in the train set, the predict set and the on-demand features beside each
    other, to catch shifts before scoring."""
    t = Tables(spark, folder)
    txns, fx_rates, listed = t.transfers(), t.fx_rates(), t.predict_accounts()
    ids = distinct_ids(listed)
    training = assign_split(build_account_features(exclude_touching(txns, ids), fx_rates))
    profiles = [
        feature_profile(training.where(F.col("split") == "train"), "train"),
        feature_profile(build_account_features(txns, fx_rates, accounts=ids), "predict"),
        feature_profile(build_on_demand_features(txns, fx_rates, listed), "on_demand"),
    ]
    return profiles[0].join(profiles[1], "feature").join(profiles[2], "feature")


def positive_weight(labelled: DataFrame, explicit: float | None = None) -> DataFrame:
    """positives, negatives and pos_weight = negatives / max(1, positives); an explicit
    value replaces the computed weight."""
    counts = labelled.agg(
        F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives")
    )
    weight = F.col("negatives").cast("double") / F.greatest(F.col("positives"), F.lit(1))
    if explicit is not None:
        weight = F.lit(float(explicit))
    return counts.select("positives", "negatives", weight.alias("pos_weight"))


def class_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Weight for positive training rows, from the train split's labels."""
    t = Tables(spark, folder)
    sets = split_accounts(t.transfers(), t.predict_accounts(), t.alerts())
    return positive_weight(sets.where(F.col("split") == "train"))
