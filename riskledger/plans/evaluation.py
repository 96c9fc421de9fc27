"""Evaluation jobs over stored model scores: thresholds, counts and exact metrics per
model run, with alert-list membership as the truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.operators.metrics import (
    THRESHOLD,
    apply_threshold,
    confusion_metrics,
    ranking_metrics,
    with_alert_labels,
)
from riskledger.operators.metrics import score_grain
from riskledger.operators.ranks import prefix_sums
from riskledger.sources.tables import Tables


def _scores(t: Tables) -> DataFrame:
    """Stored scores with exact repeats removed."""
    return t.account_scores().distinct()


def _labelled(t: Tables) -> DataFrame:
    return with_alert_labels(_scores(t), t.alerts())


def threshold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored (run, account) probability with its 0/1 prediction at 0.5, inclusive."""
    return apply_threshold(_scores(Tables(spark, folder))).select("run_id", "acct", "prob", "label")


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: threshold, accounts flagged and accounts scored."""
    scores = _scores(Tables(spark, folder))
    return scores.groupBy("run_id").agg(
        F.lit(THRESHOLD).alias("threshold"),
        F.count_distinct(F.when(F.col("prob") >= THRESHOLD, F.col("acct"))).alias("flagged"),
        F.count_distinct("acct").alias("scored"),
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC-AUC per run against alert labels, ties counting half."""
    return ranking_metrics(_labelled(Tables(spark, folder)), ["run_id"]).select(
        "run_id", "positives", "negatives", "roc_auc"
    )


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision per run against alert labels."""
    return ranking_metrics(_labelled(Tables(spark, folder)), ["run_id"]).select(
        "run_id", "positives", "average_precision"
    )


def f1_at_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """F1 at 0.5 per run with its confusion counts."""
    return confusion_metrics(_labelled(Tables(spark, folder)), ["run_id"]).select("run_id", "tp", "fp", "fn", "f1")


def score_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean binary log loss per run of the stored probabilities."""
    return confusion_metrics(_labelled(Tables(spark, folder)), ["run_id"]).select("run_id", "rows", "log_loss")


def score_evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run with ROC-AUC, average precision, F1 at 0.5 and log loss."""
    labelled = _labelled(Tables(spark, folder))
    ranks = ranking_metrics(labelled, ["run_id"])
    conf = confusion_metrics(labelled, ["run_id"])
    return conf.join(ranks, "run_id").select(
        "run_id", "rows", "positives", "roc_auc", "average_precision", "f1", "log_loss"
    )


def choose_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the score threshold with the best F1 against the alerts, the highest on ties."""
    grain = score_grain(_labelled(Tables(spark, folder)), ["run_id"], "prob", "y")
    ranked = prefix_sums(grain, ["run_id"], "prob", ["_pos", "_neg"])
    tp = F.col("_pos_total") - F.col("_pos_before")
    flagged = tp + F.col("_neg_total") - F.col("_neg_before")
    f1 = F.lit(2.0) * tp / (flagged + F.col("_pos_total"))  # 2 tp + fp + fn is flagged + positives
    recall = F.when(F.col("_pos_total") > 0, tp / F.col("_pos_total"))
    candidate = F.struct(
        f1.alias("f1"), F.col("prob").alias("threshold"), flagged.alias("flagged"), tp.alias("tp"), recall.alias("recall")
    )
    best = ranked.groupBy("run_id").agg(F.max(candidate).alias("best")).select("run_id", "best.*")
    precision = F.col("tp") / F.col("flagged")
    return best.select("run_id", "threshold", "flagged", "tp", precision.alias("precision"), "recall", "f1")
