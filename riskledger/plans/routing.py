"""Alert routing jobs: clean ids, route every transfer by whether its sender and its
receiver are flagged, write one output per route and reconcile the counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskledger.operators.fx import fx_factors, with_amt_twd
from riskledger.operators.routing import clean_alert_ids, route_by_alert, route_counts
from riskledger.schemas import ROUTED_SCHEMA, ROUTES
from riskledger.session import fresh_folder
from riskledger.sources.sinks import read_back, write_table
from riskledger.sources.tables import Tables

log = logging.getLogger(__name__)


def split_by_alert_to(txns: DataFrame, alerts: DataFrame, out_dir: str, fmt: str = "parquet") -> dict[str, int]:
    """Routes the log and writes it under ``out_dir`` as one ``route=<name>`` output per route.

    Earlier output in ``out_dir`` is replaced; a route without rows writes nothing.
    Returns the rows per route and the total, counted while writing (one pass), and
    raises if the routes do not add up to the total.
    """
    routed = route_by_alert(txns, clean_alert_ids(alerts))
    obs = Observation("routes")
    observed = routed.observe(
        obs, *[F.count_if(F.col("route") == r).alias(r) for r in ROUTES], F.count(F.lit(1)).alias("total")
    )
    write_table(observed, out_dir, fmt, partition_by=["route"])
    counts = {k: int(v) for k, v in obs.get.items()}
    if sum(counts[r] for r in ROUTES) != counts["total"]:
        raise RuntimeError(f"route counts {counts} do not add up to the total")
    log.info("routed transfers: %s", counts)
    return counts


def split_by_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans ids, routes every transfer, writes one output per route and returns the
    routed rows read back from those outputs."""
    t = Tables(spark, folder)
    out_dir = fresh_folder(spark, "split_by_alert")
    split_by_alert_to(t.raw_transfers(), t.alerts(), out_dir)
    return read_back(spark, out_dir, schema=ROUTED_SCHEMA)


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per route (zeros included) and the total; fails if they do not add up."""
    t = Tables(spark, folder)
    routed = route_by_alert(t.transfers(), clean_alert_ids(t.alerts()), keep=[])
    return route_counts(routed)


def route_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers and TWD moved per route; all four routes always present."""
    t = Tables(spark, folder)
    converted = with_amt_twd(t.transfers(), fx_factors(t.fx_rates()))
    routed = route_by_alert(converted, clean_alert_ids(t.alerts()), keep=["amt_twd"])
    sums = routed.groupBy("route").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("amt_twd").alias("amt_twd_sum")
    )
    routes = spark.createDataFrame([(r,) for r in ROUTES], "route string")
    return routes.join(F.broadcast(sums), "route", "left").select(
        "route",
        F.coalesce(F.col("transfers"), F.lit(0)).cast("long").alias("transfers"),
        F.coalesce(F.col("amt_twd_sum"), F.lit(0.0)).alias("amt_twd_sum"),
    )


def both_flagged_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers whose sender and receiver are both flagged, with cleaned ids."""
    t = Tables(spark, folder)
    routed = route_by_alert(t.raw_transfers(), clean_alert_ids(t.alerts()))
    return routed.where(F.col("route") == ROUTES[0]).drop("route")
