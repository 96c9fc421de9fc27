"""Streaming jobs. Each reads transfer files as they arrive, joins them with static
tables (alert list, rate table), and keeps its progress in a checkpoint folder, so a restart resumes after the last committed batch.

The registered job functions stream a table folder's transfer log with
``trigger(availableNow=True)``, which processes everything present in batches and
stops, then return the final result read back from the sink.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.operators.fx import fx_factors, with_amt_twd
from riskledger.operators.legs import account_legs
from riskledger.operators.routing import clean_alert_ids, route_by_alert
from riskledger.schemas import ROUTED_SCHEMA, ROUTES, TRANSFER_COLUMNS, TRANSFER_SCHEMA
from riskledger.session import fresh_folder, is_file
from riskledger.sources.tables import Tables, conform_transfers
from riskledger.streaming.velocity import DAY, current_velocity_alerts, velocity_alerts_to

log = logging.getLogger(__name__)


def transfer_stream(
    spark: SparkSession, path: str, batch_bytes: int = 16 << 30, fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """The transfer log as a stream of files under ``path`` (a folder, or one file).

    A batch takes files of about ``batch_bytes`` together, or ``files_per_batch`` files.

    Parquet files are read with the fixed schema. CSV files (with a header) are read as
    text and cast by column name, as in batch reads, so codes keep leading zeros. NaN
    amounts are kept.
    """
    if fmt == "csv":
        text = T.StructType([T.StructField(c, T.StringType()) for c in TRANSFER_COLUMNS])
        reader = (
            spark.readStream.schema(text)
            .option("header", True)
            .option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    else:
        reader = spark.readStream.schema(TRANSFER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return conform_transfers(reader.format(fmt).load(path), keep_nan=True)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def route_stream_to(
    txn_stream: DataFrame, alerts: DataFrame, out_dir: str, checkpoint_dir: str
) -> list[dict]:
    """Routes a transfer stream against a fixed alert list, appending each batch to one
    ``route=<name>`` output per route under ``out_dir``, in a ``batch=<id>`` part of its own.

    Returns the route counts of every batch run now. A batch that is replayed after a
    failure replaces its own parts, so a restart with the same folders neither loses nor
    repeats rows. ``out_dir`` must not be shared with a batch routing output.
    """
    batches: list[dict] = []

    def append(rows: DataFrame, batch_id: int) -> None:
        counted = Observation("routes")
        rows = rows.observe(counted, *[F.count_if(F.col("route") == r).alias(r) for r in ROUTES])
        parts = rows.withColumn("batch", F.lit(batch_id)).write.partitionBy("route", "batch")
        parts.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(out_dir)
        batches.append({"batch": batch_id, **{r: int(counted.get[r]) for r in ROUTES}})
        log.info("routed batch %s", batches[-1])

    query = (
        route_by_alert(txn_stream, clean_alert_ids(alerts))
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return batches


def running_route_counts_to(
    txn_stream: DataFrame, alerts: DataFrame, out_dir: str, checkpoint_dir: str
) -> list[dict]:
    """Keeps cumulative rows per route in streaming state and writes a snapshot of the
    running totals after every batch (``<out_dir>/batch=<id>``). Returns the running
    totals as they stood after each batch run now."""
    routed = route_by_alert(txn_stream, clean_alert_ids(alerts), keep=[])
    totals = routed.groupBy("route").agg(F.count(F.lit(1)).alias("rows"))
    batches: list[dict] = []

    def snapshot(df: DataFrame, batch_id: int) -> None:
        folder = os.path.join(out_dir, f"batch={batch_id}")
        df.write.mode("overwrite").parquet(folder)
        rows = {r["route"]: r["rows"] for r in df.sparkSession.read.schema(df.schema).parquet(folder).collect()}
        batches.append({"batch": batch_id, **{r: rows.get(r, 0) for r in ROUTES}})
        log.info("routed up to batch %s", batches[-1])

    query = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(snapshot)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return batches


def latest_route_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The four routes and 'total' from the newest snapshot; absent routes count 0."""
    snaps = spark.read.parquet(out_dir)
    last = snaps.agg(F.max("batch")).first()[0]
    newest = snaps.where(F.col("batch") == F.lit(last))
    routes = spark.createDataFrame([(r,) for r in ROUTES], "route string")
    per_route = routes.join(F.broadcast(newest.select("route", "rows")), "route", "left").select(
        "route", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )
    total = per_route.agg(F.lit("total").alias("route"), F.sum("rows").cast("long").alias("rows"))
    return per_route.unionByName(total)


def account_flow_updates_to(
    txn_stream: DataFrame, fx_rates: DataFrame, out_dir: str, checkpoint_dir: str
) -> int:
    """Keeps per-account incoming and outgoing counts and TWD sums in streaming state.

    Each batch writes only the accounts it changed, with their new totals, to
    ``<out_dir>/batch=<id>`` (rewritten as a whole if the batch is replayed after a
    failure). ``current_account_flows`` merges them. Returns the number of batches run now.
    """
    batches: list[int] = []
    legs = account_legs(with_amt_twd(txn_stream, fx_factors(fx_rates)))
    state = legs.groupBy("acct").agg(
        F.sum("is_in").cast("long").alias("incoming_count"),
        F.sum("is_out").cast("long").alias("outgoing_count"),
        F.sum(F.when(F.col("is_in") == 1, F.col("amt_twd"))).alias("incoming_amt_twd_sum"),
        F.sum(F.when(F.col("is_out") == 1, F.col("amt_twd"))).alias("outgoing_amt_twd_sum"),
    )

    def write_updates(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))
        batches.append(batch_id)

    query = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_updates)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return len(batches)


def current_account_flows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest totals of every account across the per-batch update files."""
    updates = spark.read.parquet(out_dir)
    newest = Window.partitionBy("acct").orderBy(F.desc("batch"))
    latest = updates.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1)
    return latest.select(
        "acct",
        "incoming_count",
        "outgoing_count",
        F.coalesce(F.col("incoming_amt_twd_sum"), F.lit(0.0)).alias("incoming_amt_twd_sum"),
        F.coalesce(F.col("outgoing_amt_twd_sum"), F.lit(0.0)).alias("outgoing_amt_twd_sum"),
        F.try_divide(F.col("incoming_count").cast("double"), F.col("outgoing_count")).alias(
            "incoming_outgoing_ratio"
        ),
    )


# ---------------------------------------------------------------- jobs

def route_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Routes the transfer log read as a stream; returns the appended route outputs."""
    t = Tables(spark, folder)
    run = fresh_folder(spark, "route_stream")
    out_dir, chk = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    route_stream_to(transfer_stream(spark, t.path("transfers")), t.alerts(), out_dir, chk)
    return spark.read.schema(ROUTED_SCHEMA).parquet(out_dir)


def stream_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running rows per route over the streamed log, with the total."""
    t = Tables(spark, folder)
    run = fresh_folder(spark, "stream_route_counts")
    out_dir, chk = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    running_route_counts_to(transfer_stream(spark, t.path("transfers")), t.alerts(), out_dir, chk)
    return latest_route_counts(spark, out_dir)


def stream_account_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-account flows kept up to date over the streamed log."""
    t = Tables(spark, folder)
    run = fresh_folder(spark, "stream_account_flows")
    out_dir, chk = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    account_flow_updates_to(transfer_stream(spark, t.path("transfers")), t.fx_rates(), out_dir, chk)
    return current_account_flows(spark, out_dir)


def velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for accounts that sent at least five transfers within an hour, at most one in 24 hours for each."""
    t = Tables(spark, folder)
    run = fresh_folder(spark, "velocity_alerts")
    out_dir, chk = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    log_stream, recent = (transfer_stream(spark, t.path(name)) for name in ("transfers", "recent_transfers"))
    velocity_alerts_to(log_stream.unionByName(recent), out_dir, chk)
    return current_velocity_alerts(spark, out_dir).select(
        "acct",
        F.floor(F.col("moment") / DAY).cast("int").alias("alert_day"),
        F.pmod("moment", F.lit(DAY)).cast("int").alias("alert_second"),
        "hour_count",
    )
