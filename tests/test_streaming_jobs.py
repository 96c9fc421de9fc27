"""Streaming jobs equal their batch counterparts, across batch boundaries and restarts."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from riskledger.operators.routing import clean_alert_ids, route_by_alert
from riskledger.plans import features, routing
from riskledger.schemas import TRANSFER_SCHEMA
from riskledger.sources.tables import Tables, read_transfers
from riskledger.streaming import jobs


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())  # as text, NaN equals NaN but not null


def _split_log(spark, folder, parts):
    """The log written as ``parts`` files, each holding a slice of the rows."""
    src = tempfile.mkdtemp(prefix="log-parts-")
    staged = os.path.join(src, "staged")
    Tables(spark, folder).raw_transfers().repartition(parts).write.parquet(staged)
    return src, sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))


def test_route_stream_survives_restart(spark, small_dir):
    src, files = _split_log(spark, small_dir, 4)
    live = os.path.join(src, "live")
    os.makedirs(live)
    run = tempfile.mkdtemp(prefix="route-stream-")
    out, chk = os.path.join(run, "out"), os.path.join(run, "chk")
    alerts = Tables(spark, small_dir).alerts()
    batches = []
    for i, name in enumerate(files):
        shutil.copy(os.path.join(src, "staged", name), os.path.join(live, name))
        if i % 2 == 1:
            # Restart: a new query on the same folders picks up only the new files.
            batches += jobs.route_stream_to(jobs.transfer_stream(spark, live, files_per_batch=1), alerts, out, chk)
    expected = routing.split_by_alert(spark, small_dir)
    got = spark.read.parquet(out).select(*expected.columns)
    assert _rows(got) == _rows(expected)
    assert len(batches) == len(files)
    per_route = {r: sum(b[r] for b in batches) for r in ("both", "from_only", "to_only", "neither")}
    assert sum(per_route.values()) == expected.count()


def test_every_batch_of_a_long_stream_is_reported(spark):
    # Made-up transfers, one for each file and batch.
    run = tempfile.mkdtemp(prefix="many-batches-")
    rows = spark.range(105).selectExpr("'a' || id as from_acct", "'b' as to_acct", "double('NaN') as txn_amt")
    log = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TRANSFER_SCHEMA])
    log.repartitionByRange(105, "from_acct").write.parquet(f"{run}/log")
    stream = jobs.transfer_stream(spark, f"{run}/log", files_per_batch=1)
    alerts = spark.createDataFrame([("A7",)], "acct string")
    batches = jobs.route_stream_to(stream, alerts, f"{run}/out", f"{run}/chk")
    assert len(batches) == len([f for f in os.listdir(f"{run}/log") if f.endswith(".parquet")]) > 100
    assert (sum(b["from_only"] for b in batches), sum(b["neither"] for b in batches)) == (1, 104)
    assert spark.read.parquet(f"{run}/out").where(F.isnan("txn_amt")).count() == 105


def test_stream_route_counts_equal_batch(spark, odd_dir):
    got = {r["route"]: r["rows"] for r in jobs.stream_route_counts(spark, odd_dir).collect()}
    want = {r["route"]: r["rows"] for r in routing.route_summary(spark, odd_dir).collect()}
    assert got == want


def test_single_file_in_a_store_that_only_spark_reads(spark, odd_dir):
    # A URI stands for such a store: the operating system knows no file of that name.
    got = jobs.transfer_stream(spark, f"file://{odd_dir}/transfers.parquet")
    run = tempfile.mkdtemp(prefix="uri-")
    got.writeStream.option("checkpointLocation", f"{run}/chk").trigger(availableNow=True).start(f"{run}/out").awaitTermination()
    assert spark.read.parquet(f"{run}/out").count() == Tables(spark, odd_dir).transfers().count()


def test_stream_account_flows_equal_batch_after_restart(spark, odd_dir):
    src, files = _split_log(spark, odd_dir, 3)
    live = os.path.join(src, "live")
    os.makedirs(live)
    run = tempfile.mkdtemp(prefix="flows-")
    out, chk = os.path.join(run, "out"), os.path.join(run, "chk")
    fx = Tables(spark, odd_dir).fx_rates()
    for name in files:
        shutil.copy(os.path.join(src, "staged", name), os.path.join(live, name))
        jobs.account_flow_updates_to(jobs.transfer_stream(spark, live), fx, out, chk)
    got = jobs.current_account_flows(spark, out)
    want = features.account_flows(spark, odd_dir)
    g = {r["acct"]: r for r in got.collect()}
    w = {r["acct"]: r for r in want.collect()}
    assert set(g) == set(w)
    for acct, row in w.items():
        other = g[acct]
        assert (row["incoming_count"], row["outgoing_count"]) == (other["incoming_count"], other["outgoing_count"])
        assert abs(row["incoming_amt_twd_sum"] - other["incoming_amt_twd_sum"]) <= 1e-6 * max(1.0, abs(row["incoming_amt_twd_sum"]))
        assert abs(row["outgoing_amt_twd_sum"] - other["outgoing_amt_twd_sum"]) <= 1e-6 * max(1.0, abs(row["outgoing_amt_twd_sum"]))


def test_routing_ignores_id_spelling(spark):
    # Made-up ids for the test: one account written four ways.
    txns = spark.createDataFrame(
        [("AB1", " ab1\t", 1.0), ("\uff41\uff42\uff11", "x", 2.0), ("\ufeffab1", None, 3.0), ("y", "z", 4.0)],
        "from_acct string, to_acct string, txn_amt double",
    )
    alerts = spark.createDataFrame([("ab1\u200b",), ("  ",), (None,)], "acct string")
    routed = route_by_alert(txns, clean_alert_ids(alerts), keep=["txn_amt"])
    got = {r["txn_amt"]: r["route"] for r in routed.collect()}
    assert got == {1.0: "both", 2.0: "from_only", 3.0: "from_only", 4.0: "neither"}
    assert routed.where(F.col("route") == "to_only").count() == 0


def test_route_stream_reads_csv_files(spark, small_dir):
    src = tempfile.mkdtemp(prefix="csv-log-")
    staged = os.path.join(src, "staged")
    Tables(spark, small_dir).raw_transfers().repartition(3).write.option("header", True).option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(staged)
    run = tempfile.mkdtemp(prefix="route-csv-")
    batches = jobs.route_stream_to(
        jobs.transfer_stream(spark, staged, fmt="csv", files_per_batch=1), Tables(spark, small_dir).alerts(),
        os.path.join(run, "out"), os.path.join(run, "chk"),
    )
    # The same files read in batch: CSV cannot tell an empty text from a null, so the
    # stream is compared with a batch read of the same CSV files.
    expected = route_by_alert(
        read_transfers(spark, staged, "csv", keep_nan=True), clean_alert_ids(Tables(spark, small_dir).alerts())
    )
    got = spark.read.parquet(os.path.join(run, "out")).select(*expected.columns)
    assert _rows(got) == _rows(expected)
    assert expected.count() == Tables(spark, small_dir).raw_transfers().count()
    assert len(batches) == 3
