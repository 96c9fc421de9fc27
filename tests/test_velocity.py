"""Velocity alerts against a plain loop over the whole log, however it arrives."""

import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest

from riskledger.schemas import TRANSFER_SCHEMA
from riskledger.sources.tables import Tables
from riskledger.streaming.jobs import transfer_stream, velocity_alerts
from riskledger.streaming.velocity import busy_moments, current_velocity_alerts, velocity_alerts_to


def plain_alerts(moments):
    """Alerts as (acct, moment, hour_count) from (acct, moment) of every transfer."""
    sent = defaultdict(Counter)
    for acct, moment in moments:
        sent[acct][moment] += 1
    alerts = set()
    for acct, counts in sent.items():
        last = None
        for moment in sorted(counts):
            hour_count = sum(n for other, n in counts.items() if moment - 3600 < other <= moment)
            if hour_count >= 5 and (last is None or moment - last >= 86_400):
                alerts.add((acct, moment, hour_count))
                last = moment
    return alerts


def plain_moment(row):
    """Seconds since day 0, or None without a day or a valid time."""
    parts = (row["txn_time"] or "").split(":")
    if row["txn_date"] is None or len(parts) != 3 or not all(p.isascii() and p.isdigit() and len(p) < 3 for p in parts):
        return None
    hour, minute, second = map(int, parts)
    return row["txn_date"] * 86_400 + hour * 3600 + minute * 60 + second if hour < 24 and minute < 60 and second < 60 else None


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_job_equals_plain_loop(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    rows = Tables(spark, folder).whole_log().select("from_acct", "txn_date", "txn_time").collect()
    known = [(r["from_acct"], plain_moment(r)) for r in rows if r["from_acct"] is not None]
    expected = plain_alerts([(acct, moment) for acct, moment in known if moment is not None])
    found = velocity_alerts(spark, folder).collect()
    assert {(r["acct"], r["alert_day"] * 86_400 + r["alert_second"], r["hour_count"]) for r in found} == expected
    assert len(found) == len(expected) > 0


def test_late_rows_and_restarts(spark):
    # Made-up transfers of a few busy accounts in three days, delivered in random order.
    rng = random.Random(5)
    moments = [(f"a{rng.randrange(6)}", 86_400 * 3 + 900 * rng.randrange(290)) for _ in range(900)]
    moments += [("edge", 86_400 * 9 + s) for s in (0, 1, 2, 3, 3599, 3600)] + [("quiet", 86_400 * 9 + s) for s in (0, 1, 2, 3, 3600)]
    rng.shuffle(moments)
    run = tempfile.mkdtemp(prefix="velocity-")
    for part in range(4):
        rows = [
            (acct, "01", "b", "01", "N", 1.0, m // 86_400, f"{m // 3600 % 24}:{m // 60 % 60}:{m % 60}", "TWD", "03")
            for acct, m in moments[part::4]
        ]
        spark.createDataFrame(rows, TRANSFER_SCHEMA).coalesce(2).write.mode("append").parquet(f"{run}/log")
        # Each call is a new query that goes on where the last one stopped.
        assert velocity_alerts_to(transfer_stream(spark, f"{run}/log", files_per_batch=1), f"{run}/out", f"{run}/chk") >= 1
        so_far = [m for other in range(part + 1) for m in moments[other::4]]
        assert {tuple(r) for r in current_velocity_alerts(spark, f"{run}/out").collect()} == plain_alerts(so_far)
    assert velocity_alerts_to(transfer_stream(spark, f"{run}/log"), f"{run}/out", f"{run}/chk") == 0


def test_empty_log(spark):
    run = tempfile.mkdtemp(prefix="velocity-empty-")
    for name in ("transfers", "recent_transfers"):
        spark.createDataFrame([], TRANSFER_SCHEMA).write.parquet(f"{run}/{name}.parquet")
    assert velocity_alerts(spark, run).collect() == []


def test_transfers_are_dealt_once_to_find_busy_moments(spark):
    sent = spark.createDataFrame([(b"A", 3600 + s, 1, s % 2) for s in range(6)], "acct binary, moment long, sent long, batch long")
    busy = busy_moments(sent, 1)
    assert sorted(r["hour_count"] for r in busy.collect()) == [5, 6]
    plan = busy._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan, plan
