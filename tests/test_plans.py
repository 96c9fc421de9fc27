"""Shape of the physical plans of the main jobs: no Python evaluation, no nested-loop
or cartesian joins, and scans of the log that read only the columns they use."""

import re

import pytest

from riskledger.plans import features, lists, routing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [features.account_features, features.account_features_on_demand, routing.route_summary, lists.transfers_touching_list],
)
def test_no_python_or_nested_loops(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct", "Expand"):
        assert bad not in plan, bad


def _log_scans(df) -> list[str]:
    return [line for line in _plan(df).splitlines() if "FileScan parquet" in line and "transfers" in line]


def test_log_scans_are_pruned(spark, small_dir):
    scans = _log_scans(features.account_features(spark, small_dir))
    widths = sorted(len(re.search(r"FileScan parquet \[([^\]]*)\]", s).group(1).split(",")) for s in scans)
    assert widths == [8]


@pytest.mark.parametrize(
    "job,scans",
    [
        (features.account_interarrival, 1),
        (features.account_recent_activity, 1),
        (features.account_big_amounts, 1),  # after one that counts the legs
        (features.account_features, 1),  # after the same one
    ],
)
def test_number_of_log_scans(spark, small_dir, job, scans):
    assert len(_log_scans(job(spark, small_dir))) == scans


def test_history_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(features.account_history(spark, small_dir))
    assert "PushedFilters: [Or(EqualTo(from_acct" in plan
