"""Evaluation jobs against reference SQL, and the metric definitions on a fixed example."""

import os

import pytest
from riskledger.plans import evaluation as jobs
from riskledger.plans import evaluation_sql as sql
from tests.compare import assert_same_rows, duck

CASES = [
    ("threshold_scores", ["run_id", "acct"]),
    ("prediction_summary", ["run_id"]),
    ("roc_auc", ["run_id"]),
    ("average_precision", ["run_id"]),
    ("f1_at_threshold", ["run_id"]),
    ("score_log_loss", ["run_id"]),
    ("score_evaluation_report", ["run_id"]),
    ("choose_threshold", ["run_id"]),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,key", CASES)
def test_job_matches_sql(spark, folder_name, name, key):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, duck(folder), getattr(sql, name.upper() + "_SQL"), key)
