"""Feature jobs against their reference SQL, on the small tables and on the odd copy
(nulls, NaN amounts, repeated rows and keys, dirty ids)."""

import os

import pytest

from riskledger.plans import features as jobs
from riskledger.plans import features_sql as sql
from tests.compare import assert_same_rows, duck

CASES = [
    ("account_legs", None),
    ("account_amount_stats", ["acct"]),
    ("account_self_ratio", ["acct"]),
    ("account_flows", ["acct"]),
    ("account_counterparties", ["acct"]),
    ("account_hour_profile", ["acct"]),
    ("account_channels", ["acct"]),
    ("account_currency_mix", ["acct"]),
    ("account_interarrival", ["acct"]),
    ("account_recent_activity", ["acct"]),
    ("account_big_amounts", ["acct"]),
    ("on_demand_amount_stats", ["acct"]),
    ("on_demand_flows", ["acct"]),
    ("predict_list_coverage", ["acct"]),
    ("twd_volume_by_currency", ["currency_type"]),
    ("hourly_profile", ["hour"]),
    ("account_history", None),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,key", CASES)
def test_job_matches_sql(spark, folder_name, name, key):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, duck(folder), getattr(sql, name.upper() + "_SQL"), key)
