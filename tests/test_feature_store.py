"""Features brought up to date by deliveries equal a full build."""

import os
import tempfile

import pytest
from riskledger.operators.features import account_features
from riskledger.operators.fx import fx_factors, with_amt_twd
from riskledger.operators.legs import account_legs
from riskledger.plans.features import incremental_features
from riskledger.schemas import FEATURE_COLUMNS
from riskledger.sources.tables import Tables
from tests.compare import close


def legs_of(tables, txns):
    return account_legs(with_amt_twd(txns, fx_factors(tables.fx_rates())))


def by_account(features):
    rows = features.collect()
    found = {r["acct"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def assert_same(found, expected):
    assert set(found) == set(expected)
    for acct, row in expected.items():
        for c in FEATURE_COLUMNS:
            assert close(found[acct][c], row[c]), (acct, c, found[acct][c], row[c])


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_job_equals_full_build(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    t = Tables(spark, folder)
    found = by_account(incremental_features(spark, folder))
    assert_same(found, by_account(account_features(legs_of(t, t.whole_log()))))
    touched = {r["acct"] for r in legs_of(t, t.recent_transfers()).select("acct").distinct().collect()}
    assert {acct for acct, r in found.items() if r["updated"] == 1} == touched
