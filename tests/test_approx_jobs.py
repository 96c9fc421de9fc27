"""Approximate jobs stay within their stated error of the exact values."""

import os

import pandas as pd

from riskledger.plans import features as jobs
from riskledger.sources.tables import Tables


def test_approx_counterparties_within_five_percent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    approx = {r["acct"]: r["unique_counterparty_approx"] for r in jobs.approx_counterparties(spark, folder).collect()}
    exact = {r["acct"]: r["unique_counterparty"] for r in jobs.account_counterparties(spark, folder).collect()}
    assert set(approx) == set(exact)
    ok = sum(1 for a, e in exact.items() if abs(approx[a] - e) <= max(1, 0.05 * e))
    assert ok >= 0.99 * len(exact)
    assert all(v >= 0 for v in approx.values())
    assert all((approx[a] == 0) == (e == 0) for a, e in exact.items())


def test_approx_median_rank_error(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    approx = {r["acct"]: r["median_amt_twd_approx"] for r in jobs.approx_amount_median(spark, folder).collect()}
    legs = jobs.bulk_legs(Tables(spark, folder)).select("acct", "amt_twd").toPandas()
    for acct, group in legs.groupby("acct"):
        values = group["amt_twd"].dropna().sort_values().to_numpy()
        got = approx[acct]
        if len(values) == 0:
            assert got is None or pd.isna(got)
            continue
        assert got in set(values)
        n = len(values)
        lo = (values < got).sum()
        hi = (values <= got).sum()
        target = n / 2
        slack = max(1, 0.01 * n)
        assert lo - slack <= target <= hi + slack
