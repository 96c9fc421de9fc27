"""Hand-computed feature values on five made-up transfers between accounts A, B, C,
pinning self-loops, the 06:00 night boundary, the inclusive 30-day bound, mode ties,
the one-amount big count and the no-outgoing ratio in both semantics."""

import pytest

from riskledger.operators import features as feats
from riskledger.plans.features import build_account_features, build_on_demand_features
from riskledger.schemas import FEATURE_COLUMNS, TRANSFER_SCHEMA

ROWS = [
    ("A", "01", "B", "01", "N", 100.0, 1, "05:59:59", "TWD", "04"),
    ("A", "01", "B", "01", "Y", 10.0, 3, "06:00:00", "USD", "03"),
    ("B", "01", "A", "01", "UNK", 1000.0, 10, "bad", "JPY", "03"),
    ("A", "01", "A", "01", "Y", 50.0, 40, "00:00:00", "TWD", "04"),
    ("B", "01", "C", "01", "N", 70.0, 11, "23:00:00", "XXX", "UNK"),
]
FX = [("TWD", "per_1", 1.0), ("USD", "per_1", 30.0), ("JPY", "per_100", 20.0)]

# Expected values: A bulk, A on demand, B (both), C bulk, C on demand.
EXPECTED = {
    "txn_count": (5, 4, 4, 1, 1),
    "total_amt_twd": (700, 650, 670, 70, 70),
    "avg_amt_twd": (140, 162.5, 167.5, 70, 70),
    "max_amt_twd": (300, 300, 300, 70, 70),
    "amt_twd_std": (108.397417, 110.867789, 104.363148, None, None),
    "big_amt_count_twd": (0, 0, 0, 1, 0),
    "incoming_count": (2, 2, 2, 1, 1),
    "outgoing_count": (3, 3, 2, 0, 0),
    "incoming_amt_twd_sum": (250, 250, 400, 70, 70),
    "outgoing_amt_twd_sum": (450, 450, 270, 0, 0),
    "incoming_outgoing_ratio": (0.666667, 0.666667, 1, None, 1),
    "hour_mean": (2.75, 3.666667, 11.333333, 23, 23),
    "night_ratio": (0.6, 0.5, 0.25, 0, 0),
    "interarrival_days_mean": (9.75, 13, 3.333333, None, None),
    "interarrival_days_std": (13.81726, 14.933185, 3.21455, None, None),
    "txn_count_7d": (2, 1, 2, 1, 1),
    "amt_twd_sum_7d": (100, 50, 270, 70, 70),
    "txn_count_30d": (3, 2, 4, 1, 1),
    "amt_twd_sum_30d": (300, 250, 670, 70, 70),
    "txn_count_90d": (5, 4, 4, 1, 1),
    "amt_twd_sum_90d": (700, 650, 670, 70, 70),
    "unique_channel": (2, 2, 3, 1, 1),
    "channel_type_mode": ("04", "03", "03", "UNK", "UNK"),
    "unique_counterparty": (2, 2, 2, 1, 1),
    "self_txn_ratio": (0.75, 0.666667, 0.333333, 0, 0),
    "ratio_twd": (0.6, 0.5, 0.25, 0, 0),
    "ratio_usd": (0.2, 0.25, 0.25, 0, 0),
    "ratio_other": (0.2, 0.25, 0.5, 1, 1),
}


@pytest.fixture(scope="module")
def frames(spark):
    txns = spark.createDataFrame(ROWS, TRANSFER_SCHEMA)
    fx = spark.createDataFrame(FX, "currency string, unit string, twd double")
    bulk = {r["acct"]: r for r in build_account_features(txns, fx).collect()}
    listed = spark.createDataFrame([("A",), ("B",), ("C",), ("ghost",), ("A",)], "acct string")
    on_demand = build_on_demand_features(txns, fx, listed).collect()
    return bulk, on_demand


def _same(got, want):
    if want is None:
        return got is None
    if isinstance(want, str):
        return got == want
    return got == pytest.approx(want, abs=1e-6)


def test_bulk_values(frames):
    bulk, _ = frames
    for name, (a, _, b, c, _) in EXPECTED.items():
        for acct, want in (("A", a), ("B", b), ("C", c)):
            assert _same(bulk[acct][name], want), (name, acct, bulk[acct][name], want)
    assert list(bulk["A"].asDict())[1:] == FEATURE_COLUMNS


def test_on_demand_values(frames):
    _, rows = frames
    assert [r["acct"] for r in rows].count("A") == 2
    by = {r["acct"]: r for r in rows}
    for name, (_, a, b, _, c) in EXPECTED.items():
        for acct, want in (("A", a), ("B", b), ("C", c)):
            assert _same(by[acct][name], want), (name, acct, by[acct][name], want)
    assert all(by["ghost"][c] is None for c in FEATURE_COLUMNS)


def test_equal_amounts_are_all_big(spark):
    """Many equal legs, spread over partitions and days, count in full in every form."""
    rows = [(f"a{i % 300}", 1, 0, 0.1 + i % 300 / 7, i // 300 % 20, "x") for i in range(300 * 23)]
    legs = spark.createDataFrame(rows, "acct string, is_in int, is_out int, amt_twd double, txn_date int, partner string")
    legs = legs.repartition(7).selectExpr(
        "*", "1 as hour", "0 as self_flag", "'TWD' as currency_type", "'03' as channel_type"
    )
    for semantics in (feats.BULK, feats.ON_DEMAND):
        for result in (feats.big_amount_count(legs, semantics), feats.account_features(legs, semantics)):
            assert {(r["acct"], r["big_amt_count_twd"]) for r in result.collect()} == {(f"a{i}", 23) for i in range(300)}
