"""Investigation jobs against plain loops over the rows."""

import math
from collections import defaultdict

import pytest

from riskledger.plans import features, investigations, lists, routing
from riskledger.sources.tables import Tables
from tests.test_list_jobs import py_clean


@pytest.fixture(scope="module")
def log(spark, odd_dir):
    t = Tables(spark, odd_dir)
    rates = {r["currency"]: r["factor"] for r in lists.fx_factors(spark, odd_dir).collect()}
    flagged = {py_clean(r["acct"]) for r in t.alerts().collect()} - {""}
    rows = []
    for r in t.transfers().collect():
        amount = None if r["txn_amt"] is None else r["txn_amt"] * rates.get(r["currency_type"], 1.0)
        rows.append((py_clean(r["from_acct"]), py_clean(r["to_acct"]), amount, r))
    return flagged, rows


def test_route_flow_matrix(spark, odd_dir, log):
    flagged, rows = log
    expected = defaultdict(lambda: [0, 0.0])
    names = {(True, True): "both", (True, False): "from_only", (False, True): "to_only", (False, False): "neither"}
    for sender, receiver, amount, r in rows:
        cell = expected[r["txn_date"], names[sender in flagged, receiver in flagged]]
        cell[0] += 1
        cell[1] += amount or 0.0
    found = investigations.route_flow_matrix(spark, odd_dir).collect()
    assert len(found) == 4 * len({r["txn_date"] for *_, r in rows})
    for r in found:
        assert (r["transfers"], r["amt_twd_sum"]) == pytest.approx(tuple(expected[r["txn_date"], r["route"]]))


def test_flagged_exposure(spark, odd_dir, log):
    flagged, rows = log
    dealings, partners, sums = defaultdict(int), defaultdict(set), defaultdict(lambda: [0, 0.0, 0, 0.0])
    for sender, receiver, amount, _ in rows:
        if sender and receiver and sender != receiver:
            for own, other, at in ((receiver, sender, 0), (sender, receiver, 2)):
                dealings[own] += 1
                if other in flagged:
                    partners[own].add(other)
                    sums[own][at] += 1
                    sums[own][at + 1] += amount or 0.0
    found = {r["acct"]: r for r in investigations.flagged_exposure(spark, odd_dir).collect()}
    assert set(found) == set(partners)
    for acct, r in found.items():
        assert tuple(r)[1:4] == (int(acct in flagged), dealings[acct], len(partners[acct]))
        assert tuple(r)[4:8] == pytest.approx(tuple(sums[acct]))
        assert math.isclose(r["flagged_share"], (sums[acct][0] + sums[acct][2]) / dealings[acct])


def test_alert_lead_time(spark, odd_dir, log):
    flagged, rows = log
    first, sign = {}, {}
    for sender, receiver, _, r in rows:
        parts = (r["txn_time"] or "").split(":")
        timed = len(parts) == 3 and all(p.isascii() and p.isdigit() and len(p) < 3 for p in parts)
        night = timed and int(parts[0]) < 6 and int(parts[1]) < 60 and int(parts[2]) < 60
        for acct in {sender, receiver} & flagged:
            if r["txn_date"] is not None:
                first[acct] = min(first.get(acct, 10**9), r["txn_date"])
                if night or r["currency_type"] == "USD":
                    sign[acct] = min(sign.get(acct, 10**9), r["txn_date"])
    found = investigations.alert_lead_time(spark, odd_dir).collect()
    assert {(r["acct"], r["first_day"], r["signal_day"]) for r in found} == {(a, first.get(a), sign.get(a)) for a in flagged}
    for r in found:
        if r["alert_day"] is not None and r["signal_day"] is not None:
            assert r["signal_to_alert_days"] == r["alert_day"] - r["signal_day"]


def test_flagged_rings(spark, medium_dir):
    t = Tables(spark, medium_dir)
    flagged = {py_clean(r["acct"]) for r in t.alerts().collect()} - {""}
    between = routing.both_flagged_transfers(spark, medium_dir).collect()
    links = [(r["from_acct"], r["to_acct"]) for r in between if r["from_acct"] != r["to_acct"]]
    ring = {acct: acct for link in links for acct in link}
    for _ in ring:
        for a, b in links:
            ring[a] = ring[b] = min(ring[a], ring[b])
    found = {r["acct"]: tuple(r)[1:] for r in investigations.flagged_rings(spark, medium_dir).collect()}
    assert set(found) <= flagged
    members = list(ring.values())
    assert found == {
        acct: (top, members.count(top), sum(ring[a] == top for a, _ in links)) for acct, top in ring.items()
    }


def test_point_in_time_features(spark, medium_dir):
    rows = investigations.point_in_time_features(spark, medium_dir)
    assert rows.columns == ["snapshot_day", "acct", *features.feats.FEATURE_COLUMNS, "label"]
    alerts = defaultdict(list)
    for r in Tables(spark, medium_dir).alerts().collect():
        alerts[r["acct"]] += [] if r["event_date"] is None else [r["event_date"]]
    found = rows.select("snapshot_day", "acct", "label", "txn_count").collect()
    assert len({(r["snapshot_day"], r["acct"]) for r in found}) == len(found)
    for r in found:
        days = alerts[r["acct"]]
        assert not any(d <= r["snapshot_day"] for d in days)
        assert r["label"] == int(any(d <= r["snapshot_day"] + 30 for d in days))
    legs = defaultdict(int)
    for r in lists.transfers_excluding_list(spark, medium_dir).where("txn_date between 31 and 90").collect():
        legs[r["from_acct"]] += 1
        legs[r["to_acct"]] += 1
    assert all(r["txn_count"] == legs[r["acct"]] for r in found if r["snapshot_day"] == 90)


def test_route_amounts_sum_up_the_days(spark, odd_dir):
    sums = defaultdict(lambda: [0, 0.0])
    for r in investigations.route_flow_matrix(spark, odd_dir).collect():
        sums[r["route"]][0] += r["transfers"]
        sums[r["route"]][1] += r["amt_twd_sum"]
    for r in routing.route_amounts(spark, odd_dir).collect():
        assert (r["transfers"], r["amt_twd_sum"]) == pytest.approx(tuple(sums[r["route"]]))


def test_alert_coverage(spark, odd_dir, log):
    flagged, rows = log
    alerts = [r["acct"] for r in Tables(spark, odd_dir).alerts().collect()]
    raw = {a for a in alerts if a is not None and a.strip()}
    ends = {r[c] for *_, r in rows for c in ("from_acct", "to_acct")}
    clean_ends = {end for sender, receiver, *_ in rows for end in (sender, receiver)}
    found = lists.alert_coverage(spark, odd_dir).first()
    expected = (len(alerts), len(raw), len(flagged), len(raw & ends), len(flagged & clean_ends))
    names = ("alert_rows", "raw_ids", "clean_ids", "raw_in_transfers", "clean_in_transfers")
    assert tuple(found[name] for name in names) == expected
