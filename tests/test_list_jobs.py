"""List, label and filter jobs against reference SQL; cleaning jobs against Python's
own Unicode normalisation."""

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from riskledger.functions.ids import clean_id
from riskledger.plans import datasets, lists, routing
from riskledger.plans import lists_sql as sql
from tests.compare import assert_same_rows, duck

CASES = [
    ("load_transfers", None),
    ("predict_list", ["acct"]),
    ("alert_list", ["acct"]),
    ("fx_factors", ["currency"]),
    ("transfers_touching_list", None),
    ("transfers_excluding_list", None),
    ("account_labels", ["acct"]),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,key", CASES)
def test_job_matches_sql(spark, folder_name, name, key):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    result = getattr(lists, name)(spark, folder)
    assert_same_rows(result, duck(folder), getattr(sql, name.upper() + "_SQL"), key)


def py_clean(x):
    """The routing id cleaning, written directly in Python."""
    if x is None:
        x = ""
    x = unicodedata.normalize("NFKC", x)
    for ch in "\u200b\u200c\u200d\ufeff":
        x = x.replace(ch, "")
    return x.strip().lower()


def test_clean_id_cases(spark):
    # Made-up ids for the test: full-width forms, ideographic space, zero-width and BOM.
    rows = [
        ("\u3000\uff21\uff22\u200b\uff11\t",),
        ("\ufeff Ab1 ",),
        (None,),
        ("  ",),
        ("\u00a0x\u2003",),
        ("ABC",),
    ]
    df = spark.createDataFrame(rows, "raw string").select("raw", clean_id(F.col("raw")).alias("clean"))
    got = {r["raw"]: r["clean"] for r in df.collect()}
    for (raw,) in rows:
        assert got[raw] == py_clean(raw)
    assert got["\u3000\uff21\uff22\u200b\uff11\t"] == "ab1"
    assert got[None] == ""


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_clean_account_ids_match_python(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = {r["raw_id"]: r["clean_id"] for r in lists.clean_account_ids(spark, folder).collect()}
    con = duck(folder)
    raw = {
        r[0]
        for r in con.execute(
            "SELECT from_acct FROM transfers UNION SELECT to_acct FROM transfers UNION SELECT acct FROM alerts"
        ).fetchall()
        if r[0] is not None
    }
    assert set(got) == raw
    assert all(got[x] == py_clean(x) for x in raw)
    assert all(py_clean(v) == v for v in got.values())


def _py_routes(con):
    flagged = {py_clean(a) for (a,) in con.execute("SELECT acct FROM alerts").fetchall()} - {""}
    rows = con.execute(
        "SELECT from_acct, to_acct, CASE WHEN isnan(txn_amt) THEN NULL ELSE txn_amt END, currency_type FROM transfers"
    ).fetchall()
    out = []
    for f, t, amt, cur in rows:
        fi, ti = py_clean(f) in flagged, py_clean(t) in flagged
        route = "both" if fi and ti else "from_only" if fi else "to_only" if ti else "neither"
        out.append((py_clean(f), py_clean(t), route, amt, cur))
    return flagged, out


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_routing_matches_python(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    con = duck(folder)
    flagged, expected = _py_routes(con)
    summary = {r["route"]: r["rows"] for r in routing.route_summary(spark, folder).collect()}
    for route in ("both", "from_only", "to_only", "neither"):
        assert summary[route] == sum(1 for e in expected if e[2] == route)
    assert summary["total"] == len(expected)
    split = routing.split_by_alert(spark, folder)
    got = sorted((r["from_acct"], r["to_acct"], r["route"]) for r in split.collect())
    assert got == sorted((e[0], e[1], e[2]) for e in expected)
    both = routing.both_flagged_transfers(spark, folder).collect()
    assert sorted((r["from_acct"], r["to_acct"]) for r in both) == sorted(
        (e[0], e[1]) for e in expected if e[2] == "both"
    )
    assert {r["acct"] for r in lists.clean_alert_list(spark, folder).collect()} == flagged


def test_quality_report_counts(spark, odd_dir):
    report = {r["issue"]: r["rows"] for r in lists.transfer_quality_report(spark, odd_dir).collect()}
    con = duck(odd_dir)
    def one(q):
        return con.execute(q).fetchone()[0]

    assert report["rows"] == one("SELECT count(*) FROM transfers")
    assert report["repeated_row"] == one("SELECT count(*) FROM transfers") - one(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM transfers)"
    )
    assert report["bad_amount"] == one("SELECT count(*) FROM transfers WHERE txn_amt IS NULL OR isnan(txn_amt)")
    assert report["self_loop"] == one("SELECT count(*) FROM transfers WHERE from_acct = to_acct")
    assert report["unknown_currency"] == one(
        "SELECT count(*) FROM transfers WHERE currency_type IS NULL OR currency_type NOT IN (SELECT currency FROM fx_rates)"
    )
    rows = con.execute("SELECT from_acct, to_acct FROM transfers").fetchall()
    unclean = sum(
        1 for f, t in rows if (f is not None and py_clean(f) != f) or (t is not None and py_clean(t) != t)
    )
    assert report["unclean_id"] == unclean
    assert len(report) == 11


def test_split_is_repeatable_and_disjoint(spark, medium_dir):
    a = {r["acct"]: r["split"] for r in datasets.train_valid_split(spark, medium_dir).collect()}
    b = {r["acct"]: r["split"] for r in datasets.train_valid_split(spark, medium_dir).repartition(3).collect()}
    assert a == b
    n = len(a)
    share = sum(1 for s in a.values() if s == "valid") / n
    assert abs(share - 0.2) <= max(0.01, 2 / n**0.5)
    listed = {r["acct"] for r in lists.predict_list(spark, medium_dir).collect()}
    assert not listed & set(a)
