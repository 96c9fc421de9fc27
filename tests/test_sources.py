"""Readers and writers: explicit schemas, CSV quirks and exact round trips."""

import json
import os
import tempfile

import pytest

from riskledger.operators.fx import fx_factors
from riskledger.sources.tables import (
    read_account_list,
    read_alerts,
    read_feature_spec,
    read_fx_rates,
    read_transfers,
)


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_transfer_csv_with_bom_crlf_and_reordered_columns(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up transfers; columns deliberately out of order, CRLF line ends, a BOM.
    header = "to_acct,from_acct,txn_amt,txn_date,txn_time,currency_type,channel_type,is_self_txn,from_acct_type,to_acct_type"
    rows = ["b, a ,10.5,3,7:5:0,TWD,03,Y,01,02", "c,a,NaN,4,bad,usd ,3,N,01,01", ",a,,,,,,,01,01", "b, a ,10.5,3,7:5:0,TWD,03,Y,01,02"]
    path = _write(os.path.join(folder, "t.csv"), "\ufeff" + "\r\n".join([header] + rows) + "\r\n")
    got = read_transfers(spark, path).collect()
    assert len(got) == 4
    by_to = {}
    for r in got:
        by_to.setdefault(r["to_acct"], []).append(r)
    first, repeat = by_to["b"]
    assert (first["from_acct"], first["channel_type"], first["from_acct_type"], first["to_acct_type"]) == (" a ", "03", "01", "02")
    assert first == repeat
    (second,) = by_to["c"]
    assert second["txn_amt"] is None and second["currency_type"] == "usd " and second["channel_type"] == "3"
    (third,) = by_to[None]
    assert third["txn_date"] is None and third["txn_amt"] is None


def test_transfer_csv_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = _write(os.path.join(folder, "t.csv"), "from_acct,to_acct\na,b\n")
    with pytest.raises(ValueError):
        read_transfers(spark, path)


def test_account_lists(spark):
    folder = tempfile.mkdtemp(prefix="lists-")
    text = _write(os.path.join(folder, "ids.txt"), " a \n\n b\n a\n")
    assert sorted(r["acct"] for r in read_account_list(spark, text).collect()) == ["a", "a", "b"]
    csv = _write(os.path.join(folder, "ids.csv"), "id,note\n x ,1\ny,2\n")
    assert [r["acct"] for r in read_account_list(spark, csv).collect()] == [" x ", "y"]
    with pytest.raises(ValueError):
        read_account_list(spark, None)


@pytest.mark.parametrize("column", ["acct", "account", "acct_id", "id", "from_acct", "to_acct", "other"])
def test_alert_id_column_names(spark, column):
    folder = tempfile.mkdtemp(prefix="alerts-")
    path = _write(os.path.join(folder, "a.csv"), f"{column},event_date\nq1,5\nq2,\n")
    assert [r["acct"] for r in read_alerts(spark, path).collect()] == ["q1", "q2"]


def test_fx_json_and_factors(spark):
    folder = tempfile.mkdtemp(prefix="fx-")
    doc = {"base_currency": "TWD", "rates": {"USD": {"unit": "per_1", "twd": 30}, "JPY": {"unit": "per_100", "twd": 20},
                                             "KRW": {"unit": "per_1000", "twd": 23}}}
    path = _write(os.path.join(folder, "fx.json"), json.dumps(doc, indent=2))
    factors = {r["currency"]: r["factor"] for r in fx_factors(read_fx_rates(spark, path)).collect()}
    assert factors == {"USD": 30.0, "JPY": 0.2, "KRW": 1.0, "TWD": 1.0}


def test_feature_spec_json(spark):
    folder = tempfile.mkdtemp(prefix="spec-")
    doc = {"features": {"numeric": ["txn_count"], "categorical": ["channel_type_mode"]}, "label": "label",
           "id_cols": ["acct"], "drop": []}
    path = _write(os.path.join(folder, "full.json"), json.dumps(doc))
    row = read_feature_spec(spark, path).first()
    assert row["spec_id"] == "full" and list(row["features"]["numeric"]) == ["txn_count"]
