"""Dataset build invariants on the small tables and the odd copy."""

import os

import pytest

from riskledger.plans import datasets
from riskledger.plans.features import build_account_features, build_on_demand_features
from riskledger.schemas import FEATURE_COLUMNS
from riskledger.sources.tables import Tables
from tests.compare import duck


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_sets_are_disjoint_and_exclude_the_list(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    rows = datasets.build_datasets(spark, folder).collect()
    by_split = {}
    for r in rows:
        by_split.setdefault(r["split"], set()).add(r["acct"])
    con = duck(folder)
    listed = {a for (a,) in con.execute("SELECT acct FROM predict_accounts WHERE acct IS NOT NULL").fetchall()}
    ends = {a for (a,) in con.execute("SELECT from_acct FROM transfers UNION SELECT to_acct FROM transfers").fetchall()}
    assert not by_split["train"] & by_split["valid"]
    assert not (by_split["train"] | by_split["valid"]) & listed
    assert by_split["predict"] == listed & ends
    assert len(rows) == sum(len(v) for v in by_split.values())
    flagged = {a for (a,) in con.execute("SELECT acct FROM alerts").fetchall()}
    for r in rows:
        if r["split"] == "predict":
            assert r["label"] is None
        else:
            assert r["label"] == (1 if r["acct"] in flagged else 0)
    summary = {r["split"]: r["rows"] for r in datasets.dataset_summary(spark, folder).collect()}
    assert summary["train"] + summary["valid"] == len(by_split["train"]) + len(by_split["valid"])
    assert summary["predict"] == len(by_split["predict"])


def test_class_weight_law(spark, odd_dir):
    row = datasets.class_weight(spark, odd_dir).first()
    train = datasets.train_valid_split(spark, odd_dir).where("split = 'train'").count()
    assert row["positives"] + row["negatives"] == train
    assert row["pos_weight"] == pytest.approx(row["negatives"] / max(1, row["positives"]))
    explicit = datasets.positive_weight(spark.createDataFrame([(1,), (0,)], "label int"), explicit=3.5).first()
    assert explicit["pos_weight"] == 3.5


def test_feature_drift(spark, small_dir):
    t = Tables(spark, small_dir)
    found = {r["feature"]: r for r in datasets.account_features_drift(spark, small_dir).collect()}
    assert set(found) == set(FEATURE_COLUMNS)
    listed = t.predict_accounts()
    frames = {
        "predict": build_account_features(t.transfers(), t.fx_rates(), accounts=listed).toPandas(),
        "on_demand": build_on_demand_features(t.transfers(), t.fx_rates(), listed).toPandas(),
    }
    for name, frame in frames.items():
        for feature, row in found.items():
            assert row[f"{name}_count"] == frame[feature].count()
            assert row[f"{name}_null_share"] == pytest.approx(frame[feature].isna().mean())
            if feature == "channel_type_mode":
                assert row[f"{name}_mean"] is None
            elif frame[feature].count():
                assert row[f"{name}_mean"] == pytest.approx(frame[feature].mean())
    assert found["txn_count"]["train_null_share"] == 0
