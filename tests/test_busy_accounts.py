"""Features are the same whether an account's legs lie in one task or are dealt anyhow, and legs move once."""

import os

import pytest
from pyspark.sql import functions as F

from riskledger.functions.ids import packed_id, unpacked_id
from riskledger.operators import features as feats
from riskledger.plans.features import predict_list_coverage
from tests.compare import close



def partners(legs, semantics=feats.BULK):
    return feats.unique_counterparties(legs)


JOBS = [feats.account_features, feats.big_amount_count, partners]


def made_up_legs(spark):
    """Account ``hub`` has half of the legs; some values are missing."""
    n = F.col("id")
    other = F.sha2((n % 37).cast("string"), 256)
    return spark.range(2000).select(
        F.when(n % 2 == 0, F.lit("hub")).otherwise(other).alias("acct"),
        F.when(n % 11 > 0, F.concat(F.lit("P"), n % 83)).alias("partner"),
        (n % 3 > 0).cast("int").alias("is_out"),
        (n % 3 == 0).cast("int").alias("is_in"),
        F.when(n % 13 > 0, F.round(F.exp(n % 97 / 9.0), 2)).alias("amt_twd"),
        F.when(n % 17 > 0, (n * 7 % 120).cast("int")).alias("txn_date"),
        (n % 24).cast("int").alias("hour"),
        F.when(n % 5 > 0, (n % 2).cast("double")).alias("self_flag"),
        F.when(n % 7 > 0, F.concat(F.lit("0"), n % 4)).alias("channel_type"),
        F.when(n % 4 > 0, F.lit("TWD")).otherwise("USD").alias("currency_type"),
    )


@pytest.mark.parametrize("semantics", [feats.BULK, feats.ON_DEMAND])
@pytest.mark.parametrize("job", JOBS)
def test_busy_accounts_get_the_same_values(spark, monkeypatch, job, semantics):
    found = []
    for least in (10, 10_000):
        monkeypatch.setattr(feats, "BUSY_LEGS", least)
        found.append({r["acct"]: r.asDict() for r in job(made_up_legs(spark), semantics).collect()})
    assert len(found[0]) == 38 and set(found[0]) == set(found[1])
    for acct, row in found[0].items():
        for name, value in row.items():
            assert close(value, found[1][acct][name]), (acct, name, value, found[1][acct][name])


@pytest.mark.parametrize("job", JOBS)
def test_legs_are_moved_once(spark, job):
    plan = job(made_up_legs(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan


def test_packed_ids_stay_exact(spark):
    ids = ["ab01", "AB01", "ab0", "", " ab01", "éＡ", "\x01\xab", "ab01\n", "0" * 64, None]
    packed = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("p", packed_id(F.col("id")))
    rows = packed.select("id", "p", unpacked_id(F.col("p")).alias("back")).collect()
    assert [r["back"] for r in rows] == [r["id"] for r in rows] == ids
    assert len({r["p"] for r in rows}) == len(ids)
    assert len(rows[8]["p"]) == 33


def test_list_coverage_counts_before_it_joins(spark):
    """A busy account must meet the list as one row, not with all its transfers."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = predict_list_coverage(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    join = next(line for line in plan.splitlines() if "Join" in line)
    assert plan.count("Join ") - plan.count("Join LeftSemi") == 1 and "LeftSemi" not in plan, join
