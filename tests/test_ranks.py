"""Range-partitioned prefix sums against a direct computation, with one hot group."""

import random

import pandas as pd
from pyspark.sql import functions as F

from riskledger.operators.features import exact_medians


def test_exact_medians_match_pandas(spark):
    rnd = random.Random(3)
    legs = [("hub", float(rnd.randint(1, 400))) for _ in range(5000)]
    legs += [(f"a{i % 37}", float(rnd.randint(1, 9))) for i in range(400)]
    legs += [("one", 5.0), ("two", 1.0), ("two", 4.0), ("signs", -3.5), ("signs", -3.25), ("signs", 0.0), ("signs", 2e6)]
    df = spark.createDataFrame(legs, "acct string, amt_twd double")
    per_amount = df.groupBy("acct", "amt_twd").agg(F.count(F.lit(1)).alias("_n"))
    want = pd.DataFrame(legs, columns=["acct", "amt"]).groupby("acct")["amt"].median().to_dict()
    got = {r["acct"]: r["_median"] for r in exact_medians(per_amount).collect()}
    assert got == want
