"""Membership joins move only transfers that can touch the list."""

from pyspark.sql import functions as F

from riskledger.operators.lists import exclude_touching, keep_touching


def test_long_lists_do_not_move_the_log(spark):
    # Made-up accounts: 3,000 of 100,000 are listed, as ids too long to be broadcast here.
    txns = spark.range(100_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("from_acct"),
        F.when(F.col("id") % 100 > 0, F.sha2((F.col("id") * 7).cast("string"), 256)).alias("to_acct"),
        "id",
    )
    listed = spark.range(3_000).select(F.sha2(F.col("id").cast("string"), 256).alias("acct")).union(spark.sql("select null"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        kept, rest = keep_touching(txns, listed), exclude_touching(txns, listed)
        found = [[r.id for r in part.select("id").collect()] for part in (kept, rest)]
        unmoved = [str(part._jdf.queryExecution().executedPlan()).count("BroadcastHashJoin") for part in (kept, rest)]
    finally:
        spark.conf.set(limit, before)
    touching = {i for i in range(100_000) if i < 3_000 or (i % 100 > 0 and i * 7 < 3_000)}
    assert sorted(found[0]) == sorted(touching)
    assert sorted(found[1]) == [i for i in range(100_000) if i not in touching]
    assert min(unmoved) >= 2
