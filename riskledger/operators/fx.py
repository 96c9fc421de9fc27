"""Currency conversion to the base currency (New Taiwan dollars)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.schemas import BASE_CURRENCY

# Rate units the jobs recognise: twd per 1 unit, and twd per 100 units.
UNIT_DIVISORS = {"per_1": 1.0, "per_100": 100.0}


def fx_factors(fx_rates: DataFrame) -> DataFrame:
    """One multiplication factor to TWD per currency.

    factor = twd for unit 'per_1', twd / 100 for 'per_100', 1.0 for any other unit.
    Adds TWD with factor 1.0 when the table has no TWD row. Codes are kept as stored.
    """
    factor = F.lit(1.0)
    for unit, divisor in reversed(list(UNIT_DIVISORS.items())):
        factor = F.when(F.col("unit") == unit, F.col("twd") / F.lit(divisor)).otherwise(factor)
    table = fx_rates.select(F.col("currency"), factor.cast("double").alias("factor"), F.lit(0).alias("_rank"))
    base = fx_rates.sparkSession.range(1).select(
        F.lit(BASE_CURRENCY).alias("currency"), F.lit(1.0).alias("factor"), F.lit(1).alias("_rank")
    )
    # A row of the table wins over the added base row.
    both = table.unionByName(base)
    return both.groupBy("currency").agg(F.min_by("factor", "_rank").alias("factor"))


def known_amount(amount: Column) -> Column:
    """The amount, null where it is NaN."""
    return F.nanvl(amount, F.lit(None).cast("double"))


def with_amt_twd(txns: DataFrame, factors: DataFrame, keep_factor: bool = False) -> DataFrame:
    """Adds ``amt_twd = txn_amt × factor``; an unknown or null currency converts 1:1.

    A null or NaN amount gives null. The factor table has one row per currency in use,
    so it is always broadcast and the log is never shuffled for the conversion.
    """
    small = F.broadcast(factors.select(F.col("currency").alias("_fx_currency"), F.col("factor").alias("_fx_factor")))
    joined = txns.join(small, txns["currency_type"] == small["_fx_currency"], "left")
    factor: Column = F.coalesce(F.col("_fx_factor"), F.lit(1.0))
    out = joined.withColumn("amt_twd", known_amount(F.col("txn_amt")) * factor)
    if keep_factor:
        out = out.withColumn("fx_factor", factor)
    return out.drop("_fx_currency", "_fx_factor")
