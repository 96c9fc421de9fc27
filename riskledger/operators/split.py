"""Repeatable train/valid split by account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPAN = 2**53


def unit_hash(acct: Column, seed: int) -> Column:
    """A value in [0, 1) fixed by the account id and the seed alone.

    It does not depend on row order or partitioning, and an account keeps its value
    as the data grows, so splits stay stable across reruns.
    """
    return F.pmod(F.xxhash64(F.lit(str(seed)), acct), F.lit(_SPAN)).cast("double") / F.lit(float(_SPAN))


def assign_split(accounts: DataFrame, ratio: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: 'valid' for about ``ratio`` of the accounts, else 'train'."""
    valid = unit_hash(F.col("acct"), seed) < F.lit(ratio)
    return accounts.withColumn("split", F.when(valid, F.lit("valid")).otherwise(F.lit("train")))
