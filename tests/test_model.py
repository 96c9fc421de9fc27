"""The classifier on a small feature table built here with a planted signal, and the
early-stopping rule on a fixed curve."""

import random
import tempfile

import pytest
from riskledger.operators.spec import resolve_specs


def _table(spark, n, seed):
    """Made-up accounts: flagged ones transfer at night and in USD more often."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rnd.random() < 0.15 else 0
        night = min(1.0, max(0.0, rnd.gauss(0.6 if y else 0.2, 0.15)))
        usd = None if rnd.random() < 0.1 else min(1.0, max(0.0, rnd.gauss(0.4 if y else 0.05, 0.1)))
        channel = rnd.choice(["03", "04", "UNK", None])
        rows.append((f"acct{seed}_{i}", night, rnd.randint(1, 40), usd, channel, y))
    return spark.createDataFrame(
        rows, "acct string, night_ratio double, txn_count long, ratio_usd double, channel_type_mode string, label int"
    )


def test_resolve_specs_order_and_failure(spark):
    specs = spark.createDataFrame(
        [("s", (["b", "a"], ["c"]), "label", ["acct", "ghost"], ["z"])],
        "spec_id string, features struct<numeric:array<string>,categorical:array<string>>, label string, "
        "id_cols array<string>, drop array<string>",
    )
    got = [(r["position"], r["column_name"], r["role"]) for r in resolve_specs(specs, ["acct", "a", "b", "c", "label", "z"]).collect()]
    assert got == [(1, "acct", "id"), (2, "b", "numeric"), (3, "a", "numeric"), (4, "c", "categorical"), (5, "label", "label")]
    with pytest.raises(Exception):
        resolve_specs(specs, ["acct", "a", "label"]).collect()
