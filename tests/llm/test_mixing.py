"""Mixing against weights and budgets worked out by plain loops."""

import math

import pytest
from pyspark.sql import functions as F

from riskledger.llm.mixing import estimate_tokens, mix_sources, source_weights

TOKENS = {"big": 9000, "mid": 1200, "small": 300, None: 60, "empty": 0}


def plain_weights(exponent: float) -> dict:
    total = sum(TOKENS.values())
    raised = {s: (t / total) ** exponent if t else 0.0 for s, t in TOKENS.items()}
    return {s: r / sum(raised.values()) for s, r in raised.items()}


def entropy(weights: dict) -> float:
    return -sum(w * math.log2(w) for w in weights.values() if w)


def repeats(weights: dict) -> float:
    rates = [w / TOKENS[s] for s, w in weights.items() if w]
    return max(rates) / min(rates)


def totals(spark):
    return spark.createDataFrame(list(TOKENS.items()), "source string, tokens long")


@pytest.mark.parametrize("limit", [1.0, 2.0, 5.5, 1000.0])
def test_repeat_limit(spark, limit):
    rows = source_weights(totals(spark), max_repeats=limit).collect()
    exponent = rows[0].exponent
    expected = plain_weights(exponent)
    assert {r.source: r.weight for r in rows} == pytest.approx(expected)
    assert repeats(expected) <= limit * (1 + 1e-9)
    assert exponent == 0 or repeats(plain_weights(exponent - 1e-5)) > limit


@pytest.mark.parametrize("bits", [0.0, 1.2, 1.9, 2.0])
def test_entropy(spark, bits):
    exponent = source_weights(totals(spark), None, bits).first().exponent
    assert entropy(plain_weights(exponent)) >= bits - 1e-9
    assert exponent == 1 or entropy(plain_weights(exponent + 1e-5)) < bits


def test_estimate_tokens(spark):
    texts = {"one  two\n": 3, "你好世界": 3, "สวัสดี": 5, "a": 1, "": 0, None: 0}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", estimate_tokens(F.col("text")).alias("n"))
    assert {r.text: r.n for r in rows.collect()} == texts


def test_documents_stay_where_they_are(spark, small_dir):
    mixed = mix_sources(spark.read.parquet(f"{small_dir}/documents.parquet"), estimate_tokens(F.col("text")))
    mixed.collect()
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_mix(spark):
    rows = [(f"{s}-{i}", s, "w" * 24, "odd") for s, t in TOKENS.items() for i in range(t // 6)]
    rows += [("none", "empty", None, None), ("blank", "empty", "", ""), (None, "mid", "a b c d", "")]
    docs = spark.createDataFrame(rows, "doc_id string, source string, text string, mix string")
    mixed = mix_sources(docs, estimate_tokens(F.col("text")), max_repeats=3.0, blocks=16)
    assert mixed.columns == ["doc_id", "source", "text", "mix"]
    found = mixed.select("doc_id", "source", "mix.*").collect()
    copies = {}
    for row in found:
        copies.setdefault((row.doc_id, row.source), []).append(row.copy)
    assert set(copies) == {(r[0], r[1]) for r in rows}
    assert all(sorted(c) == list(range(len(c))) for c in copies.values())
    weights = {r.source: r.weight for r in found}
    budget = sum(TOKENS.values()) and 9000 / weights["big"]
    for source, weight in weights.items():
        tokens = sum(r.tokens for r in found if r.source == source)
        assert tokens <= weight * budget + 3 and tokens > weight * budget - 12
    assert mix_sources(docs.limit(0), estimate_tokens(F.col("text"))).count() == 0
