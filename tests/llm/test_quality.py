"""The quality model on held-out texts and held-out numbers."""

import random

import numpy as np
import pyarrow as pa

from riskledger.llm.additive_model import fit
from riskledger.llm.quality import quality_score, train_quality_model
from riskledger.llm.text_features import FEATURES, text_features


def test_features():
    texts = ["", None, "Ab ab! cd | é", "\n \t", "x" * 200_000, "ONE one two"]
    rows = dict(zip(range(len(texts)), text_features(pa.array(texts))))
    assert np.isfinite(np.array(list(rows.values()))).all()
    assert rows[0].tolist() == rows[1].tolist() == [0.0] * len(FEATURES)
    third = dict(zip(FEATURES, rows[2]))
    assert third["log_words"] == np.log(6) and third["bare_marks"] == 1 / 5 and third["distinct_words"] == 1
    assert third["upper_bytes"] == third["shout_bytes"] == 1 / 14 and third["wide_bytes"] == 2 / 14
    assert dict(zip(FEATURES, rows[5]))["repeats_previous"] == 1 / 3
    assert text_features(pa.array([], pa.string())).shape == (0, len(FEATURES))


def test_pairs_are_learned():
    draw = np.random.default_rng(0)
    rows = draw.normal(size=(6000, 4))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 2] > 0)).astype(float)
    model = fit(rows[:4000], labels[:4000])
    assert (0, 2) in model.pairs
    assert ((model.score(rows[4000:]) > 0.5) == labels[4000:]).mean() > 0.9


def test_held_out_texts(spark):
    draw = random.Random(0)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(600):
        text = draw.choices(words, k=draw.randrange(20, 80))
        good = i % 3 > 0
        rows.append((i, " ".join(text) + "." if good else "$$$ ".join(text).upper(), int(good)))
    docs = spark.createDataFrame(rows + [(1000, None, 1), (1001, "", 0)], "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality").union(spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int"))
    model = train_quality_model(docs.drop("quality"), labels.filter("doc_id % 5 > 0 or doc_id is null"), max_rows=300)
    found = docs.filter("doc_id % 5 = 0").select("quality", "text", quality_score(docs.text, model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert all((r.score >= 0.3) == (r.quality == 1) for r in found if r.text)
    unlearned = train_quality_model(docs, labels.limit(0))
    assert {r[0] for r in docs.select(quality_score(docs.text, unlearned)).collect()} == {0.5}
