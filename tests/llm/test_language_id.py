"""Language identification on made-up languages, and its cosines against plain counting."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskledger.llm.language_id import GRAM_BYTES, WIDTH, identify_language, train_language_model

SYLLABLES = {"a": ["ka", "lo", "mi"], "b": ["sch", "ön", "gr"], "c": ["при", "вет", "да"]}


def made_up_text(draw: random.Random, language: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(1)
    rows = [(i, made_up_text(draw, "abc"[i % 3], 40), "abc"[i % 3]) for i in range(150)]
    rows += [(200, None, "a"), (201, "...", "a"), (202, "kalo", None), *[(300 + i, rows[0][1], "a") for i in range(40)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return train_language_model(docs, clusters=2, max_fit_texts=30)


def plain_cosine(text: str, model, centroid: int) -> float:
    words = " ".join(re.findall(r"[^\W\d_]+", text.lower()))
    letters = f" {words} ".encode()
    places = Counter(
        int.from_bytes(letters[i : i + GRAM_BYTES]) * 2654435761 % 2**32 * WIDTH >> 32 for i in range(len(letters) - GRAM_BYTES + 1)
    )
    weights = {p: math.log1p(n) * model.rarity[p] for p, n in places.items()}
    size = math.sqrt(sum(w * w for w in weights.values()))
    return sum(w * model.centroids[centroid][p] for p, w in weights.items()) / size


def test_held_out_texts(spark, model):
    draw = random.Random(2)
    texts = [(language, made_up_text(draw, language, n)) for language in "abc" for n in (2, 10, 30, 60_000)]
    texts += [("a", texts[2][1].upper() + "! 123"), (None, None), (None, ""), (None, "123 ?!"), ("far", "zzzyx wwwq xxx")]
    docs = spark.createDataFrame(texts, "language string, text string").withColumn("found", identify_language(F.col("text"), model))
    for row in docs.collect():
        if row.language is None:
            assert tuple(row.found) == (None, 0.0, False)
            continue
        cosines = [plain_cosine(row.text, model, i) for i in range(len(model.languages))]
        assert row.found.score == pytest.approx(max(cosines))
        if row.language == "far":
            assert not row.found.is_familiar
        else:
            assert row.found.language == row.language == model.languages[cosines.index(max(cosines))]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    model = train_language_model(docs)
    assert tuple(docs.select(identify_language(F.col("text"), model)).first()[0]) == (None, 0.0, False)
