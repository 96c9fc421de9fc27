"""Word and context-tree scores against plain recursive versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskledger.llm import language_model
from riskledger.llm.context_tree import upper_sums
from riskledger.llm.language_model import score_texts

DEPTH = 3


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]


def spelled(text: str | None):
    """Every byte of a text's words, each with a space behind it, and the bytes before it, nearest first."""
    coded = b"\0" * DEPTH + b" " + b"".join(word.encode() + b" " for word in tokens(text))
    for at in range(DEPTH + 1, len(coded)):
        yield coded[at], tuple(coded[at - DEPTH : at][::-1])


class PlainTree:
    """One context tree for each binary choice, worked out node by node."""

    def __init__(self, texts: list[str | None]):
        self.counts: Counter = Counter()
        self.children: dict = {}
        for text in texts:
            for byte, context in spelled(text):
                for bit in range(8):
                    choice, value = (bit, byte >> (8 - bit)), byte >> (7 - bit) & 1
                    for depth in range(DEPTH + 1):
                        self.counts[choice, context[:depth], value] += 1
                        if depth < DEPTH:
                            self.children.setdefault((choice, context[:depth]), set()).add(context[: depth + 1])

    def own(self, choice, context) -> float:
        product, seen = 0.0, [0, 0]
        for value in (0, 1):
            for _ in range(self.counts[choice, context, value]):
                product += math.log((seen[value] + 0.5) / (sum(seen) + 1))
                seen[value] += 1
        return product

    def weighted(self, choice, context) -> float:
        if len(context) == DEPTH:
            return self.own(choice, context)
        below = sum(self.weighted(choice, child) for child in self.children.get((choice, context), ()))
        own = self.own(choice, context)
        high = max(own, below)
        return high + math.log((math.exp(own - high) + math.exp(below - high)) / 2)

    def chance(self, choice, context, value, depth=0) -> float | None:
        zeros, ones = (self.counts[choice, context[:depth], v] for v in (0, 1))
        if zeros + ones == 0:
            return None
        own = ((zeros, ones)[value] + 0.5) / (zeros + ones + 1)
        below = self.chance(choice, context, value, depth + 1) if depth < DEPTH else None
        if below is None:
            return own
        share = 0.5 * math.exp(self.own(choice, context[:depth]) - self.weighted(choice, context[:depth]))
        return share * own + (1 - share) * below

    def log10(self, text: str | None) -> float:
        return sum(
            math.log10(self.chance((bit, byte >> (8 - bit)), context, byte >> (7 - bit) & 1) or 0.5)
            for byte, context in spelled(text)
            for bit in range(8)
        )


TEXTS = ["the cat sat on the mat", "The hat is on the cat", "a mat, a hat", "thé", "", None, " \n", "cat cat cat cat"]
NEW = ["the bat sat", "zebra 日本", "", None, "mat"]


@pytest.mark.parametrize("grams_per_lot", [1 << 16, 10])
def test_scores(spark, monkeypatch, grams_per_lot):
    monkeypatch.setattr(language_model, "GRAMS_PER_LOT", grams_per_lot)
    rows = [(i, t, i < len(TEXTS) or None) for i, t in enumerate(TEXTS + NEW)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score boolean")
    found = {r.doc_id: r for r in score_texts(docs, F.col("score"), depth=DEPTH).collect()}
    learned = [word for text in TEXTS for word in tokens(text)]
    counts, tree = Counter(learned), PlainTree(TEXTS)
    assert len(found) == len(rows)
    for key, text, training in rows:
        words, row = tokens(text), found[key]
        assert (row.is_training, row.train_tokens) == (bool(training), len(learned))
        assert (row.n_tokens, row.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        base = sum(math.log10((counts[w] + 1) / (len(learned) + len(counts) + 1)) for w in words)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(tree.log10(text), rel=1e-7)
        assert row.n_bytes == sum(len(w.encode()) + 1 for w in words)


def test_word_order_counts(spark):
    rows = [(i, "red wine and white bread", True) for i in range(20)]
    rows += [(20, "red wine and white bread", False), (21, "bread white and wine red", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learned boolean")
    found = {r.doc_id: r for r in score_texts(docs, F.col("learned")).collect()}
    assert found[20].base_score == pytest.approx(found[21].base_score)
    assert found[20].score > found[21].score + 1


def test_contexts_with_one_nearest_byte_are_shared_out():
    """Lots hold whole groups of the two nearest bytes, and their sums add up to those of one lot."""
    grams = np.unique(np.random.default_rng(0).integers(97, 103, (3000, DEPTH + 1)) @ (1 << 8 * np.arange(DEPTH + 1)))
    counts = np.arange(len(grams)) % 5
    whole = dict(zip(*[x.tolist() for x in upper_sums(grams, counts, DEPTH, 2)[::3]]))
    parts: Counter = Counter()
    second = grams >> 16 & 0xFF
    for byte in np.unique(second):
        mine = second == byte
        nodes, _, _, below = upper_sums(grams[mine], counts[mine], DEPTH, 2)
        parts.update(dict(zip(nodes.tolist(), below.tolist())))
    assert dict(parts) == pytest.approx(whole)


def test_without_training_and_without_rows(spark):
    docs = spark.createDataFrame([(1, "ab"), (1, "ab")], "doc_id long, text string")
    rows = score_texts(docs, F.lit(False)).collect()
    assert len(rows) == 2 and all(r.base_score == 0 and r.bits_per_byte == pytest.approx(8) for r in rows)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
