"""Repetition rules against plain loops over lists of words."""

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskledger.llm.repetition import repeat_lengths, repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def longest_from(words: list, at: int) -> int:
    best = 0
    for other in range(len(words)):
        size = 0
        while other != at and max(at, other) + size < len(words) and words[at + size] == words[other + size]:
            size += 1
        best = max(best, size)
    return best


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=25), max_size=4))
def test_repeat_lengths(texts):
    code = np.array([w for words in texts for w in words], np.int64)
    text = np.array([i for i, words in enumerate(texts) for _ in words], np.int64)
    expected = [longest_from(words, at) for words in texts for at in range(len(words))]
    assert repeat_lengths(code, text).tolist() == expected


def expected(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_column(spark):
    numbers = " ".join(f"n{i}" for i in range(300))
    texts = [
        None,
        "",
        " \n \t",
        "a b c a b c",
        "same line\nsame line\n \nother\nsame line ",
        "# é * $ x % & | < >",
        numbers,
        numbers + " " + numbers,
        numbers + " " + " ".join(numbers.split()[:110]),
        " ".join(f"m{i}" for i in range(2000)) + " " + numbers[:1000] + " " + numbers[:1000],
        "x " * 100_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts + texts)), "doc_id long, text string")
    rows = docs.select("doc_id", repetition(docs.text).alias("r")).select("doc_id", "r.*").collect()
    figures = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert figures == {i: expected(t) for i, t in enumerate(texts + texts)}
    kept = {r.doc_id: r.kept for r in rows if r.doc_id < len(texts)}
    assert [i for i in kept if kept[i]] == [6]
    assert docs.limit(0).select(repetition(docs.text)).count() == 0
