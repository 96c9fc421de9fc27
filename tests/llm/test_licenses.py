"""The licence scan against a plain search over lists of words."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import pyarrow as pa

from riskledger.llm.licenses import LICENSES, PHRASES, LicenseIndex, license_scan
from riskledger.llm.words import split_alphanumeric

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(text: str | None) -> tuple:
    words = WORD.findall(lower(text or ""))
    places, labels = [], set()
    for phrase in PHRASES:
        wanted = phrase.text.split()
        here = [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
        places += here
        labels |= {phrase.label} if here else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


TEXTS = [
    "",
    None,
    "...",
    "All rights reserved.",
    "CC-BY, cc by CC by cc",
    "GENERAL public\nlicense; all-rights reserved all rights reserved",
    "by cc", "all rights", "reserved all rights",
    "Licensed under the Apache License, Version 2.0.",
    "Released under the MIT License.",
    "This work is licensed under the GNU General Public License, version 3.",
    "été all rights reservedé ALL RIGHTS RESERVED",
]


def test_scan(spark):
    rows = list(enumerate([*TEXTS, *TEXTS, "word " * 100_000 + "cc by"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", license_scan(docs.text).alias("s")).select("doc_id", "s.*").collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {i: expected(t) for i, t in rows}
    by_text = {dict(rows)[r.doc_id]: (r.labels, r.score) for r in found}
    assert by_text["Licensed under the Apache License, Version 2.0."] == ("apache-2.0", 1.0)
    assert by_text["Released under the MIT License."] == ("mit", 1.0)
    assert by_text["..."] == ("", 0.0)
    assert docs.limit(0).select(license_scan(docs.text)).count() == 0


def test_bare_names_are_labelled(spark):
    wanted = {
        "MIT License": ("mit", 2 / 5),
        "Mozilla Public License": ("mpl-2.0", 3 / 17),
        "CC BY-NC": ("cc-by,cc-by-nc", 1.0),
        "the MIT": ("", 0.0),
    }
    docs = spark.createDataFrame([(text,) for text in wanted], "text string")
    found = docs.select("text", license_scan(docs.text).alias("s")).select("text", "s.labels", "s.score").collect()
    assert {r.text: (r.labels, pytest.approx(r.score)) for r in found} == wanted


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from("all rights reserved cc by general public license x".split()), max_size=12), max_size=6))
def test_places_stay_within_their_text(texts):
    joined = [" ".join(words) for words in texts]
    index = LicenseIndex(PHRASES + LICENSES)
    found = index.scan(split_alphanumeric(pa.array(joined, pa.large_string())))
    count = sum(len(starts) for at, starts, _ in found if index.templates[at].is_phrase)
    assert count == sum(expected(text)[1] for text in joined)
