"""Token counts equal the lengths of the encodings that the tokenizers library makes."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskledger.llm.token_counts import MergeCounter, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
COUNTER = MergeCounter(PATH)


def expected(text: str) -> int:
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


ODD_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "line\n\n next \t tab",
    "a b   c\x1c\x85d \x1f e",
    "it's we'll I'd 'tis",
    "élan vital, naïve Straße 日本語 😀😀",
    "<|endoftext|>",
    "x <|endoftext|> y<|endoftext|><|endoftext|>",
    "aaaa" * 5000,
    "1234567 890 ²³",
]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts(text):
    assert COUNTER.count_texts(pa.array([text]))[0] == expected(text)


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from("ab th'e sSd \n\t1.,"), st.characters(exclude_categories=["Cs", "Cn"])), max_size=60))
def test_any_text(text):
    assert COUNTER.count_texts(pa.array([text]))[0] == expected(text)


def test_column(spark):
    rows = [(i, text) for i, text in enumerate([*ODD_TEXTS, *ODD_TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: (r[1], r[2]) for r in docs.select("doc_id", token_counts(docs.text).alias("t")).select("doc_id", "t.*").collect()}
    assert found == {i: (len((t or "").encode()), expected(t or "")) for i, t in rows}
    assert docs.limit(0).select(token_counts(docs.text).alias("t")).count() == 0
