"""Pieces of token ids against encodings of whole texts."""

import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskledger.llm.encoding import WordEncoder, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
ENCODER = WordEncoder(PATH)


def expected(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids + [1]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text(st.one_of(st.sampled_from("ab th'e sSd<|>0 \n\t1.,é"), st.characters(exclude_categories=["Cs", "Cn"])), max_size=40),
        max_size=4,
    )
)
def test_any_texts(texts):
    ids, ends = ENCODER.encode(pa.array(texts, pa.large_string()))
    assert [part.tolist() for part in np.split(ids, ends)[:-1]] == [expected(text) for text in texts]


@settings(max_examples=400, deadline=None)
@given(st.text(st.characters(categories=["L", "Mn"]), min_size=1, max_size=8))
def test_any_words(word):
    assert ENCODER.encode(pa.array([word], pa.large_string()))[0].tolist() == expected(word)


def test_pieces(spark):
    texts = [None, "", " \n", "It's <|endoftext|> x<|startoftext|>y", "ÉTÉ Straße ΑΣ ΟΔΟΣ.", "one two three " * 3000, "a" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts + texts)), "doc_id long, text string")
    for row in docs.select("doc_id", token_pieces(docs.text, 100).alias("pieces")).collect():
        ids = np.array(expected((texts + texts)[row.doc_id]), "<u4")
        parts = [ids[i : i + 100] for i in range(0, len(ids), 100)]
        assert [tuple(p) for p in row.pieces] == [(len(p), zlib.crc32(p.tobytes())) for p in parts]
    assert docs.limit(0).select(token_pieces(docs.text, 100)).count() == 0
