"""Numeric features of a text's form, worked out for whole columns at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskledger.llm.words import map_bytes, split_words, text_slices

#: Kinds of bytes whose share in a text is a feature.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "newline": b"\n",
    "stop": b".,;:?",
    "shout": b"!",
    "markup": b"#*$%&|<>",
    "wide": bytes(range(0x80, 0x100)),
}
FEATURES = [
    "log_words",
    "word_length",
    "distinct_words",
    "repeats_previous",
    "bare_marks",
    *[f"{kind}_bytes" for kind in BYTE_KINDS],
]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; null counts as empty, whose shares are all 0."""
    parts = [_slice_features(part) for _, part in text_slices(texts)]
    return np.concatenate([np.zeros((0, len(FEATURES))), *parts])


def _slice_features(texts: pa.Array) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    n_words = words.per_text()
    shared = np.maximum(n_words, 1)
    lengths = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)
    bare = pc.match_substring_regex(words.distinct, r"^[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+$")
    kinds = len(words.distinct) + 1
    distinct = np.bincount(np.unique(words.text * np.int64(kinds) + words.code) // kinds, minlength=len(texts))
    repeats = np.append(False, (words.code[1:] == words.code[:-1]) & (words.text[1:] == words.text[:-1]))
    columns = [
        np.log1p(n_words),
        words.per_text(lengths[words.code]) / shared,
        distinct / shared,
        words.per_text(repeats[: len(words.code)]) / shared,
        words.per_text(bare.to_numpy(zero_copy_only=False)[words.code]) / shared,
    ]
    kind_of_byte = np.zeros(256, np.uint8)
    for number, members in enumerate(BYTE_KINDS.values(), 1):
        kind_of_byte[list(members)] = number
    mapped = map_bytes(texts, kind_of_byte)
    ends = np.frombuffer(mapped.buffers()[1], np.int64)[: len(texts) + 1]
    data = np.frombuffer(mapped.buffers()[2], np.uint8)
    size = np.maximum(np.diff(ends), 1)
    for number in range(1, len(BYTE_KINDS) + 1):
        places = np.flatnonzero(data == number)
        columns.append(np.diff(np.searchsorted(places, ends)) / size)
    return np.column_stack(columns)
