"""Vectorised word splitting for text columns inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of about ``size`` bytes, with the first row of each.

    A single longer text stays whole. Nulls become empty texts.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + size, "right")))
        yield first, texts.slice(first, last - first)
        first = last


@dataclass
class Words:
    """The words of some texts: ``code`` indexes ``distinct``, ``text`` is each word's text."""

    code: np.ndarray
    text: np.ndarray
    distinct: pa.Array
    n_texts: int

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Number of words, or sum of the words' weights, for each text."""
        return np.bincount(self.text, weights, self.n_texts)


def _coded(lists: pa.Array) -> Words:
    flat = lists.flatten()
    text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    filled = pc.not_equal(flat, "")
    coded = flat.filter(filled).dictionary_encode()
    return Words(
        coded.indices.to_numpy(zero_copy_only=False),
        text[filled.to_numpy(zero_copy_only=False)],
        coded.dictionary,
        len(lists),
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts without nulls at ASCII white space (0x20 and 0x09 to 0x0D)."""
    return _coded(pc.ascii_split_whitespace(texts))


def map_bytes(texts: pa.Array, to: np.ndarray) -> pa.Array:
    """Replace every UTF-8 byte by its entry in a table of 256 bytes."""
    compact = pa.concat_arrays([texts, pa.array([""], texts.type)])  # a copy that starts at 0
    _, offsets, data = compact.buffers()
    mapped = to[np.frombuffer(data, np.uint8)] if data is not None and data.size else np.zeros(0, np.uint8)
    return pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(mapped))


def _alphanumeric_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    for first, last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
        table[first : last + 1] = 0x20
    return table


ALPHANUMERIC = _alphanumeric_table()


def split_alphanumeric(texts: pa.Array) -> Words:
    """Words of ASCII letters, digits and all other non-ASCII characters, with A-Z lower-cased."""
    return split_words(map_bytes(texts, ALPHANUMERIC))
