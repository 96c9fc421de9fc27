"""Token ids of whole texts for a vocabulary that never joins words over white space."""

from __future__ import annotations

import os
import zlib
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskledger.llm.token_counts import byte_symbols
from riskledger.llm.words import split_words, text_slices

END_ID = 1
BYTE_SYMBOLS = {byte: symbol for symbol, byte in byte_symbols().items()}
#: Word parts whose ids are kept; the store is emptied when it is full.
KEPT_PIECES = 150_000
PLAIN_WORD = regex.compile(r"(?!.*<\|)[!-~]+")
#: The vocabulary's own split rule, for lower-case printable ASCII.
PLAIN_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordEncoder:
    """Encodes each distinct word once; a text's ids are those of its words in a row."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.pieces: dict[str, list[int]] = {}

    def _piece(self, piece: str) -> list[int]:
        known = self.pieces.get(piece)
        if known is None:
            if len(self.pieces) >= KEPT_PIECES:
                self.pieces.clear()
            known = self.pieces[piece] = [token.id for token in self.model.tokenize(piece)]
        return known

    def _encode(self, word: str) -> list[int]:
        if word.isascii():
            if word.isalpha():
                return self._piece(word.lower())
            if PLAIN_WORD.fullmatch(word):
                return [token for piece in PLAIN_PIECE.findall(word.lower()) for token in self._piece(piece)]
        elif word.isalpha() and "Σ" not in word and is_normalized("NFC", word) and (lower := word.lower()).isalpha():
            return self._piece(lower.encode().decode("latin-1").translate(BYTE_SYMBOLS))
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts without nulls, each text ended by END_ID, and each text's end."""
        words = split_words(texts)
        ids, lengths = [], []
        for word in words.distinct.to_pylist():
            known = self._encode(word)
            ids += known
            lengths.append(len(known))
        ids.append(END_ID)
        lengths.append(1)
        sizes = np.array(lengths, np.int64)
        starts = np.cumsum(sizes) - sizes
        word_ends = np.cumsum(words.per_text())
        code = np.insert(words.code.astype(np.int64), word_ends, len(lengths) - 1)
        ends = np.cumsum(sizes[code])
        source = np.repeat(starts[code] - ends + sizes[code], sizes[code]) + np.arange(ends[-1] if len(ends) else 0)
        return np.array(ids, "<u4")[source], ends[word_ends + np.arange(len(word_ends))]


_encoders: dict[str, WordEncoder] = {}


def token_pieces(text: Column, size: int, tokenizer: str | None = None) -> Column:
    """Array of (length, crc32) for each piece of ``size`` tokens of a text; the last may be shorter.

    A null text counts as empty and has the end token alone. crc32 is that of the ids as
    little-endian 32-bit numbers. ``tokenizer`` is a file that every executor can read; by default
    ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """

    @F.arrow_udf("array<struct<length int, crc32 long>>")
    def pieces(texts: pa.Array) -> pa.Array:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        if path not in _encoders:
            _encoders[path] = WordEncoder(path)
        lengths, sums, counts = [], [], [0]
        for _, part in text_slices(texts):
            ids, ends = _encoders[path].encode(part)
            start = 0
            for end in ends.tolist():
                for at in range(start, end, size):
                    piece = ids[at : min(at + size, end)]
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece))
                counts.append(len(lengths))
                start = end
        rows = pa.StructArray.from_arrays(
            [pa.array(lengths, pa.int32()), pa.array(sums, pa.int64())], ["length", "crc32"]
        )
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), rows)

    return pieces(text)
