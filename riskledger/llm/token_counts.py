"""Token counts of a byte-level BPE vocabulary, without making token ids.

Each piece that the vocabulary's split rule cuts from a text starts as one symbol for each
byte. A heap holds the adjacent pairs that have a merge rank, a linked list the symbols that
are left. Popping the lowest rank again and again gives every merge; the count of tokens is the
count of bytes minus the merges.
"""

from __future__ import annotations

import heapq
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskledger.llm.words import text_slices

#: Unicode white space, as the split rule sees it.
SPACE = r"\t-\r \x85\xa0  -     　"
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: A space before a visible character always starts a piece, so texts can be cut there.
CUT = regex.compile(rf" (?=[^{SPACE}])")
#: Counts kept for pieces seen before; the store is emptied when it is full.
KEPT_COUNTS = 300_000


def byte_symbols() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as themselves, and the other
    bytes, in order, as the characters from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class MergeCounter:
    """Counts tokens by the merge list and the added special tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        number = {}
        for symbol, byte in byte_symbols().items():
            number[symbol] = byte
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        for left, right in pairs:
            number.setdefault(left + right, len(number))
        self.width = len(number)
        # A pair's value holds its rank and, below it, the number of the merged symbol.
        self.merges: dict[int, int] = {}
        for rank, (left, right) in enumerate(pairs):
            value = rank * self.width + number[left + right]
            self.merges.setdefault(number[left] * self.width + number[right], value)
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.pieces: dict[str, int] = {}

    def count_piece(self, piece: str) -> int:
        """Tokens of one piece: its bytes minus the merges that apply."""
        symbols = list(piece.encode("utf-8", "surrogatepass"))
        count = end = len(symbols)
        width, merges = self.width, self.merges
        heap = []
        for at in range(end - 1):
            value = merges.get(symbols[at] * width + symbols[at + 1])
            if value is not None:
                heap.append((value, at))
        heapq.heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            value, at = heapq.heappop(heap)
            right = after[at]
            if right >= end or symbols[at] < 0 or merges.get(symbols[at] * width + symbols[right]) != value:
                continue  # one of the two has been merged meanwhile
            symbols[at], symbols[right] = value % width, -1
            count -= 1
            following = after[at] = after[right]
            if following < end:
                before[following] = at
                value = merges.get(symbols[at] * width + symbols[following])
                if value is not None:
                    heapq.heappush(heap, (value, at))
            if at and before[at] >= 0:
                value = merges.get(symbols[before[at]] * width + symbols[at])
                if value is not None:
                    heapq.heappush(heap, (value, before[at]))
        return count

    def count_run(self, run: str) -> int:
        """Tokens of text between two places where a piece surely starts."""
        total = 0
        for piece in PIECE.findall(run):
            count = self.pieces.get(piece)
            if count is None:
                count = self.count_piece(piece)
                if len(piece) < 64:
                    if len(self.pieces) >= KEPT_COUNTS:
                        self.pieces.clear()
                    self.pieces[piece] = count
            total += count
        return total

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text; an occurrence of a special token is one token."""
        counts = np.zeros(len(texts), np.int64)
        for first, part in text_slices(texts):
            runs, owner = [], []
            for at, text in enumerate(part.to_pylist(), first):
                plain = [text]
                if self.special and self.special.search(text):
                    plain = self.special.split(text)
                    counts[at] += len(plain) - 1
                for text in plain:
                    start, *others = CUT.split(text)
                    runs.append(start)
                    runs.extend([" " + run for run in others])
                    owner.append((at, 1 + len(others)))
            coded = pa.array(runs, pa.large_string()).dictionary_encode()
            tokens = np.array([self.count_run(run) for run in coded.dictionary.to_pylist()], np.int64)
            owners = np.array(owner)
            starts = np.cumsum(owners[:, 1]) - owners[:, 1]
            per_plain = np.add.reduceat(tokens[coded.indices.to_numpy()], starts)
            np.add.at(counts, owners[:, 0], per_plain)
        return counts


_counters: dict[str, MergeCounter] = {}


def token_counts(text: Column, tokenizer: str | None = None) -> Column:
    """Struct of n_bytes (UTF-8) and n_tokens for a text column; null counts as empty.

    ``tokenizer`` is a byte-level BPE file that every executor can read; by default
    ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """

    @F.arrow_udf("n_bytes long, n_tokens long")
    def count(texts: pa.Array) -> pa.Array:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        if path not in _counters:
            _counters[path] = MergeCounter(path)
        n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
        n_tokens = pa.array(_counters[path].count_texts(texts))
        return pa.StructArray.from_arrays([n_bytes, n_tokens], ["n_bytes", "n_tokens"])

    return count(text)
