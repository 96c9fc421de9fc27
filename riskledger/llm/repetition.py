"""Quality rules on repetition inside a text, from a suffix array over its words.

The suffix array is built for many texts at once by prefix doubling; suffixes of different texts
never compare as equal. Longest common prefixes of neighbours then give, for each word, the
longest repeated run of words that starts there. The union of these runs is the repeated part of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskledger.llm.words import Words, split_words, text_slices

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW = 3
SYMBOLS = r"[#*$%&|<>]"


def repeat_lengths(code: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run from there that occurs twice in its text.

    ``text`` is the ascending number of each word's text. Takes about 100 bytes a word.
    """
    n = len(code)
    if not n:
        return np.zeros(0, np.int64)
    last_of_text = np.searchsorted(text, text, "right")
    key = text.astype(np.int64) * (int(code.max()) + 1) + code
    rank, is_open = _ranked(key, np.zeros(n, np.int64), 0)
    levels, size = [rank.astype(np.int32)], 1
    places = np.flatnonzero(is_open)
    while len(places):
        following = places + size
        inside = following < last_of_text[places]
        second = np.where(inside, rank[np.where(inside, following, 0)] + 1, 0)
        new, is_open = _ranked(rank[places] * (n + 1) + second, rank[places], None)
        rank = rank.copy()
        rank[places] = new
        levels.append(rank.astype(np.int32))
        places, size = places[is_open], size * 2

    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n - 1, np.int64)
    pairs = np.flatnonzero(levels[0][left] == levels[0][right])
    for level in range(len(levels) - 1, -1, -1):
        a, b = left[pairs], right[pairs]
        inside = (a < n) & (b < n)
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        equal = pairs[inside & (levels[level][a] == levels[level][b]) & (a != b)]
        left[equal] += 1 << level
        right[equal] += 1 << level
        common[equal] += 1 << level
    longest = np.zeros(n, np.int64)
    longest[suffixes[1:]] = common
    longest[suffixes[:-1]] = np.maximum(longest[suffixes[:-1]], common)
    return longest


def _ranked(key: np.ndarray, before: np.ndarray, start: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ranks by key inside the groups of equal earlier rank, and whether a rank is shared.

    A rank is the place of its group's first suffix in the suffix array.
    """
    order = np.argsort(key, kind="stable")
    ordered, earlier = key[order], before[order]
    at = np.arange(len(key))
    is_first = np.append(True, ordered[1:] != ordered[:-1])
    first = np.maximum.accumulate(np.where(is_first, at, 0))
    group = np.maximum.accumulate(np.where(np.append(True, earlier[1:] != earlier[:-1]), at, 0))
    shared = ~(is_first & np.append(is_first[1:], True))
    rank, is_open = np.empty(len(key), np.int64), np.empty(len(key), bool)
    rank[order] = earlier + first - group
    is_open[order] = shared
    return rank, is_open


def covered(lengths: np.ndarray, least: int, span: int | None = None) -> np.ndarray:
    """Words inside runs of at least ``least`` words; with ``span``, runs count as that long."""
    at = np.arange(len(lengths))
    ends = np.where(lengths >= least, at + (lengths if span is None else span), 0)
    return np.maximum.accumulate(ends) > at if len(at) else np.zeros(0, bool)


def _duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    coded = lines.flatten().dictionary_encode()
    has_word = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    code = coded.indices.to_numpy()
    owner, code = owner[has_word[code]], code[has_word[code]]
    distinct = np.unique(owner * np.int64(len(has_word) + 1) + code) // (len(has_word) + 1)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def repetition(text: Column, least_run: int = 8, max_covered: float = 0.4, max_longest: int = 200) -> Column:
    """Struct of repetition figures for a text column and the verdict kept.

    Words are runs without ASCII white space, compared exactly; null has none. n_words;
    word_chars, code points in words; n_symbols, characters that mark up rather than tell;
    n_dup_lines, lines with a word equal to an earlier line; n_repeat_words, words in 3-word
    windows found twice or more; base_failed, under 50 words or over half of them in such
    windows; repeated_share, the share of words in repeated runs of ``least_run`` words or more;
    longest_repeat, the longest run that occurs twice. Kept are texts that do not fail and stay
    within ``max_covered`` and ``max_longest``.
    """

    @F.arrow_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " repeated_share double, longest_repeat long, base_failed boolean, kept boolean"
    )
    def figures(texts: pa.Array) -> pa.Array:
        parts = [_figures(part, least_run, max_covered, max_longest) for _, part in text_slices(texts)]
        return pa.concat_arrays(parts or [_figures(pa.array([], pa.large_string()), least_run, max_covered, max_longest)])

    return figures(text)


def _figures(texts: pa.Array, least_run: int, max_covered: float, max_longest: int) -> pa.Array:
    words: Words = split_words(texts)
    lengths = repeat_lengths(words.code, words.text)
    n_words = words.per_text()
    chars = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)
    n_repeat = words.per_text(covered(lengths, WINDOW, WINDOW)).astype(np.int64)
    share = words.per_text(covered(lengths, least_run)) / np.maximum(n_words, 1)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.text, lengths)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    kept = ~failed & (share <= max_covered) & (longest <= max_longest)
    columns = {
        "n_words": n_words,
        "word_chars": words.per_text(chars[words.code]).astype(np.int64),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
        "n_dup_lines": _duplicate_lines(texts),
        "n_repeat_words": n_repeat,
        "repeated_share": share,
        "longest_repeat": longest,
        "base_failed": failed,
        "kept": kept,
    }
    return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))
