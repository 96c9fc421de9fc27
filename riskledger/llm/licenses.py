"""Licence scan: templates found through the positions of their rarest words.

Every licence template and short phrase is a row of words. Its two rarest words, by how many
templates hold them, are looked up in a text; where both stand at their relative places, the
template is laid over the text there. It counts if all words of its key phrase are in place.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskledger.llm.words import Words, split_alphanumeric, text_slices


@dataclass(frozen=True)
class Template:
    """``text`` in lower-case words; ``key`` is the part that must be found word for word."""

    label: str
    text: str
    key: str
    is_phrase: bool = False


def phrase(label: str, text: str) -> Template:
    return Template(label, text, text, True)


PHRASES = [
    phrase("cc-by", "cc by"),
    phrase("gpl", "general public license"),
    phrase("reserved", "all rights reserved"),
]

#: Opening or naming sentences of common licences.
LICENSES = [
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("mit", "released under the mit license", "mit license"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge",
    ),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    Template("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "mpl-2.0",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee",
        "permission to use copy modify",
    ),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]


class LicenseIndex:
    """Postings of the rarest words of each template."""

    def __init__(self, templates: list[Template]):
        self.templates = templates
        self.words = [t.text.split() for t in templates]
        held = Counter(word for words in self.words for word in set(words))
        self.number = {word: i for i, word in enumerate(sorted(held))}
        self.vocabulary = pa.array(list(self.number), pa.large_string())
        self.anchors, self.key_places = [], []
        for template, words in zip(templates, self.words):
            rarity = [math.log(len(templates) / held[word]) for word in words]
            key = template.key.split()
            start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
            self.key_places.append(range(start, start + len(key)))
            # Only words of the key phrase are sure to stand in every text that counts.
            self.anchors.append(sorted(self.key_places[-1], key=lambda at: (-rarity[at], at))[:2])

    def scan(self, words: Words) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each template found: its number, the words it starts at, and its share in place."""
        if not len(words.distinct):
            return []
        known = pc.fill_null(pc.index_in(words.distinct, self.vocabulary), -1).to_numpy(zero_copy_only=False)
        license_word = known[words.code]
        places = np.flatnonzero(license_word >= 0)
        places = places[np.argsort(license_word[places], kind="stable")]
        bounds = np.searchsorted(license_word[places], np.arange(len(self.number) + 1))
        found = []
        for at, texts in enumerate(self.words):
            numbers = [self.number[word] for word in texts]
            first, *others = self.anchors[at]
            starts = places[bounds[numbers[first]] : bounds[numbers[first] + 1]] - first
            for place in others:
                postings = places[bounds[numbers[place]] : bounds[numbers[place] + 1]] - place
                starts = np.intersect1d(starts, postings, assume_unique=True)
            key = self.key_places[at]
            starts = starts[(starts + key[0] >= 0) & (starts + key[-1] < len(words.code))]
            starts = starts[words.text[starts + key[0]] == words.text[starts + key[-1]]]
            for place in key:
                starts = starts[license_word[starts + place] == numbers[place]]
            if len(starts):
                owner = words.text[starts + key[0]]
                in_place = np.zeros(len(starts))
                for place, number in enumerate(numbers):
                    here = np.clip(starts + place, 0, len(words.code) - 1)
                    in_place += (license_word[here] == number) & (words.text[here] == owner) & (here == starts + place)
                found.append((at, starts, in_place / len(numbers)))
        return found


def license_scan(text: Column, phrases: list[Template] | None = None, licenses: list[Template] | None = None) -> Column:
    """Struct of what a text says about its licence; null counts as an empty text.

    n_words; n_base, the places where a phrase stands; first_word and last_word, the smallest
    and largest of their first words, from 0, or null; base_labels of the phrases and labels of
    phrases and licences, distinct, sorted and joined by commas; score, the largest share of a
    template's words found in place (0 without any). A licence counts wherever its key phrase stands.
    """
    index = LicenseIndex((PHRASES if phrases is None else phrases) + (LICENSES if licenses is None else licenses))

    @F.arrow_udf(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    def scan(texts: pa.Array) -> pa.Array:
        n_words, n_base = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        first, last = np.full(len(texts), np.iinfo(np.int64).max), np.full(len(texts), -1)
        score = np.zeros(len(texts))
        base_labels: dict[int, set[str]] = {}
        labels: dict[int, set[str]] = {}
        for row, part in text_slices(texts):
            words = split_alphanumeric(part)
            per_text = words.per_text()
            n_words[row : row + len(part)] = per_text
            begins = np.cumsum(per_text) - per_text
            for at, starts, shares in index.scan(words):
                template = index.templates[at]
                owner = words.text[starts + index.key_places[at][0]]
                np.maximum.at(score, row + owner, shares)
                if template.is_phrase:
                    np.add.at(n_base, row + owner, 1)
                    np.minimum.at(first, row + owner, starts - begins[owner])
                    np.maximum.at(last, row + owner, starts - begins[owner])
                for one in np.unique(owner).tolist():
                    labels.setdefault(row + one, set()).add(template.label)
                    if template.is_phrase:
                        base_labels.setdefault(row + one, set()).add(template.label)
        none = n_base == 0
        joined = [pa.array([",".join(sorted(x.get(i, ()))) for i in range(len(texts))], pa.string()) for x in (base_labels, labels)]
        return pa.StructArray.from_arrays(
            [pa.array(n_words), pa.array(n_base), pa.array(first, mask=none), pa.array(last, mask=none), *joined, pa.array(score)],
            ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
        )

    return scan(text)
