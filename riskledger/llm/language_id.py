"""Language of texts by the nearest centroid of n-gram vectors.

A text's vector holds the weight of every letter n-gram: its damped count times its inverse document
frequency among the training texts, scaled to length one. Each language has several centroids, one
for each cluster of its texts. A text gets the language of the centroid with the greatest
cosine, and counts as unfamiliar if it lies farther from it than nearly all texts it was made from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams are runs of this many UTF-8 bytes within and around words, hashed to so many places.
GRAM_BYTES = 3
WIDTH = 4096
TEXTS_AT_ONCE = 256
BYTES_AT_ONCE = 1 << 20
CLUSTER_ROUNDS = 10

#: A text is unfamiliar if it lies farther from its centroid than all but this share of the fitted ones.
UNFAMILIAR_SHARE = 0.005


def letters_of(text: Column) -> Column:
    """The text's words in lower case, with one space around each; null if it has no letter."""
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")
    return F.when(text.rlike(r"\p{L}"), F.concat(F.lit(" "), F.trim(words), F.lit(" ")))


def _gram_counts(texts: pa.Array) -> np.ndarray:
    """How often each place of n-grams occurs in each of a few texts.

    Bytes are taken a stretch at a time, so that a very long text needs no more memory.
    """
    _, offsets, data = pa.concat_arrays([texts.cast(pa.large_string()), pa.array([" "], pa.large_string())]).buffers()
    bounds = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
    letters = np.frombuffer(data, np.uint8)
    counts = np.zeros(len(texts) * WIDTH, np.int64)
    for start in range(0, int(bounds[-1]), BYTES_AT_ONCE):
        stop = min(start + BYTES_AT_ONCE, int(bounds[-1]) - GRAM_BYTES + 1)
        places = np.arange(start, stop)
        gram = np.zeros(len(places), np.uint32)
        for ahead in range(GRAM_BYTES):
            gram = gram << np.uint32(8) | letters[start + ahead : stop + ahead]
        text = np.searchsorted(bounds, places, "right") - 1
        whole = places + GRAM_BYTES <= bounds[text + 1]
        hashed = (gram * np.uint32(2654435761)) >> np.uint32(32 - WIDTH.bit_length() + 1)
        counts += np.bincount(text[whole] * WIDTH + hashed[whole], minlength=len(counts))
    return counts.reshape(len(texts), WIDTH)


def _count_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        yield _gram_counts(texts.slice(first, TEXTS_AT_ONCE))


def _unit_vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


@dataclass
class LanguageModel:
    """Centroids of length one, each with its language and the least cosine of a familiar text."""

    rarity: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(WIDTH, np.int64)
    for batch in batches:
        for counts in _count_batches(batch["letters"]):
            found += np.count_nonzero(counts, axis=0)
    yield pa.RecordBatch.from_pydict({"place": np.arange(WIDTH), "texts": found})


def cluster(vectors: np.ndarray, clusters: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of vectors of length one by their cosines, and the centroid of each vector.

    Starts from vectors that lie far from those chosen before. Equal vectors make one centroid.
    """
    centroids = vectors[:1]
    nearest = vectors @ centroids[0]
    while len(centroids) < clusters and nearest.min() < 1 - 1e-9:
        chance = np.maximum(1 - nearest, 0)
        picked = np.random.default_rng([seed, len(centroids)]).choice(len(vectors), p=chance / chance.sum())
        centroids = np.vstack([centroids, vectors[picked]])
        nearest = np.maximum(nearest, vectors @ vectors[picked])
    for _ in range(CLUSTER_ROUNDS):
        member = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[member == i].sum(0) for i in np.unique(member)])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids, (vectors @ centroids.T).argmax(1)


def train_language_model(
    docs: DataFrame,
    language: str = "lang",
    text: str = "text",
    key: str = "doc_id",
    clusters: int = 4,
    max_fit_texts: int = 2000,
) -> LanguageModel:
    """Learn centroids from the rows that have a language and a text with a letter.

    Frequencies of n-grams are taken over all these rows. Centroids are made from at most
    ``max_fit_texts`` texts of each language, those whose keys have the smallest hashes. Languages are
    taken to be few, as all centroids together go to every task. Without any row to learn from,
    the model knows no language.
    """
    known = docs.select(
        F.col(language).alias("language"), F.xxhash64(F.col(key).cast("string")).alias("draw"), letters_of(F.col(text)).alias("letters")
    ).filter("language is not null and letters is not null")
    parts = known.select("letters").mapInArrow(_document_frequencies, "place long, texts long")
    found = parts.groupBy("place").agg(F.sum("texts")).orderBy("place").toArrow().column(1).to_numpy()
    sizes = known.groupBy("language").agg(F.count(F.lit(1)).alias("texts"))
    n_texts = sizes.agg(F.sum("texts")).first()[0]
    if not n_texts:
        return LanguageModel(np.zeros(WIDTH), [], np.zeros((0, WIDTH)), np.zeros(0))
    rarity = np.log((1 + n_texts) / (1 + found)) + 1

    def centroids(texts: pa.Table) -> pa.Table:
        letters = texts["letters"].combine_chunks()
        vectors = np.concatenate([_unit_vectors(counts, rarity) for counts in _count_batches(letters)])
        made, member = cluster(vectors, clusters)
        own = np.einsum("ij,ij->i", vectors, made[member])
        least = [float(np.quantile(own[member == i], UNFAMILIAR_SHARE)) if (member == i).any() else 1.0 for i in range(len(made))]
        names = pa.repeat(texts["language"][0], len(made))
        return pa.table([names, pa.array(made.tolist()), pa.array(least)], ["language", "centroid", "least"])

    # A rough draw first: only about twice the texts that are needed are put in order.
    share = F.pmod("draw", F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = known.join(F.broadcast(sizes), "language").filter(share * F.col("texts") < 2 * max_fit_texts + 50)
    in_order = Window.partitionBy("language").orderBy("draw", "letters")
    drawn = drawn.withColumn("place", F.row_number().over(in_order)).filter(F.col("place") <= max_fit_texts)
    fitted = drawn.select("language", "letters").groupBy("language").applyInArrow(
        centroids, "language string, centroid array<double>, least double"
    )
    rows = sorted(fitted.collect(), key=lambda row: (row["language"], row["centroid"]))
    return LanguageModel(
        rarity, [row["language"] for row in rows], np.array([row["centroid"] for row in rows]), np.array([row["least"] for row in rows])
    )


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct of language, score and is_familiar for each text.

    ``score`` is the cosine to the nearest centroid, from 0 to 1. A null text, one without a letter, or
    any text under a model without languages has a null language, score 0 and is not familiar.
    """

    @F.arrow_udf("struct<language string, score double, is_familiar boolean>")
    def nearest(letters: pa.Array) -> pa.Array:
        known = np.array(letters.is_valid()) & bool(model.languages)
        scores, places = np.zeros(len(letters)), np.zeros(len(letters), np.int64)
        rows = np.flatnonzero(known)
        if len(rows):
            parts = [_unit_vectors(c, model.rarity) @ model.centroids.T for c in _count_batches(letters.take(pa.array(rows)))]
            cosines = np.concatenate(parts)
            places[rows] = cosines.argmax(1)
            scores[rows] = np.clip(cosines.max(1), 0, 1)
        languages = pa.array(model.languages or [""]).take(pa.array(places, mask=~known))
        familiar = known & (scores >= np.append(model.least, 0)[places])
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores), pa.array(familiar)], ["language", "score", "is_familiar"]
        )

    return nearest(letters_of(text))
