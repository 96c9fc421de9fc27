"""Text quality classifier: an additive model over features of a text's form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.additive_model import AdditiveModel, fit
from riskledger.llm.text_features import FEATURES, text_features


def train_quality_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", max_rows: int = 20_000
) -> AdditiveModel:
    """Fit a model on the texts of labelled documents.

    At most ``max_rows`` labelled keys are used, those with the smallest hashes; this bounds the
    fit however many labels there are. Rows with a null key or label are passed over.
    """
    chosen = (
        labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
        .select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("key"), "key", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        rows = text_features(column)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES), rows.ravel())

    # max_rows bounds the broadcast and what comes to the driver.
    sample = texts.join(F.broadcast(chosen), "key").select("label", features("text").alias("features")).toPandas()
    rows = np.array(sample["features"].tolist(), float).reshape(len(sample), len(FEATURES))
    return fit(rows, sample["label"].to_numpy(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Probability, from 0 to 1, that a text is good; null counts as an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts)))

    return score(text)
