"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.mixing import estimate_tokens, mix_sources
from riskledger.llm.packing import document_pieces, pack_pieces
from riskledger.llm.quality import quality_score, train_quality_model
from riskledger.llm.queries import GOOD_SCORE
from riskledger.llm.repetition import repetition
from riskledger.llm.simhash import drop_near_copies
from riskledger.llm.tables import table
from riskledger.session import fresh_folder, remove_folder


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop very short texts and texts that repeat themselves."""
    return docs.filter(repetition(F.col("text"))["kept"])


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that a model learned from the labelled documents scores as poor."""
    model = train_quality_model(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return docs.filter(quality_score(F.col("text"), model) >= GOOD_SCORE)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return drop_near_copies(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, so that large ones weigh less; none is dropped."""
    return mix_sources(docs, estimate_tokens(F.col("text"))).select(*docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_pieces(document_pieces(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table documents.

    Each stage's result is written to the shared checkpoint folder and read again by the next,
    after which it is removed; the last one's stays for the caller.
    """
    docs, before = table(spark, folder, "documents"), None
    for name, stage in STAGES:
        written = fresh_folder(spark, f"corpus/{name}")
        stage(spark, docs, folder).write.parquet(written)
        if before:
            remove_folder(spark, before)
        docs, before = spark.read.parquet(written), written
    return docs
