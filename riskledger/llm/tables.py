"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.session import checkpoint_root, fresh_folder


def saved(frame: DataFrame) -> DataFrame:
    """Write a frame once to the shared checkpoint folder and go on from there."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Like saved, as a Parquet table, which is smaller; it stays for the result to read."""
    folder = fresh_folder(frame.sparkSession, f"corpus/{name}")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
