"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "riskledger") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on, no UI).

    Where Spark's own settings name no checkpoint folder, a new temporary one is used, which
    serves a single machine only.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if not _configured_root(spark) and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskledger-"))
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must outlive a lost executor (stream checkpoints, materialised
    intermediate tables, saved models) write below this folder. On a cluster it is a
    shared file system; it must be set by the deployment.
    """
    root = _configured_root(spark) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unique folder path below the shared checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "riskledger", kind, uuid.uuid4().hex)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job made itself, on whatever store it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def is_file(spark: SparkSession, name: str) -> bool:
    """Whether a path names a single file and not a folder, on whatever store it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(path) and system.getFileStatus(path).isFile()


def files_version(spark: SparkSession, files: list[str]) -> str:
    """Names, sizes and times of files, which change when their contents are written anew."""
    parts = []
    for name in sorted(files):
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
        parts.append(f"{name}:{status.getLen()}:{status.getModificationTime()}")
    return "|".join(parts)
