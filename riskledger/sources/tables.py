"""Readers. Every reader applies an explicit schema; nothing is type-inferred.

Parquet is the default storage. CSV, text and JSON are accepted for interchange: the
transfer log as CSV with a header, account lists as CSV or one id per line, the rate
table as a JSON document with a ``rates`` map.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.functions.ids import strip_space
from riskledger.schemas import TRANSFER_COLUMNS, TRANSFER_SCHEMA

# Candidate names of the id column of an alert file, tried in this order.
ALERT_ID_COLUMNS = ["acct", "account", "acct_id", "id", "from_acct", "to_acct"]

_BOM = "\ufeff"


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lower = path.rstrip("/").lower()
    for ext, name in ((".csv", "csv"), (".json", "json"), (".txt", "text"), (".list", "text")):
        if lower.endswith(ext):
            return name
    return "parquet"


def _read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and every column as text; a byte-order mark on the header is dropped."""
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.toDF(*[c.lstrip(_BOM) for c in df.columns])


def read_transfers(spark: SparkSession, path: str, fmt: str | None = None, keep_nan: bool = False) -> DataFrame:
    """The raw transfer log with its fixed ten-column schema.

    Columns bind by name, never by position, and a missing column raises. Text codes
    stay text exactly as stored (leading zeros, case, spaces); NaN amounts become null
    unless ``keep_nan`` is set.
    """
    kind = _format_of(path, fmt)
    if kind == "csv":
        raw = _read_csv_text(spark, path)
    else:
        raw = spark.read.format(kind).load(path)
    missing = [c for c in TRANSFER_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"transfer log {path} lacks columns {missing}")
    return conform_transfers(raw, keep_nan)


def conform_transfers(raw: DataFrame, keep_nan: bool = False) -> DataFrame:
    """Select the ten columns by name and cast them to the fixed types.

    NaN amounts become null unless ``keep_nan`` is set, for jobs that pass rows on unchanged.
    """
    cols = []
    for field in TRANSFER_SCHEMA.fields:
        c = F.col(field.name)
        if field.name == "txn_amt":
            c = c.cast("double")
            c = c if keep_nan else F.nanvl(c, F.lit(None).cast("double"))
        elif isinstance(field.dataType, T.IntegerType):
            c = c.cast("int")
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def read_account_list(spark: SparkSession, path: str | None, fmt: str | None = None) -> DataFrame:
    """A list of account ids as one ``acct`` column, one row per stored row (not deduplicated).

    Text files hold one id per line, stripped, blank lines dropped. Tables use column
    ``acct``, else their first column. A missing path raises.
    """
    if not path:
        raise ValueError("an account list path is required")
    kind = _format_of(path, fmt)
    if kind == "text":
        lines = spark.read.text(path).select(strip_space(F.col("value")).alias("acct"))
        return lines.where(F.col("acct") != "")
    df = _read_csv_text(spark, path) if kind == "csv" else spark.read.format(kind).load(path)
    col = "acct" if "acct" in df.columns else df.columns[0]
    return df.select(F.col(col).cast("string").alias("acct"))


def read_alerts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Flagged accounts as ``acct`` (plus ``event_date`` when present), rows as stored.

    The id column is the first present of acct, account, acct_id, id, from_acct,
    to_acct, else the first column.
    """
    kind = _format_of(path, fmt)
    df = _read_csv_text(spark, path) if kind == "csv" else spark.read.format(kind).load(path)
    return conform_alerts(df)


def conform_alerts(df: DataFrame) -> DataFrame:
    col = next((c for c in ALERT_ID_COLUMNS if c in df.columns), df.columns[0])
    cols = [F.col(col).cast("string").alias("acct")]
    if "event_date" in df.columns and col != "event_date":
        cols.append(F.col("event_date").cast("int").alias("event_date"))
    return df.select(*cols)


_FX_JSON_SCHEMA = T.StructType(
    [
        T.StructField("base_currency", T.StringType()),
        T.StructField(
            "rates",
            T.MapType(
                T.StringType(),
                T.StructType([T.StructField("unit", T.StringType()), T.StructField("twd", T.DoubleType())]),
            ),
        ),
    ]
)


def read_fx_rates(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The exchange-rate table as (currency, unit, twd).

    Parquet or CSV tables are read by column name. A JSON document holding a
    ``rates`` map of currency to {unit, twd} is exploded into the same rows.
    """
    kind = _format_of(path, fmt)
    if kind == "json":
        doc = spark.read.schema(_FX_JSON_SCHEMA).option("multiLine", True).json(path)
        return doc.select(F.explode("rates").alias("currency", "rate")).select(
            "currency", F.col("rate.unit").alias("unit"), F.col("rate.twd").alias("twd")
        )
    df = _read_csv_text(spark, path) if kind == "csv" else spark.read.format(kind).load(path)
    return df.select(
        F.col("currency").cast("string"), F.col("unit").cast("string"), F.col("twd").cast("double")
    )


FEATURE_SPEC_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.StringType()),
        T.StructField(
            "features",
            T.StructType(
                [
                    T.StructField("numeric", T.ArrayType(T.StringType())),
                    T.StructField("categorical", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField("label", T.StringType()),
        T.StructField("id_cols", T.ArrayType(T.StringType())),
        T.StructField("drop", T.ArrayType(T.StringType())),
    ]
)


def read_feature_spec(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Feature specs, one row per named spec. A JSON file holds one spec (named by its file)."""
    kind = _format_of(path, fmt)
    if kind == "json":
        doc = spark.read.schema(FEATURE_SPEC_SCHEMA).option("multiLine", True).json(path)
        name = os.path.splitext(os.path.basename(path.rstrip("/")))[0]
        return doc.withColumn("spec_id", F.coalesce(F.col("spec_id"), F.lit(name))).select(
            *FEATURE_SPEC_SCHEMA.fieldNames()
        )
    return spark.read.format(kind).load(path).select(*FEATURE_SPEC_SCHEMA.fieldNames())


def feature_types() -> dict[str, str]:
    """Spark types of the account feature table's columns."""
    from riskledger.schemas import COUNT_FEATURES, FEATURE_COLUMNS

    types = {"acct": "string", "label": "int"}
    for c in FEATURE_COLUMNS:
        types[c] = "bigint" if c in COUNT_FEATURES else ("string" if c == "channel_type_mode" else "double")
    return types


def read_features(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """A stored account feature table. CSV columns are read as text and cast to the
    feature types by name (so '03' stays a channel code and counts are integers);
    columns the table does not know are kept as they are."""
    kind = _format_of(path, fmt)
    if kind != "csv":
        return spark.read.format(kind).load(path)
    raw = _read_csv_text(spark, path)
    types = feature_types()
    return raw.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in raw.columns])


class Tables:
    """The standard tables of one data folder, each stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def transfers(self) -> DataFrame:
        return read_transfers(self.spark, self.path("transfers"))

    def raw_transfers(self) -> DataFrame:
        """The log exactly as stored, NaN amounts included."""
        return read_transfers(self.spark, self.path("transfers"), keep_nan=True)

    def recent_transfers(self) -> DataFrame:
        """The delivery that follows the log; no row is in both."""
        return read_transfers(self.spark, self.path("recent_transfers"))

    def whole_log(self) -> DataFrame:
        return self.transfers().unionByName(self.recent_transfers())

    def alerts(self) -> DataFrame:
        return read_alerts(self.spark, self.path("alerts"))

    def predict_accounts(self) -> DataFrame:
        return read_account_list(self.spark, self.path("predict_accounts"))

    def fx_rates(self) -> DataFrame:
        return read_fx_rates(self.spark, self.path("fx_rates"))

    def feature_spec(self) -> DataFrame:
        return read_feature_spec(self.spark, self.path("feature_spec"))

    def account_scores(self) -> DataFrame:
        return self.spark.read.parquet(self.path("account_scores")).select(
            F.col("run_id").cast("string"), F.col("acct").cast("string"), F.col("prob").cast("double")
        )
