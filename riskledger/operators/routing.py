"""Routing of transfers by whether each end is on the alert list, after id cleaning."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions.ids import clean_id
from riskledger.schemas import ROUTES, TRANSFER_COLUMNS


def clean_alert_ids(alerts: DataFrame, warn: bool = True) -> DataFrame:
    """Distinct non-empty cleaned alert ids, as ``acct``.

    With ``warn`` a warning is raised when the list is empty, which usually means the
    id column was misnamed or the file was mis-encoded.
    """
    ids = alerts.select(clean_id(F.col("acct")).alias("acct")).where(F.col("acct") != "").distinct()
    if warn and ids.limit(1).count() == 0:
        warnings.warn("the cleaned alert list is empty; no transfer will match", stacklevel=2)
    return ids


def route_column(from_flagged: str, to_flagged: str):
    f = F.coalesce(F.col(from_flagged), F.lit(False))
    t = F.coalesce(F.col(to_flagged), F.lit(False))
    return (
        F.when(f & t, F.lit(ROUTES[0]))
        .when(f, F.lit(ROUTES[1]))
        .when(t, F.lit(ROUTES[2]))
        .otherwise(F.lit(ROUTES[3]))
    )


def route_by_alert(txns: DataFrame, flagged_ids: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleans both ids and adds ``route``: both, from_only, to_only or neither.

    ``flagged_ids`` are already-cleaned distinct ids (see ``clean_alert_ids``).
    ``keep`` selects the output columns (default: the ten log columns).
    """
    keep = TRANSFER_COLUMNS if keep is None else keep
    ids = flagged_ids.select(F.col("acct").alias("_flag_id"))
    cleaned = txns.withColumn("from_acct", clean_id(F.col("from_acct"))).withColumn(
        "to_acct", clean_id(F.col("to_acct"))
    )
    with_from = cleaned.join(
        ids.withColumn("_from_in", F.lit(True)), F.col("from_acct") == F.col("_flag_id"), "left"
    ).drop("_flag_id")
    with_to = with_from.join(
        ids.withColumn("_to_in", F.lit(True)), F.col("to_acct") == F.col("_flag_id"), "left"
    ).drop("_flag_id")
    return with_to.select(*keep, route_column("_from_in", "_to_in").alias("route"))


def route_counts(routed: DataFrame) -> DataFrame:
    """Rows per route, zeros included, and 'total'; evaluating it fails if they do not add up."""
    counts = routed.agg(
        *[F.count_if(F.col("route") == r).alias(r) for r in ROUTES], F.count(F.lit(1)).alias("total")
    )
    parts = sum((F.col(r) for r in ROUTES[1:]), F.col(ROUTES[0]))
    checked = counts.withColumn(
        "total",
        F.when(parts == F.col("total"), F.col("total")).otherwise(
            F.raise_error(F.lit("route counts do not add up to the number of transfers")).cast("long")
        ),
    )
    names = ROUTES + ["total"]
    stack = "stack({}, {}) as (route, rows)".format(
        len(names), ", ".join(f"'{n}', `{n}`" for n in names)
    )
    return checked.selectExpr(stack)
