"""Feature specs: which columns feed the model, in which role and order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_specs(specs: DataFrame, table_columns: list[str]) -> DataFrame:
    """One row per (spec, position) with the column name and its role.

    Per spec, after removing the drop names from the table's columns: the id columns
    that are present ('id'), then the numeric features ('numeric'), the categorical
    features ('categorical'), each in listed order, then the label ('label') when
    present. Null lists count as empty. Evaluating the result fails for a spec whose
    numeric or categorical feature is absent or dropped.
    """
    table = F.array(*[F.lit(c) for c in table_columns])
    empty = F.array().cast("array<string>")
    drop = F.coalesce(F.col("drop"), empty)
    kept = F.array_except(table, drop)
    ids = F.filter(F.coalesce(F.col("id_cols"), empty), lambda c: F.array_contains(kept, c))
    numeric = F.coalesce(F.col("features.numeric"), empty)
    categorical = F.coalesce(F.col("features.categorical"), empty)
    label = F.when(F.array_contains(kept, F.col("label")), F.array(F.col("label"))).otherwise(empty)

    def tagged(names, role):
        return F.transform(names, lambda c: F.struct(c.alias("column_name"), F.lit(role).alias("role")))

    missing = F.filter(F.concat(numeric, categorical), lambda c: ~F.array_contains(kept, c))
    entries = F.concat(
        tagged(ids, "id"), tagged(numeric, "numeric"), tagged(categorical, "categorical"), tagged(label, "label")
    )
    checked = F.when(F.size(missing) == 0, entries).otherwise(
        F.raise_error(F.concat(F.lit("feature spec "), F.col("spec_id"), F.lit(" names absent or dropped features: "),
                               F.array_join(missing, ", "))).cast("array<struct<column_name:string,role:string>>")
    )
    exploded = specs.select("spec_id", F.posexplode(checked).alias("pos", "entry"))
    return exploded.select(
        "spec_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("entry.column_name").alias("column_name"),
        F.col("entry.role").alias("role"),
    )
