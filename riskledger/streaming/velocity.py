"""Alerts for accounts that send unusually many transfers within an hour, kept right as transfers stream in.

The state lies in tables below one folder, each with packed ids and a part for every batch (``batch=<id>``):

* ``sent``: transfers per account and second, as counted in that batch;
* ``busy``: moments at which an account had sent at least five transfers within an hour;
* ``alerts``: all alerts of the accounts that had new busy moments in that batch.

Transfers are only ever added, so a busy moment stays busy and its count can only grow. Alerts can be
disproved by late rows, so the newest batch of an account replaces its earlier alerts. A batch that is
replayed after a failure replaces its own parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskledger.functions.codes import second_of_day
from riskledger.functions.ids import packed_id, unpacked_id

HOUR, DAY = 3_600, 86_400
#: Transfers within an hour that make an account's moment busy.
BUSY_COUNT = 5

_SENT = "acct binary, moment long, sent long, batch long"
_BUSY = "acct binary, moment long, hour_count long, batch long"
_ALERTS = _BUSY


def velocity_alerts_to(txn_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> int:
    """Bring the alerts below ``out_dir`` up to date with a transfer stream; returns the number of batches run now.

    Transfers without an account, a day or a valid time are left out.
    """
    moment = F.col("txn_date").cast("long") * DAY + second_of_day(F.col("txn_time"))
    sent = txn_stream.select(packed_id(F.col("from_acct")).alias("acct"), moment.alias("moment")).dropna()
    batches: list[int] = []

    def update(rows: DataFrame, batch_id: int) -> None:
        _update(rows, out_dir, batch_id)
        batches.append(batch_id)

    query = (
        sent.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(update).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return len(batches)


def current_velocity_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that hold after all batches so far: acct, moment (in seconds since day 0) and hour_count."""
    alerts = spark.read.schema(_ALERTS).parquet(f"{out_dir}/alerts")
    newest = alerts.groupBy("acct").agg(F.max("batch").alias("batch"))
    return alerts.join(newest, ["acct", "batch"]).select(unpacked_id(F.col("acct")).alias("acct"), "moment", "hour_count")


def _update(rows: DataFrame, out_dir: str, batch_id: int) -> None:
    spark = rows.sparkSession

    def stored(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{out_dir}/{name}").where(F.col("batch") <= batch_id)

    def store(name: str, part: DataFrame) -> None:
        part.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")

    # In order of time, so that later batches read only the files and row groups near their own days.
    counted = rows.groupBy("acct", "moment").agg(F.count(F.lit(1)).alias("sent"))
    store("sent", counted.repartitionByRange("moment", "acct").sortWithinPartitions("moment"))
    sent = stored("sent", _SENT)
    new = sent.where(F.col("batch") == batch_id)
    first, last = new.agg(F.min("moment"), F.max("moment")).first()
    near = sent.where(F.col("moment").between(first - 2 * HOUR, last + 2 * HOUR)) if first is not None else new
    store("busy", busy_moments(near, batch_id))

    busy = stored("busy", _BUSY)
    accounts = busy.where(F.col("batch") == batch_id).select("acct").distinct()
    known = busy.join(accounts, "acct", "left_semi").groupBy("acct", "moment").agg(F.max("hour_count").alias("hour_count"))
    store("alerts", spaced_alerts(known))


def busy_moments(sent: DataFrame, batch_id: int) -> DataFrame:
    """Busy moments in the clock hours that a batch's rows can change, with the transfers of the hour up to each.

    Every row counts in its own clock hour and the next, so that an account's hours are separate groups.
    """
    hour = F.floor(F.col("moment") / HOUR)
    spread = sent.select("acct", "moment", "sent", (F.col("batch") == batch_id).alias("is_new"), F.explode(F.array(hour, hour + 1)).alias("hour"))
    in_hour = Window.partitionBy("acct", "hour")
    # Rows of one moment from several batches are in each other's range, so they have the same count.
    past_hour = in_hour.orderBy("moment").rangeBetween(1 - HOUR, 0)
    counted = spread.withColumn("hour_count", F.sum("sent").over(past_hour)).withColumn("is_changed", F.max("is_new").over(in_hour))
    busy = counted.where((F.col("hour") == hour) & F.col("is_changed") & (F.col("hour_count") >= BUSY_COUNT))
    return busy.select("acct", "moment", "hour_count").distinct()


def spaced_alerts(busy: DataFrame) -> DataFrame:
    """An account's first busy moment, then always the first one at least 24 hours after the last alert.

    Each choice depends on the one before, so an account's busy moments pass through one task in order of time;
    it holds one Arrow batch of them.
    """

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acct, free_from = None, 0
        for rows in batches:
            chosen = []
            for place, (own, moment) in enumerate(zip(rows["acct"], rows["moment"])):
                if own != acct or moment >= free_from:
                    chosen.append(place)
                    acct, free_from = own, moment + DAY
            yield rows.iloc[chosen]

    in_order = busy.select("acct", "moment", "hour_count").repartition("acct").sortWithinPartitions("acct", "moment")
    return in_order.mapInPandas(choose, "acct binary, moment long, hour_count long")
