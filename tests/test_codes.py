"""Parsing of the log's text codes."""

import pytest
from pyspark.sql import functions as F

from riskledger.functions.codes import hour_of


def test_hour_of_whole_texts(spark):
    cases = {"00:00:00": 0, "7:5:0": 7, "23:59:59": 23, "24:00:00": None, "12:60:00": None, "9:30": None, "": None}
    cases |= {"12:00:00\n": None, "12:00:00\r\n": None, " 12:00:00": None, "١٢:00:00": None, None: None}
    rows = spark.createDataFrame([(t,) for t in cases], "time string").select("time", hour_of(F.col("time")).alias("hour"))
    assert {r.time: r.hour for r in rows.collect()} == pytest.approx(cases)
