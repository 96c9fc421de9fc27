"""Parsing of the transfer log's text codes: times and same-owner flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:M:S with one or two ASCII digits per field, hour 0-23, minute and second 0-59,
# written so that one match both shapes and range-checks the text.
_TIME = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def is_valid_time(c: Column) -> Column:
    """True when the text is H:M:S with hour 0-23 and minute and second 0-59."""
    return F.coalesce(c.rlike(_TIME), F.lit(False))


def hour_of(c: Column) -> Column:
    """Hour of day of a local time text; null when the text is not a valid time."""
    return F.when(is_valid_time(c), F.substring_index(c, ":", 1).cast("int"))


def second_of_day(c: Column) -> Column:
    """Seconds since midnight of a local time text; null when the text is not a valid time."""
    parts = F.split(c, ":")
    hour, minute, second = (F.get(parts, F.lit(i)).cast("int") for i in range(3))
    return F.when(is_valid_time(c), hour * 3600 + minute * 60 + second)


def self_flag(c: Column) -> Column:
    """1.0 for 'Y', 0.0 for 'N', null for anything else (case-sensitive)."""
    return F.when(c == "Y", F.lit(1.0)).when(c == "N", F.lit(0.0))
