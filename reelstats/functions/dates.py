"""Epoch-second to calendar conversions that do not depend on the session time zone.

Ratings and tags carry integer epoch seconds. The published tables are
partitioned by ``date_part``, the first day of the UTC calendar month of that
instant. Spark's ``to_date`` and ``date_trunc`` follow the session time zone,
so a rating given at 2018-02-01 00:00 UTC would land in January in a
Los Angeles session. These helpers compute the UTC calendar day directly from
the integer: day = floor(seconds / 86400), which is correct for zero and
negative times too, and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Instant of an epoch-second value as a TIMESTAMP (no multiplication, so no overflow)."""
    return F.timestamp_seconds(_col(seconds))


def utc_date(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-second value, whatever the session time zone."""
    days = F.floor(_col(seconds).cast("long") / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d: Column | str) -> Column:
    """First day of the month of a DATE, as a DATE (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(d), "month")


def month_of_epoch(seconds: Column | str) -> Column:
    """First day of the UTC month of an epoch-second value; null stays null."""
    return month_start(utc_date(seconds))


def with_month(df: DataFrame, epoch_col: str = "timestamp", out: str = "date_part") -> DataFrame:
    """Keep every column and append ``out``, the UTC month of ``epoch_col``, last."""
    return df.withColumn(out, month_of_epoch(epoch_col))
