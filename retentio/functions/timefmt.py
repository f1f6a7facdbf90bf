"""Calendar text of UTC instants that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_text(spark: SparkSession, ts: Column, fmt: str) -> Column:
    """Format a timestamp by its UTC wall clock (date_format renders in the session zone)."""
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    shifted = ts if tz in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT") else F.to_utc_timestamp(ts, tz)
    return F.date_format(shifted, fmt)


def utc_month(spark: SparkSession, ts: Column) -> Column:
    return utc_text(spark, ts, "yyyy-MM")


def utc_day(spark: SparkSession, ts: Column) -> Column:
    return F.to_date(utc_text(spark, ts, "yyyy-MM-dd"))
