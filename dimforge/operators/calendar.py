"""Calendar dimension: one row per day, keyed yyyyMMdd."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.dates import date_key, date_parts, is_weekend, iso_week, month_name

CALENDAR_COLUMNS = (
    "date_id",
    "full_date",
    "day_of_month",
    "month",
    "month_name",
    "quarter",
    "year",
    "week_of_year",
    "is_weekend",
)


def year_span(dates: DataFrame, column: str) -> tuple[date, date] | None:
    """January 1 of the earliest and December 31 of the latest year among non-NULL dates.

    One aggregate row reaches the driver; None when there is no date.
    """
    row = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return date(row["lo"].year, 1, 1), date(row["hi"].year, 12, 31)


def date_range(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, built in parallel."""
    days = (end - start).days + 1
    if days <= 0:
        return spark.createDataFrame([], T.StructType([T.StructField("full_date", T.DateType())]))
    return spark.range(0, days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def calendar_rows(days: DataFrame, column: str = "full_date") -> DataFrame:
    """The nine calendar columns for a column of dates, in one projection."""
    d = F.col(column)
    return days.select(
        date_key(d).alias("date_id"),
        d.alias("full_date"),
        *date_parts(d)[:2],
        month_name(d).alias("month_name"),
        *date_parts(d)[2:],
        iso_week(d).alias("week_of_year"),
        is_weekend(d).alias("is_weekend"),
    )


def calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    return calendar_rows(date_range(spark, start, end))


def extend_calendar(stored: DataFrame | None, spark: SparkSession, start: date, end: date) -> DataFrame:
    """Stored rows plus only the days of [start, end] it lacks; safe to run twice."""
    wanted = calendar(spark, start, end)
    if stored is None:
        return wanted
    missing = wanted.join(stored.select("date_id"), "date_id", "left_anti")
    return stored.select(*CALENDAR_COLUMNS).unionByName(missing.select(*CALENDAR_COLUMNS))

