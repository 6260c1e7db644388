"""Calendar expressions used by the date dimension and by fact date keys."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_STAMP_FORMAT = "%Y%m%d%H%M%S"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """A date as the integer yyyyMMdd; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType())


def date_parts(c: Column | str) -> list[Column]:
    """Day of month, month and quarter as tinyint, year as smallint."""
    d = _col(c)
    return [
        F.dayofmonth(d).cast(T.ByteType()).alias("day_of_month"),
        F.month(d).cast(T.ByteType()).alias("month"),
        F.quarter(d).cast(T.ByteType()).alias("quarter"),
        F.year(d).cast(T.ShortType()).alias("year"),
    ]


def month_name(c: Column | str) -> Column:
    """Full English month name ('January'); the pattern MMMM is locale-independent here."""
    return F.date_format(_col(c), "MMMM")


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number, not adjusted to the calendar year (2023-01-01 is week 52)."""
    return F.weekofyear(_col(c)).cast(T.ByteType())


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday (weekday 5 and 6, Monday being 0)."""
    return F.weekday(_col(c)) >= 5


def parse_load_stamp(stamp: str) -> datetime:
    """A load stamp 'yyyyMMddHHmmss' as an aware UTC datetime."""
    return datetime.strptime(stamp, LOAD_STAMP_FORMAT).replace(tzinfo=timezone.utc)


def load_ts_literal(stamp: str) -> Column:
    """The timestamp a load writes on its rows: its stamp read as UTC, never the clock."""
    return F.lit(parse_load_stamp(stamp)).cast(T.TimestampType())


def load_ts_column(c: Column | str) -> Column:
    """Per-row version of :func:`load_ts_literal`, independent of the session time zone."""
    s = _col(c)
    return F.make_timestamp(
        F.substring(s, 1, 4).cast("int"),
        F.substring(s, 5, 2).cast("int"),
        F.substring(s, 7, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"),
        F.substring(s, 11, 2).cast("int"),
        F.substring(s, 13, 2).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
