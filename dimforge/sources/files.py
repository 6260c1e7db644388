"""Parquet and CSV readers and writers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet folder; a missing or unreadable path raises instead of giving no rows."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partitions: int | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Write Parquet with a save mode; repartition only when a count is asked for.

    Without a count, adaptive execution sizes the output; 'error' on an
    existing folder fails and leaves it unchanged.
    """
    if partitions:
        df = df.repartition(partitions)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_observed(
    df: DataFrame,
    path: str,
    metrics: Mapping[str, Column] | None = None,
    mode: str = "errorifexists",
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    bucket_by: tuple[int, str] | None = None,
    table: str | None = None,
    sort_by: str | None = None,
) -> dict:
    """Write ``df`` and return row count and extra metrics gathered during the write.

    The metrics ride along the write through an Observation, so counting
    never needs a second pass over the data.  With ``bucket_by`` = (n, key)
    the files are hash-bucketed by ``key`` and registered as the external
    table ``table`` at ``path``, so later joins on ``key`` skip the shuffle
    of this side.  ``sort_by`` orders the rows of each bucket, so that a filter
    on that column skips parts of every file.
    """
    obs = Observation()
    exprs = [F.count(F.lit(1)).alias("rows")]
    for name, c in (metrics or {}).items():
        exprs.append(c.alias(name))
    observed = df.observe(obs, *exprs)
    w = observed.write.mode(mode)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if bucket_by is not None:
        w = w.format(fmt).bucketBy(bucket_by[0], bucket_by[1])
        w = w.sortBy(sort_by) if sort_by else w
        w.option("path", path).saveAsTable(table)
    else:
        w.format(fmt).save(path)
    return dict(obs.get)


CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False,
              partition_by: list[str] | None = None, quote_empty: bool = False) -> dict:
    """Write UTF-8 CSV with a header; NULL and empty text both become an empty field.

    With ``quote_empty``, empty text is written as two quotes and so stays apart from NULL.

    Fields holding commas, quotes or line breaks are quoted.  ``single_file``
    is meant for bounded outputs such as reports, so they carry one header.
    Returns the observed row count.
    """
    if single_file:
        df = df.coalesce(1)
    obs = Observation()
    w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if quote_empty:
        w = w.option("emptyValue", '""')
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return dict(obs.get)


def read_csv_text(spark: SparkSession, path: str, quoted_empty: bool = False) -> DataFrame:
    """Read CSV with names from its header line, every column as text, folder names included.

    All files must have the same header; another order of columns is an error, not wrong values.
    """
    names = read_csv(spark, path).columns
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return read_csv(spark, path, schema, quoted_empty)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, quoted_empty: bool = False) -> DataFrame:
    """Read CSV with a header, every column as text; an empty field reads as NULL.

    With ``quoted_empty``, two quotes read as empty text.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if quoted_empty:
        # Only a field without quotes takes the null value, which no text equals.
        reader = reader.option("nullValue", "\x00").option("emptyValue", "")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
