"""SQL access: temporary views and statements kept in files."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as ``name``, replacing a view of that name; returns its rows by SQL."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(f"SELECT * FROM {name}")


def read_statement(path: str | Path) -> str:
    """The single SQL statement of a UTF-8 file, without a trailing semicolon."""
    text = Path(path).read_text(encoding="utf-8").strip()
    if text.endswith(";"):
        text = text[:-1].rstrip()
    return text


def sql_file_query(
    spark: SparkSession, path: str | Path, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run the statement stored in a UTF-8 file with named parameters (``:year``).

    The statement reads tables and views known to the session.  A file with
    more than one statement is rejected by Spark's parser.
    """
    return spark.sql(read_statement(path), args=dict(params or {}))
