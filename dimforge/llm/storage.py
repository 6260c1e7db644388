"""Cut a plan by writing a table to the shared folder, and remove such tables when they are done with."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dimforge.session import new_workspace

_records: list[list[str]] = []


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder, and read again."""
    path = new_workspace(df.sparkSession, label)
    for record in _records:
        record.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def recorded(paths: list[str]) -> Iterator[None]:
    """Add to ``paths`` the folder of each table stored within the block."""
    _records.append(paths)
    try:
        yield
    finally:
        _records[:] = [r for r in _records if r is not paths]


def discard(spark: SparkSession, paths: list[str]) -> None:
    """Remove tables that ``stored`` wrote, and forget them."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    while paths:
        path = hadoop(paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
