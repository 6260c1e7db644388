"""Landing raw extracts as timestamped snapshots, and reading them back.

Each load of a source is written unchanged, all text, to its own
``load_date=<stamp>`` folder.  Landing one load never touches the folders of
other loads, so earlier snapshots stay as they were.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.sources.files import write_observed

log = logging.getLogger(__name__)


def snapshot_path(bronze: str, source: str, stamp: str) -> str:
    return f"{bronze.rstrip('/')}/{source}/load_date={stamp}"


def land_snapshot(rows: DataFrame, bronze: str, source: str, stamp: str) -> dict:
    """Write one load's rows unchanged under its stamp; returns path and observed row count.

    ``rows`` must not carry the ``load_date`` column (the folder holds it).
    Writing the same load again replaces only that load's folder.
    """
    path = snapshot_path(bronze, source, stamp)
    m = write_observed(rows, path, mode="overwrite")
    return {"path": path, "rows": m["rows"]}


def row_checksum(columns: list[str]) -> Column:
    """A checksum over rows in any order: the sum of their hashes.

    It changes with any value and any repeat.  Each hash covers the NULLs too,
    so that a value that moves to the next column shows.
    """
    cells = [c for name in sorted(columns) for c in (F.col(f"`{name}`").isNull(), F.col(f"`{name}`"))]
    hashed = F.xxhash64(*cells).cast("decimal(38,0)")
    return F.coalesce(F.sum(hashed), F.lit(0)).cast("string")


def land_loads(rows: DataFrame, bronze: str, source: str, stamps: list[str]) -> dict[str, tuple[int, str]]:
    """Land several loads of one source, one ``load_date`` folder each: (rows, checksum) per load.

    Each load is filtered from ``rows`` and written by itself: one write of all
    loads would first sort every row by load, which spills once a task's rows
    outgrow its memory.  Only the folders of the given loads are replaced.  Rows
    are counted and summed up during the write.
    """
    columns = [c for c in rows.columns if c != "load_date"]

    def land(stamp: str) -> tuple[int, str]:
        own = rows.where(F.col("load_date") == F.lit(stamp)).select(*columns)
        m = write_observed(own, snapshot_path(bronze, source, stamp), {"sum": row_checksum(columns)}, mode="overwrite")
        return m["rows"], m["sum"]

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(stamps, pool.map(land, stamps)))


def read_snapshots(spark: SparkSession, bronze: str, source: str, columns: list[str]) -> DataFrame:
    """All landed loads of a source as text, with ``load_date`` as text too."""
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in columns] + [T.StructField("load_date", T.StringType())]
    )
    return spark.read.schema(schema).parquet(f"{bronze.rstrip('/')}/{source}")


def current_stamp(controls: DataFrame, source: str) -> str | None:
    """The greatest load stamp announced for a source; a file announced twice counts once."""
    row = controls.where(F.col("source") == source).agg(F.max("load_date")).first()
    return None if row is None else row[0]


def latest_snapshot(snapshots: DataFrame, controls: DataFrame, source: str) -> DataFrame:
    """Rows of the load the control table names as current for ``source``.

    A source with no announced load gives an empty result and is reported
    as skipped.  The stamp filter prunes to one partition when the snapshots
    are partitioned by ``load_date``.
    """
    stamp = current_stamp(controls, source)
    if stamp is None:
        log.warning("source %s has no announced load; skipped", source)
        return snapshots.where(F.lit(False))
    return snapshots.where(F.col("load_date") == F.lit(stamp))
