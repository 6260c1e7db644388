"""JDBC edges: read a remote table or query in parallel, overwrite or append a table."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BATCH_SIZE = 1000
DEFAULT_FETCH_SIZE = 1000


def _options(url: str, defaults: Mapping[str, str], options: Mapping[str, str] | None) -> dict[str, str]:
    out = {"url": url, **defaults}
    out.update({k: str(v) for k, v in (options or {}).items()})
    return out


def jdbc_read(
    spark: SparkSession,
    url: str,
    *,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table or a query; with ``partition_column`` the read is split by key ranges.

    Ranges hold about equal numbers of rows, however the keys are spread: their
    bounds are quantiles, from one pass over the key column alone.  Rows with a
    NULL key are read by the first range only, so none is lost or repeated.
    Caller options override every default.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) q"
    base = _options(url, {"fetchsize": str(DEFAULT_FETCH_SIZE)}, options)
    if partition_column is None:
        return spark.read.format("jdbc").options(dbtable=source, **base).load()
    bounds_sql = f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}"
    b = spark.read.format("jdbc").options(query=bounds_sql, **_options(url, {}, options)).load().first()
    lo, hi = b[0], b[1]
    if lo is None:
        return spark.read.format("jdbc").options(dbtable=source, **base).load()
    n = num_partitions or spark.sparkContext.defaultParallelism
    if n < 2:
        return spark.read.format("jdbc").options(dbtable=source, **base).load()
    even = {"partitionColumn": partition_column, "lowerBound": str(lo), "upperBound": str(int(hi) + 1), "numPartitions": str(n)}
    keys = spark.read.format("jdbc").options(**({"dbtable": f"(SELECT {partition_column} FROM {source}) k"} | even | base)).load()
    shares = F.array(*[F.lit(i / n) for i in range(1, n)])
    cuts = sorted(set(keys.agg(F.percentile_approx(F.col(keys.columns[0]), shares, 10_000)).first()[0]))
    ranges = [f"{partition_column} <= {cuts[0]} OR {partition_column} IS NULL"]
    ranges += [f"{partition_column} > {low} AND {partition_column} <= {high}" for low, high in zip(cuts, cuts[1:])]
    ranges.append(f"{partition_column} > {cuts[-1]}")
    return spark.read.jdbc(url, source, predicates=ranges, properties={k: v for k, v in base.items() if k != "url"})


# Columns of a table that rows wait in: the task that sent a row, and which attempt of it.
PART, ATTEMPT = "sent_part", "sent_attempt"


def with_attempts(df: DataFrame) -> DataFrame:
    """``df`` with the task and the attempt that each row is sent by."""

    def run(batches):
        task = TaskContext.get()
        for batch in batches:
            marks = [pa.array([n] * len(batch), pa.int64()) for n in (task.partitionId(), task.taskAttemptId())]
            yield pa.record_batch([*batch.columns, *marks], [*batch.schema.names, PART, ATTEMPT])

    marks = [T.StructField(c, T.LongType()) for c in (PART, ATTEMPT)]
    return df.mapInArrow(run, T.StructType([*df.schema.fields, *marks]))


def publish(spark: SparkSession, url: str, waiting: str, table: str, columns: list[str], replace: bool, options: Mapping[str, str] | None = None) -> None:
    """Move waiting rows into ``table`` in one transaction, and drop the table they waited in.

    A task that fails after its insert runs again, so its rows may wait twice.
    Each attempt inserts all its rows or none; one attempt of each task counts.
    """
    properties = spark._jvm.java.util.Properties()
    for name, value in (options or {}).items():
        properties.setProperty(name, str(value))
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, properties)
    try:
        connection.setAutoCommit(False)
        mark = connection.getMetaData().getIdentifierQuoteString().strip()
        names = ", ".join(f"{mark}{c}{mark}" for c in columns)
        part, attempt = f"{mark}{PART}{mark}", f"{mark}{ATTEMPT}{mark}"
        steps = [f"DELETE FROM {table}"] if replace else []
        steps.append(
            f"INSERT INTO {table} ({names}) SELECT {names} FROM {waiting} w "
            f"WHERE {attempt} = (SELECT MIN({attempt}) FROM {waiting} o WHERE o.{part} = w.{part})"
        )
        statement = connection.createStatement()
        for step in (*steps, f"DROP TABLE {waiting}"):
            statement.executeUpdate(step)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def jdbc_write(
    df: DataFrame,
    url: str,
    table: str,
    mode: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write to a remote table in batches of 1000 rows; ``mode`` is 'overwrite' or 'append'.

    Tasks send their rows to a table of this write's own; all rows then appear in
    ``table`` in one transaction.  Readers never see a part of them, a write
    that fails changes nothing, and no row comes twice.  A table that is missing
    is created, and so is one to be replaced that has other columns.
    """
    spark, opts = df.sparkSession, _options(url, {"batchsize": str(DEFAULT_BATCH_SIZE)}, options)
    nothing = spark.createDataFrame([], df.schema).write.format("jdbc").options(dbtable=table, **opts)
    nothing.mode("append" if mode == "append" else "ignore").save()
    if mode == "overwrite" and spark.read.format("jdbc").options(dbtable=table, **_options(url, {}, options)).load().columns != df.columns:
        nothing.mode("overwrite").save()
    waiting = f"{table}_{uuid.uuid4().hex[:8]}"
    with_attempts(df).write.format("jdbc").options(dbtable=waiting, **opts).mode("errorifexists").save()
    publish(spark, url, waiting, table, df.columns, mode == "overwrite", options)


def jdbc_overwrite(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None) -> None:
    """Replace the rows of a remote table with ``df``; nothing of earlier writes remains."""
    jdbc_write(df, url, table, "overwrite", options)


def jdbc_append(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None) -> None:
    """Append ``df`` to a remote table, keeping its rows."""
    jdbc_write(df, url, table, "append", options)
