"""Shared state of the jobs: inputs, run folders, and the warehouse built once per session."""

from __future__ import annotations

import math
import threading

from pyspark.sql import DataFrame, SparkSession

from dimforge.plans.sales import SALES_SPEC, SalesInputs
from dimforge.plans.warehouse import WarehouseLoader
from dimforge.session import checkpoint_root, new_workspace

_LOCK = threading.Lock()
_WAREHOUSES: dict[tuple, WarehouseLoader] = {}


def inputs(spark: SparkSession, base: str) -> SalesInputs:
    checkpoint_root(spark)
    return SalesInputs(spark, base, SALES_SPEC)


def workspace(spark: SparkSession, label: str) -> str:
    return new_workspace(spark, label)


# Most source rows per bucket of a keyed warehouse table.
ROWS_PER_BUCKET = 1_000_000


def buckets(spark: SparkSession, base: str) -> dict[str, int]:
    """Buckets per keyed table, from its source's row count.

    A table of several buckets gets at least as many as a shuffle has partitions.
    A load's rows are already dealt by key to that many, so both sides of a merge
    lie together; with fewer buckets Spark would shuffle the stored table each time.

    A Parquet row count is answered from file footers, so sizing costs no
    scan of the data.
    """
    inp = inputs(spark, base)
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = {src: inp.snapshots(src).count() for src in SALES_SPEC.sources}
    return {
        e.name: max(shuffled, math.ceil(sizes[e.source] / ROWS_PER_BUCKET)) if sizes[e.source] > ROWS_PER_BUCKET else 1
        for e in SALES_SPEC.entities
        if e.kind == "entity"
    }


def loader(spark: SparkSession, root: str, base: str, **kw) -> WarehouseLoader:
    """A warehouse loader for the sales spec with keyed tables bucketed by natural key."""
    return WarehouseLoader(spark, SALES_SPEC, root, buckets=buckets(spark, base), **kw)


def _key(spark: SparkSession, base: str) -> tuple:
    """Names a warehouse by session, folder and announced loads: a new load asks for a new warehouse."""
    announced = inputs(spark, base).announced()
    return (spark.sparkContext.applicationId, base, tuple((s, *stamps) for s, stamps in sorted(announced.items())))


def build_warehouse(
    spark: SparkSession,
    base: str,
    *,
    stamps: list[str] | None = None,
    delete_missing: bool = True,
    label: str = "warehouse",
) -> WarehouseLoader:
    """Stage every load once and replay the loads into a fresh warehouse."""
    inp = inputs(spark, base)
    root = workspace(spark, label)
    wl = loader(spark, root, base, delete_missing=delete_missing)
    wl.replay(inp.staged_loads(stamps, silver=f"{root}/silver"))
    return wl


def warehouse(spark: SparkSession, base: str) -> WarehouseLoader:
    """The warehouse after every announced load, built once per session, input folder and set of loads.

    Reports read this published version; it is the table of record that
    the warehouse-loading jobs produce.
    """
    key = _key(spark, base)
    with _LOCK:
        wl = _WAREHOUSES.get(key)
        if wl is None:
            wl = build_warehouse(spark, base)
            _WAREHOUSES[key] = wl
    return wl


def tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return warehouse(spark, base).tables()


def dims_as_of(dim: DataFrame, load_ts) -> DataFrame:
    """A dimension as it stood after a load: members created by then.

    Ids never change and rows are never removed, so the published table
    filtered on ``created_at`` is the table of that load.
    """
    return dim.where(dim["created_at"] <= load_ts)
