"""Snapshot merge: type-1 upserts, inserts with new ids, soft deletes and revivals.

A stored table carries ``created_at``, ``updated_at`` and ``deleted_at``.
Applying a full snapshot batch at load time ``t``:

============  ============  ============  ==========  ==========  ============
key is in     surrogate id  attributes    created_at  updated_at  deleted_at
============  ============  ============  ==========  ==========  ============
both          kept          from batch    kept        t           NULL
batch only    new           from batch    t           NULL        NULL
table only    kept          kept          kept        kept        t (again)
rejected      kept          kept          kept        kept        kept
============  ============  ============  ==========  ==========  ============

Rows are never removed.  A key rejected by the load's checks is left as it
is.  With ``delete_missing=False`` the batch is treated as partial and absent
keys are left alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators.keys import assign_ids

AUDIT_COLUMNS = ("created_at", "updated_at", "deleted_at")

ACTION_UPDATE = "update"
ACTION_INSERT = "insert"
ACTION_DELETE = "delete"
ACTION_KEEP = "keep"


def empty_target(spark, id_col: str, key_schema: T.StructType) -> DataFrame:
    """An empty stored table for the given key and attribute columns."""
    fields = [T.StructField(id_col, T.LongType())] + list(key_schema.fields)
    fields += [T.StructField(c, T.TimestampType()) for c in AUDIT_COLUMNS]
    return spark.createDataFrame([], T.StructType(fields))


def merge_classify(target_keys: DataFrame, source_keys: DataFrame, key: str) -> DataFrame:
    """Split keys into 'both', 'source_only' and 'target_only'; NULL never matches."""
    t = target_keys.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_t", F.lit(True))
    s = source_keys.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_s", F.lit(True))
    j = t.join(s, key, "full")
    side = (
        F.when(F.col("_t") & F.col("_s"), F.lit("both"))
        .when(F.col("_s"), F.lit("source_only"))
        .otherwise(F.lit("target_only"))
    )
    return j.select(key, side.alias("side"))


def merge_snapshot(
    target: DataFrame,
    batch: DataFrame,
    *,
    key: str,
    attributes: Sequence[str],
    id_col: str,
    load_ts,
    max_id: int,
    rejected_keys: DataFrame | None = None,
    delete_missing: bool = True,
    with_action: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Apply one load's accepted batch to a stored table; returns the whole new table.

    ``batch`` holds one row per accepted key with the attribute columns.
    ``rejected_keys`` holds keys withheld by this load's checks.  ``max_id`` is
    the highest surrogate id ever given (deleted rows included); new keys get
    ``max_id + rank`` in key order.  ``load_ts`` is a timestamp column or
    literal, one value per load.

    Plan: one left join of the stored table with the batch (updates, deletes,
    untouched rows) and one anti join of the batch with the stored keys (new
    rows), never a full scan more than needed.  With ``with_action`` an
    ``_action`` column tells what happened to each row, and ``_revived``
    whether a deleted row came back.  With ``partitions`` the new rows are
    hash-partitioned by key into that many partitions, matching a stored
    table bucketed the same way.  With several, only their keys are sorted and
    numbered, and the ids are joined to the rows, which stay where they are.
    """
    attrs = list(attributes)
    acc = F.col("_acc")
    src = batch.select(key, *attrs).withColumn("_acc", F.lit(True))
    if rejected_keys is not None:
        rej = rejected_keys.select(key).where(F.col(key).isNotNull()).distinct()
        nulls = [F.lit(None).cast(batch.schema[a].dataType).alias(a) for a in attrs]
        src = src.unionByName(rej.select(key, *nulls, F.lit(False).alias("_acc")))
    src = src.where(F.col(key).isNotNull())

    t = target.select(id_col, key, *[F.col(a).alias(f"_t_{a}") for a in attrs], *AUDIT_COLUMNS)
    j = t.join(src, key, "left")
    matched = acc.eqNullSafe(F.lit(True))
    absent = acc.isNull()
    deleted = F.when(matched, F.lit(None).cast(T.TimestampType()))
    if delete_missing:
        deleted = deleted.when(absent, load_ts)
    deleted = deleted.otherwise(F.col("deleted_at"))
    kept_cols = [
        F.col(id_col),
        F.col(key),
        *[F.when(matched, F.col(a)).otherwise(F.col(f"_t_{a}")).alias(a) for a in attrs],
        F.col("created_at"),
        F.when(matched, load_ts).otherwise(F.col("updated_at")).cast(T.TimestampType()).alias("updated_at"),
        deleted.cast(T.TimestampType()).alias("deleted_at"),
    ]
    if with_action:
        action = (
            F.when(matched, F.lit(ACTION_UPDATE))
            .when(absent & F.lit(delete_missing), F.lit(ACTION_DELETE))
            .otherwise(F.lit(ACTION_KEEP))
        )
        kept_cols += [action.alias("_action"), (matched & F.col("deleted_at").isNotNull()).alias("_revived")]
    kept = j.select(*kept_cols)

    accepted = batch.select(key, *attrs).where(F.col(key).isNotNull())
    fresh = accepted.join(target.select(key), key, "left_anti")
    if (partitions or 1) > 1:
        ids = assign_ids(fresh.select(key), [key], id_col, max_id, partitions).repartition(partitions, key)
        # Merged, not broadcast: the new rows must come out dealt by key.
        fresh = accepted.join(ids.hint("merge"), key)
    else:
        fresh = assign_ids(fresh, [key], id_col, max_id)
        fresh = fresh.repartition(partitions, key) if partitions else fresh
    new_cols = [
        F.col(id_col),
        F.col(key),
        *[F.col(a) for a in attrs],
        load_ts.cast(T.TimestampType()).alias("created_at"),
        F.lit(None).cast(T.TimestampType()).alias("updated_at"),
        F.lit(None).cast(T.TimestampType()).alias("deleted_at"),
    ]
    if with_action:
        new_cols += [F.lit(ACTION_INSERT).alias("_action"), F.lit(False).alias("_revived")]
    return kept.unionByName(fresh.select(*new_cols))
