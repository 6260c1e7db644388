"""Turn one load's staged rows into a merge batch, withholding rows that break rules.

Rules, in the order a reject reason is chosen:

* ``null_key``: the natural key is NULL after typing;
* ``repeated_key``: the key has two different rows in the load (exact repeats
  count once);
* ``unresolved_reference``: a required lookup or checked expression gave NULL;
* ``missing_value``: a required attribute is NULL;
* ``too_large``: text over its length limit, or a number outside 32 bits.

All rows of a rejected key are withheld.  Repeated keys are found with one
grouped aggregation (minimum and maximum of the row).  Rows with text are
aggregated before the shuffle too.  Rows of numbers and dates are first dealt by
key and then aggregated by hash, without a sort.  Either way a key that holds a
large share of the rows takes no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators.keys import DEFAULT_BROADCAST_ROWS, Lookup, lookup_keys
from dimforge.operators.staging import constant_columns
from dimforge.plans.spec import Entity

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("load_date", T.StringType()),
        T.StructField("natural_key", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


@dataclass
class Parent:
    """A published parent table with its surrogate id column and row count."""

    df: DataFrame
    id_col: str
    rows: int | None = None


@dataclass
class Batch:
    accepted: DataFrame
    rejected_keys: DataFrame
    rejects: DataFrame
    cached: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _reject_rows(df: DataFrame, table: str, load_date: str, key: Column, reason: Column, rows: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(load_date).alias("load_date"),
        key.cast(T.StringType()).alias("natural_key"),
        reason.alias("reason"),
        rows.cast(T.LongType()).alias("rows"),
    )


def lookup_batch(entity: Entity, staged: DataFrame, load_date: str) -> Batch:
    """Distinct non-NULL values of one column; values over the length limit are withheld."""
    k = entity.key
    vals = staged.select(F.col(k.source).alias(k.target)).where(F.col(k.target).isNotNull()).distinct()
    too_large = F.length(k.target) > F.lit(k.max_length) if k.max_length else F.lit(False)
    accepted = constant_columns(vals.where(~too_large), entity.defaults)
    bad = vals.where(too_large)
    rejects = _reject_rows(bad, entity.name, load_date, F.col(k.target), F.lit("too_large"), F.lit(1))
    return Batch(accepted, bad.select(k.target), rejects)


# Types whose minimum and maximum Spark updates in place, so that it aggregates them by hash.
IN_PLACE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DateType, T.DecimalType, T.BooleanType)


def _one_row_per_key(present: DataFrame, k: str, others: list[str], partitions: int) -> DataFrame:
    """Each key with ``_repeated`` and, if all its rows are the same, their values.

    Rows are dealt by key to ``partitions`` tasks.  Minimum and maximum skip
    NULLs, so the places of a row's NULLs are compared too.
    """
    places = reduce(lambda bits, c: bits * 2 + F.col(c).isNull().cast("long"), others, F.lit(0).cast("long"))
    ends = [f(c).alias(f"_{name}{i}") for i, c in enumerate(others) for name, f in (("lo", F.min), ("hi", F.max))]
    found = present.repartition(partitions, k).groupBy(k).agg(F.min(places).alias("_lo"), F.max(places).alias("_hi"), *ends)
    same = F.col("_lo") == F.col("_hi")
    for i in range(len(others)):
        same = same & F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}"))
    found = found.withColumn("_repeated", ~same)
    return found.select(k, "_repeated", *[F.when(~F.col("_repeated"), F.col(f"_lo{i}")).alias(c) for i, c in enumerate(others)])


def entity_batch(
    entity: Entity,
    staged: DataFrame,
    parents: Mapping[str, Parent],
    load_date: str,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    partitions: int | None = None,
) -> Batch:
    """One row per accepted key with attributes and resolved foreign keys.

    ``partitions`` is the bucket count of the stored table; the batch is dealt alike where it can be.
    """
    k = entity.key.source
    others = [c for c in staged.columns if c != k]
    present = staged.where(F.col(k).isNotNull())
    if 0 < len(others) < 63 and (partitions or 1) > 1 and all(isinstance(staged.schema[c].dataType, IN_PLACE) for c in others):
        keys = _one_row_per_key(present, k, others, partitions)
    elif others:
        row, single = F.struct(*others), F.col("_lo").eqNullSafe(F.col("_hi"))
        per_key = present.groupBy(k).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        # A repeated key stays in the frame without values, so that one aggregation finds both kinds.
        keys = per_key.select(k, (~single).alias("_repeated"), F.when(single, F.col("_lo")).alias("_row")).select(k, "_repeated", "_row.*")
    else:
        keys = present.select(k).distinct().withColumn("_repeated", F.lit(False))

    for ex in entity.expressions:
        keys = keys.withColumn(ex.target, F.expr(ex.sql))
    lookups = [(lk.source, lk.parent, lk.parent_key, parents[lk.parent].id_col, lk.target) for lk in entity.lookups]
    checked = [ex for ex in entity.expressions if ex.parent]
    lookups += [(ex.target, ex.parent, ex.parent_key, ex.parent_key, f"_checked_{ex.target}") for ex in checked]
    lookups = [Lookup(on, parents[p].df, key, pid, out, parents[p].rows) for on, p, key, pid, out in lookups]
    cached = []
    if not all(lk.small(broadcast_rows) for lk in lookups):
        # Shuffled lookups look for hot codes first; keep the batch so that
        # pass does not repeat the aggregation.
        keys = keys.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(keys)
    keys = lookup_keys(keys, lookups, broadcast_rows=broadcast_rows)
    for ex in checked:
        keys = keys.withColumn(ex.target, F.col(f"_checked_{ex.target}")).drop(f"_checked_{ex.target}")

    unresolved = _any(
        [F.col(lk.target).isNull() for lk in entity.lookups if lk.required]
        + [F.col(ex.target).isNull() for ex in entity.expressions if ex.required]
    )
    missing = _any([F.col(a.source).isNull() for a in entity.attributes if a.required])
    large = []
    for a in entity.attributes:
        if a.max_length:
            large.append(F.length(a.source) > F.lit(a.max_length))
        if a.as_int32:
            large.append(F.col(a.source).isNotNull() & F.col(a.source).try_cast(T.IntegerType()).isNull())
    too_large = _any(large)
    reason = (
        F.when(F.col("_repeated"), F.lit("repeated_key"))
        .when(unresolved, F.lit("unresolved_reference"))
        .when(missing, F.lit("missing_value"))
        .when(too_large, F.lit("too_large"))
    )
    # Accepted rows, withheld keys and reject rows all come from this frame;
    # keep it so the aggregation and the lookups run once.  Lost blocks are
    # recomputed from the deterministic plan.
    judged = keys.withColumn("_reason", reason).persist(StorageLevel.MEMORY_AND_DISK)
    repeated = judged.where(F.col("_repeated")).select(k)
    # Counting fills the frame; what it was made from need not be kept any longer.
    few = Lookup(k, repeated, k, k, k, repeated.count()).small(broadcast_rows)
    for df in cached:
        df.unpersist()

    key_t = entity.key.target
    out_cols = [F.col(k).alias(key_t)]
    for a in entity.attributes:
        c = F.col(a.source).cast(T.IntegerType()) if a.as_int32 else F.col(a.source)
        out_cols.append(c.alias(a.target))
    out_cols += [F.col(lk.target) for lk in entity.lookups]
    out_cols += [F.col(ex.target) for ex in entity.expressions]
    accepted = judged.where(F.col("_reason").isNull()).select(*out_cols)

    rejected_keys = judged.where(F.col("_reason").isNotNull()).select(F.col(k).alias(key_t))

    null_rows = staged.where(F.col(k).isNull()).distinct().agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    # Only rows of flagged keys are deduplicated and counted; as a rule these keys are few, and no other row is shuffled.
    repeated_rows = (
        present.join(F.broadcast(repeated) if few else repeated, k, "left_semi").distinct().groupBy(k).agg(F.count(F.lit(1)).alias("n"))
    )
    rejects = (
        _reject_rows(null_rows, entity.name, load_date, F.lit(None), F.lit("null_key"), F.col("n"))
        .unionByName(
            _reject_rows(repeated_rows, entity.name, load_date, F.col(k), F.lit("repeated_key"), F.col("n"))
        )
        .unionByName(
            _reject_rows(
                judged.where(F.col("_reason").isNotNull() & ~F.col("_repeated")),
                entity.name,
                load_date,
                F.col(k),
                F.col("_reason"),
                F.lit(1),
            )
        )
    )
    return Batch(accepted, rejected_keys, rejects, (judged,))


def prepare_batch(
    entity: Entity,
    staged: DataFrame,
    parents: Mapping[str, Parent],
    load_date: str,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    partitions: int | None = None,
) -> Batch:
    if entity.kind == "lookup":
        return lookup_batch(entity, staged, load_date)
    return entity_batch(entity, staged, parents, load_date, broadcast_rows, partitions)
