"""Surrogate keys and natural-key lookups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.session import new_workspace

# Size of a lookup dimension up to which it is broadcast instead of shuffled:
# rows, and bytes of its natural and surrogate keys.
DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 128 * 1024 * 1024
# Bytes that a key takes in memory: a number, or a name of the usual length limit.
NUMBER_BYTES, TEXT_BYTES = 16, 320
# Input rows of one code that one task joins without trouble.
DEFAULT_HOT_ROWS = 1_000_000


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    start_after: int,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start_after + 1, + 2, ...`` in ``order_by`` order, in parallel.

    A global ``row_number()`` would pull every row into one task.  Instead the
    rows are range-partitioned, sorted and written to the shared checkpoint
    folder, each with its part and its place there.  Rows per part (one small
    number each) then give the offset that a part's ids start from.  Writing
    freezes the sampled range bounds and survives executor loss.  The ids depend
    only on the data and the order columns, never on how input files were split.
    They are numbered in ``partitions`` parts, or as many as a shuffle has.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    place = F.monotonically_increasing_id()
    placed = (
        df.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
        .withColumn("_part", F.shiftright(place, 33)).withColumn("_place", place.bitwiseAND(F.lit(2**33 - 1)))
    )
    path = new_workspace(df.sparkSession, "numbered")
    placed.write.parquet(path)
    written = df.sparkSession.read.schema(placed.schema).parquet(path)
    counts = written.groupBy("_part").agg(F.max("_place").alias("last")).orderBy("_part").collect()
    offsets, running = [], start_after
    for r in counts:
        offsets.append((r["_part"], running + 1))
        running += r["last"] + 1
    starts = df.sparkSession.createDataFrame(offsets, "_part long, _start long")
    numbered = written.join(F.broadcast(starts), "_part")
    return numbered.select(*df.columns, (F.col("_start") + F.col("_place")).alias(id_col))


@dataclass(frozen=True)
class Lookup:
    """Find ``on`` among the natural keys ``dim_key`` of ``dim``, and call its surrogate id ``out``.

    ``rows`` is the dimension's row count, if known.
    """

    on: str | Column
    dim: DataFrame
    dim_key: str
    dim_id: str
    out: str
    rows: int | None = None

    @property
    def probe(self) -> Column:
        return F.col(self.on) if isinstance(self.on, str) else self.on

    def small(self, most: int) -> bool:
        """May the dimension be broadcast, by rows and by bytes?"""
        text = isinstance(self.dim.schema[self.dim_key].dataType, T.StringType)
        size = NUMBER_BYTES + (TEXT_BYTES if text else NUMBER_BYTES)
        return self.rows is not None and self.rows <= most and self.rows * size <= BROADCAST_BYTES


def hot_codes(df: DataFrame, codes: dict[str, Column], hot_rows: int) -> dict[str, dict]:
    """Codes that would overload a task of a shuffle, per column: into how many pieces to cut their rows.

    One pass over ``df`` summarises all columns: Spark keeps a frequent-items
    sketch for each, so nothing is shuffled by code.  A code is hot if it has more
    rows than a shuffle partition holds on average, and more than ``hot_rows``.
    There are fewer such codes than partitions, so the sketch misses none.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tracked = min(1_000_000, max(1024, 8 * parts))
    top = [F.expr(f"approx_top_k(`{name}`, {min(parts + 1, tracked)}, {tracked})").alias(name) for name in codes]
    found = df.select(*[c.alias(name) for name, c in codes.items()]).agg(F.count(F.lit(1)).alias("_rows"), *top).first()
    share = max(found["_rows"] / parts, hot_rows)
    return {name: {r["item"]: ceil(r["count"] / share) for r in found[name] or () if r["item"] is not None and r["count"] > share} for name in codes}


def _salted(df: DataFrame, lookup: Lookup, hot: dict) -> DataFrame:
    """Join with the rows of each hot code dealt to several tasks, which each get a copy of its dimension row."""
    spark, name, taken = df.sparkSession, f"__lk_{lookup.out}", f"__deal_{lookup.out}"
    kind = lookup.dim.schema[lookup.dim_key].dataType
    pieces = spark.createDataFrame(list(hot.items()), T.StructType([T.StructField("_code", kind), T.StructField("_pieces", T.IntegerType())]))
    # Rows are dealt by what they hold, so that a task that runs again deals them alike.
    deal = F.when(F.col("_pieces").isNull(), 0).otherwise(F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.col("_pieces")))
    dealt = df.join(F.broadcast(pieces), lookup.probe == F.col("_code"), "left").withColumn(taken, deal.cast("int")).drop("_code", "_pieces")
    side = lookup.dim.select(F.col(lookup.dim_key).alias(name), F.col(lookup.dim_id).alias(lookup.out))
    side = side.join(F.broadcast(pieces), F.col(name) == F.col("_code"), "left")
    side = side.select(name, lookup.out, F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1)).alias("_deal"))
    return dealt.join(side, (lookup.probe == F.col(name)) & (F.col(taken) == F.col("_deal")), "left").drop(name, "_deal", taken)


def lookup_keys(
    df: DataFrame,
    lookups: Sequence[Lookup],
    *,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Add the surrogate id of every lookup to ``df``.

    Left joins: a miss or a NULL code gives NULL and no input row is lost or
    repeated (dimension keys are unique).  Deleted members still match.

    Dimensions known to be small are broadcast.  For all others together, one
    pass over ``df`` finds the hot codes (one large account, say); their rows are
    dealt to several tasks, and all other rows are shuffled by code.
    """
    large = [lk for lk in lookups if not lk.small(broadcast_rows)]
    hot = hot_codes(df, {lk.out: lk.probe for lk in large}, hot_rows) if large else {}
    for lk in lookups:
        if hot.get(lk.out):
            df = _salted(df, lk, hot[lk.out])
            continue
        name = f"__lk_{lk.out}"
        side = lk.dim.select(F.col(lk.dim_key).alias(name), F.col(lk.dim_id).alias(lk.out))
        df = df.join(F.broadcast(side) if lk.small(broadcast_rows) else side, lk.probe == F.col(name), "left").drop(name)
    return df


def check_unique_key(dim: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row, with their count; empty when the key is unique."""
    return dim.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
