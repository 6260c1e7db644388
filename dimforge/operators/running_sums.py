"""Sums of facts that follow a fact table from version to version.

Reports add up quantities and amounts by month or longer spans.  Monthly sums
per customer and product therefore give the same reports as the facts, from
fewer rows.  When a new version of the facts is published, only the facts that
changed are added to the sums: what they held before with a minus, and what
they hold now with a plus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ("id_date", "id_customer", "id_product", "active")
# Sums, and how many rows, quantities and amounts are in them.
SUMS = {"quantity": "bigint", "total_amount": "decimal(24,2)", "n_rows": "bigint", "n_quantity": "bigint", "n_amount": "bigint"}


def _parts() -> list[Column]:
    """What a fact adds to the sums; its day becomes the first of the month."""
    month = (F.floor(F.col("id_date") / 100) * 100 + 1).cast("int")
    return [month.alias("id_date"), F.col("id_customer"), F.col("id_product"), F.col("deleted_at").isNull().alias("active"), F.col("quantity"), F.col("total_amount")]


def _added(signed: DataFrame) -> DataFrame:
    """Sums of rows that count ``sign`` times."""
    sign = F.col("sign")
    present = lambda c: F.when(F.col(c).isNotNull(), sign).otherwise(0)
    values = {
        "quantity": F.coalesce(F.col("quantity"), F.lit(0)) * sign, "total_amount": F.coalesce(F.col("total_amount"), F.lit(0)) * sign,
        "n_rows": sign, "n_quantity": present("quantity"), "n_amount": present("total_amount"),
    }
    return signed.groupBy(*KEYS).agg(*[F.sum(v).cast(SUMS[c]).alias(c) for c, v in values.items()])


def monthly_sums(fact: DataFrame) -> DataFrame:
    """Sums per month, customer, product and whether the facts are live."""
    return _added(fact.select(*_parts(), F.lit(1).alias("sign")))


def signed_changes(before: DataFrame, after: DataFrame, key: str = "invoice_id") -> DataFrame:
    """What changed in the sums' columns between two versions of a fact table.

    A fact that changed gives two rows: its old values with ``sign`` -1 and its
    new ones with 1.  A new or removed fact gives one.  ``key`` is unique in both
    versions; tables bucketed by it are joined without a shuffle.
    """
    old = before.select(key, F.struct(*_parts()).alias("old"))
    new = after.select(key, F.struct(*_parts()).alias("new"))
    changed = old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("fact")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("fact")))
    return changed.select(F.inline(sides)).where(F.col("fact").isNotNull()).select("fact.*", "sign")


def with_changes(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """``sums`` after ``changes``; groups that no fact is left in go.

    The changes are added up first, so the stored sums meet one row per group.
    """
    both = sums.unionByName(_added(changes))
    total = both.groupBy(*KEYS).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items()])
    return total.where(F.col("n_rows") != 0)


def as_facts(sums: DataFrame) -> DataFrame:
    """``sums`` with the columns of a fact table, for reports that add facts up by month or longer spans."""
    unless_empty = lambda c, n: F.when(F.col(n) != 0, F.col(c)).alias(c)
    return sums.select(
        F.lit(None).cast("bigint").alias("id_fact"), "id_date", "id_customer", "id_product", unless_empty("quantity", "n_quantity"),
        unless_empty("total_amount", "n_amount"), F.when(~F.col("active"), F.lit(0).cast("timestamp")).alias("deleted_at"),
    )
