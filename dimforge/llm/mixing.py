"""Mix sources to target weights by dependent rounding of copy numbers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.blocks import fresh
from dimforge.llm.storage import stored

# Weights of the sources in order of their names, over and over.
WEIGHTS = (1, 2, 3)
# A document may be taken this many times.
MOST_COPIES = 3
# Words and rows that one task rounds together at the leaves of the tree, and leftovers at each node above.
LEAF_WORDS, LEAF_ROWS, FAN_IN = 2_000_000, 20_000, 4_096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size, source_rows).

    All targets add up to the size of all sources.  A target stops at ``most``
    times its source's size; what that leaves over goes to the others by
    weight.  Weights follow the names in code point order, null last.
    """
    # Numbered in parallel: sorted parts of a written table, and how many rows lie before each part.
    parts = stored(
        sizes.repartitionByRange(F.col("source").asc_nulls_last()).sortWithinPartitions(F.col("source").asc_nulls_last())
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")),
        "source-sizes",
    )
    counts = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    before, total = {}, 0
    for part in sorted(counts):
        before[part], total = total, total + counts[part]
    if not counts:
        return sizes.withColumn("target", F.lit(0.0))
    offset = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("part"))
    rank = offset + F.col("place").bitwiseAND(F.lit(2**33 - 1))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(rank, F.lit(len(weights))) + 1).cast("int"))
    ranked = parts.withColumn("weight", weight)

    # The level, per unit of weight, at which targets fill up to the whole size.
    level, free = 0.0, None
    while True:
        full = F.col("weight") * F.lit(level) > most * F.col("source_size")
        row = ranked.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(full, F.col("source_size")).otherwise(0)).alias("full"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weight"), F.count(F.when(~full, 1)).alias("free"),
        ).first()
        if row["free"] in (free, 0):
            break
        free, level = row["free"], (row["all"] - most * row["full"]) / row["weight"]
    target = F.least(F.lit(level) * F.col("weight"), (most * F.col("source_size")).cast("double"))
    return ranked.select("source", "source_size", "source_rows", target.alias("target"))


def settle(rows: list[tuple[int, float, float, float]]) -> tuple[dict[int, int], tuple[int, float] | None]:
    """Round the fractions of (row, size, fraction, random number) in pairs.

    Each step moves words from one document of a pair to the other, either way
    with the odds that keep both expectations, until one fraction is 0 or 1.
    Returns the rounded ones, and the one fraction that is left.
    """
    done: dict[int, int] = {}
    held = None
    for row, size, part, chance in rows:
        if part <= 0 or part >= 1 or not size:
            done[row] = int(part >= 1)
            continue
        if held is None:
            held = (row, size, part)
            continue
        other, its_size, its_part = held
        up = min((1 - part) * size, its_part * its_size)
        down = min(part * size, (1 - its_part) * its_size)
        if chance * (up + down) < down:
            part, its_part = part + up / size, its_part - up / its_size
        else:
            part, its_part = part - down / size, its_part + down / its_size
        part, its_part = (0.0 if p < 1e-12 else 1.0 if p > 1 - 1e-12 else p for p in (part, its_part))
        left = [(r, s, p) for r, s, p in ((row, size, part), (other, its_size, its_part)) if 0 < p < 1]
        for r, p in ((row, part), (other, its_part)):
            if p in (0.0, 1.0):
                done[r] = int(p)
        held = left[0] if left else None
    return done, (held[0], held[2]) if held else None


def mix_sources(docs: DataFrame, size: str, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, key: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    ``size`` names the column that holds each document's words.  The expected
    number of copies is the same for all documents of a source: its target over
    its size.  Whole copies are certain.  The fractions are rounded by pivotal
    dependent rounding, so that the words taken stay within one document of the
    target.  Groups of a source are rounded in parallel; the fraction that each
    leaves goes on to the next level of a tree, until one is left per source.

    Chances come from hashes of key and size: a rerun takes the same rows.  Null
    keys, sizes and sources are allowed; a null size is 0, and rows without
    words are taken 0 times.  New columns whose names are taken get a leading
    underscore.
    """
    source_size, target, copies, part, group, chance, opened = fresh(docs.columns, "source_size", "target", "copies", "part", "group", "chance", "opened")
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("source_size"), F.count("*").alias("source_rows"))
    targets = stored(source_targets(sizes, weights, most), "source-targets")
    widest = targets.agg(F.max(F.greatest(F.ceil(F.col("source_size") / LEAF_WORDS), F.ceil(F.col("source_rows") / LEAF_ROWS), F.lit(1)))).first()[0] or 1
    goals = targets.select(F.col("source").alias(part), F.col("source_size").alias(source_size), F.col("target").alias(target),
                           F.greatest(F.ceil(F.col("source_size") / LEAF_WORDS), F.ceil(F.col("source_rows") / LEAF_ROWS), F.lit(1)).alias(group))
    seed = F.xxhash64(F.col(key), F.col(size))
    share = F.when(F.col(size) > 0, F.col(target) / F.col(source_size)).otherwise(0.0)
    rows = (
        docs.join(goals, F.col(source).eqNullSafe(F.col(part)), "left").withColumn(part, share)
        .withColumn(copies, F.floor(part).cast("int")).withColumn(part, F.col(part) - F.col(copies))
        .withColumn(group, F.pmod(seed, F.col(group)).cast("long"))
        .withColumn(chance, F.pmod(F.xxhash64(seed, F.lit("chance")), F.lit(2**40)) / float(2**40))
        .withColumn(opened, F.lit(False))
    )

    def rounded(last: bool):
        def run(table: pa.Table) -> pa.Table:
            table = table.sort_by([(chance, "ascending"), (key, "ascending"), (size, "ascending")])
            words = table[size].cast(pa.float64()).fill_null(0).to_pylist()
            chances = table[chance].to_pylist()
            done, left = settle(list(zip(range(len(table)), words, table[part].to_pylist(), chances)))
            if left and last:
                done[left[0]] = int(chances[left[0]] * 7 % 1 < left[1])
                left = None
            fractions = [left[1] if left and i == left[0] else 0.0 for i in range(len(table))]
            taken = [c + done.get(i, 0) for i, c in enumerate(table[copies].to_pylist())]
            new = {copies: pa.array(taken, pa.int32()), part: pa.array(fractions, pa.float64()), opened: pa.array([f > 0 for f in fractions], pa.bool_())}
            for name, values in new.items():
                table = table.set_column(table.schema.get_field_index(name), name, values)
            return table

        return run

    out = []
    while True:
        last = widest <= 1
        rows = rows.groupBy(source, group).applyInArrow(rounded(last), rows.schema)
        if last:
            break
        rows = stored(rows, "mixing")
        out.append(rows.filter(~F.col(opened)))
        widest = -(-widest // FAN_IN)
        rows = rows.filter(opened).withColumn(group, F.floor(F.col(group) / FAN_IN))
    for settled in out:
        rows = rows.unionByName(settled)
    return rows.drop(part, group, chance, opened)


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its words, its source's size and target, and the words that the mix takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    mixed = mix_sources(sized, "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    (words,) = fresh(docs.columns, "words")
    mixed = mix_sources(docs.withColumn(words, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")), words)
    (copies,) = fresh([*docs.columns, words], "copies")
    again = F.explode(F.array_repeat(F.lit(1), F.col(copies)))
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns], again.alias(copies)).drop(copies)
