"""Landing, staging and audit jobs over the raw snapshot tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.casts import empty_as_null, typed
from dimforge.jobs.context import inputs, workspace
from dimforge.operators import history
from dimforge.operators.checks import check_unique as repeats
from dimforge.operators.checks import conform_to_target as misfits
from dimforge.operators.merge import merge_classify as classify
from dimforge.operators.staging import constant_columns as set_constants
from dimforge.operators.staging import cast_to_schema as cast_schema
from dimforge.operators.staging import require_not_null as drop_missing
from dimforge.operators.staging import select_rename as rename
from dimforge.plans.manifest import Manifest
from dimforge.plans.pipeline import INGEST, STAGING, SalesPipeline
from dimforge.plans.sales import SALES_SPEC, SNAPSHOT_TABLES, SOURCE_ORDER, stage_source
from dimforge.sources.files import read_csv_text, read_parquet, write_csv, write_parquet
from dimforge.sources.snapshots import latest_snapshot
from dimforge.sources.sql import temp_view as expose


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _present_loads(inp) -> list[tuple[str, str]]:
    """Every source and load stamp that has rows, announced or not."""
    present = _union(
        [inp.snapshots(src).select(F.lit(src).alias("source"), "load_date").distinct() for src in SOURCE_ORDER]
    ).collect()
    return sorted((r["source"], r["load_date"]) for r in present)


def bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land every load of every source; one row per landed (source, load) with its row count.

    The list of loads present is one row per source and load; the rows
    themselves are written by Spark tasks and counted during the write.
    """
    inp = inputs(spark, sf_dir)
    pipe = SalesPipeline(inp, workspace(spark, "bronze"))
    pipe.ingest(pairs=_present_loads(inp))
    return (
        pipe.manifest.entries()
        .where(F.col("step") == INGEST)
        .select("source", "load_date", F.col("record_count").alias("landed_rows"))
    )


def bronze_latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = inputs(spark, sf_dir)
    return latest_snapshot(inp.snapshots("invoices"), inp.controls(), "invoices")


def _stage_one(spark: SparkSession, sf_dir: str, source: str) -> DataFrame:
    inp = inputs(spark, sf_dir)
    pipe = SalesPipeline(inp, workspace(spark, f"stage-{source}"))
    stamp = inp.current(source)
    if stamp is None:
        return stage_source(inp.snapshots(source).where(F.lit(False)), inp.spec.sources[source])
    pipe.ingest(pairs=[(source, stamp)])
    pipe.stage(stamp, sources=[source])
    return pipe.staging_table(inp.spec.sources[source].staging_table)


def stage_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze to silver for one source: land its current load, drop rows missing
    required codes, type the columns, write the staging table and record it.

    Shown on the invoices, the largest source.
    """
    return _stage_one(spark, sf_dir, "invoices")


def stage_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage_one(spark, sf_dir, "customers")


def stage_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage_one(spark, sf_dir, "products")


def stage_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage_one(spark, sf_dir, "invoices")


def staging_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage every source's current load; one row per staged source."""
    inp = inputs(spark, sf_dir)
    pipe = SalesPipeline(inp, workspace(spark, "staging"))
    currents = {src: inp.current(src) for src in SOURCE_ORDER if inp.current(src)}
    for stamp in sorted(set(currents.values())):
        pipe.ingest([stamp])
    pipe.stage()
    return (
        pipe.manifest.entries()
        .where(F.col("step") == STAGING)
        .select("source", "load_date", F.col("record_count").alias("staged_rows"), "db_table")
    )


def load_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land every load and stage each announced load in turn; the manifest of that run."""
    inp = inputs(spark, sf_dir)
    pipe = SalesPipeline(inp, workspace(spark, "manifest"))
    pipe.ingest(pairs=_present_loads(inp))
    announced = inp.announced()
    for stamp in inp.loads():
        pipe.stage(stamp, sources=[s for s in SOURCE_ORDER if stamp in announced.get(s, ())])
    return Manifest(spark, pipe.manifest.path).entries().where(F.col("step").isin(INGEST, STAGING)).select(
        "step", "source", "load_date", "record_count", "db_table", "path"
    )


def _staging_filter(source: str, df: DataFrame):
    """The staging step's row filter: required codes present as text."""
    req = SALES_SPEC.sources[source].required
    return reduce(lambda a, b: a & b, [empty_as_null(F.col(c)).isNotNull() for c in req])


def row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = inputs(spark, sf_dir)
    return _union(
        [
            inp.snapshots(src).groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(src).alias("source"), "load_date", "rows")
            for src in SOURCE_ORDER
        ]
    )


def reconcile_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed against staged rows per source and load, in one pass per source."""
    inp = inputs(spark, sf_dir)
    parts = []
    for src in SOURCE_ORDER:
        df = inp.snapshots(src)
        kept = _staging_filter(src, df)
        parts.append(
            df.groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("landed_rows"), F.count_if(kept).alias("staged_rows"))
            .select(F.lit(src).alias("source"), "load_date", "landed_rows", "staged_rows",
                    (F.col("landed_rows") - F.col("staged_rows")).alias("dropped_rows"))
        )
    return _union(parts)


def cast_loss_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per source, load and typed column, values that typing turned from text into NULL."""
    inp = inputs(spark, sf_dir)
    parts = []
    for src in SOURCE_ORDER:
        spec = inp.spec.sources[src]
        df = inp.spread(inp.snapshots(src))
        kept = _staging_filter(src, df)
        cols = list(spec.types)
        # The staging filter sits inside the counts, so a load whose rows are
        # all dropped still reports zeros.
        aggs = [
            F.count_if(kept & empty_as_null(F.col(c)).isNotNull() & typed(F.col(c), spec.types[c]).isNull()).alias(c)
            for c in cols
        ]
        wide = df.groupBy("load_date").agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            wide.selectExpr(f"'{src}' AS source", "load_date",
                            f"stack({len(cols)}, {stack}) AS (column_name, lost_values)")
        )
    return _union(parts)


def distinct_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = inputs(spark, sf_dir)
    return inp.snapshots("customers").select("load_date", empty_as_null(F.col("Ubicacion")).alias("Ubicacion")).distinct()


def parquet_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_parquet(spark, f"{sf_dir.rstrip('/')}/{SNAPSHOT_TABLES['invoices']}.parquet")


def parquet_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged invoices written with save mode overwrite, then read back."""
    staged = stage_invoices(spark, sf_dir)
    path = f"{workspace(spark, 'sink')}/invoices"
    write_parquet(staged, path, mode="overwrite")
    return read_parquet(spark, path)


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoice snapshots written as header CSV per load, read back as text."""
    inp = inputs(spark, sf_dir)
    path = f"{workspace(spark, 'csv')}/invoices"
    # One file per load, as extracts arrive.
    write_csv(inp.snapshots("invoices").repartition("load_date"), path, partition_by=["load_date"])
    return read_csv_text(spark, path).select("load_date", *inp.spec.sources["invoices"].columns)


def require_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = inputs(spark, sf_dir)
    return drop_missing(inp.snapshots("invoices"), ["ID", "ClienteID", "ProductoID"])


def cast_to_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = inputs(spark, sf_dir)
    return cast_schema(inp.snapshots("invoices"), inp.spec.sources["invoices"].types)


def select_rename(spark: SparkSession, sf_dir: str) -> DataFrame:
    mapping = {
        "ID": "invoice_id",
        "ClienteID": "customer_code_raw",
        "ProductoID": "product_code_raw",
        "Fecha": "invoice_date",
        "Cantidad": "quantity",
        "Total": "total_amount",
    }
    inp = inputs(spark, sf_dir)
    return rename(inp.staged("invoices", inp.current("invoices")), mapping)


def constant_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = inputs(spark, sf_dir)
    st = inp.staged("customers", inp.current("customers"))
    seg = st.select(F.col("Segmento").alias("segment_name")).where(F.col("segment_name").isNotNull()).distinct()
    return set_constants(seg, {"source_system": "crm", "note": None})


def temp_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    return expose(stage_customers(spark, sf_dir), "customers_stg")


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = inputs(spark, sf_dir)
    parts = []
    for src in SOURCE_ORDER:
        rows = inp.staged_all(src)
        found = repeats(rows, "ID", group=["load_date"])
        parts.append(found.select(F.lit(src).alias("source"), "load_date", F.col("ID").alias("code"),
                                  "n_rows", "n_versions"))
    return _union(parts)


def check_foreign_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoice codes no customer or product load up to the invoice's load has delivered.

    Each code's first delivering load is computed once; invoices are counted
    per (load, code) before the join, so a busy code is one row.
    """
    inp = inputs(spark, sf_dir)
    inv = inp.staged_all("invoices")
    parts = []
    for col, src in (("ClienteID", "customers"), ("ProductoID", "products")):
        first = inp.staged_all(src).where(F.col("ID").isNotNull()).groupBy("ID").agg(
            F.min("load_date").alias("first_load")
        )
        counts = inv.where(F.col(col).isNotNull()).groupBy("load_date", col).agg(F.count(F.lit(1)).alias("n_rows"))
        joined = counts.join(first, counts[col] == first["ID"], "left")
        bad = joined.where(F.col("first_load").isNull() | (F.col("first_load") > F.col("load_date")))
        parts.append(bad.select("load_date", F.lit(col).alias("column_name"), F.col(col).alias("code"), "n_rows"))
    return _union(parts)


def conform_to_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = inputs(spark, sf_dir)
    cur = {src: inp.staged(src, inp.current(src)) for src in SOURCE_ORDER}
    parts = [
        misfits(cur["customers"], {"Nombre": 150, "Ubicacion": 50, "Segmento": 50}).withColumn("source", F.lit("customers")),
        misfits(cur["products"], {"Nombre": 150, "Categoria": 100}).withColumn("source", F.lit("products")),
        misfits(cur["invoices"], int32=["Cantidad"]).withColumn("source", F.lit("invoices")),
    ]
    return _union(parts).select("source", "column_name", "value", "n_rows")


def merge_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = inputs(spark, sf_dir)
    stamps = inp.announced()["customers"]
    t = inp.staged("customers", stamps[min(1, len(stamps) - 1)]).select(F.col("ID").alias("customer_code"))
    s = inp.staged("customers", stamps[-1]).select(F.col("ID").alias("customer_code"))
    return classify(t, s, "customer_code")


def snapshot_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = inputs(spark, sf_dir)
    stamps = inp.announced()["customers"]
    rows = inp.staged_all("customers").withColumnRenamed("ID", "customer_code")
    return history.snapshot_changes(rows, "customer_code", ["Nombre", "Ubicacion", "Segmento"], stamps).select(
        "load_date", "customer_code", "change"
    )


def invoice_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = inputs(spark, sf_dir)
    stamps = inp.announced()["invoices"]
    rows = inp.staged_all("invoices").withColumnRenamed("ID", "invoice_id")
    vals = ["Fecha", "ClienteID", "ProductoID", "Cantidad", "Total"]
    single = history.single_version(rows, "invoice_id", vals)
    diff = history.corrections(single.withColumnRenamed("Cantidad", "quantity").withColumnRenamed("Total", "total"),
                               "invoice_id", ["quantity", "total"], stamps)
    return diff.select("load_date", "invoice_id", "old_quantity", "new_quantity", "old_total", "new_total")


def price_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product prices that changed between consecutive product loads.

    A product counts in a load when its code has exactly one distinct typed
    row there; NULL prices compare equal to each other.
    """
    inp = inputs(spark, sf_dir)
    stamps = inp.announced()["products"]
    rows = inp.staged_all("products").withColumnRenamed("ID", "product_code")
    single = history.single_version(rows, "product_code", ["Nombre", "Categoria", "Precio"])
    diff = history.corrections(single.withColumnRenamed("Precio", "price"), "product_code", ["price"], stamps)
    return diff.select("load_date", "product_code", "old_price", "new_price")


def late_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = inputs(spark, sf_dir)
    stamps = inp.announced()["invoices"]
    rows = inp.staged_all("invoices").withColumnRenamed("ID", "invoice_id")
    return history.late_arrivals(rows, "invoice_id", "Fecha", stamps)
