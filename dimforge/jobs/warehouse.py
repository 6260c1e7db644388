"""Warehouse jobs: calendar, dimensions, fact, merges and reruns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.dates import load_ts_column, load_ts_literal
from dimforge.jobs.context import buckets, build_warehouse, inputs, tables, warehouse, workspace
from dimforge.jobs.context import loader as new_loader
from dimforge.operators.accounting import account_for_rows
from dimforge.operators.analytics import preview, year_filter
from dimforge.operators.batch import Parent, prepare_batch
from dimforge.operators.calendar import CALENDAR_COLUMNS, calendar, extend_calendar, year_span
from dimforge.operators.checks import check_not_null as find_nulls
from dimforge.operators.history import dimension_versions
from dimforge.operators.keys import Lookup, check_unique_key, lookup_keys
from dimforge.operators.merge import merge_snapshot
from dimforge.plans.orders import ORDERS_SPEC
from dimforge.plans.gold import publish_reports
from dimforge.plans.pipeline import SalesPipeline
from dimforge.plans.sales import DATE_KEY_SQL, SALES_SPEC, SalesInputs
from dimforge.plans.warehouse import LoadStopped, WarehouseLoader
from dimforge.sources.files import write_observed

# A span without days, for feeds without a valid date.
NO_DAYS = (date(2000, 1, 2), date(2000, 1, 1))

# The order tables come without a load stamp; their one load has this one.
FIRST_ORDER_LOAD = "20000101000000"

AUDIT = ["created_at", "updated_at", "deleted_at"]


def _invoice_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    from dimforge.functions.casts import to_date_strict

    inp = inputs(spark, sf_dir)
    return inp.snapshots("invoices").select(to_date_strict("Fecha").alias("d")).where(F.col("d").isNotNull())


def date_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar for every day of the years the valid invoice dates span; stored once.

    A second run over the stored table adds no rows.
    """
    span = year_span(_invoice_dates(spark, sf_dir), "d")
    if span is None:
        return calendar(spark, *NO_DAYS)
    root = workspace(spark, "calendar")
    first = extend_calendar(None, spark, *span)
    write_observed(first, f"{root}/v1")
    again = extend_calendar(spark.read.parquet(f"{root}/v1"), spark, *span)
    write_observed(again, f"{root}/v2")
    return spark.read.parquet(f"{root}/v2").select(*CALENDAR_COLUMNS)


def calendar_extend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extend a stored calendar holding the first two years to the full span, twice."""
    span = year_span(_invoice_dates(spark, sf_dir), "d")
    if span is None:
        return calendar(spark, *NO_DAYS)
    root = workspace(spark, "calendar-extend")
    full = calendar(spark, *span)
    write_observed(full.where(F.col("year") <= span[0].year + 1), f"{root}/v0")
    cur = f"{root}/v0"
    for i in (1, 2):
        nxt = f"{root}/v{i}"
        write_observed(extend_calendar(spark.read.parquet(cur), spark, *span), nxt)
        cur = nxt
    return spark.read.parquet(cur).select(*CALENDAR_COLUMNS)


def date_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    from dimforge.operators.calendar import date_range as days

    span = year_span(_invoice_dates(spark, sf_dir), "d")
    return days(spark, *(span or NO_DAYS))


def preview_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return preview(tables(spark, sf_dir)["dim_date"], "date_id", 20).select(*CALENDAR_COLUMNS)


def _table(name: str):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return tables(spark, sf_dir)[name]

    job.__name__ = name
    job.__doc__ = f"The published {name} after replaying every load."
    return job


load_dim_location = _table("dim_location")
load_dim_segment = _table("dim_segment")
load_dim_product_category = _table("dim_product_category")
load_dim_product = _table("dim_product")
load_dim_customer = _table("dim_customer")
load_fact_invoices = _table("fact_invoices")


def warehouse_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, live rows and deleted rows of every published table."""
    return warehouse(spark, sf_dir).summary()


def load_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows withheld during the replay, per table, load, key and first broken rule."""
    return warehouse(spark, sf_dir).rejects()


def reject_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows withheld per table, load and reason, against the batch each came from.

    The batch of a table in a load is its distinct staged values (lookup
    tables) or distinct staged rows (keyed tables).  ``withheld_share`` is
    the part of the batch withheld for that reason; a rising share flags a
    feed getting worse.
    """
    inp = inputs(spark, sf_dir)
    withheld = (
        warehouse(spark, sf_dir).rejects()
        .groupBy("table_name", "load_date", "reason")
        .agg(F.sum("rows").alias("withheld_rows"))
    )
    sizes = None
    for e in SALES_SPEC.entities:
        staged = inp.staged_all(e.source)
        if e.kind == "lookup":
            batch = staged.select("load_date", e.key.source).where(F.col(e.key.source).isNotNull()).distinct()
        else:
            batch = staged.distinct()
        part = batch.groupBy("load_date").agg(F.count(F.lit(1)).alias("batch_rows")).withColumn(
            "table_name", F.lit(e.name)
        )
        sizes = part if sizes is None else sizes.unionByName(part)
    out = withheld.join(sizes, ["table_name", "load_date"], "left")
    return out.select(
        "table_name",
        "load_date",
        "reason",
        "withheld_rows",
        "batch_rows",
        (F.col("withheld_rows") / F.col("batch_rows")).alias("withheld_share"),
    )


def sales_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What became of every landed invoice row and its amount, per load, from file to warehouse.

    Explains why reports and invoices differ; a load's rows add up to what landed.
    """
    inp = inputs(spark, sf_dir)
    landed = inp.spread(inp.snapshots("invoices").where(F.col("load_date").isin(inp.announced().get("invoices", []))))
    withheld = warehouse(spark, sf_dir).rejects().where(F.col("table_name") == "fact_invoices")
    return account_for_rows(landed, SALES_SPEC.sources["invoices"], "ID", "Total", withheld)


def load_with_guard(inp: SalesInputs, max_missing_share: float = 0.2) -> DataFrame:
    """Load every announced snapshot, but hold back one that lacks too many of the stored keys.

    Merging a snapshot that arrived cut off would mark much of the warehouse as
    deleted.  A held snapshot stays landed for review.  Returns one row per source
    and load, with the keys stored before it, those that it lacks, and whether it was held.
    """
    root = workspace(inp.spark, "guarded")
    pipe = SalesPipeline(inp, root, buckets=buckets(inp.spark, inp.base), max_missing_share=max_missing_share)
    for stamp in inp.loads():
        pipe.process(stamp)
    return pipe.warehouse.comparisons()


def warehouse_restart_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a load part-way, restart from the manifest, and report the finished warehouse."""
    inp = inputs(spark, sf_dir)
    root = workspace(spark, "restart")
    loader = new_loader(spark, root, sf_dir)
    loads = inp.staged_loads(silver=f"{root}/silver")
    loader.replay(loads[:1])
    try:
        loader.replay(loads, stop_after=3)
    except LoadStopped:
        pass
    restarted = new_loader(spark, root, sf_dir)
    restarted.replay(loads)
    return restarted.summary()


def warehouse_rerun_same_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the newest invoice load again with the same stamp; only audit stamps may move."""
    inp = inputs(spark, sf_dir)
    wl = build_warehouse(spark, sf_dir, label="rerun")
    newest = inp.announced()["invoices"][-1]
    staged = dict(inp.staged_loads([newest], silver=f"{wl.root}/silver-rerun")[0][1])
    wl.apply_load(newest, {"invoices": staged["invoices"]}, only=["fact_invoices"])
    return wl.table("fact_invoices")


def warehouse_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact table after the loads between the oldest and the newest came last, source by source.

    Each arrival takes the warehouse back to its load and merges the later ones
    again, so the tables end as if everything had come in order.
    """
    inp = inputs(spark, sf_dir)
    root = workspace(spark, "backfill")
    loads = dict(inp.staged_loads(silver=f"{root}/silver"))
    stamps, wl = sorted(loads), new_loader(spark, root, sf_dir)
    arrived = {s: loads[s] for s in (*stamps[:1], *stamps[1:][-1:])}
    wl.replay(list(arrived.items()))
    for stamp in stamps[1:-1]:
        for source in ("invoices", "products", "customers"):
            if source in loads[stamp]:
                brought = {source, SALES_SPEC.calendar.name} if source == SALES_SPEC.calendar.source else {source}
                arrived[stamp] = arrived.get(stamp, {}) | {n: df for n, df in loads[stamp].items() if n in brought}
                wl.replay(list(arrived.items()))
    return wl.table("fact_invoices")


def load_withdrawal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact table after the second-oldest load is withdrawn from the finished warehouse.

    The other loads end up as if it had never arrived, and the reports follow.
    """
    inp, root = inputs(spark, sf_dir), workspace(spark, "withdrawal")
    loads, stamps = inp.staged_loads(silver=f"{root}/silver"), inp.loads()
    wl = new_loader(spark, root, sf_dir)
    wl.replay(loads)
    if len(stamps) > 1:
        wl.withdraw(stamps[1], [load for load in loads if load[0] > stamps[1]])
    publish_reports(wl, wl.manifest, root)
    return wl.table("fact_invoices")


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each customer's name, city and segment, with its validity.

    Follows the customer table's rules: a code with two different rows in a load,
    or with a name too long, keeps its version; a city or segment too long for its
    own table is NULL.  The table is returned only if no code has two open versions.
    """
    inp = inputs(spark, sf_dir)
    stamps = inp.announced().get("customers", [])
    limit = {a.source: a.max_length for e in SALES_SPEC.entities if e.source == "customers" for a in (e.key, *e.attributes)}
    member = lambda c: F.when(F.length(c) <= limit[c], F.col(c))
    staged = inp.staged_all("customers").where(F.col("load_date").isin(stamps) & F.col("ID").isNotNull())
    rows = staged.groupBy("load_date", "ID", "Nombre", "Ubicacion", "Segmento").count()
    per_code = rows.groupBy("load_date", F.col("ID").alias("customer_code")).agg(
        F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("Nombre", "Ubicacion", "Segmento")])
    fits = F.coalesce(F.length("Nombre") <= limit["Nombre"], F.lit(True))
    judged = per_code.select("load_date", "customer_code", ((F.col("n") == 1) & fits).alias("accepted"), F.col("Nombre").alias("customer_name"),
                             member("Ubicacion").alias("city"), member("Segmento").alias("segment_name"))
    found = dimension_versions(judged, "customer_code", ["customer_name", "city", "segment_name"], stamps or [""])
    path = f"{workspace(spark, 'customer-history')}/versions"
    write_observed(found.select("customer_code", "version", "customer_name", "city", "segment_name",
                                load_ts_column("opened").alias("valid_from"), load_ts_column("closed").alias("valid_to")), path)
    versions = spark.read.parquet(path)
    if not check_unique_key(versions.where("valid_to IS NULL"), "customer_code").isEmpty():
        raise ValueError("a customer has two open versions")
    return versions


def second_business_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders with the ids of their customer, segment, nation and region, from a warehouse of their own."""
    root = workspace(spark, "orders")
    wl = WarehouseLoader(spark, ORDERS_SPEC, root)
    staged = {name: spark.read.parquet(f"{sf_dir}/{name}.parquet").select(*source.columns) for name, source in ORDERS_SPEC.sources.items()}
    wl.apply_load(FIRST_ORDER_LOAD, staged)
    customers = wl.table("customers").select("id_customer", "id_segment", "id_nation")
    nations = wl.table("nations").select("id_nation", "id_region")
    placed = wl.table("order_facts").join(customers, "id_customer").join(nations, "id_nation", "left")
    return placed.select("id_fact", "order_code", "id_customer", "id_segment", "id_nation", "id_region", "id_date", "total_amount")


def partial_batch_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoice replay where every batch is partial: absent invoices are never deleted."""
    return build_warehouse(spark, sf_dir, delete_missing=False, label="partial").table("fact_invoices")


def upsert_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay through the second load, then apply the newest load as a new table version."""
    inp = inputs(spark, sf_dir)
    stamps = inp.loads()
    root = workspace(spark, "upsert")
    loader = new_loader(spark, root, sf_dir)
    loads = inp.staged_loads(silver=f"{root}/silver")
    loader.replay(loads[:2])
    before = loader.versions()["fact_invoices"].path
    loader.replay(loads)
    after = loader.versions()["fact_invoices"].path
    if before == after and len(stamps) > 2:
        raise RuntimeError("the newest load published no new fact version")
    return loader.table("fact_invoices")


def year_filter_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return year_filter(tables(spark, sf_dir)["fact_invoices"], 2023)


def surrogate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables(spark, sf_dir)["dim_customer"].select("customer_code", "id_customer")


# -- merges of the newest customer load into the table of the first two loads --------------


def merge_newest(spark: SparkSession, sf_dir: str, table: str, history: int | None = None) -> DataFrame:
    """Merge the newest load into ``table`` as stored after the loads before it.

    Stored rows and parents come from the versions that those loads left in the
    warehouse, so only this table is merged.  With ``history`` the stored rows
    are those left by the first ``history`` of the loads before it.
    Returns the whole merged table with ``_action`` (update, insert, delete,
    keep) and ``_revived`` per row.
    """
    inp, wl = inputs(spark, sf_dir), warehouse(spark, sf_dir)
    entity = SALES_SPEC.entity(table)
    *earlier, newest = inp.announced()[entity.source]
    stored = wl.versions(earlier[:history][-1]).get(table) if earlier else None
    state = wl.versions(newest)
    parents = {}
    for p in entity.parents():
        pid = "date_id" if p == SALES_SPEC.calendar.name else SALES_SPEC.entity(p).id_col
        parents[p] = Parent(wl.open(p, state[p]), pid, state[p].rows)
    parts = state[table].buckets if table in state else None
    batch = prepare_batch(entity, inp.staged(entity.source, newest), parents, newest, partitions=parts)
    if stored is None:
        target = spark.createDataFrame([], batch.accepted.select(
            F.lit(None).cast("bigint").alias(entity.id_col), *batch.accepted.columns,
            *[F.lit(None).cast("timestamp").alias(c) for c in AUDIT]).schema)
    else:
        target = wl.open(table, stored)
    merged = merge_snapshot(
        target,
        batch.accepted,
        key=entity.key.target,
        attributes=entity.attribute_columns(),
        id_col=entity.id_col,
        load_ts=load_ts_literal(newest),
        max_id=stored.max_id if stored else 0,
        rejected_keys=batch.rejected_keys,
        with_action=True,
        partitions=parts,
    )
    order = list(SALES_SPEC.column_order.get(table, ())) or [entity.id_col, entity.key.target,
                                                            *entity.attribute_columns()]
    return merged.select(*order, *AUDIT, "_action", "_revived")


def _customer_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The newest customer load merged into the customer table of the first two loads."""
    return merge_newest(spark, sf_dir, "dim_customer", history=2)


def _merge_job(table: str):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return merge_newest(spark, sf_dir, table).withColumnRenamed("_action", "merge_action").drop("_revived")

    job.__name__ = f"merge_{table}"
    job.__doc__ = f"The newest load merged into {table}, with the action each row got."
    return job


merge_dim_location = _merge_job("dim_location")
merge_dim_segment = _merge_job("dim_segment")
merge_dim_product_category = _merge_job("dim_product_category")
merge_dim_product = _merge_job("dim_product")
merge_dim_customer = _merge_job("dim_customer")
merge_fact_invoices = _merge_job("fact_invoices")


_CUSTOMER_COLS = ["id_customer", "customer_code", "customer_name", "id_segment", "id_location", *AUDIT]


def merge_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _customer_merge(spark, sf_dir).where(F.col("_action") == "update").select(*_CUSTOMER_COLS)


def merge_insert(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _customer_merge(spark, sf_dir).where(F.col("_action") == "insert").select(*_CUSTOMER_COLS)


def merge_soft_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _customer_merge(spark, sf_dir).where(F.col("_action") == "delete").select(*_CUSTOMER_COLS)


def merge_revive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _customer_merge(spark, sf_dir).where(F.col("_revived")).select(*_CUSTOMER_COLS)


# -- single-load loads into empty tables ---------------------------------------------------


def _single_load(spark: SparkSession, sf_dir: str, names: list[str], source: str) -> WarehouseLoader:
    inp = inputs(spark, sf_dir)
    newest = inp.current(source)
    root = workspace(spark, "single")
    loader = new_loader(spark, root, sf_dir)
    staged = dict(inp.staged_loads([newest], silver=f"{root}/silver")[0][1])
    loader.apply_load(newest, {source: staged[source]}, only=names)
    return loader


def lookup_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The category table from the newest product load alone."""
    return _single_load(spark, sf_dir, ["dim_product_category"], "products").table("dim_product_category")


def dependent_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The product table from the newest product load alone, resolving its category."""
    loader = _single_load(spark, sf_dir, ["dim_product_category", "dim_product"], "products")
    return loader.table("dim_product")


def fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The newest invoice load into an empty fact, against the full dimensions and calendar."""
    inp = inputs(spark, sf_dir)
    full = tables(spark, sf_dir)
    parts = warehouse(spark, sf_dir).versions()["fact_invoices"].buckets
    newest = inp.current("invoices")
    entity = SALES_SPEC.entity("fact_invoices")
    parents = {
        "dim_customer": Parent(full["dim_customer"], "id_customer"),
        "dim_product": Parent(full["dim_product"], "id_product"),
        "dim_date": Parent(full["dim_date"], "date_id"),
    }
    batch = prepare_batch(entity, inp.staged("invoices", newest), parents, newest, partitions=parts)
    target = full["fact_invoices"].where(F.lit(False))
    merged = merge_snapshot(
        target,
        batch.accepted,
        key="invoice_id",
        attributes=entity.attribute_columns(),
        id_col="id_fact",
        load_ts=load_ts_literal(newest),
        max_id=0,
        rejected_keys=batch.rejected_keys,
        partitions=parts,
    )
    return merged.select(*SALES_SPEC.column_order["fact_invoices"], *AUDIT)


# -- lookups and checks over the newest staged invoices ------------------------------------


def _staged_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = inputs(spark, sf_dir)
    return inp.staged("invoices", inp.current("invoices"))


def _dimension(spark: SparkSession, sf_dir: str, name: str, on: str, dim_key: str, dim_id: str, out: str | None = None) -> Lookup:
    """A lookup in a published table, whose size the manifest knows."""
    wl = warehouse(spark, sf_dir)
    version = wl.versions()[name]
    return Lookup(on, wl.open(name, version), dim_key, dim_id, out or dim_id, version.rows)


def fk_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer surrogate key of each staged invoice row; a miss is NULL, no row lost."""
    customer = _dimension(spark, sf_dir, "dim_customer", "ClienteID", "customer_code", "id_customer")
    out = lookup_keys(_staged_invoices(spark, sf_dir), [customer])
    return out.select(F.col("ID").alias("invoice_id"), F.col("ClienteID").alias("customer_code_raw"), "id_customer")


def external_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lookup against a stored customer table read, not loaded; repeated codes fail the job."""
    dim = tables(spark, sf_dir)["dim_customer"]
    if not check_unique_key(dim, "customer_code").isEmpty():
        raise ValueError("stored customer dimension repeats customer_code")
    return fk_lookup(spark, sf_dir)


def _resolved(spark: SparkSession, sf_dir: str, check_calendar: bool) -> DataFrame:
    lookups = [
        _dimension(spark, sf_dir, "dim_customer", "ClienteID", "customer_code", "id_customer"),
        _dimension(spark, sf_dir, "dim_product", "ProductoID", "product_code", "id_product"),
    ]
    if check_calendar:
        lookups.append(_dimension(spark, sf_dir, "dim_date", "id_date", "date_id", "date_id", "_day"))
    out = lookup_keys(_staged_invoices(spark, sf_dir).withColumn("id_date", F.expr(DATE_KEY_SQL)), lookups)
    if check_calendar:
        out = out.withColumn("id_date", F.col("_day"))
    return out.select(
        F.col("ID").alias("invoice_id"),
        F.col("ClienteID").alias("customer_code_raw"),
        F.col("ProductoID").alias("product_code_raw"),
        "id_customer",
        "id_product",
        "id_date",
    )


def fk_lookup_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _resolved(spark, sf_dir, check_calendar=False)


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = _resolved(spark, sf_dir, check_calendar=True)
    return find_nulls(
        rows,
        ["invoice_id", "id_customer", "id_product", "id_date"],
        ["invoice_id", "customer_code_raw", "product_code_raw"],
    )


def expression_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    st = _staged_invoices(spark, sf_dir)
    return st.select(F.col("ID").alias("invoice_id"), F.col("Fecha").alias("invoice_date"),
                     F.expr(DATE_KEY_SQL).alias("id_date"))
