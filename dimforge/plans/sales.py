"""The sales warehouse: three raw extracts loaded into a snowflake schema.

::

    fact_invoices --+--> dim_date
                    +--> dim_product ----> dim_product_category
                    +--> dim_customer -+-> dim_location
                                       +-> dim_segment

Raw extracts (customers, products, invoices) arrive as full snapshots, one
per load stamp, all text.  :data:`SALES_SPEC` declares how they are typed
and loaded; no operator knows these table names.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.casts import to_date_strict
from dimforge.operators.staging import stage_rows
from dimforge.plans.spec import Attribute, Calendar, Entity, ExpressionKey, Lookup, Source, WarehouseSpec

CUSTOMERS = Source(
    name="customers",
    staging_table="customers_stg",
    columns=("ID", "Nombre", "Ubicacion", "Segmento"),
    required=("ID",),
    types={"ID": "bigint"},
)
PRODUCTS = Source(
    name="products",
    staging_table="products_stg",
    columns=("ID", "Nombre", "Categoria", "Precio"),
    required=("ID",),
    types={"ID": "bigint", "Precio": "decimal(18,14)"},
)
INVOICES = Source(
    name="invoices",
    staging_table="invoices_stg",
    columns=("ID", "Fecha", "ClienteID", "ProductoID", "Cantidad", "Total"),
    required=("ID", "ClienteID", "ProductoID"),
    types={
        "ID": "bigint",
        "Fecha": "date",
        "ClienteID": "bigint",
        "ProductoID": "bigint",
        "Cantidad": "bigint",
        "Total": "decimal(14,2)",
    },
)

# The date key: the invoice date written as yyyyMMdd and read as an integer.
DATE_KEY_SQL = "year(Fecha) * 10000 + month(Fecha) * 100 + day(Fecha)"

SALES_SPEC = WarehouseSpec(
    sources={s.name: s for s in (CUSTOMERS, PRODUCTS, INVOICES)},
    calendar=Calendar(name="dim_date", source="invoices", date_column="Fecha"),
    entities=(
        Entity("dim_location", "lookup", "customers", Attribute("Ubicacion", "city", max_length=50), "id_location"),
        Entity("dim_segment", "lookup", "customers", Attribute("Segmento", "segment_name", max_length=50), "id_segment"),
        Entity(
            "dim_product_category",
            "lookup",
            "products",
            Attribute("Categoria", "category_name", max_length=100),
            "id_category",
        ),
        Entity(
            "dim_product",
            "entity",
            "products",
            Attribute("ID", "product_code"),
            "id_product",
            attributes=(
                Attribute("Nombre", "product_name", required=True, max_length=150),
                Attribute("Precio", "price", required=True),
            ),
            lookups=(Lookup("Categoria", "id_category", "dim_product_category", "category_name"),),
        ),
        Entity(
            "dim_customer",
            "entity",
            "customers",
            Attribute("ID", "customer_code"),
            "id_customer",
            attributes=(Attribute("Nombre", "customer_name", max_length=150),),
            lookups=(
                Lookup("Segmento", "id_segment", "dim_segment", "segment_name", required=False),
                Lookup("Ubicacion", "id_location", "dim_location", "city", required=False),
            ),
        ),
        Entity(
            "fact_invoices",
            "entity",
            "invoices",
            Attribute("ID", "invoice_id"),
            "id_fact",
            attributes=(Attribute("Cantidad", "quantity", as_int32=True), Attribute("Total", "total_amount")),
            lookups=(
                Lookup("ClienteID", "id_customer", "dim_customer", "customer_code"),
                Lookup("ProductoID", "id_product", "dim_product", "product_code"),
            ),
            expressions=(ExpressionKey("id_date", DATE_KEY_SQL, parent="dim_date", parent_key="date_id"),),
        ),
    ),
    column_order={
        "dim_product": ("id_product", "product_code", "product_name", "id_category", "price"),
        "dim_customer": ("id_customer", "customer_code", "customer_name", "id_segment", "id_location"),
        "fact_invoices": ("id_fact", "invoice_id", "id_customer", "id_product", "id_date", "quantity", "total_amount"),
    },
)

# Raw table per source, and the control table announcing landed files.
SNAPSHOT_TABLES = {
    "customers": "customer_snapshots",
    "products": "product_snapshots",
    "invoices": "invoice_snapshots",
}
CONTROL_TABLE = "load_controls"
SOURCE_ORDER = ("customers", "products", "invoices")


class SalesInputs:
    """Landed snapshots of the three extracts and the load control table.

    ``base`` is a folder holding one Parquet table per name.  Snapshot rows of
    all loads sit side by side, told apart by ``load_date``; reading one load
    is a filter that Parquet pushes down.
    """

    def __init__(self, spark: SparkSession, base: str, spec: WarehouseSpec = SALES_SPEC):
        self.spark = spark
        self.base = base.rstrip("/")
        self.spec = spec
        self._announced: dict[str, list[str]] | None = None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/{name}.parquet")

    def snapshots(self, source: str) -> DataFrame:
        return self.table(SNAPSHOT_TABLES[source])

    def controls(self) -> DataFrame:
        return self.table(CONTROL_TABLE)

    def announced(self) -> dict[str, list[str]]:
        """Load stamps announced per source, oldest first; a file announced twice counts once.

        One row per source and load reaches the driver.
        """
        if self._announced is None:
            rows = self.controls().select("source", "load_date").distinct().collect()
            out: dict[str, list[str]] = {}
            for r in rows:
                out.setdefault(r["source"], []).append(r["load_date"])
            self._announced = {k: sorted(v) for k, v in out.items()}
        return self._announced

    def loads(self) -> list[str]:
        return sorted({s for v in self.announced().values() for s in v})

    def current(self, source: str) -> str | None:
        stamps = self.announced().get(source)
        return stamps[-1] if stamps else None

    def snapshot(self, source: str, stamp: str) -> DataFrame:
        return self.snapshots(source).where(F.col("load_date") == F.lit(stamp))

    def spread(self, df: DataFrame) -> DataFrame:
        """Spread rows over the cluster when the scan yields fewer tasks than cores.

        Extracts delivered as a few large files scan in a handful of tasks,
        which would leave the CPU-bound typing on one core.  Large inputs
        already scan in many tasks and are left alone.
        """
        cores = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            # Hash on every column: no sort is needed, and the input is small
            # here by construction (fewer scan tasks than cores).
            return df.repartition(cores, *df.columns)
        return df

    def staged(self, source: str, stamp: str) -> DataFrame:
        return stage_source(self.snapshot(source, stamp), self.spec.sources[source])

    def staged_all(self, source: str) -> DataFrame:
        """Every load typed by staging rules, with its ``load_date``."""
        s = self.spec.sources[source]
        return stage_rows(self.spread(self.snapshots(source)), s.required, s.types, keep=("load_date",) + s.columns)

    def staged_loads(
        self, stamps: list[str] | None = None, silver: str | None = None
    ) -> list[tuple[str, dict[str, DataFrame]]]:
        """Per load stamp, the staged rows of each source announced for it.

        With ``silver``, each load of a source is typed once into a Parquet
        folder of its own and read back, so the tables that consume a load do
        not repeat the typing.
        """
        ann = self.announced()
        stamps = list(stamps) if stamps is not None else self.loads()
        stored: dict[tuple[str, str], DataFrame] = {}
        if silver is not None:
            jobs = [(src, stamp) for src in SOURCE_ORDER for stamp in stamps if stamp in ann.get(src, [])]

            def write(job):
                src, stamp = job
                path = f"{silver}/{src}/{stamp}"
                typed = stage_source(self.spread(self.snapshot(src, stamp)), self.spec.sources[src])
                typed.write.mode("overwrite").parquet(path)
                return self.spark.read.schema(typed.schema).parquet(path)

            with ThreadPoolExecutor(max_workers=4) as pool:
                stored = dict(zip(jobs, pool.map(write, jobs)))
        out = []
        for stamp in stamps:
            batch = {}
            cal = self.spec.calendar
            if cal is not None and stamp in ann.get(cal.source, []):
                batch[cal.name] = self.calendar_dates(stamp)
            for src in SOURCE_ORDER:
                if stamp not in ann.get(src, []):
                    continue
                if (src, stamp) in stored:
                    batch[src] = stored[src, stamp]
                else:
                    batch[src] = stage_source(self.spread(self.snapshot(src, stamp)), self.spec.sources[src])
            out.append((stamp, batch))
        return out

    def calendar_dates(self, stamp: str) -> DataFrame:
        """Valid dates of one load's raw rows of the calendar source, none dropped by staging."""
        cal = self.spec.calendar
        rows = self.snapshot(cal.source, stamp)
        return rows.select(to_date_strict(cal.date_column).alias(cal.date_column))


def stage_source(rows: DataFrame, source) -> DataFrame:
    """Drop rows missing required text, then type the source's columns."""
    return stage_rows(rows, source.required, source.types, keep=source.columns)


def staged_map(inputs: SalesInputs, stamp: str) -> Mapping[str, DataFrame]:
    return dict(inputs.staged_loads([stamp])[0][1])
