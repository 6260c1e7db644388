"""Report jobs over the published warehouse, and the jobs that publish them."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.casts import to_decimal, to_long
from dimforge.jobs.context import buckets, inputs, tables, warehouse, workspace
from dimforge.jobs.warehouse import customer_history
from dimforge.operators import analytics as A
from dimforge.operators.buying import bought_together, loyalty_scores, sales_by_city_then
from dimforge.operators.history import restated_months
from dimforge.operators.spelling import standard_spellings
from dimforge.plans.gold import GOLD, publish_reports
from dimforge.plans.manifest import Manifest
from dimforge.plans.pipeline import SalesPipeline
from dimforge.sources.files import read_csv, write_csv
from dimforge.sources.sql import sql_file_query as run_sql_file

COHORT_YEAR = 2024
COHORT_SIZE = 5
REGION_YEAR = 2023


def _t(spark: SparkSession, sf_dir: str):
    t = tables(spark, sf_dir)
    return t["fact_invoices"], t["dim_date"], t["dim_customer"], t["dim_product"], t["dim_location"]


def top_product_by_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    f, d, _, p, _ = _t(spark, sf_dir)
    return A.top_product_by_quarter(f, d, p)


def loyal_customer_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    f, d, c, _, _ = _t(spark, sf_dir)
    return A.loyal_customer_trends(f, d, c, COHORT_YEAR, COHORT_SIZE)


def loyal_customer_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    f, d, c, p, _ = _t(spark, sf_dir)
    return A.loyal_customer_products(f, d, c, p, COHORT_YEAR, COHORT_SIZE)


def sales_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    f, d, c, _, loc = _t(spark, sf_dir)
    return A.sales_by_region(f, d, c, loc, REGION_YEAR)


def sales_by_region_active_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    f, d, c, _, loc = _t(spark, sf_dir)
    return A.sales_by_region(f, d, c, loc, REGION_YEAR, active_only=True)


def segment_city_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly spend per customer segment and city, to follow segment drift across loads."""
    t = tables(spark, sf_dir)
    return A.segment_city_sales(t["fact_invoices"], t["dim_date"], t["dim_customer"], t["dim_segment"],
                                t["dim_location"])


def customer_lifetime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per customer: first and last purchase day, lifetime spend and active months, for churn reports."""
    t = tables(spark, sf_dir)
    return A.customer_lifetime(t["fact_invoices"], t["dim_date"], t["dim_customer"])


def customer_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many customers won in each month buy again later, and what they spend."""
    t = tables(spark, sf_dir)
    return A.customer_retention(t["fact_invoices"], t["dim_date"])


def customer_loyalty_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How recently, how often and for how much each customer buys, scored against all others."""
    t = tables(spark, sf_dir)
    return loyalty_scores(t["fact_invoices"], t["dim_customer"])


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products that customers buy on the same day more often than chance would have it."""
    t = tables(spark, sf_dir)
    return bought_together(t["fact_invoices"], t["dim_product"])


def sales_by_city_at_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly sales by the city of the customer when buying and today."""
    t = tables(spark, sf_dir)
    return sales_by_city_then(t["fact_invoices"], t["dim_customer"], t["dim_location"], customer_history(spark, sf_dir))


def category_margin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly margin per product category, from the unit costs delivered with the product loads."""
    t, inp = tables(spark, sf_dir), inputs(spark, sf_dir)
    announced = F.col("load_date").isin(inp.announced().get("products", []))
    costs = inp.table("product_cost_snapshots").where(announced).select(
        "load_date", to_long("ID").alias("product_code"), to_decimal("Costo", 14, 2).alias("unit_cost"))
    return A.category_margin(t["fact_invoices"], t["dim_date"], t["dim_product"], t["dim_product_category"], A.newest_unit_costs(costs))


def standardize_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The standard spelling of each city, segment and category, and how often each spelling is used."""
    t = tables(spark, sf_dir)
    members = None
    for name, key, text, user in (
        ("dim_location", "id_location", "city", "dim_customer"),
        ("dim_segment", "id_segment", "segment_name", "dim_customer"),
        ("dim_product_category", "id_category", "category_name", "dim_product"),
    ):
        uses = t[user].groupBy(key).agg(F.count("*").alias("uses"))
        part = t[name].select(key, F.col(text).alias("value")).join(uses, key, "left").select(
            F.lit(name).alias("table_name"), "value", F.coalesce("uses", F.lit(0)).cast("long").alias("uses"))
        members = part if members is None else members.unionAll(part)
    return standard_spellings(members)


def sales_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each invoice load changed the sales of months that had ended before it.

    The fact table as it stood after each load is still there: the manifest
    names one version per load.
    """
    wl = warehouse(spark, sf_dir)
    columns = ["invoice_id", "id_date", "total_amount", "deleted_at"]
    states = [(stamp, fact.select(*columns)) for stamp, fact in wl.history("fact_invoices")]
    out = None
    for (earlier, before), (stamp, after) in zip(states, states[1:]):
        ended = F.col("month_key") < int(earlier[:6])
        part = restated_months(before, after).where(ended).withColumn("load_date", F.lit(stamp))
        out = part if out is None else out.unionAll(part)
    if out is None:
        nothing = spark.createDataFrame([], "invoice_id long, id_date int, total_amount decimal(14,2), deleted_at timestamp")
        out = restated_months(nothing, nothing).withColumn("load_date", F.lit(""))
    return out.select("load_date", F.floor(F.col("month_key") / 100).cast("smallint").alias("year"), (F.col("month_key") % 100).cast("tinyint").alias("month"),
                      "old_sales", "new_sales", "added_sales", "removed_sales", "corrected_sales")


def star_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    f, d, _, p, _ = _t(spark, sf_dir)
    return A.star_join(f, d, p)


def snowflake_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    f, _, c, _, loc = _t(spark, sf_dir)
    return A.snowflake_join(f, c, loc)


def top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    f, _, c, _, _ = _t(spark, sf_dir)
    return A.top_k(f, c, COHORT_YEAR, COHORT_SIZE)


def cohort_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    f, _, c, _, _ = _t(spark, sf_dir)
    return A.cohort_join(f, A.top_k(f, c, COHORT_YEAR, COHORT_SIZE))


def sum_quantity(spark: SparkSession, sf_dir: str) -> DataFrame:
    f, d, _, p, _ = _t(spark, sf_dir)
    return A.sum_quantity(f, d, p)


def sum_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    f, d, _, _, _ = _t(spark, sf_dir)
    return A.sum_amount(f, d)


def top_n_per_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    f, d, _, p, _ = _t(spark, sf_dir)
    return A.top_n_per_group(A.sum_quantity(f, d, p), 3)


def report_sort(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.report_sort(sales_by_region(spark, sf_dir))


CSV_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in ("year", "month", "region", "total_sales")])


def csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The region report as one header CSV file, read back as text."""
    path = f"{workspace(spark, 'export')}/sales_by_region"
    write_csv(sales_by_region(spark, sf_dir), path, single_file=True)
    return read_csv(spark, path, CSV_TEXT)


def sales_by_region_sql() -> str:
    """The stored SQL statement of the region report."""
    return resources.files("dimforge.plans").joinpath("sql/sales_by_region.sql").read_text(encoding="utf-8")


def sql_file_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stored region-report statement over the warehouse tables as views."""
    found = tables(spark, sf_dir)
    for name, df in found.items():
        df.createOrReplaceTempView(name)
    path = resources.files("dimforge.plans").joinpath("sql/sales_by_region.sql")
    with resources.as_file(path) as p:
        report = run_sql_file(spark, p, {"year": REGION_YEAR})
    # The report is resolved by now; later lookups by name must not find these views.
    for name in found:
        spark.catalog.dropTempView(name)
    return report


def gold_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the four reports as gold Parquet and CSV from one warehouse version."""
    root = workspace(spark, "gold")
    manifest = Manifest(spark, f"{root}/_manifest")
    publish_reports(warehouse(spark, sf_dir), manifest, root, cohort_year=COHORT_YEAR, k=COHORT_SIZE, region_year=REGION_YEAR)
    return manifest.entries().where(F.col("step") == GOLD).select(
        F.col("source").alias("report"), F.col("record_count").alias("rows")
    )


def nightly_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process every announced load in turn; a second refresh finds nothing new."""
    pipe = SalesPipeline(inputs(spark, sf_dir), workspace(spark, "nightly"), buckets=buckets(spark, sf_dir))
    pipe.refresh()
    return pipe.refresh()
