"""Reporting operators over the published warehouse.

Joins to the calendar are broadcast: the calendar has one row per day of a
year span (366 rows per year), a size bound that does not grow with the
facts.  Aggregations are pre-aggregated on surrogate keys before joining the
larger dimensions, so a join sees one row per group instead of one per fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators.keys import assign_ids

AMOUNT = T.DecimalType(24, 2)


def year_filter(fact: DataFrame, year: int) -> DataFrame:
    """Facts whose date key lies in the year; a range on the key reaches the Parquet scan."""
    return fact.where(F.col("id_date").between(year * 10000 + 101, year * 10000 + 1231))


def with_calendar(fact: DataFrame, dim_date: DataFrame, *parts: str) -> DataFrame:
    """Add calendar columns to facts by date key (inner join, calendar broadcast)."""
    cal = dim_date.select(F.col("date_id").alias("id_date"), *parts)
    return fact.join(F.broadcast(cal), "id_date")


def star_join(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each fact with the year and quarter of its day and its product name."""
    f = with_calendar(fact.select("id_fact", "id_date", "id_product", "quantity"), dim_date, "year", "quarter")
    p = dim_product.select("id_product", "product_name")
    return f.join(p, "id_product").select("id_fact", "year", "quarter", "product_name", "quantity")


def snowflake_join(fact: DataFrame, dim_customer: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Each fact with the city of its customer; customers without a city drop out."""
    c = dim_customer.where(F.col("id_location").isNotNull()).select("id_customer", "id_location")
    loc = dim_location.select("id_location", "city")
    return (
        fact.select("id_fact", "id_customer", "total_amount")
        .join(c, "id_customer")
        .join(loc, "id_location")
        .select("id_fact", "city", "total_amount")
    )


def sum_quantity(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units per (year, quarter, product name); namesake products add up.

    Facts are first summed per (year, quarter, product id), so the product
    join sees one row per product and quarter.
    """
    per_id = (
        with_calendar(fact.select("id_date", "id_product", "quantity"), dim_date, "year", "quarter")
        .groupBy("year", "quarter", "id_product")
        .agg(F.sum("quantity").alias("q"))
    )
    named = per_id.join(dim_product.select("id_product", "product_name"), "id_product")
    return named.groupBy("year", "quarter", "product_name").agg(
        F.sum("q").cast(T.LongType()).alias("total_quantity")
    )


def rank_within(df: DataFrame, groups: list[str], measure: str, tie: str, n: int) -> DataFrame:
    """Rows ranked 1..n per group by ``measure`` descending, NULL last, ties to the smaller ``tie``.

    Each rank appears once per group; the filter on the rank lets Spark keep
    only the top rows per group before the final sort.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc_nulls_last(), F.col(tie).asc_nulls_last())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_n_per_group(sums: DataFrame, n: int) -> DataFrame:
    ranked = rank_within(sums, ["year", "quarter"], "total_quantity", "product_name", n)
    return ranked.select("year", "quarter", "rank", "product_name", "total_quantity")


def top_product_by_quarter(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    return top_n_per_group(sum_quantity(fact, dim_date, dim_product), 1).drop("rank")


def sum_amount(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Exact spend per (customer, year, month)."""
    f = with_calendar(fact.select("id_customer", "id_date", "total_amount"), dim_date, "year", "month")
    return f.groupBy("id_customer", "year", "month").agg(F.sum("total_amount").cast(AMOUNT).alias("spent"))


def top_k(fact: DataFrame, dim_customer: DataFrame, year: int, k: int) -> DataFrame:
    """The ``k`` customers with the largest spend in ``year``; ties to the smaller code.

    Spend is summed per customer before the customer join; the ordered limit
    runs as a distributed top-k that keeps only ``k`` rows per task.
    """
    spend = (
        year_filter(fact, year)
        .groupBy("id_customer")
        .agg(F.sum("total_amount").cast(AMOUNT).alias("annual_spent"))
    )
    named = spend.join(dim_customer.select("id_customer", "customer_code", "customer_name"), "id_customer")
    top = named.orderBy(F.col("annual_spent").desc_nulls_last(), F.col("customer_code").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("annual_spent").desc_nulls_last(), F.col("customer_code").asc_nulls_last())
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(w).alias("rank"), "id_customer", "customer_code", "customer_name", "annual_spent"
    )


def cohort_join(fact: DataFrame, cohort: DataFrame) -> DataFrame:
    """Facts of the cohort's customers with the customer name; the cohort has k rows."""
    c = F.broadcast(cohort.select("id_customer", "customer_name"))
    return fact.join(c, "id_customer").select("id_fact", "id_customer", "customer_name", "id_date", "total_amount")


def loyal_customer_trends(
    fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, year: int = 2024, k: int = 5
) -> DataFrame:
    """Monthly spend over all years of the top-k spenders of ``year``, by customer name."""
    cohort = top_k(fact, dim_customer, year, k)
    f = cohort_join(fact.select("id_fact", "id_customer", "id_date", "total_amount"), cohort)
    per = (
        with_calendar(f, dim_date, "year", "month")
        .groupBy("year", "month", "customer_name")
        .agg(F.sum("total_amount").cast(AMOUNT).alias("monthly_spent"))
    )
    return per


def loyal_customer_products(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    year: int = 2024,
    k: int = 5,
) -> DataFrame:
    """The cohort's purchases by month, customer name and product name."""
    cohort = top_k(fact, dim_customer, year, k)
    c = F.broadcast(cohort.select("id_customer", "customer_name"))
    f = fact.select("id_customer", "id_product", "id_date", "quantity", "total_amount").join(c, "id_customer")
    per_id = (
        with_calendar(f, dim_date, "year", "month")
        .groupBy("year", "month", "customer_name", "id_product")
        .agg(F.sum("quantity").alias("q"), F.sum("total_amount").alias("s"))
    )
    named = per_id.join(dim_product.select("id_product", "product_name"), "id_product")
    return named.groupBy("year", "month", "customer_name", "product_name").agg(
        F.sum("q").cast(T.LongType()).alias("total_quantity"),
        F.sum("s").cast(AMOUNT).alias("total_spent"),
    )


def region_order(df: DataFrame) -> list:
    """Month, then city by root-locale collation ignoring case, then code-point order."""
    return [F.col("month").asc(), F.collate(F.col("region"), "UNICODE_CI").asc(), F.col("region").asc()]


def sales_by_region(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_location: DataFrame,
    year: int = 2023,
    active_only: bool = False,
) -> DataFrame:
    """Monthly sales of one year by the customer's current city, in report order.

    Facts are summed per (month, customer) first; only those sums meet the
    customer and city joins.
    """
    f = year_filter(fact.select("id_customer", "id_date", "total_amount", "deleted_at"), year)
    if active_only:
        f = f.where(F.col("deleted_at").isNull())
    per_customer = (
        with_calendar(f, dim_date, "year", "month")
        .groupBy("year", "month", "id_customer")
        .agg(F.sum("total_amount").alias("s"))
    )
    c = dim_customer.where(F.col("id_location").isNotNull()).select("id_customer", "id_location")
    loc = dim_location.select("id_location", F.col("city").alias("region"))
    per_city = (
        per_customer.join(c, "id_customer")
        .join(loc, "id_location")
        .groupBy("year", "month", "region")
        .agg(F.sum("s").cast(AMOUNT).alias("total_sales"))
    )
    return per_city.orderBy(*region_order(per_city)).select("year", "month", "region", "total_sales")


def segment_city_sales(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_segment: DataFrame,
    dim_location: DataFrame,
) -> DataFrame:
    """Monthly spend per customer segment and city, over all years.

    Customers without a segment or city keep a NULL group.  Facts are summed
    per (month, customer) before the customer and lookup joins.
    """
    per_customer = (
        with_calendar(fact.select("id_customer", "id_date", "total_amount"), dim_date, "year", "month")
        .groupBy("year", "month", "id_customer")
        .agg(F.sum("total_amount").alias("s"))
    )
    c = dim_customer.select("id_customer", "id_segment", "id_location")
    seg = dim_segment.select("id_segment", "segment_name")
    loc = dim_location.select("id_location", "city")
    return (
        per_customer.join(c, "id_customer")
        .join(seg, "id_segment", "left")
        .join(loc, "id_location", "left")
        .groupBy("year", "month", "segment_name", "city")
        .agg(F.sum("s").cast(AMOUNT).alias("total_spent"))
    )


def customer_lifetime(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """First and last purchase day, lifetime spend and active months per customer.

    Facts are first summed per (customer, month), so active months are a
    plain count and the customer join sees one row per customer.
    """
    f = with_calendar(fact.select("id_customer", "id_date", "total_amount"), dim_date, "full_date", "year", "month")
    per_month = f.groupBy("id_customer", "year", "month").agg(
        F.min("full_date").alias("first_day"), F.max("full_date").alias("last_day"), F.sum("total_amount").alias("s")
    )
    per_customer = per_month.groupBy("id_customer").agg(
        F.min("first_day").alias("first_purchase"),
        F.max("last_day").alias("last_purchase"),
        F.sum("s").cast(AMOUNT).alias("lifetime_spent"),
        F.count(F.lit(1)).alias("active_months"),
    )
    names = dim_customer.select("id_customer", "customer_code", "customer_name")
    return per_customer.join(names, "id_customer").select(
        "id_customer", "customer_code", "customer_name", "first_purchase", "last_purchase", "lifetime_spent",
        "active_months",
    )


def report_sort(report: DataFrame) -> DataFrame:
    """Number the region report rows in report order, in parallel: cities are free text, so the report has no size bound."""
    keyed = report.withColumn("folded", F.collate(F.col("region"), "UNICODE_CI"))
    numbered = assign_ids(keyed, ["month", "folded", "region"], "position", 0)
    return numbered.select(F.col("position").cast("int").alias("position"), "year", "month", "region", "total_sales")


def preview(df: DataFrame, order_col: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows by a key, for a preview."""
    return df.orderBy(order_col).limit(n)


def customer_retention(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Buyers and spend per month of first purchase and months since then.

    Only positive quantities are purchases.  Facts are summed per customer and
    month first, so the window over a customer holds one row per month.
    """
    bought = with_calendar(fact.where(F.col("quantity") > 0).select("id_date", "id_customer", "total_amount"), dim_date, "full_date")
    monthly = bought.groupBy("id_customer", F.trunc("full_date", "month").alias("month")).agg(F.sum("total_amount").alias("spend"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("id_customer")))
    cells = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("customers"), F.sum("spend").cast(AMOUNT).alias("spend"))
    sizes = cells.where("months_since = 0").select("cohort_month", F.col("customers").alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_size", "customers", "spend")


def newest_unit_costs(costs: DataFrame) -> DataFrame:
    """(product_code, unit_cost) from ``costs`` (load_date, product_code, unit_cost).

    The newest load that gives a code one cost decides; loads that contradict
    themselves about a code are passed over for it.
    """
    known = costs.where(F.col("product_code").isNotNull() & F.col("unit_cost").isNotNull())
    per_load = known.groupBy("product_code", "load_date").agg(F.min("unit_cost").alias("unit_cost"), F.max("unit_cost").alias("most"))
    return per_load.where("unit_cost = most").groupBy("product_code").agg(F.max_by("unit_cost", "load_date").alias("unit_cost"))


def category_margin(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_category: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Monthly units, spend, cost and margin per category.

    A product has one unit cost, so facts are summed per product and month
    before they meet costs and categories.  Facts without a quantity, an amount
    or a unit cost are left out of cost and margin, and counted.
    """
    whole = F.col("quantity").isNotNull() & F.col("total_amount").isNotNull()
    monthly = (
        with_calendar(fact.select("id_date", "id_product", "quantity", "total_amount"), dim_date, "year", "month")
        .groupBy("year", "month", "id_product")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("spend"),
            F.count("*").alias("n"),
            F.count_if(whole).alias("n_whole"),
            F.sum(F.when(whole, F.col("quantity"))).alias("whole_units"),
            F.sum(F.when(whole, F.col("total_amount"))).alias("whole_spend"),
        )
    )
    products = dim_product.select("id_product", "id_category", "product_code").join(unit_costs, "product_code", "left")
    priced = monthly.join(products, "id_product").join(dim_category.select("id_category", "category_name"), "id_category")
    cost = F.col("whole_units").cast("decimal(20,0)") * F.col("unit_cost")
    total = T.DecimalType(38, 2)
    return priced.groupBy("year", "month", "category_name").agg(
        F.sum("units").alias("units"),
        F.sum("spend").cast(AMOUNT).alias("spend"),
        F.sum(cost).cast(total).alias("cost"),
        F.sum(F.col("whole_spend") - cost).cast(total).alias("margin"),
        F.sum(F.when(F.col("unit_cost").isNull(), F.col("n")).otherwise(F.col("n") - F.col("n_whole"))).alias("uncosted_rows"),
    )
