"""How customers buy: loyalty scores, products bought together, and where customers lived when buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.analytics import AMOUNT
from dimforge.session import new_workspace


def rows_below(rows: DataFrame, value: str, out: str) -> DataFrame:
    """Each distinct ``value`` with ``out``: how many rows have a smaller one; NULL is the smallest.

    Equal values are counted before the shuffle.  Values then lie in sorted
    parts, written once so that their bounds stay, and each part starts from the
    number of rows in those before it; no task sees all values.
    """
    spark, order = rows.sparkSession, F.col(value).asc_nulls_first()
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(order)
    path = new_workspace(spark, "ranks")
    counts.withColumn("_part", F.spark_partition_id()).write.parquet(path)
    parted, before = spark.read.parquet(path), 0
    starts = []
    for part, n in parted.groupBy("_part").agg(F.sum("_n")).orderBy("_part").collect():
        starts.append((part, before))
        before += n
    earlier = F.sum("_n").over(Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    placed = parted.withColumn("_earlier", F.coalesce(earlier, F.lit(0))).join(F.broadcast(spark.createDataFrame(starts, "_part int, _start long")), "_part")
    return placed.select(value, (F.col("_start") + F.col("_earlier")).alias(out))


def loyalty_scores(fact: DataFrame, dim_customer: DataFrame, grades: int = 5) -> DataFrame:
    """Per customer with a purchase: the last day, number and value of purchases, each scored from 1 to ``grades``.

    A purchase has a positive quantity.  A score tells which part of all
    customers has a smaller value, so equal values score alike.
    """
    day = F.to_date(F.max("id_date").cast("string"), "yyyyMMdd")
    sums = fact.where(F.col("quantity") > 0).groupBy("id_customer").agg(
        day.alias("last_purchase"), F.count(F.lit(1)).alias("purchases"), F.sum("total_amount").cast(AMOUNT).alias("spend"))
    out = sums.join(dim_customer.select("id_customer", "customer_code"), "id_customer").drop("id_customer")
    total = out.count()
    for value, score in (("last_purchase", "recency_score"), ("purchases", "frequency_score"), ("spend", "spend_score")):
        below = rows_below(out, value, score).withColumnRenamed(value, "_value")
        graded = (F.floor(F.lit(grades) * F.col(score) / F.lit(max(total, 1))) + 1).cast("int")
        out = out.join(below, F.col(value).eqNullSafe(F.col("_value"))).drop("_value").withColumn(score, graded)
    return out.select("customer_code", "last_purchase", "purchases", "spend", "recency_score", "frequency_score", "spend_score")


def bought_together(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Pairs of products in the same baskets, and how much more often than by chance (``lift``).

    A basket is what a customer buys on a day.  Products go by name and count once
    per basket, so a basket holds at most the product names there are, however
    many invoices it has.  Equal baskets are counted first and paired once.
    """
    bought = fact.where(F.col("quantity") > 0).select("id_customer", "id_date", "id_product").distinct()
    named = bought.join(dim_product.select("id_product", "product_name").where("product_name IS NOT NULL"), "id_product", "left")
    baskets = named.groupBy("id_customer", "id_date").agg(F.array_sort(F.collect_set("product_name")).alias("names"))
    kinds = baskets.groupBy("names").agg(F.count(F.lit(1)).alias("n"))
    total = kinds.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    single = kinds.select(F.explode("names").alias("name"), "n").groupBy("name").agg(F.sum("n").alias("n"))
    later = kinds.select("n", "names", F.posexplode("names").alias("at", "product_a"))
    pairs = later.select("n", "product_a", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.sum("n").alias("baskets"))
    for side in "ab":
        together = together.join(single.select(F.col("name").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), f"product_{side}")
    # One row with the number of all baskets.
    lift = F.col("baskets").cast("double") * F.col("total") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return together.join(F.broadcast(total)).select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def sales_by_city_then(fact: DataFrame, dim_customer: DataFrame, dim_location: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly sales by the city where the customer lived when buying and by today's.

    ``history`` has the versions of each customer (``customer_code``,
    ``valid_from``, ``city``).  A purchase takes the newest version that began on
    or before its day, or the first one.  A customer has at most one version per
    load, so all versions fit in one row, which each daily sum meets once.
    """
    began = F.to_date(F.to_utc_timestamp("valid_from", F.current_timezone()))
    versions = history.groupBy("customer_code").agg(F.sort_array(F.collect_list(F.struct(began.alias("began"), "valid_from", "city"))).alias("versions"))
    customers = (
        dim_customer.select("id_customer", "customer_code", "id_location").join(versions, "customer_code", "left")
        .join(dim_location.select("id_location", F.col("city").alias("city_now")), "id_location", "left")
    )
    daily = fact.groupBy("id_date", "id_customer").agg(F.sum("total_amount").alias("sales"))
    day = F.to_date(F.col("id_date").cast("string"), "yyyyMMdd")
    past = F.filter("versions", lambda v: v["began"] <= F.col("day"))
    then = F.coalesce(F.try_element_at(past, F.lit(-1)), F.get("versions", F.lit(0)))["city"]
    placed = daily.withColumn("day", day).join(customers, "id_customer").select(
        F.year("day").cast("smallint").alias("year"), F.month("day").cast("tinyint").alias("month"), then.alias("city_then"), "city_now", "id_customer", "sales")
    per_customer = placed.groupBy("year", "month", "city_then", "city_now", "id_customer").agg(F.sum("sales").alias("sales"))
    return per_customer.groupBy("year", "month", "city_then", "city_now").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales").cast(AMOUNT).alias("sales"))
