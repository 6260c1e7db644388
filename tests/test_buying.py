"""City at purchase on hand-worked rows; names and sales are made up for the test."""

import datetime as dt
from decimal import Decimal

from dimforge.operators.buying import bought_together, loyalty_scores, rows_below, sales_by_city_then


def test_sales_follow_customers_who_moved(spark):
    day = lambda *d: dt.datetime(*d, 3, 15)
    history = spark.createDataFrame(
        [("a", day(2023, 1, 2), "Lima"), ("a", day(2024, 1, 2), "Puno"), ("b", day(2024, 1, 2), None)], "customer_code string, valid_from timestamp, city string")
    customers = spark.createDataFrame([(1, "a", 2), (2, "b", None), (3, "c", 1)], "id_customer long, customer_code string, id_location long")
    cities = spark.createDataFrame([(1, "Lima"), (2, "Puno")], "id_location long, city string")
    facts = [(20220501, 1, 5), (20240101, 1, 7), (20240102, 1, 1), (20240130, 1, None), (20240105, 2, None), (20240106, 3, 2), (20240107, 3, 2)]
    table = spark.createDataFrame([(d, c, None if a is None else Decimal(a)) for d, c, a in facts], "id_date int, id_customer long, total_amount decimal(14,2)")
    got = {tuple(r) for r in sales_by_city_then(table, customers, cities, history).collect()}
    assert got == {(2022, 5, "Lima", "Puno", 1, 5), (2024, 1, "Lima", "Puno", 1, 7), (2024, 1, "Puno", "Puno", 1, 1), (2024, 1, None, None, 1, None), (2024, 1, None, "Lima", 1, 4)}


def test_rows_below(spark):
    values = [None, 3, 3, 3, 1, None, 9, 4] * 20
    table = spark.createDataFrame([(v,) for v in values], "v int")
    rank = lambda v: -1 if v is None else v
    assert {r.v: r.less for r in rows_below(table, "v", "less").collect()} == {v: sum(rank(w) < rank(v) for w in values) for v in set(values)}


def test_nobody_buys(spark):
    facts = spark.createDataFrame([(1, 20240101, 1, -1, None)], "id_customer long, id_date int, id_product long, quantity int, total_amount decimal(14,2)")
    assert loyalty_scores(facts, spark.createDataFrame([(1, 5)], "id_customer long, customer_code long")).count() == 0
    assert bought_together(facts, spark.createDataFrame([(1, "x")], "id_product long, product_name string")).count() == 0
