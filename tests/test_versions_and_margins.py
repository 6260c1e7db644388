"""Versions, restatements, margins, spellings and exports, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from dimforge.functions.dates import parse_load_stamp
from dimforge.jobs import warehouse
from dimforge.operators import analytics as A
from dimforge.operators.spelling import plain_name, standard_spellings
from dimforge.sources.files import read_csv, write_csv
from sample_tables import L1, L2, L3, write_tables


def test_customer_versions(spark, tmp_path):
    rows = warehouse.customer_history(spark, write_tables(spark, str(tmp_path / "raw"))).collect()
    at = {parse_load_stamp(s).replace(tzinfo=None): s for s in (L1, L2, L3)} | {None: None}
    found = {(r.customer_code, r.version): (r.city, r.segment_name, at[r.valid_from], at[r.valid_to]) for r in rows}
    assert found.pop((5, 1))[1:] == ("Mediano", L1, L2)
    assert found == {
        (1, 1): ("Lima", "Grande", L1, L2),
        (1, 2): ("Cusco", "Grande", L2, L3),
        (1, 3): ("Cusco", None, L3, None),
        (2, 1): ("Cusco", "Pequeño", L1, L2),
        (2, 2): ("Cusco", "Pequeño", L3, None),
        (3, 1): ("lima", "Grande ", L1, L3),
        (6, 1): ("Lima", "Grande", L2, L3),  # contradicts itself in the first load
        (7, 1): (None, "Corporativo", L1, L2),  # the city's name is too long
        (7, 2): ("Lima", "Corporativo", L2, None),
        (8, 1): ("Lima", "Mediano", L2, None),
        (9, 1): ("Puno", "Mediano", L3, None),
    }


def test_margin_counts_only_whole_facts(spark):
    costs = spark.createDataFrame([(L1, 7, D(3)), (L2, 7, D(4)), (L2, 7, None), (L3, 7, D(5)), (L3, 7, D(6))], "load_date string, product_code long, unit_cost decimal(14,2)")
    unit = A.newest_unit_costs(costs)
    assert [tuple(r) for r in unit.collect()] == [(7, D(4))]  # the third load contradicts itself
    fact = spark.createDataFrame([(20230105, 1, 2, D(20)), (20230106, 1, -1, D(-10)), (20230106, 1, None, D(3)), (20230107, 2, 1, D(9))],
                                 "id_date int, id_product long, quantity int, total_amount decimal(14,2)")
    days = spark.createDataFrame([(20230100 + d, 2023, 1) for d in (5, 6, 7)], "date_id int, year short, month byte")
    products = spark.createDataFrame([(1, 7, 1), (2, 8, 1)], "id_product long, product_code long, id_category long")
    categories = spark.createDataFrame([(1, "Tools")], "id_category long, category_name string")
    rows = A.category_margin(fact, days, products, categories, unit).collect()
    assert [tuple(r) for r in rows] == [(2023, 1, "Tools", 2, D(22), D(4), D(6), 2)]


def test_standard_spellings(spark):
    assert plain_name("  El  MIRADOR Ñandú ") == "el mirador nandu"
    members = spark.createDataFrame([("c", "Lima", 2), ("c", "LIMA ", 2), ("c", "Líma", 1), ("s", "lima", 0), ("c", "", 0)], "table_name string, value string, uses long")
    found = {(r.table_name, r.value): r.standard_value for r in standard_spellings(members).collect()}
    assert found == {("c", "Lima"): "LIMA ", ("c", "LIMA "): "LIMA ", ("c", "Líma"): "LIMA ", ("s", "lima"): "lima", ("c", ""): ""}


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    rows = [("", "a,b"), (None, 'say "x"'), ("two\nlines", None), (" edge ", "")]
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv(df, str(tmp_path / "t"), quote_empty=True)
    assert {tuple(r) for r in read_csv(spark, str(tmp_path / "t"), df.schema, quoted_empty=True).collect()} == set(rows)
