"""Sums that follow the facts against sums made anew, over inserts, corrections, deletes and revivals."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from dimforge.operators.running_sums import as_facts, monthly_sums, signed_changes, with_changes
from dimforge.plans.gold import gold_reports

FACT = "id_fact long, invoice_id long, id_customer long, id_product long, id_date int, quantity int, total_amount decimal(14,2), deleted_at timestamp"


def _fact(r, key):
    amount = r.choice([None, Decimal(r.randrange(-9999, 99999)) / 100])
    gone = r.choice([None, None, dt.datetime(2024, 5, r.randrange(1, 28))])
    return (key, key, r.randrange(4), r.randrange(5), r.choice([20230115, 20230131, 20230201, 20241231]), r.choice([None, 3, -1, 7]), amount, gone)


@pytest.fixture(scope="module")
def dimensions(spark):
    days = [(y * 10000 + m * 100 + d, y, (m + 2) // 3, m) for y in (2023, 2024) for m in (1, 2, 12) for d in (1, 15, 31)]
    return {
        "dim_date": spark.createDataFrame([d for d in days if d[0] % 10000 != 231], "date_id int, year int, quarter int, month int"),
        "dim_customer": spark.createDataFrame([(i, 10 + i, f"name {i // 2}", i % 3 or None) for i in range(4)], "id_customer long, customer_code long, customer_name string, id_location long"),
        "dim_product": spark.createDataFrame([(i, f"product {i // 2}") for i in range(5)], "id_product long, product_name string"),
        "dim_location": spark.createDataFrame([(1, "Lima"), (2, "Puno")], "id_location long, city string"),
    }


def test_sums_follow_the_facts(spark, dimensions, tmp_path):
    r = random.Random(2)
    facts = {k: _fact(r, k) for k in range(80)}
    table = lambda rows: spark.createDataFrame(list(rows.values()), FACT)
    sums, before = monthly_sums(table(facts)), table(facts)
    for step in range(3):
        for k in r.sample(sorted(facts), 15):
            facts[k] = _fact(r, k)
        for k in r.sample(sorted(facts), 5):
            del facts[k]
        if step == 1:  # one customer leaves no fact behind
            facts = {k: f for k, f in facts.items() if f[2] != 3}
        facts |= {k: _fact(r, k) for k in range(100 * step + 100, 100 * step + 110)}
        after = table(facts)
        with_changes(sums, signed_changes(before, after)).write.parquet(f"{tmp_path}/{step}")
        sums, before = spark.read.parquet(f"{tmp_path}/{step}"), after
        assert sorted(map(str, sums.collect())) == sorted(map(str, monthly_sums(after).collect()))
    full, kept = gold_reports(dimensions | {"fact_invoices": after}, k=2), gold_reports(dimensions | {"fact_invoices": as_facts(sums)}, k=2)
    for name in full:
        assert full[name].schema.simpleString() == kept[name].schema.simpleString()
        assert sorted(map(str, full[name].collect())) == sorted(map(str, kept[name].collect())) != [], name


def test_equal_versions_have_no_changes(spark):
    r = random.Random(3)
    rows = spark.createDataFrame([_fact(r, k) for k in range(9)], FACT)
    assert signed_changes(rows, rows).count() == 0
    assert signed_changes(rows.limit(0), rows).count() == signed_changes(rows, rows.limit(0)).count() == 9
