"""Every landed row and its amount has one outcome.  All codes and amounts are made up for the test."""

from decimal import Decimal

from pyspark.sql import functions as F

from dimforge.functions.dates import load_ts_literal
from dimforge.jobs import warehouse
from dimforge.jobs.context import warehouse as built_warehouse
from sample_tables import INVOICES, L1, L3, write_tables


def test_outcomes_cover_all_rows_and_stored_amounts(spark, tmp_path):
    raw = write_tables(spark, str(tmp_path / "raw"))
    rows = warehouse.sales_reconciliation(spark, raw).collect()
    first = {r.outcome: (r.rows, r.amount, r.unknown_amounts) for r in rows if r.load_date == L1}
    assert first == {
        "missing_code": (1, Decimal("1.00"), 0),
        "repeat": (1, Decimal("-12.50"), 0),
        "null_key": (1, Decimal("1.00"), 0),
        "repeated_key": (2, Decimal("26.00"), 0),
        "unresolved_reference": (2, Decimal("25.00"), 0),
        "too_large": (1, Decimal("1.00"), 0),
        "stored": (2, Decimal("12.50"), 0),
    }
    for stamp, table in built_warehouse(spark, raw).history("fact_invoices"):
        touched = table.where(F.greatest("created_at", "updated_at") == load_ts_literal(stamp))
        stored = [r.amount for r in rows if (r.load_date, r.outcome) == (stamp, "stored")]
        assert stored == [touched.agg(F.sum("total_amount")).first()[0]]
        assert sum(r.rows for r in rows if r.load_date == stamp) == sum(r[0] == stamp for r in INVOICES)
    assert L3 in {r.load_date for r in rows}
