"""Loads that arrive late, in parts or out of order end in the same tables as loads in order."""

import pytest
from pyspark.sql import functions as F

from dimforge.functions.casts import to_date_strict, to_decimal, to_long
from dimforge.jobs import landing, reports, warehouse
from dimforge.plans.pipeline import GOLD, SalesPipeline
from dimforge.plans.sales import SalesInputs
from sample_tables import CONTROLS, L1, L2, L3, write_tables

TABLES = ("dim_location", "dim_segment", "dim_product_category", "dim_product", "dim_customer", "dim_date", "fact_invoices")


@pytest.fixture()
def raw(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "raw"))


def announce(spark, raw, keep):
    rows = [r for r in CONTROLS if keep(r[0], r[1])]
    spark.createDataFrame(rows, "load_date string, source string, file_name string, received_at timestamp") \
        .write.mode("overwrite").parquet(f"{raw}/load_controls.parquet")


def contents(pipe):
    return {t: sorted(map(str, pipe.warehouse.table(t).collect())) for t in TABLES}


@pytest.mark.parametrize(
    "before",
    [
        lambda load, source: load == L1 and source != "invoices",  # invoices follow their customers
        lambda load, source: load == L2,  # an older load follows a newer one
    ],
)
def test_late_loads_are_merged_in_their_turn(spark, raw, tmp_path, monkeypatch, before):
    monkeypatch.setattr(SalesPipeline, "publish_gold", lambda self: [])
    announce(spark, raw, before)
    SalesPipeline(SalesInputs(spark, raw), str(tmp_path / "late")).refresh()
    announce(spark, raw, lambda load, _: load != L3)
    late = SalesPipeline(SalesInputs(spark, raw), str(tmp_path / "late"))
    late.refresh()
    in_order = SalesPipeline(SalesInputs(spark, raw), str(tmp_path / "order"))
    in_order.refresh()
    assert contents(late) == contents(in_order)


def test_reports_follow_after_a_stop(spark, raw, tmp_path, monkeypatch):
    root = str(tmp_path / "stopped")
    announce(spark, raw, lambda load, _: load == L1)

    def stop(self):
        raise RuntimeError("stopped before the reports")

    with monkeypatch.context() as patched:
        patched.setattr(SalesPipeline, "publish_gold", stop)
        with pytest.raises(RuntimeError):
            SalesPipeline(SalesInputs(spark, raw), root).refresh()
    again = SalesPipeline(SalesInputs(spark, raw), root)
    assert again.refresh().count() == 4
    written = len(again.manifest.rows(GOLD))
    again.refresh()
    assert len(again.manifest.rows(GOLD)) == written


def test_new_load_shows_in_the_same_session(spark, raw):
    announce(spark, raw, lambda load, _: load == L1)
    ids = lambda: {r.invoice_id for r in warehouse.load_fact_invoices(spark, raw).collect()}
    assert 108 not in ids()
    announce(spark, raw, lambda load, _: load != L3)
    assert 108 in ids()


def test_first_load_of_invoices_only_rejects_them(spark, raw):
    announce(spark, raw, lambda load, source: load == L1 and source == "invoices")
    rejected = warehouse.load_rejects(spark, raw)
    assert rejected.count() > 0
    assert warehouse.load_fact_invoices(spark, raw).count() == 0


def test_no_valid_date_gives_no_days(spark, raw):
    rows = spark.read.parquet(f"{raw}/invoice_snapshots.parquet").withColumn("Fecha", F.lit("never")).collect()
    spark.createDataFrame(rows).write.mode("overwrite").parquet(f"{raw}/invoice_snapshots.parquet")
    for job in (warehouse.date_range, warehouse.calendar_extend, warehouse.date_dimension):
        assert job(spark, raw).count() == 0


def test_second_load_is_the_target(spark, raw):
    sides = {r.customer_code: r.side for r in landing.merge_classify(spark, raw).collect()}
    assert sides == {1: "both", 7: "both", 8: "both", 2: "source_only", 9: "source_only", 3: "target_only", 6: "target_only"}


def test_text_with_a_line_break_is_not_a_number(spark):
    row = spark.createDataFrame([("12\n", "2023-01-02\n")], "n string, d string").select(to_long("n"), to_decimal("n", 9, 2), to_date_strict("d")).first()
    assert tuple(row) == (None, None, None)


def test_report_of_the_stored_statement(spark, raw):
    announce(spark, raw, lambda load, _: load == L2)
    stored = [tuple(r) for r in reports.sql_file_query(spark, raw).collect()]
    assert stored == [tuple(r) for r in reports.sales_by_region(spark, raw).collect()]
