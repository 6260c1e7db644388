"""Positions of the region report, numbered in several tasks."""

from pyspark.sql import functions as F

from dimforge.operators.analytics import region_order, report_sort


def test_positions_follow_report_order_in_several_tasks(spark):
    rows = [(2023, m, c, 1) for m in (2, 1) for c in ["b", "A", "a", "\u00c9", "e", "Z", None, *(f"city {i}" for i in range(40))]]
    report = spark.createDataFrame(rows, "year int, month int, region string, total_sales int")
    before = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(before, "false")
    try:
        got = report_sort(report).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(before)
    assert len({r.task for r in got}) > 1
    want = [(r.month, r.region) for r in report.orderBy(*region_order(report)).collect()]
    assert [(r.month, r.region) for r in sorted(got, key=lambda r: r.position)] == want
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))
