import datetime as dt

from dimforge.operators.calendar import calendar, extend_calendar


def test_calendar_row_for_new_year(spark):
    row = calendar(spark, dt.date(2023, 1, 1), dt.date(2023, 1, 1)).first()
    assert (row.date_id, row.week_of_year, row.year, row.is_weekend, row.month_name, row.quarter) == (
        20230101, 52, 2023, True, "January", 1)
    assert calendar(spark, dt.date(2024, 12, 30), dt.date(2024, 12, 30)).first().week_of_year == 1


def test_leap_year_extended_twice(spark, tmp_root):
    start, end = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    first = extend_calendar(None, spark, start, end)
    first.write.parquet(f"{tmp_root}/v1")
    second = extend_calendar(spark.read.parquet(f"{tmp_root}/v1"), spark, start, end)
    assert second.count() == 366
    assert second.select("date_id").distinct().count() == 366
