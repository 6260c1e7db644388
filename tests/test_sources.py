import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T
from dimforge.sources.files import read_csv, read_csv_text, read_parquet, write_csv, write_parquet
from dimforge.sources.jdbc import  publish
from dimforge.sources.snapshots import land_loads, read_snapshots
from dimforge.sources.sql import sql_file_query, temp_view

TEXT = T.StructType([T.StructField(c, T.StringType()) for c in ("a", "b")])


def test_csv_round_trip_keeps_awkward_text(spark, tmp_root):
    # Made-up values with commas, quotes, line breaks and edge spaces.
    rows = [("1.234,50", 'say "hi"'), (" padded ", "two\nlines"), ("", None), ("Ñandú", "x")]
    df = spark.createDataFrame(rows, TEXT)
    write_csv(df, f"{tmp_root}/csv", single_file=True)
    back = sorted(map(tuple, read_csv(spark, f"{tmp_root}/csv", TEXT).collect()), key=repr)
    expected = sorted([("1.234,50", 'say "hi"'), (" padded ", "two\nlines"), (None, None), ("Ñandú", "x")], key=repr)
    assert back == expected


def test_parquet_modes(spark, tmp_root):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    path = f"{tmp_root}/pq"
    write_parquet(df, path, mode="overwrite")
    write_parquet(df, path, mode="overwrite")
    assert read_parquet(spark, path).count() == 2
    write_parquet(df, path, mode="append")
    assert read_parquet(spark, path).count() == 4
    with pytest.raises(AnalysisException):
        write_parquet(df, path, mode="error")
    assert read_parquet(spark, path).count() == 4


def test_missing_parquet_path_is_an_error(spark, tmp_root):
    with pytest.raises(AnalysisException):
        read_parquet(spark, f"{tmp_root}/nothing-here")


def test_temp_view_replaces(spark):
    temp_view(spark.createDataFrame([(1,)], "x int"), "dimforge_view")
    out = temp_view(spark.createDataFrame([(2,), (3,)], "x int"), "dimforge_view")
    assert sorted(r.x for r in out.collect()) == [2, 3]


def test_sql_file_with_parameters_and_accents(spark, tmp_path):
    spark.createDataFrame([(2023, "Mérida"), (2024, "Lima")], "year int, city string").createOrReplaceTempView("t_sql")
    one = tmp_path / "one.sql"
    one.write_text("-- región\nSELECT city FROM t_sql WHERE year = :year;\n", encoding="utf-8")
    assert [r.city for r in sql_file_query(spark, one, {"year": 2023}).collect()] == ["Mérida"]
    two = tmp_path / "two.sql"
    two.write_text("SELECT 1; SELECT 2;", encoding="utf-8")
    with pytest.raises(Exception):
        sql_file_query(spark, two).collect()


def test_csv_names_come_from_the_header(spark, tmp_root):
    write_csv(spark.createDataFrame([("1", "x", "007")], "b string, a string, stamp string"), f"{tmp_root}/csv", partition_by=["stamp"])
    back = read_csv_text(spark, f"{tmp_root}/csv")
    assert back.columns == ["b", "a", "stamp"] and tuple(back.first()) == ("1", "x", "007")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, f"{tmp_root}/csv/stamp=007", TEXT).collect()


def test_a_load_landed_again_without_rows_leaves_none_of_the_old_ones(spark, tmp_root):
    rows = spark.createDataFrame([("20240101000000", "1"), ("20240201000000", "2")], "load_date string, ID string")
    first = land_loads(rows, tmp_root, "things", ["20240101000000", "20240201000000"])
    assert [n for n, _ in first.values()] == [1, 1] and len(set(first.values())) == 2
    assert land_loads(rows.where("ID = '2'"), tmp_root, "things", ["20240101000000"]) == {"20240101000000": (0, "0")}
    assert [tuple(r) for r in read_snapshots(spark, tmp_root, "things", ["ID"]).collect()] == [("2", "20240201000000")]
