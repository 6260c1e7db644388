import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimforge.functions.casts import cast_string, resolve_type, to_date_strict, to_decimal, to_int, to_long
from dimforge.operators.staging import cast_to_schema, constant_columns, require_not_null, select_rename


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[1] for r in df.select("t", expr(F.col("t"))).collect()]


def test_long_rules(spark):
    values = [" 12 ", "+4", "3.7", "-3.7", "3.", "abc", "1e3", ".5", "", "9" * 20, None, "007", "\t5", "1 2"]
    expected = [12, 4, 3, -3, 3, None, None, None, None, None, None, 7, None, None]
    assert _one(spark, values, to_long) == expected


def test_int_rules(spark):
    values = ["2147483647", "2147483648", "-2147483648", "1e2", "2.0", "-3", "dos", ""]
    assert _one(spark, values, to_int) == [2147483647, None, -2147483648, None, 2, -3, None, None]


def test_numbers_in_other_spellings(spark):
    values = ["-0", "0", "-12", "00", "+0.9", "5\n", "\x005", str(2**63 - 1), str(-(2**63)), str(2**63)]
    assert _one(spark, values, to_long) == [0, 0, -12, 0, 0, None, None, 2**63 - 1, -(2**63), None]


def test_date_rules(spark):
    values = ["2023-01-05", " 2024-02-29 ", "2023-1-5", "2023-02-30", "05/01/2023", "2023-01-05 10:00:00", None]
    expected = [dt.date(2023, 1, 5), dt.date(2024, 2, 29), None, None, None, None, None]
    assert _one(spark, values, to_date_strict) == expected


def test_decimal_rules(spark):
    price = _one(spark, ["1.000000000000005", "10000", "1e3", "12,50", "N/D", "$ 99.00", ""],
                 lambda c: to_decimal(c, 18, 14))
    assert price == [Decimal("1.00000000000001"), None, Decimal("1000"), None, None, None, None]
    amount = _one(spark, ["-0.005", "0.005", "2.675", "1.234,50", "99999999999.995", "1e13"],
                  lambda c: to_decimal(c, 14, 2))
    assert amount == [Decimal("-0.01"), Decimal("0.01"), Decimal("2.68"), None, Decimal("100000000000.00"), None]


def test_cast_string_keeps_scale(spark):
    df = spark.createDataFrame([(Decimal("713.5"), -4), (Decimal("-0.4"), None)], "a decimal(14,2), q bigint")
    got = [tuple(r) for r in df.select(cast_string("a"), cast_string("q")).collect()]
    assert got == [("713.50", "-4"), ("-0.40", None)]


def test_unknown_type_name_fails():
    with pytest.raises(ValueError):
        resolve_type("money")


def test_cast_to_schema_types_in_place(spark):
    df = spark.createDataFrame([("L1", "7", "x")], "load_date string, ID string, other string")
    out = cast_to_schema(df, {"ID": "bigint"})
    assert out.columns == ["load_date", "ID", "other"]
    assert out.schema["ID"].dataType.simpleString() == "bigint"
    with pytest.raises(ValueError):
        cast_to_schema(df, {"Missing": "bigint"})


def test_require_not_null_looks_at_text(spark):
    df = spark.createDataFrame([("1", "a"), ("", "b"), (None, "c"), ("F-1", "d"), (" ", "e")], "ID string, v string")
    kept = sorted(r.v for r in require_not_null(df, ["ID"]).collect())
    assert kept == ["a", "d", "e"]


def test_select_rename_swaps_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = select_rename(df, {"b": "a", "a": "b"})
    assert out.columns == ["a", "b"] and tuple(out.first()) == (2, 1)
    with pytest.raises(ValueError):
        select_rename(df, {"zz": "y"})


def test_constant_columns_overwrite(spark):
    df = spark.createDataFrame([("Grande", "erp")], "segment_name string, source_system string")
    out = constant_columns(df, {"source_system": "crm", "note": None})
    row = out.first()
    assert row.source_system == "crm" and row.note is None
    assert out.schema["note"].dataType.simpleString() == "string"
