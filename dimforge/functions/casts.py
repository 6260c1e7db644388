"""Lenient casts from raw text to typed columns.

Raw extracts arrive as text.  Staging types them with rules that never raise:
anything that does not look like the target type becomes NULL.  All rules are
built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optional sign, digits, and optionally a point with more digits ("3." too).
INTEGER_TEXT = r"^([+-]?\d+)(\.\d*)?\z"
# A plain or exponent decimal number: "12", "-0.5", ".5", "5.", "1e3", "1.2E-4".
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Exactly a four-digit year, two-digit month and two-digit day.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c: Column | str) -> Column:
    """Empty text stands for an empty CSV field, which a CSV reader gives as NULL."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def _whole_number(c: Column | str, kind: T.DataType) -> Column:
    text = F.trim(_col(c))
    # Most text is a number as Spark writes it; only the rest needs the slower pattern.
    plain = text.try_cast(kind)
    # One regex: the integer part when the whole text matches, '' otherwise.
    part = F.regexp_extract(text, INTEGER_TEXT, 1)
    return F.when(plain.cast(T.StringType()) == text, plain).otherwise(F.when(part != F.lit(""), part).try_cast(kind))


def to_long(c: Column | str) -> Column:
    """Integer part of trimmed numeric text as bigint; junk and overflow give NULL.

    ' 12 ' is 12, '3.7' is 3, '-3.7' is -3; '1e3', '.5' and 'abc' are NULL.
    """
    return _whole_number(c, T.LongType())


def to_int(c: Column | str) -> Column:
    """As :func:`to_long`, but the value must fit in 32 bits."""
    return _whole_number(c, T.IntegerType())


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Trimmed decimal text rounded half away from zero; overflow and junk give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t).try_cast(T.DecimalType(precision, scale))


def to_date_strict(c: Column | str) -> Column:
    """A date only for trimmed 'yyyy-MM-dd' text naming a real day, else NULL."""
    t = F.trim(_col(c))
    # The pattern pins the layout; the cast then rejects days that do not exist.
    return F.when(t.rlike(DATE_TEXT), t).try_cast(T.DateType())


def cast_string(c: Column | str) -> Column:
    """Typed value back to text in plain notation; NULL stays NULL.

    Decimals keep their scale ('713.50'), integers are plain digits.
    """
    return _col(c).cast(T.StringType())


_NAMED_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "date": T.DateType(),
}


def resolve_type(spec: T.DataType | str) -> T.DataType:
    """A Spark type, or its name ('bigint', 'date', 'decimal(14,2)'); unknown names fail."""
    if isinstance(spec, T.DataType):
        return spec
    name = spec.strip().lower().replace(" ", "")
    if name in _NAMED_TYPES:
        return _NAMED_TYPES[name]
    if name.startswith("decimal(") and name.endswith(")"):
        p, s = name[len("decimal(") : -1].split(",")
        return T.DecimalType(int(p), int(s))
    raise ValueError(f"unknown type name: {spec!r}")


def typed(c: Column | str, data_type: T.DataType | str) -> Column:
    """Apply the lenient typing rule for ``data_type`` to a text column."""
    dt = resolve_type(data_type)
    if isinstance(dt, T.StringType):
        return _col(c)
    if isinstance(dt, T.LongType):
        return to_long(c)
    if isinstance(dt, T.IntegerType):
        return to_int(c)
    if isinstance(dt, T.DecimalType):
        return to_decimal(c, dt.precision, dt.scale)
    if isinstance(dt, T.DateType):
        return to_date_strict(c)
    raise ValueError(f"no typing rule for {dt.simpleString()}")
