"""Column expressions: lenient typing of raw text and calendar parts."""

from dimforge.functions.casts import (
    cast_string,
    empty_as_null,
    to_date_strict,
    to_decimal,
    to_int,
    to_long,
    typed,
)
from dimforge.functions.dates import (
    date_key,
    date_parts,
    is_weekend,
    iso_week,
    load_ts_column,
    load_ts_literal,
    month_name,
)

__all__ = [
    "empty_as_null",
    "load_ts_column",
    "load_ts_literal",
    "to_date_strict",
    "to_decimal",
    "to_int",
    "to_long",
    "typed",
]
