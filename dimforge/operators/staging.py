"""Bronze to silver: required-column filters, lenient typing and renames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.casts import empty_as_null, resolve_type, typed


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose listed text columns are present; empty text counts as missing.

    The test looks at raw text, before typing, so junk such as 'F-1234' passes
    and is typed to NULL later.  One predicate, pushed down to the scan.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"required columns not in input: {missing}")
    if not columns:
        return df
    cond = None
    for c in columns:
        term = empty_as_null(F.col(c)).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def cast_to_schema(df: DataFrame, schema: Mapping[str, T.DataType | str]) -> DataFrame:
    """Type the listed columns in place and keep the others; one projection.

    A listed column the input lacks, or an unknown type name, is an error.
    Typing never raises on data: junk becomes NULL.
    """
    types = {c: resolve_type(t) for c, t in schema.items()}
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"schema names columns not in input: {missing}")
    return df.select(
        *[typed(F.col(c), types[c]).alias(c) if c in types else F.col(c) for c in df.columns]
    )


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Read empty text as NULL, as a CSV reader does for an empty field."""
    cols = set(df.columns if columns is None else columns)
    return df.select(
        *[empty_as_null(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def stage_rows(
    df: DataFrame,
    required: Sequence[str],
    schema: Mapping[str, T.DataType | str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Staging of one snapshot: drop rows missing required text, then type.

    ``keep`` selects and orders the output columns (default: all input columns).
    """
    cols = list(keep) if keep is not None else list(df.columns)
    text_cols = [c for c in cols + list(required) if c in df.columns]
    out = blank_to_null(df.select(*dict.fromkeys(text_cols)), None)
    out = require_not_null(out, required)
    return cast_to_schema(out.select(*cols), {c: t for c, t in schema.items() if c in cols})


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only mapped columns, renamed, in map order; swapping two names is safe."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"mapped columns not in input: {missing}")
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def constant_columns(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Set columns to constants, overwriting existing values; None is a text NULL."""
    return df.withColumns(
        {c: (F.lit(v) if v is not None else F.lit(None).cast(T.StringType())) for c, v in defaults.items()}
    )


def expression_column(df: DataFrame, column: str, sql: str) -> DataFrame:
    """Derive a column from a SQL expression over the row, without any join."""
    return df.withColumn(column, F.expr(sql))
