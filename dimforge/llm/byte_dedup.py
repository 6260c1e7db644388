"""Remove byte passages that an earlier document already holds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.blocks import byte_rows, fresh
from dimforge.llm.repeats import Repeats, mark_repeats
from dimforge.llm.run_index import RunLengthIndex
from dimforge.llm.windows import byte_numbers

REPEAT_BYTES = 50


def _bytes(body: np.ndarray) -> np.ndarray:
    return body


def _hashable(symbols: np.ndarray) -> np.ndarray:
    return byte_numbers()[symbols]


def whole_characters(body: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """``covered`` widened to all bytes of each UTF-8 character that it touches."""
    if not covered.any():
        return covered
    first = (body & 0xC0) != 0x80
    first[0] = True
    starts = np.flatnonzero(first)
    return np.repeat(np.logical_or.reduceat(covered, starts), np.diff(np.append(starts, len(body))))


def remove_repeated_bytes(docs: DataFrame, length: int = REPEAT_BYTES, key: str = "doc_id", text: str = "text", whole: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte is removed if a string of ``length`` bytes over it also starts in a
    document with a smaller key.  All comparisons use the texts as given.  A
    null text counts as empty, a null key as larger than any other; rows with
    equal keys don't remove each other's text.  Other columns are kept; of
    columns that have the names of the new ones, the new ones get a leading
    underscore.

    With ``whole``, ``kept`` also lacks the other bytes of characters that are
    removed in part; the counts stay those of the repeats.

    Repeats are found with a run-length index of the first holder of each
    shared passage (see ``repeats``).
    """
    rule = Repeats(length, max(1, length // 2), np.uint8, _bytes, _hashable, RunLengthIndex)
    kept, n_bytes, n_removed, n_spans = fresh(docs.columns, "kept", "n_bytes", "n_removed", "n_spans")

    def report(table: pa.Table, covered: list[np.ndarray]) -> pa.Table:
        bodies = list(byte_rows(table[text]))
        cut = [whole_characters(b, c) for b, c in zip(bodies, covered)] if whole else covered
        left = [b[~c].tobytes() if len(c) else b.tobytes() for b, c in zip(bodies, cut)]
        spans = [int(np.count_nonzero(np.diff(np.concatenate([[False], c]).view(np.int8)) == 1)) for c in covered]
        table = table.append_column(kept, pa.array(left, pa.binary()))
        for name, values in ((n_bytes, [len(b) for b in bodies]), (n_removed, [int(c.sum()) for c in covered]), (n_spans, spans)):
            table = table.append_column(name, pa.array(values, pa.int64()))
        return table

    schema = docs.select("*", F.lit(b"").alias(kept), *(F.lit(0).cast("long").alias(n) for n in (n_bytes, n_removed, n_spans))).schema
    return mark_repeats(docs, rule, report, schema, key, text)


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its bytes, how many earlier documents repeat, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    out = remove_repeated_bytes(docs)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_chars``, if it is there, to match.

    A character of which only a part would be left is cut whole.
    """
    out = remove_repeated_bytes(docs, whole=True)
    kept, removed = fresh(docs.columns, "kept", "n_removed")
    cut = out.withColumn("text", F.when(F.col(removed) == 0, F.col("text")).otherwise(F.col(kept).cast("string")))
    if "n_chars" in docs.columns:
        chars = F.when(F.col(removed) == 0, F.col("n_chars")).otherwise(F.length("text"))
        cut = cut.withColumn("n_chars", chars.cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)
