"""Remove word passages that an earlier document already holds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.automaton import SuffixAutomaton
from dimforge.llm.blocks import byte_rows, fresh
from dimforge.llm.repeats import Repeats, mark_repeats
from dimforge.llm.words import numbers_of, word_bounds

REPEAT_WORDS = 50


def _words(body: np.ndarray) -> np.ndarray:
    return numbers_of(body, word_bounds(body))


def _same(symbols: np.ndarray) -> np.ndarray:
    return symbols


def remove_repeated_words(docs: DataFrame, length: int = REPEAT_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the words left, joined by blanks), ``n_words`` and ``n_removed``.

    Words are runs of anything but ASCII white space.  A word is removed if
    ``length`` consecutive words over it also start in a document with a smaller
    key; all comparisons use the texts as given.  A null text has no words, a
    null key is larger than any other; rows with equal keys don't remove each
    other's words.  Other columns are kept; new columns whose names are taken
    get a leading underscore.

    Shards of reference text become suffix automata, and each copy of a shard
    streams the texts of a few blocks through its automaton (see ``repeats``).
    """
    rule = Repeats(length, max(1, length // 4), np.uint64, _words, _same, SuffixAutomaton)
    kept, n_words, n_removed = fresh(docs.columns, "kept", "n_words", "n_removed")

    def report(table: pa.Table, covered: list[np.ndarray]) -> pa.Table:
        left, sizes = [], []
        for body, cover in zip(byte_rows(table[text]), covered):
            # White space below is exactly what bytes.split() splits at.
            words = body.tobytes().split()
            sizes.append(len(words))
            left.append(b" ".join([w for w, gone in zip(words, cover.tolist()) if not gone] if len(cover) else words))
        table = table.append_column(kept, pa.array(left, pa.binary()).cast(pa.string()))
        table = table.append_column(n_words, pa.array(sizes, pa.int64()))
        return table.append_column(n_removed, pa.array([int(c.sum()) for c in covered], pa.int64()))

    schema = docs.select("*", F.lit("").alias(kept), *(F.lit(0).cast("long").alias(n) for n in (n_words, n_removed))).schema
    return mark_repeats(docs, rule, report, schema, key, text)


def repeated_words_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its words, how many earlier documents repeat, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    out = remove_repeated_words(docs)
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
