"""Turn a table of raw documents into a training mix.

Each stage takes (spark, docs, folder) and returns the documents that go on;
``folder`` also holds the ``labels`` and ``benchmark`` tables.  Write the result
of a stage before the next one begins: a stage first removes the working tables
of the one before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from dimforge.llm.byte_dedup import without_repeated_bytes
from dimforge.llm.decontamination import without_passages
from dimforge.llm.mixing import mixed_documents
from dimforge.llm.near_duplicates import first_of_each
from dimforge.llm.storage import discard, recorded, stored
from dimforge.llm.toxicity import without_toxic

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_working: list[str] = []


def stage(function: Stage) -> Stage:
    """``function``, after the working tables of the stage before are removed."""

    @wraps(function)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        discard(spark, _working)
        with recorded(_working):
            return function(spark, docs, folder)

    return run


@stage
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is predicted toxic."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return first_of_each(docs)


@stage
def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds out of each text."""
    return without_repeated_bytes(docs)


@stage
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


@stage
def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the weight of its source asks."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the ``documents`` table in ``folder``; each stage's result is written before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES:
        docs = stored(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
