"""One standard spelling for names that differ in accents, case or white space only."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_name(text: str) -> str:
    """``text`` without accents, in lower case, its white space made single spaces."""
    letters = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return WHITE_SPACE.sub(" ", letters.lower()).strip(" ")


@F.pandas_udf(T.StringType())
def _plain_names(texts: pd.Series) -> pd.Series:
    return texts.map(plain_name, na_action="ignore")


def standard_spellings(members: DataFrame) -> DataFrame:
    """Add ``standard_value`` to ``members`` (table_name, value, uses).

    It is the most used spelling of the same name in the same table; ties go to
    the smallest text.
    """
    named = members.withColumn("_name", _plain_names("value"))
    best = named.groupBy("table_name", "_name").agg(F.min(F.struct((-F.col("uses")).alias("rank"), F.col("value").alias("text"))).alias("_best"))
    return named.join(best, ["table_name", "_name"]).select("table_name", "value", F.col("_best.text").alias("standard_value"), "uses")
