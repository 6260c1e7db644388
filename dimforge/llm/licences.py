"""Find licence notices and identifier tags in texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.blocks import fresh
from dimforge.llm.words import phrase_table

# Phrases that name a licence, and the labels they give.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
MORE_PHRASES = {
    "all rights reserved": "reserved", "boost software license": "boost", "bsd license": "bsd", "creative commons": "creative-commons",
    "eclipse public license": "epl", "gnu affero general public license": "agpl", "gnu lesser general public license": "lgpl",
    "isc license": "isc", "mozilla public license": "mpl", "public domain": "public-domain", "the unlicense": "unlicense",
}
TAG = "spdx license identifier"
# Beginnings of identifiers in tags, and their labels.
IDENTIFIERS = {
    "agpl": "agpl", "apache": "apache", "bsd": "bsd", "bsl": "boost", "cc-by": "cc-by", "cc0": "public-domain", "epl": "epl",
    "gpl": "gpl", "isc": "isc", "lgpl": "lgpl", "mit": "mit", "mpl": "mpl", "unlicense": "unlicense",
}
# How freely a text under a label may be reused: 1 is without conditions.
FREEDOM = {
    "agpl": 0.2, "apache": 0.9, "boost": 0.95, "bsd": 0.95, "cc-by": 0.9, "creative-commons": 0.5, "epl": 0.5, "gpl": 0.3, "isc": 0.95,
    "lgpl": 0.4, "mit": 0.95, "mpl": 0.5, "public-domain": 1.0, "reserved": 0.05, "unlicense": 1.0,
}
UNKNOWN = 0.5
BINDING = {"or": 1, "and": 2, "with": 3}


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels and freedom of a licence expression; None if it doesn't begin with one.

    ``a or b`` leaves the choice, so the freer counts; ``a and b`` binds to both,
    so the stricter counts; ``a with x`` adds an exception, which halves what
    ``a`` forbids.  ``with`` binds closest, then ``and``.  Reading stops where
    the text no longer continues the expression.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        what = waiting.pop()
        (right, free), (left, own) = values.pop(), values.pop()
        values.append({"or": (left | right, max(own, free)), "and": (left | right, min(own, free)), "with": (left, (1 + own) / 2)}[what])

    operand = True
    for token in re.findall(r"[a-z0-9][a-z0-9.+-]*|[()]|\S", expression.lower()):
        if operand and token == "(":
            waiting.append(token)
        elif operand and re.match(r"[a-z0-9]", token) and token not in BINDING:
            label = next((v for k, v in IDENTIFIERS.items() if token.startswith(k)), None)
            values.append(({label} if label else set(), FREEDOM.get(label, UNKNOWN)))
            operand = False
        elif not operand and token in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[token]:
                apply()
            waiting.append(token)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand and waiting and waiting[-1] != "(":
        waiting.pop()  # an operator with nothing behind it
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        elif len(values) > 1:
            apply()
        else:
            break
    return values[-1] if values else None


@lru_cache(maxsize=1)
def _phrases() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *MORE_PHRASES, TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, places of base phrases, first and last of their first words, base labels, all labels, freedom."""
    words = (text or "").encode().translate(phrase_table()).split(b" ")
    words = [w for w in words if w]
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, freedom = [], set(), set(), []
    before = passed = 0
    for end, phrase in _phrases().iter(line):
        if phrase == TAG:
            continue
        label = BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase]
        labels.add(label)
        freedom.append(FREEDOM[label])
        if phrase in BASE_PHRASES:
            base.add(label)
            # Matches come by their ends; a longer phrase may begin before the last one.
            start = end - len(phrase)
            before += line.count(" ", passed, start) if start >= passed else -line.count(" ", start, passed)
            passed = start
            places.append(before - 1)
    if f" {TAG} " in line:
        for tag in re.finditer(r"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", text, re.IGNORECASE):
            if found := evaluate(tag[1]):
                labels |= found[0]
                freedom.append(found[1])
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=0.0)


SCAN = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def _scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for series in texts:
        found = pd.DataFrame([scan(t) for t in series], columns=[c.split()[0] for c in SCAN.split(", ")])
        yield found.astype({"first_word": "Int64", "last_word": "Int64"})


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licences that each whole text names.

    Words are runs of a-z, 0-9 and non-ASCII characters after A to Z are
    lowered; a phrase counts where its words stand next to each other.  New
    columns: ``n_words``, ``n_base`` (places of the base phrases), ``first_word``
    and ``last_word`` (the first and last of these places, counted in words from
    0), ``base_labels``, ``labels`` (also from further phrases and from the
    expressions behind identifier tags) and ``score``: how freely the strictest
    notice lets the text be reused, 0 without any notice.

    A null or empty text has no words, no labels and null places.  New columns
    whose names are taken get a leading underscore.
    """
    names = [c.split()[0] for c in SCAN.split(", ")]
    (found,) = fresh(docs.columns, "found")
    new = fresh(docs.columns, *names)
    scanned = docs.withColumn(found, F.pandas_udf(_scan, SCAN)(text))
    return scanned.select(*[F.col(f"`{c}`") for c in docs.columns], *[F.col(found)[n].alias(a) for n, a in zip(names, new)])


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every text of ``documents``."""
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
