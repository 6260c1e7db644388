"""Score texts for quality by co-training a content view and a page view."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.blocks import fresh, joined, summed
from dimforge.llm.storage import stored
from dimforge.llm.terms import sigmoid
from dimforge.llm.toxicity import held_out
from dimforge.llm.words import lowered, numbers_of, word_bounds

# Each round, a view passes on its labels of all unlabelled texts where it is this sure.
ROUNDS, SURE = 3, 0.95
# Newton steps of the first fit and of each later one, which starts from the last.
FIRST_STEPS, STEPS = 8, 3
_END = b" \xff "


def content_features(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """What each text is made of: shares of kinds of characters, word lengths and repeated words."""
    kinds = np.zeros((6, 256), np.float32)
    kinds[0, 0x41:0x5B] = kinds[1, 0x30:0x3A] = kinds[3, 0x80:0xFF] = kinds[4, 10] = 1
    kinds[2, [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 1
    kinds[5, [0x21, 0x23, 0x24, 0x25, 0x26, 0x2A, 0x7C]] = 1
    out = [np.zeros((0, 11), np.float32)]
    for body in joined(column, _END):
        starts, ends = word_bounds(body)
        mark = body[starts] == 0xFF
        row = np.cumsum(mark) - mark
        rows, begins = int(mark.sum()), np.append(0, ends[mark][:-1] + 1)
        sizes = np.maximum(starts[mark] - begins - 1, 1)
        shares = [np.add.reduceat(k[body], begins) / sizes for k in kinds]
        words = row[~mark]
        count = np.bincount(words, minlength=rows)
        number = numbers_of(lowered(body), (starts[~mark], ends[~mark]))
        order = np.lexsort((number, words))
        again = (number[order][1:] == number[order][:-1]) & (words[order][1:] == words[order][:-1])
        repeated = np.bincount(words[order][1:][again], minlength=rows) / np.maximum(count, 1)
        length = np.bincount(words, (ends - starts)[~mark], rows) / np.maximum(count, 1)
        next_to = np.bincount(words[1:][(number[1:] == number[:-1]) & (words[1:] == words[:-1])], minlength=rows) / np.maximum(count, 1)
        out.append(np.stack([*shares, repeated, next_to, length / 10, np.log1p(count) / 10, count == 0], axis=1).astype(np.float32))
    return np.concatenate(out)


def page_features(lang: pd.Series, source: pd.Series, size: pd.Series) -> np.ndarray:
    """What is known about each page without reading it, as three places: language, source and length."""
    hashed = lambda c, n: pd.util.hash_array(c.fillna("").astype(object).to_numpy()) % n
    length = np.minimum(np.log2(size.fillna(0).clip(lower=0).to_numpy(float) + 1) / 2, 11)
    return np.stack([hashed(lang, 16), 16 + hashed(source, 64), 80 + length], axis=1).astype(np.int32)


def views(content: np.ndarray, page: np.ndarray) -> list[np.ndarray]:
    """The content view and the page view of each text, with a constant."""
    one, at = np.ones((len(content), 1)), np.zeros((len(page), 92))
    np.put_along_axis(at, page, 1, axis=1)
    return [np.concatenate([content, one], axis=1), np.concatenate([at, one], axis=1)]


def fit_together(rows: DataFrame, problems, starts: list[np.ndarray], steps: int, ridge: float = 1e-4) -> list[np.ndarray]:
    """Weights of several logistic regressions, by Newton's method over all ``rows``.

    ``problems`` gives (features, labels, weight of each row) per regression for
    a batch.  A step is one pass over the rows for all of them; what it gathers
    depends on the number of features only.
    """
    weights = [w.copy() for w in starts]
    for _ in range(steps):

        def cells(batch, now=tuple(weights)):
            out = []
            for (x, y, use), w in zip(problems(batch), now):
                p = sigmoid(x @ w)
                out += [x.T @ (use * (y - p)), ((x.T * (use * p * (1 - p))) @ x).ravel(), [use.sum()]]
            return np.concatenate(out)

        found = np.array(summed(rows, cells))
        for w in weights if len(found) else []:
            slope, bend, count = np.split(found[: len(w) * (len(w) + 1) + 1], [len(w), -1])
            found = found[len(w) * (len(w) + 1) + 1 :]
            hold = np.full(len(w), ridge * max(count[0], 1))
            w += np.linalg.solve(bend.reshape(len(w), -1) + np.diag(hold), slope - hold * w)
    return weights


def co_train(rows: DataFrame, rounds: int = ROUNDS) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Train a content view and a page view; each teaches the other what it is sure of.

    ``rows`` has ``content``, ``page``, ``label`` (null: unlabelled) and ``kept``
    (labelled, but held back for calibration).  Returns the weights of both
    views, and those that turn their log odds into scores: of the content view,
    of the page view, and of both.
    """

    def read(batch):
        x = views(np.stack(batch["content"].to_pylist()), np.stack(batch["page"].to_pylist()))
        label = batch["label"].cast(pa.float64()).fill_null(-1).to_numpy(zero_copy_only=False)
        return x, label, batch["kept"].to_numpy(zero_copy_only=False)

    def taught(teachers):
        def problems(batch):
            x, label, kept = read(batch)
            for k in range(2):
                y, use = label, (label >= 0) & ~kept
                if teachers:
                    other = sigmoid(x[1 - k] @ teachers[1 - k])
                    sure = (label < 0) & (np.maximum(other, 1 - other) >= SURE)
                    y, use = np.where(sure, other >= 0.5, y), use | sure
                yield x[k], y, use.astype(float)

        return problems

    weights = fit_together(rows, taught(None), [np.zeros(12), np.zeros(93)], FIRST_STEPS)
    for _ in range(rounds):
        weights = fit_together(rows, taught(weights), weights, STEPS)

    def calibrated(batch):
        x, label, kept = read(batch)
        odds = np.stack([*(np.clip(v @ w, -20, 20) for v, w in zip(x, weights)), np.ones(len(label))], axis=1)
        for columns in ([0, 2], [1, 2], [0, 1, 2]):
            yield odds[:, columns], label, kept.astype(float)

    return weights, fit_together(rows, calibrated, [np.zeros(2), np.zeros(2), np.zeros(3)], FIRST_STEPS)


def score_quality(docs: DataFrame, labels: DataFrame, learn=None, key: str = "doc_id", label: str = "quality") -> DataFrame:
    """``docs`` with ``content_score``, ``page_score``, ``score`` (all 0 to 1) and ``predicted`` (1 from a score of 0.5 on).

    ``docs`` has ``text``, ``lang``, ``source`` and ``n_chars``.  ``labels`` holds
    ``label`` (0 or 1) for some keys.  The views learn from all rows where
    ``learn`` holds, labelled or not; a quarter of the labelled ones sets the
    scale of the scores.  Nulls in any column count as empty; without labels of
    both kinds, every score is the share of 1s, or 0.5.  New columns whose names
    are taken get a leading underscore.
    """
    columns = ("text", "lang", "source", "n_chars")
    known = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
    rows = (docs if learn is None else docs.filter(learn)).select(F.col(key).alias("key"), *columns)

    def features(batches):
        for batch in batches:
            page = page_features(*(batch[c].to_pandas() for c in columns[1:]))
            yield pa.record_batch([batch["key"], pa.array(list(content_features(batch["text"]))), pa.array(list(page))], ["key", "content", "page"])

    kind = docs.schema[key].dataType.simpleString()
    seen = rows.mapInArrow(features, f"key {kind}, content array<float>, page array<int>").join(known, "key", "left")
    kept = F.col("label").isNotNull() & (F.pmod(F.xxhash64("key"), F.lit(4)) == 3)
    seen = stored(seen.select("content", "page", "label", kept.alias("kept")), "features")
    counts = {r["label"]: r["count"] for r in seen.filter("label IS NOT NULL").groupBy("label").count().collect()}
    constant = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    fitted = co_train(seen) if len(counts) == 2 else None

    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for text, lang, source, size in batches:
            if fitted is None:
                yield pd.DataFrame({c: np.full(len(text), constant) for c in ("content", "page", "both")})
                continue
            weights, (content, page, both) = fitted
            x = views(content_features(pa.array(text, pa.string(), from_pandas=True)), page_features(lang, source, size))
            odds = [np.clip(v @ w, -20, 20) for v, w in zip(x, weights)]
            total = odds[0] * both[0] + odds[1] * both[1] + both[2]
            yield pd.DataFrame({"content": sigmoid(odds[0] * content[0] + content[1]), "page": sigmoid(odds[1] * page[0] + page[1]), "both": sigmoid(total)})

    (found,) = fresh(docs.columns, "found")
    content, page, total, predicted = fresh(docs.columns, "content_score", "page_score", "score", "predicted")
    scored = docs.withColumn(found, F.pandas_udf(score, "content double, page double, both double")(*columns))
    return scored.select(
        *[F.col(f"`{c}`") for c in docs.columns], F.col(found)["content"].alias(content), F.col(found)["page"].alias(page),
        F.col(found)["both"].alias(total), (F.col(found)["both"] >= 0.5).cast("int").alias(predicted),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of ``documents``, learnt from ``labels`` of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), learn=~held_out("doc_id"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "content_score", "page_score")
