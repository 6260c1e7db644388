"""Score texts for toxicity by weak supervision."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.blocks import fresh, packed, unpacked
from dimforge.llm.terms import TermModel, distinct_terms, logistic, telling_terms
from dimforge.llm.words import lowered, numbers_of, term_bounds

# Labelled texts that the model learns from, at most.
SAMPLE_TEXTS = 8_000
# Lexicons of insults, by what they attack.
LEXICONS = {
    "mind": "idiot idiots moron morons stupid dumb imbecile fool",
    "worth": "worthless pathetic loser losers useless failure",
    "disgust": "disgusting scum trash garbage filth vermin",
    "mockery": "clown clowns joke freak weirdo",
    "threat": "kill die hurt beat destroy",
}
# Further lexicons are drawn from the labelled texts: the most telling terms, dealt to this many voters.
LEARNT_VOTERS, LEARNT_TERMS = 12, 240
CHOSEN_TERMS = 600
# Without labels, every score is low.
UNFITTED = TermModel(np.zeros(0, np.uint64), np.zeros(0), -3.0)


def _lexicon(words: str) -> np.ndarray:
    body = lowered(np.frombuffer(words.encode(), np.uint8))
    return np.sort(numbers_of(body, term_bounds(body)))


def shouting(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Is more than one character in twenty of each text an exclamation mark?"""
    return np.array([t is not None and t.count("!") * 20 > len(t) for t in column.to_pylist()], bool)


def votes(row: np.ndarray, term: np.ndarray, shouts: np.ndarray, lexicons: list[np.ndarray]) -> np.ndarray:
    """One column per voter: does the text hold a term of the lexicon?  Two more see several terms, and shouting."""
    out = np.zeros((len(shouts), len(lexicons) + 2), bool)
    for k, lexicon in enumerate(lexicons):
        if len(lexicon):
            at = np.minimum(np.searchsorted(lexicon, term), len(lexicon) - 1)
            out[row[lexicon[at] == term], k] = True
    out[:, -2] = out[:, :-2].sum(axis=1) > 1
    out[:, -1] = shouts
    return out


def label_model(votes: np.ndarray, share: float, passes: int = 50) -> np.ndarray:
    """Posterior of label 1 for each row, from votes alone and the expected ``share`` of 1s.

    Each voter has two unknown rates: how often it fires on 1 and on 0.  They
    are estimated by expectation maximisation.  Voters that fire together more
    than the label explains share their weight.
    """
    fired = votes.astype(float)
    prior = np.clip(share, 1e-3, 1 - 1e-3)
    posterior = np.clip(fired.mean(axis=1) / max(fired.mean(), 1e-9) * prior, 0.01, 0.99)
    part = np.ones(votes.shape[1])
    for step in range(passes):
        on = (posterior @ fired + prior) / (posterior.sum() + 1)
        off = ((1 - posterior) @ fired + 0.01) / ((1 - posterior).sum() + 1)
        if step % 10 == 9:
            # What the label leaves unexplained, as correlations between voters.
            rest = fired - np.outer(posterior, on) - np.outer(1 - posterior, off)
            spread = np.sqrt((rest * rest).mean(axis=0)) + 1e-6
            tie = np.clip(rest.T @ rest / len(rest) / np.outer(spread, spread), 0, 1)
            part = 1 / np.maximum(tie.sum(axis=1), 1)
        odds = fired @ (part * np.log(on / off)) + (1 - fired) @ (part * np.log((1 - on) / (1 - off))) + np.log(prior / (1 - prior))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_toxicity(row: np.ndarray, term: np.ndarray, shouts: np.ndarray, labels: np.ndarray) -> TermModel:
    """Lexicon and pattern voters, a label model over their votes, and a linear model of its posteriors.

    Texts are given by their distinct terms (row, term) and whether they shout.
    """
    if not len(labels):
        return UNFITTED
    y = labels.astype(float)
    terms, tells = telling_terms(row, term, y, LEARNT_TERMS * 4)
    bad = terms[tells > 1][:LEARNT_TERMS]
    lexicons = [*map(_lexicon, LEXICONS.values()), *(np.sort(bad[k::LEARNT_VOTERS]) for k in range(LEARNT_VOTERS))]
    posterior = label_model(votes(row, term, shouts, lexicons), y.mean())
    chosen, tells = telling_terms(row, term, posterior, CHOSEN_TERMS)
    model = TermModel.fit(row, term, posterior, chosen[tells > 0])
    # Known labels only set the scale and the threshold of the scores.
    scale, shift = logistic(np.stack([model.odds(row, term, len(y)), np.ones(len(y))], axis=1), y, ridge=1e-5)
    return TermModel(model.terms, model.weights * max(scale, 0), float(model.bias * max(scale, 0) + shift))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, text: str, key: str, label: str) -> DataFrame:
    """At most ``most`` different labelled texts of ``docs``, drawn by a hash: (key, body, text, label).

    The draw sees keys and hashes of texts only; the few that are drawn are
    then fetched, so that no other text is moved.
    """
    known = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    drawn = rows.select("key", "body").join(known, "key").distinct().orderBy(F.xxhash64("key", F.lit("draw")), "body").limit(most)
    return rows.join(F.broadcast(drawn), ["key", "body"])


def _terms_of(batches):
    for batch in batches:
        row, term = distinct_terms(batch["text"])
        ends = np.searchsorted(row, np.arange(len(batch) + 1))
        terms = pa.array([packed(term[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())
        yield pa.record_batch([batch["key"], batch["body"], batch["label"], terms, pa.array(shouting(batch["text"]))], ["key", "body", "label", "terms", "shouts"])


def _fitted(batches):
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    terms = unpacked(table["terms"], np.uint64)
    row = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    model = fit_toxicity(row, np.concatenate([np.zeros(0, np.uint64), *terms]), table["shouts"].to_numpy(), table["label"].to_numpy())
    yield pa.record_batch([pa.array([packed(model.terms)]), pa.array([packed(model.weights)]), pa.array([model.bias])], ["terms", "weights", "bias"])


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic", learn: Column | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, from the text alone) and ``predicted`` (1 from 0.5 on).

    ``labels`` holds ``label`` (0 or 1) for some keys.  The model learns from at
    most ``SAMPLE_TEXTS`` labelled texts, drawn by a hash among rows where
    ``learn`` holds; it scores all texts whole.  Null labels
    and keys are left out of learning; a null text is empty and scores by the
    model's constant.  Without labels, all scores are low.  New columns whose
    names are taken get a leading underscore.
    """
    rows = docs if learn is None else docs.filter(learn)
    sample = labelled_sample(rows, labels, SAMPLE_TEXTS, text, key, label)
    # Terms are taken where the texts lie; one task then fits the model to those of the sample.
    kind = docs.schema[key].dataType.simpleString()
    terms = sample.mapInArrow(_terms_of, f"key {kind}, body long, label int, terms binary, shouts boolean").dropDuplicates(["key", "body"])
    fitted = terms.repartition(1).sortWithinPartitions("key", "body").mapInArrow(_fitted, "terms binary, weights binary, bias double").first()
    model = TermModel(np.frombuffer(fitted.terms, np.uint64), np.frombuffer(fitted.weights), fitted.bias) if fitted else UNFITTED

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            margin = model.margins(pa.array(series, pa.string(), from_pandas=True))
            yield pd.Series(1 / (1 + np.exp(-np.clip(margin, -40, 40))))

    scored, predicted = fresh(docs.columns, "score", "predicted")
    return docs.withColumn(scored, score(text)).withColumn(predicted, (F.col(scored) >= 0.5).cast("int"))


def held_out(key: str) -> Column:
    """A fifth of all keys, by checksum, that labels are not learnt from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learnt from ``labels`` of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_toxicity(docs, labels, learn=~held_out("doc_id"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that are predicted toxic."""
    (predicted,) = fresh(docs.columns, "predicted")
    return score_toxicity(docs, labels, learn=~held_out("doc_id")).filter(F.col(predicted) == 0).select([F.col(f"`{c}`") for c in docs.columns])
