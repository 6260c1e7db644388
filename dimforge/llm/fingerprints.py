"""Fingerprints of texts that follow their edit distance, by order min-hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.blocks import block_count, byte_rows
from dimforge.llm.windows import mix, window_hashes
from dimforge.llm.words import numbers_of, word_bounds

# Hash functions of a fingerprint, words in one stretch, and stretches that each function keeps.
FUNCTIONS, STRETCH, KEPT = 64, 2, 2
# Bytes of a run without blanks from which on each of its characters counts as a word.
LONG_RUN = 48
# Bytes of text in one range of document ids.
RANGE_BYTES = 16 * 1024 * 1024


def _seeds(functions: int) -> np.ndarray:
    return np.random.default_rng(11).integers(0, 2**32, functions, dtype=np.uint32)[:, None]


def units(body: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word; the characters of a long run are words of their own.

    Chinese, Thai and other text is written without blanks, so that a whole
    document may be one run.
    """
    starts, ends = word_bounds(body)
    long = ends - starts >= LONG_RUN
    if not long.any():
        return starts, ends
    steps = np.zeros(len(body) + 1, np.int8)
    steps[starts[long]] += 1
    steps[ends[long]] -= 1
    chars = np.flatnonzero((np.cumsum(steps, dtype=np.int8)[:-1] > 0) & ((body & 0xC0) != 0x80))
    # The first byte of a character tells its length in UTF-8.
    lengths = 1 + sum((body[chars] >= first).astype(np.int64) for first in (0xC0, 0xE0, 0xF0))
    starts, ends = np.concatenate([starts[~long], chars]), np.concatenate([ends[~long], chars + lengths])
    order = np.argsort(starts)
    return starts[order], ends[order]


def fingerprint(body: np.ndarray, functions: int = FUNCTIONS, stretch: int = STRETCH, kept: int = KEPT) -> np.ndarray:
    """One 16-bit number per hash function.

    Every stretch of ``stretch`` words is told apart from its earlier occurrences
    by its number.  Each function keeps the ``kept`` stretches with the smallest
    hashes, in the order of the text, and hashes them together: two texts agree
    where they share these stretches in the same order.  A text of fewer words
    is one stretch; one without words has a fingerprint of zeros.
    """
    words = numbers_of(body, units(body))
    if not len(words):
        return np.zeros(functions, np.uint16)
    parts = window_hashes(words, min(stretch, len(words)))
    order = np.argsort(parts, kind="stable")
    ordered = parts[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    place = np.arange(len(parts))
    occurrence = np.empty(len(parts), np.uint64)
    occurrence[order] = place - place[new][np.cumsum(new) - 1]
    parts = mix(parts + occurrence * np.uint64(0x9E3779B97F4A7C15))
    short, out = (parts >> np.uint64(32)).astype(np.uint32), []
    seeds = _seeds(functions)
    step = max(1, (1 << 20) // len(parts))  # so that a long text takes no more memory
    for a in range(0, functions, step):
        hashed = (short ^ seeds[a : a + step]) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        row, least = np.arange(len(hashed)), []
        for _ in range(min(kept, len(parts))):
            least.append(hashed.argmin(axis=1))
            hashed[row, least[-1]] = np.iinfo(np.uint32).max
        total = np.zeros(len(row), np.uint64)
        for at in np.sort(np.stack(least), axis=0):
            total = mix(total * np.uint64(31) + parts[at])
        out.append(total)
    return (np.concatenate(out) >> np.uint64(48)).astype(np.uint16)


def written(print_: np.ndarray) -> str:
    """A fingerprint as text, four hexadecimal digits per function."""
    return print_.astype(">u2").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the functions that two fingerprints agree on."""
    return float((a == b).mean())


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows in ranges of ``key``: (part, ahead, key, text), sorted within each part.

    Rows with ``ahead`` set repeat the first document of the following range (of
    the first range, for the last), so that each part knows what comes after it.
    """
    keyed = docs.select(F.coalesce(F.col(key), F.lit(2**63 - 1)).cast("long").alias("key"), F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = block_count(docs, text, RANGE_BYTES)
    cuts = keyed.select(F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64)) if ranges > 1 else np.zeros(0, np.int64)

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), "left").astype(np.int32))

    # One small row per range reaches the driver: the first document of each.
    firsts = sorted((r["part"], r["key"]) for r in keyed.select("key").groupBy(part_of("key").alias("part")).agg(F.min("key").alias("key")).collect())
    parts = keyed.withColumn("part", part_of("key"))
    if not firsts:
        return parts.withColumn("ahead", F.lit(False))
    before = {key: firsts[i - 1][0] for i, (_, key) in enumerate(firsts)}
    previous = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("key")).cast("int")
    own = F.struct(F.col("part"), F.lit(False).alias("ahead"))
    places = F.when(F.col("key").isin(list(before)), F.array(own, F.struct(previous.alias("part"), F.lit(True).alias("ahead")))).otherwise(F.array(own))
    dealt = parts.withColumn("place", F.explode(places)).select("place.part", "place.ahead", "key", "doc", "text")
    return dealt.repartition(len(firsts), "part").sortWithinPartitions("part", "ahead", "key", "text")


def edit_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts, of an edited form of each, and how near they are.

    In the edited text, the last half of the characters (rounded down) is
    replaced by as many from the start of the next document in order of ``key``,
    or all that it has.  The last document is followed by the first.

    A null text is empty; two empty texts are alike.  Rows of equal keys follow
    each other in order of their texts, null keys come last.  An empty table
    gives no rows.
    """
    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def run(batches):
        held = None  # the last row read, which waits for the one after it

        def row(now, after):
            size = len(now["text"])
            edited = now["text"][: size - size // 2] + after["text"][: size // 2]
            changed = fingerprint(np.frombuffer(edited.encode(), np.uint8))
            return now["doc"], size, edited, written(now["print"]), written(changed), likeness(now["print"], changed), likeness(now["print"], after["print"])

        def table(rows):
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        names = [c.split()[0] for c in schema.split(", ")]
        types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        for batch in batches:
            out = []
            for part, ahead, doc, body in zip(batch["part"].to_pylist(), batch["ahead"].to_pylist(), batch["doc"].to_pylist(), byte_rows(batch["text"])):
                if held and held["ahead"] and ahead and held["part"] == part:
                    continue  # the first document of a range may have several rows
                now = {"part": part, "ahead": ahead, "doc": doc, "text": body.tobytes().decode(), "print": fingerprint(body)}
                if held and not held["ahead"]:
                    out.append(row(held, now))
                held = now
            if out:
                yield table(out)

    return with_next(docs, key, text).select("part", "ahead", "doc", "text").mapInArrow(run, schema)


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text of ``documents``, next to those of its edited form."""
    found = edit_report(spark.read.parquet(f"{folder}/documents.parquet"))
    digest = F.sha2(F.col("edited").cast("binary"), 256)
    return found.select("doc_id", "n_chars", digest.alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
