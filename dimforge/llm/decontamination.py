"""Find benchmark passages in documents with a prefix-filtered set join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.blocks import fresh, joined
from dimforge.llm.storage import stored
from dimforge.llm.words import lowered, numbers_of, term_bounds

WINDOW = 10
# Size of the bitmaps that tell documents which words to look at; it doesn't grow with the data.
BITS = 1 << 22
_END = b" \xff "


def _words(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For pieces of a text column: the number of each word, and where each text's words end."""
    for body in joined(column, _END):
        body = lowered(body)
        bounds = term_bounds(body)
        mark = np.flatnonzero(body[bounds[0]] == 0xFF)
        yield np.delete(numbers_of(body, bounds), mark), mark - np.arange(len(mark))


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(40)).astype(np.int64) % BITS


def _bitmap(words: DataFrame, column: str) -> np.ndarray:
    """Which slots the words of a column fall into; at most ``BITS`` numbers reach the driver."""
    slots = words.select(F.pmod(F.shiftrightunsigned(column, 40), F.lit(BITS)).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    bitmap = np.zeros(BITS, bool)
    bitmap[slots] = True
    return bitmap


def item_windows(items: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """All windows of ``size`` words of each item, or all its words if it has fewer: (item, words)."""

    def run(batches):
        for batch in batches:
            ids, out, first = batch["item"], [], 0
            for words, ends in _words(batch["text"]):
                for i, part in enumerate(np.split(words, ends[:-1]) if len(ends) else []):
                    out += [(ids[first + i].as_py(), part[a : a + size].view(np.int64)) for a in range(max(1, len(part) - size + 1)) if len(part)]
                first += len(ends)
            yield pa.record_batch([pa.array([o[0] for o in out], pa.string()), pa.array([o[1] for o in out], pa.list_(pa.int64()))], ["item", "words"])

    return items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text")).mapInArrow(run, "item string, words array<long>")


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_words``, ``n_hit`` and ``items``.

    Words are runs of a-z, 0-9 and non-ASCII characters after A to Z are
    lowered.  A word is hit if it lies in a stretch of ``size`` words that an
    item also has, or in a whole item of fewer words.  ``items`` lists the ids of
    these items as strings, in order.

    Any occurrence of a window holds the window's rarest word, so only places of
    such words are joined with windows.  Rarity is counted over all documents.
    The word's offset in the window gives the stretch to compare, which has to
    lie within the text.

    Null texts and items have no words; null item ids are left out of ``items``;
    an empty table of items hits nothing.  New columns whose names are taken get
    a leading underscore.
    """
    n_words, n_hit, found_items, row, places = fresh([c for c in docs.columns if c != text], "n_words", "n_hit", "items", "row", "places")
    windows = stored(item_windows(items, size, item_key, item_text).distinct(), "item-windows")
    of_items = _bitmap(windows.select(F.explode("words").alias("word")), "word")

    def count(batches):
        for batch in batches:
            for words, _ in _words(batch[0]):
                word, n = np.unique(words[of_items[_slots(words)]], return_counts=True)
                yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    seen = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    ordered = (
        windows.withColumn("window", F.xxhash64("words")).select("window", "words", F.posexplode("words").alias("offset", "word"))
        .distinct().join(seen, "word", "left").groupBy("window", "words")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rarest"))
    )
    # A window with a word that no document has can't occur.
    probes = stored(ordered.filter("rarest.n > 0").select("words", "rarest.word", "rarest.offset"), "item-probes")
    looked_for = _bitmap(probes, "word")
    around = size - 1
    others = [c for c in docs.columns if c != text]

    def look(batches):
        for batch in batches:
            counts, at, found, first = [], [np.zeros(0, np.int64)], [np.zeros((0, 2 * around + 3), np.int64)], 0
            for words, ends in _words(batch[text]):
                sizes = np.diff(ends, prepend=0)
                counts.append(sizes)
                hits = np.flatnonzero(looked_for[_slots(words)])
                of = np.searchsorted(ends, hits, "right")
                start = (ends - sizes)[of]
                near = hits[:, None] + np.arange(-around, around + 1)
                inside = (near >= start[:, None]) & (near < ends[of][:, None])
                context = np.where(inside, words.view(np.int64)[np.clip(near, 0, max(0, len(words) - 1))] if len(words) else 0, 0)
                at.append(of + first)
                found.append(np.concatenate([(hits - start)[:, None], np.minimum(hits - start, around)[:, None], context], axis=1))
                first += len(ends)
            at, found = np.concatenate(at), np.concatenate(found)
            width = found.shape[1]
            cuts = np.searchsorted(at, np.arange(len(batch) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * width), pa.array(found.ravel())))
            yield pa.record_batch([*(batch[c] for c in (*others, row)), pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), lists], [*others, row, n_words, places])

    schema = docs.select(*others, F.lit(0).cast("long").alias(row), F.lit(0).cast("long").alias(n_words), F.array(F.array(F.lit(0).cast("long"))).alias(places)).schema
    read = stored(docs.withColumn(row, F.xxhash64(key, text)).mapInArrow(look, schema), "passages")
    # Each place: its position, how many words of the text precede it (up to a window), and the words around it.
    place = read.select(F.col(row).alias("row"), F.explode(places).alias("place")).select("row", F.col("place")[0].alias("at"), F.slice("place", 3, 2 * around + 1).alias("near")).distinct()
    place = place.withColumn("word", F.element_at("near", size))
    hits = (
        place.join(probes, "word").filter((F.col("at") >= F.col("offset")) & (F.slice("near", size - F.col("offset"), F.size("words")) == F.col("words")))
        .select("row", (F.col("at") - F.col("offset")).alias("start"), "words")
    )
    spans = hits.select("row", "start", F.size("words").alias("size")).distinct().groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("spans"))
    # Spans in order of their starts: each adds what lies behind the furthest end so far.
    reach = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["start"] + s["size"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"), F.greatest(a["end"], s["start"] + s["size"]).alias("end")),
        lambda a: a["n"],
    )
    named = hits.select("row", "words").distinct().join(windows, "words").filter("item IS NOT NULL").groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("names"))
    result = read.drop(places).join(spans.select(F.col("row").alias(places), reach.alias(n_hit)), F.col(row) == F.col(places), "left").drop(places)
    result = result.join(named.select(F.col("row").alias(places), F.col("names").alias(found_items)), F.col(row) == F.col(places), "left").drop(places)
    none = F.array().cast("array<string>")
    return result.withColumn(n_hit, F.coalesce(n_hit, F.lit(0).cast("long"))).withColumn(found_items, F.coalesce(found_items, none)).drop(row)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its words, those in passages of ``benchmark``, and a digest of the items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def without_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    (row,) = fresh(docs.columns, "row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    hit = find_passages(keyed.select(F.col(row).alias("doc"), "text"), items, key="doc").filter("n_hit > 0").select(F.col("doc").alias(row)).distinct()
    return keyed.join(hit, row, "left_anti").select([F.col(f"`{c}`") for c in docs.columns])
