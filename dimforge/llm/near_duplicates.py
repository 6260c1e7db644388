"""Group near-duplicate documents by weighted min-hash signatures made of darts."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.blocks import NO_ID, byte_rows, fresh, packed, unpacked
from dimforge.llm.storage import stored
from dimforge.llm.windows import mix, window_hashes
from dimforge.llm.words import lowered, numbers_of, word_bounds

SHINGLE, LIKE = 5, 0.8
# A band of ROWS coordinates agrees for documents of likeness s with chance s ** ROWS.
BANDS, ROWS = 24, 6
# Ranks are cut into levels that double; below the first one lies 2 ** FIRST.
FIRST = -16
# Elements of the texts that are compared in one piece.
PART_ELEMENTS = 1 << 15


def numbered_shingles(body: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Each shingle of a text, told apart from its earlier occurrences by its number.

    A shingle of weight w thus becomes w elements of weight 1, and the weighted
    likeness of two texts is the plain likeness of these sets.  A text of fewer
    words is one shingle; one without words has none.
    """
    body = lowered(body)
    words = numbers_of(body, word_bounds(body))
    if not len(words):
        return words
    parts = np.sort(window_hashes(words, min(size, len(words))))
    new = np.concatenate([[True], parts[1:] != parts[:-1]])
    place = np.arange(len(parts))
    return mix(parts + (place - place[new][np.cumsum(new) - 1]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=64)
def _chances(level: int) -> np.ndarray:
    """Chances of at most 0, 1, 2 ... darts in one element's region of a level."""
    area = 2.0**FIRST if level == 0 else 2.0 ** (FIRST + level - 1)
    count = np.arange(int(area + 12 * area**0.5 + 12))
    logs = count * np.log(area) - area - np.concatenate([[0], np.cumsum(np.log(np.maximum(count[1:], 1)))])
    return np.cumsum(np.exp(logs))


def signature(elements: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """For each of ``size`` coordinates, the dart of lowest rank among those that hit an element.

    Darts are thrown by hashes of the element alone, so two texts see the same
    darts wherever they share elements; a coordinate agrees with a chance of
    their weighted likeness.  Levels of rank are searched from below until each
    coordinate has a dart.
    """
    out, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
    level = 0
    # Regions too low to expect any dart for a text of this size still count; they are cheap.
    while not filled.all():
        throw = mix(elements + np.uint64(0xD1B54A32D192ED03 * (level + 1) % 2**64))
        count = np.searchsorted(_chances(level), (throw >> np.uint64(11)).astype(np.float64) / 2.0**53, "right")
        hit = np.flatnonzero(count)
        if len(hit):
            count = count[hit]
            number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            dart = mix(np.repeat(throw[hit], count) + (number.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F))
            # Within a level, ranks are even: any bits of the dart order it.
            order = np.argsort(dart >> np.uint64(12), kind="stable")[::-1]
            at = (mix(dart ^ np.uint64(0xE7037ED1A0B428DB)) % np.uint64(size)).astype(np.int64)
            lowest = np.zeros(size, np.uint64)
            lowest[at[order]] = dart[order]
            new = (lowest > 0) & ~filled
            out[new] = lowest[new]
            filled |= new
        level += 1
    return out


def _signed(batches):
    for batch in batches:
        prints, bands, sets = [], [], []
        for body in byte_rows(batch["text"]):
            elements = numbered_shingles(body)
            prints.append(packed(np.array([len(elements), *(np.bitwise_xor.reduce(mix(elements + np.uint64(k))) for k in (1, 2))], np.uint64)) if len(elements) else None)
            sets.append(packed(np.unique((elements >> np.uint64(32)).astype(np.uint32))))
            if len(elements):
                rows = signature(elements).reshape(BANDS, ROWS)
                total = np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    total = mix(total * np.uint64(31) + rows[:, k])
                bands.append(total.view(np.int64))
            else:
                bands.append(np.zeros(0, np.int64))
        columns = [batch["doc"], batch["body"], pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sets, pa.binary())]
        yield pa.record_batch(columns, ["doc", "body", "print", "bands", "elements"])


def links(sets: list[np.ndarray], classes: np.ndarray, sides: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of ``sets`` of likeness ``least`` or more that connect all ``classes`` which such pairs connect.

    Sets of one side are not compared with each other.  A class that grows is
    followed to its end before the next one begins: each of its sets is compared
    with all sets outside, so what is left out has nothing alike in it.
    """
    classes, sizes = classes.copy(), np.array([len(s) for s in sets])
    _, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    # For each element, the sets that hold it.
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(ranks, kind="stable")]
    counts = np.bincount(ranks)
    starts, own = np.cumsum(counts) - counts, np.cumsum(sizes) - sizes
    waiting, found, now = np.ones(len(sets), bool), [], -1
    while True:
        ahead = np.flatnonzero(waiting & (classes == now))
        if not len(ahead):
            ahead = np.flatnonzero(waiting)
            if not len(ahead):
                return found
        one = ahead[0]
        now, waiting[one] = classes[one], False
        others = waiting & (classes != now) & (sides != sides[one])
        others &= np.minimum(sizes, sizes[one]) >= least * np.maximum(sizes, sizes[one])
        if not others.any():
            continue
        held = ranks[own[one] : own[one] + sizes[one]]
        many = counts[held]
        at = np.repeat(starts[held] - np.cumsum(many) + many, many) + np.arange(many.sum())
        both = np.bincount(holders[at], minlength=len(sets))
        for two in np.flatnonzero(others & (both >= least * (sizes + sizes[one] - both))):
            if classes[two] != now:
                found.append((one, two))
                classes[classes == classes[two]] = now


def _compared(least: float):
    def run(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        sides = table["side"].to_numpy() if "side" in table.column_names else np.arange(len(nodes))
        classes = table["class"].to_numpy() if "class" in table.column_names else nodes
        found = links(unpacked(table["elements"], np.uint32), classes, sides, least) if len(nodes) > 1 else []
        # All that is connected points to its smallest node: places that share most texts then find the same links.
        first = {}
        for one, two in found:
            low, high = sorted((_top(first, classes[one]), _top(first, classes[two])))
            first[high] = low
        ends = [(c, _top(first, c)) for c in first]
        one, two = np.array(ends, np.int64).reshape(-1, 2).T
        return pa.table({"doc": one, "leader": two})

    return run, "doc long, leader long"


def _top(first: dict[int, int], node: int) -> int:
    while node in first:
        node = first[node]
    return node


def linked(edges: DataFrame) -> DataFrame:
    """The smallest document that each one of ``edges`` (doc, leader) is connected with: (doc, class)."""
    both = stored(edges.select("doc", F.col("leader").alias("other")).unionAll(edges.select(F.col("leader").alias("doc"), F.col("doc").alias("other"))).distinct(), "links")
    classes = stored(both.groupBy("doc").agg(F.least(F.min("other"), F.col("doc")).alias("class")), "classes")
    while True:
        # Take the smallest class among the neighbours, then that document's own class.
        near = both.join(classes.select(F.col("doc").alias("other"), "class"), "other").groupBy("doc").agg(F.min("class").alias("near"))
        least = classes.join(near, "doc").select("doc", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        jump = least.join(classes.select(F.col("doc").alias("class"), F.col("class").alias("next")), "class", "left")
        new = stored(jump.select("doc", "old", F.least("class", F.coalesce("next", "class")).alias("class")), "classes")
        classes = new.select("doc", "class")
        if new.filter(F.col("class") < F.col("old")).isEmpty():
            return classes


def _joined(places: DataFrame, texts: DataFrame) -> DataFrame:
    """``places`` with the columns of ``texts`` (one row per node); the places of a text move as one row."""
    packed = places.groupBy("node").agg(F.collect_list(F.struct(*[c for c in places.columns if c != "node"])).alias("places"))
    return packed.join(texts, "node").select(*texts.columns, F.inline("places"))


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (node, class) after ``links`` between classes are followed."""
    links = stored(links, "links")
    if links.isEmpty():
        return classes
    new = linked(links).select(F.col("doc").alias("class"), F.col("class").alias("new"))
    return stored(classes.join(new, "class", "left").select("node", F.coalesce("new", "class").alias("class")), "classes")


def _still_apart(placed: DataFrame) -> DataFrame:
    """What is left to compare in places of several parts: (node, class, meet, low, high, side).

    Texts of a place's largest class are connected already.  They stay in their
    parts, and only the others visit them there; the others also meet in parts
    of their own.  Texts are compared within a ``low`` and ``high``, but not
    with their own ``side``.
    """
    sums = placed.groupBy("meet", "class").agg(F.sum("size").alias("size"), F.collect_set("part").alias("homes"))
    largest = F.max(F.struct("size", "class", "homes"))
    places = sums.groupBy("meet").agg(largest.alias("main"), F.sum("size").alias("total"), F.count("*").alias("n")).filter("n > 1")
    places = places.select("meet", "main", F.ceil((F.col("total") - F.col("main.size")) / PART_ELEMENTS).cast("int").alias("shares"))
    rows = placed.join(places, "meet").withColumn("share", F.pmod(F.xxhash64("meet", "node"), "shares").cast("int"))
    visit = lambda low, high, side: F.struct(low.cast("int").alias("low"), high.cast("int").alias("high"), side.cast("int").alias("side"))
    shares = F.sequence(F.lit(0), F.col("shares") - 1)
    stay = F.transform(shares, lambda k: visit(F.col("part"), k, F.lit(-1)))
    visits = F.transform("main.homes", lambda home: visit(home, F.col("share"), F.lit(-2)))
    among = F.transform(shares, lambda k: visit(-1 - F.least(k, "share"), F.greatest(k, "share"), F.when(k == F.col("share"), F.col("part")).otherwise(F.col("share"))))
    each = F.explode(F.when(F.col("class") == F.col("main.class"), stay).otherwise(F.concat(visits, among)))
    return rows.select("node", "class", "meet", each.alias("visit")).select("node", "class", "meet", "visit.*")


def _classed(docs: DataFrame, least: float, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Rows as (doc, body, print), and the class of each print: (print, first, copies, class).

    ``body`` is a hash of the text, and ``first`` the smallest key of a print.
    """
    keyed = docs.select(F.coalesce(F.col(key), F.lit(NO_ID)).cast("long").alias("doc"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    rows = stored(keyed.mapInArrow(_signed, "doc long, body long, print binary, bands array<long>, elements binary"), "signatures")
    texts = rows.filter("print IS NOT NULL").groupBy("print").agg(F.min("doc").alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first(F.octet_length("elements") / 4).cast("long").alias("size"))
    texts = stored(texts.withColumn("node", F.monotonically_increasing_id()), "texts")
    members = texts.select("node", "size", F.posexplode("bands").alias("band", "value")).select("node", "size", F.xxhash64("band", "value").alias("meet"))
    # Places where the same texts meet are one place.
    same = [F.count("*").alias("n"), F.sum("size").alias("total"), F.bit_xor(F.xxhash64("node")).alias("one"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("two")]
    places = members.groupBy("meet").agg(*same).filter("n > 1").groupBy("n", "total", "one", "two").agg(F.min("meet").alias("meet"))
    places = places.select("meet", "n", F.ceil(F.col("total") / PART_ELEMENTS).cast("int").alias("parts"))
    met = stored(members.join(places, "meet").select("node", "size", "meet", "n", "parts", F.pmod(F.xxhash64("node", "meet"), "parts").cast("int").alias("part")), "met")
    needed = texts.join(met.select("node").distinct(), "node", "left_semi").select("print", "node")
    sets = stored(rows.select("print", "elements").join(needed, "print").groupBy("node").agg(F.first("elements").alias("elements")), "elements")
    compare, pairs = _compared(least)
    # A text first meets others in its most crowded place, which finds most links of a large group once.
    home = met.groupBy("node").agg(F.max(F.struct("n", "meet", "part")).alias("home")).select("node", "home.meet", "home.part")
    classes = _merged(met.select("node", F.col("node").alias("class")).distinct(), home.join(sets, "node").groupBy("meet", "part").applyInArrow(compare, pairs))
    # Then, only places whose texts are not all connected are left; last, their parts meet each other.
    placed = _joined(met, classes)
    mixed = placed.groupBy("meet", "part").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high").select("meet", "part")
    again = placed.join(mixed, ["meet", "part"], "left_semi").select("node", "class", "meet", "part")
    classes = _merged(classes, _joined(again, sets).groupBy("meet", "part").applyInArrow(compare, pairs))
    across = _still_apart(_joined(met.filter("parts > 1"), classes))
    classes = _merged(classes, _joined(across, sets).groupBy("meet", "low", "high").applyInArrow(compare, pairs))
    named = texts.join(classes, "node", "left")
    return rows.select("doc", "body", "print"), stored(named.select("print", "first", "copies", F.coalesce("class", "node").alias("class")), "classes")


def near_duplicates(docs: DataFrame, least: float = LIKE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of each document: (doc_id, class_id, copies).

    Documents whose weighted likeness over shingles of five words is ``least`` or
    more are linked; a class is what links connect, named by its smallest key,
    and ``copies`` counts the documents with exactly the same shingles.  Words
    are compared in lower case.

    Documents with equal shingles are compared once.  Those that share a band
    are compared until each pair of them is connected or known to be unlike:
    first each in the band that it shares with most, then where classes still meet.
    Large places are compared in parts; then only texts outside a place's largest
    class meet the other parts.  So a group of copies costs few comparisons, and
    one of unlike texts as many as it has pairs.

    A text without words is in a class of its own.  A null key counts as the
    largest number.  Each row is a document, also where keys repeat; classes
    whose smallest keys are equal then have the same name.
    """
    rows, texts = _classed(docs, least, key, text)
    names = texts.groupBy("class").agg(F.min("first").alias("name"))
    joined = rows.join(texts.join(names, "class").select("print", "copies", "name"), "print", "left")
    return joined.select(F.col("doc").alias("doc_id"), F.coalesce("name", "doc").alias("class_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("copies"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))


def first_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class: the one with the smallest ``doc_id``, a null id being the largest.

    Rows are told apart by id and text; of those equal in both, one stays.
    """
    rows, texts = _classed(docs, LIKE, "doc_id", "text")
    keys = rows.filter("print IS NOT NULL").groupBy("print", "doc", "body").agg(F.count("*").alias("n")).join(texts.select("print", "class"), "print")
    firsts = keys.groupBy("class").agg(F.min(F.struct("doc", "body")).alias("first"))
    other, body, stays = fresh(docs.columns, "other", "body", "stays")
    marks = keys.join(firsts, "class").withColumn("stays", F.struct("doc", "body") == F.col("first")).filter("NOT stays OR n > 1")
    marks = stored(marks.select(F.col("doc").alias(other), F.col("body").alias(body), F.col("stays").alias(stays)), "marks")
    same = (F.coalesce(F.col("doc_id"), F.lit(NO_ID)) == F.col(other)) & (F.xxhash64("text") == F.col(body))
    once, several = docs.join(marks, same, "left_anti"), marks.filter(F.col(stays))
    if several.isEmpty():
        return once
    return once.unionAll(docs.join(several, same).dropDuplicates([other, body]).select(docs.columns))
