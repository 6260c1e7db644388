"""Score texts with a class-factored recurrent language model.

The probability of a word is that of its class, given all words before it, times
that of the word within its class, given the same.  A recurrent network gives both.
It learns from all training texts: blocks of them train copies of the network,
whose weights are averaged after each round.  Within a class, its most frequent
words have outputs of their own and all others share one; that one's probability
is divided by counts over the whole training corpus, which are gathered per key
bucket and sent back to the blocks of documents that ask for them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.blocks import block_count, dealt, fresh, group_starts, joined, packed, unpacked
from dimforge.llm.recurrent import GatedNetwork
from dimforge.llm.storage import stored
from dimforge.llm.words import lowered, numbers_of, word_bounds

# Words that one copy of the network learns from in a round: enough to hold texts of all kinds.
BLOCK_WORDS = 1 << 20
# Each training text has its turn in one of at most so many rounds; a copy makes at least UPDATES in all of them.
ROUNDS, UPDATES = 4, 1_000
CLASSES = 48
# Words of a class that the network predicts one by one, if they occur often enough to learn them.
FREQUENT, OFTEN = 15, 50
# Added to each count, and to the one slot for unseen words.
ADDED = 0.1
# Follows each text as a word of its own: a byte that UTF-8 never uses.
END = b" \xff "


class Endings:
    """Puts each word in a class by its last three bytes; the end of a text has its own class, 0."""

    def __init__(self, frequent: list[int], classes: int):
        self.classes, self.known = classes, np.sort(np.array(frequent, np.int64))

    @classmethod
    def counted(cls, texts: DataFrame, classes: int) -> Endings:
        """With the most frequent endings of all ``texts``, a table of one column."""

        def count(batches):
            for batch in batches:
                low = (lowered(b) for b in joined(batch.column(0), b" "))
                values, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *(cls._tails(b, word_bounds(b)) for b in low)]), return_counts=True)
                yield pa.record_batch({"tail": pa.array(values, pa.int64()), "n": pa.array(counts, pa.int64())})

        # A quarter of the classes is for all endings that are not among the most frequent.
        found = texts.mapInArrow(count, "tail long, n long").groupBy("tail").agg(F.sum("n").alias("n"))
        return cls([r["tail"] for r in found.orderBy(F.desc("n"), "tail").limit(classes - classes // 4 - 1).collect()], classes)

    @staticmethod
    def _tails(body: np.ndarray, bounds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        starts, ends = bounds
        tail = np.zeros(len(ends), np.int64)
        for back in (1, 2, 3):
            at = ends - back
            tail = (tail << 8) | np.where(at >= starts, body[np.maximum(at, 0)], 0)
        return tail

    def of(self, body: np.ndarray, bounds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The class of each word."""
        tail = self._tails(body, bounds)
        at = np.minimum(np.searchsorted(self.known, tail), max(0, len(self.known) - 1))
        known = self.known[at] == tail if len(self.known) else np.zeros(len(tail), bool)
        other = len(self.known) + 1 + (tail >> 16) % (self.classes - len(self.known) - 1)
        return np.where(tail == 0xFF0000, 0, np.where(known, at + 1, other)).astype(np.int16)


class Slots:
    """Numbers the network's outputs: in each class one for its rare words, then one for each frequent word."""

    def __init__(self, classes: int, kinds: np.ndarray, words: np.ndarray):
        order = np.argsort(kinds, kind="stable")
        self.sizes = 1 + np.bincount(kinds, minlength=classes)
        self.rare = np.cumsum(self.sizes) - self.sizes
        slots = np.arange(len(words)) + kinds[order] + 1
        by = np.argsort(words[order])
        self.known, self.slots = words[order][by], slots[by]

    @classmethod
    def counted(cls, answers: DataFrame, classes: int) -> tuple[Slots, np.ndarray]:
        """With the most frequent words of each class by the key buckets' lists; also how often each class has them."""

        def listed(batches):
            for batch in batches:
                rows = np.concatenate([np.zeros(0, np.int64), *unpacked(pa.chunked_array([batch["frequent"]]), np.int64)]).reshape(-1, 3)
                yield pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in rows.T], ["kind", "word", "n"])

        # Each task keeps its best of each class before the few that are left meet.
        best = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("n"), "word"))
        found = answers.filter("block = -1").select("frequent").mapInArrow(listed, "kind long, word long, n long")
        rows = found.withColumn("place", best).filter(F.col("place") <= FREQUENT).collect()
        kinds, words, totals = (np.array([r[k] for r in rows], np.int64) for k in ("kind", "word", "n"))
        return cls(classes, kinds, words.view(np.uint64)), np.bincount(kinds, totals, classes)

    def of(self, words: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """The output of each word."""
        if not len(self.known):
            return self.rare[kinds].astype(np.int16)
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        return np.where(self.known[at] == words, self.slots[at], self.rare[kinds]).astype(np.int16)


def _tokens(column: pa.ChunkedArray | pa.Array, endings: Endings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number and class of every token of a text column, and how many each row has."""
    words, kinds = [np.zeros(0, np.uint64)], [np.zeros(0, np.int16)]
    for body in joined(column, END):
        body = lowered(body)
        bounds = word_bounds(body)
        words.append(numbers_of(body, bounds))
        kinds.append(endings.of(body, bounds))
    kind = np.concatenate(kinds)
    return np.concatenate(words), kind, np.diff(np.flatnonzero(kind == 0), prepend=-1)


def _ask(endings: Endings, blocks: int, block: str, text: str, train: str):
    """Per key bucket, a block's distinct words with their counts in its training texts."""

    def run(table: pa.Table) -> pa.Table:
        words, kinds, lengths = _tokens(table[text], endings)
        learn = np.repeat(table[train].to_numpy(zero_copy_only=False), lengths)
        word, first, where = np.unique(words, return_index=True, return_inverse=True)
        kind, count = kinds[first], np.bincount(where, learn, len(word)).astype(np.int64)
        bucket = (word % np.uint64(blocks)).astype(np.int64)
        by = np.argsort(bucket, kind="stable")
        word, kind, count, bucket = word[by], kind[by], count[by], bucket[by]
        cuts = group_starts(bucket)
        spans = list(zip(cuts, np.append(cuts[1:], len(bucket))))
        return pa.table({
            "bucket": pa.array([int(bucket[a]) for a, _ in spans], pa.int64()),
            "source": pa.array([table[block][0].as_py()] * len(spans), pa.int32()),
            "words": pa.array([packed(word[a:b]) for a, b in spans], pa.binary()),
            "counts": pa.array([packed(count[a:b].astype(np.int32)) for a, b in spans], pa.binary()),
            "classes": pa.array([packed(kind[a:b]) for a, b in spans], pa.binary()),
        })

    return run, "bucket long, source int, words binary, counts binary, classes binary"


def _sum(classes: int):
    """Add up a bucket's counts; answer each block for words that others count too, and report totals and frequent words per class."""

    def run(table: pa.Table) -> pa.Table:
        parts = unpacked(table["words"], np.uint64)
        word = np.concatenate(parts)
        count = np.concatenate(unpacked(table["counts"], np.int32)).astype(np.int64)
        kind = np.concatenate(unpacked(table["classes"], np.int16))
        distinct, first, where = np.unique(word, return_index=True, return_inverse=True)
        total = np.bincount(where, count, len(distinct)).astype(np.int64)
        tokens = np.bincount(kind[first], total, classes)
        types = np.bincount(kind[first], total > 0, classes)
        changed = total[where] != count
        cuts = np.append(0, np.cumsum([len(p) for p in parts]))
        often = np.flatnonzero(total >= OFTEN)
        often = often[np.lexsort((distinct[often].view(np.int64), -total[often], kind[first][often]))]
        kinds = kind[first][often].astype(np.int64)
        best = np.arange(len(often)) - np.searchsorted(kinds, kinds) < FREQUENT
        frequent = np.column_stack([kinds, distinct[often].view(np.int64), total[often]])[best]
        out = [(-1, b"", b"", packed(np.concatenate([tokens, types]).astype(np.int64)), packed(frequent))]
        for source, a, b in zip(table["source"].to_pylist(), cuts[:-1], cuts[1:]):
            new = changed[a:b]
            out.append((source, packed(word[a:b][new]), packed(total[where[a:b]][new]), b"", b""))
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("block", "words", "totals", "classes", "frequent"), zip(*out), (pa.int32(), *[pa.binary()] * 4))})

    return run, "block int, words binary, totals binary, classes binary, frequent binary"


def _trained(texts: DataFrame, endings: Endings, slots: Slots) -> GatedNetwork:
    """A network that has learned from all ``texts`` (row, text)."""
    network = GatedNetwork(slots.sizes)

    def classed(batches):
        for batch in batches:
            words, kinds, lengths = _tokens(batch["text"], endings)
            parts = np.split(slots.of(words, kinds), np.cumsum(lengths))[:-1]
            yield pa.record_batch([batch["row"], pa.array([packed(p) for p in parts], pa.binary())], ["row", "kinds"])

    kinds = stored(texts.mapInArrow(classed, "row long, kinds binary"), "word-classes")
    words = (kinds.agg(F.sum(F.octet_length("kinds"))).first()[0] or 0) // 2
    rounds = min(ROUNDS, words // BLOCK_WORDS + 1)
    blocks = words // (rounds * BLOCK_WORDS) + 1
    kinds = kinds.withColumn("turn", F.pmod(F.xxhash64("row"), F.lit(rounds))).withColumn("block", F.pmod("row", F.lit(blocks)))

    def weighted(turn: int, begun: bool):
        def run(table: pa.Table) -> pa.Table:
            parts = [p.astype(np.int64) for p in unpacked(table.sort_by("row")["kinds"], np.int16)]
            network.fit(parts, UPDATES // rounds, 0.01 / (1 + turn), begun=begun)
            n = sum(map(len, parts))
            return pa.table({"n": pa.array([n], pa.int64()), "weights": pa.array([packed(n * network.flat())], pa.binary())})

        return run

    def add(batches):
        n, total = 0, np.zeros(len(network.flat()))
        for batch in batches:
            n += sum(batch["n"].to_pylist())
            total += sum(np.frombuffer(w.as_buffer()) for w in batch["weights"])
        if n:
            yield pa.record_batch({"n": pa.array([n], pa.int64()), "weights": pa.array([packed(total)], pa.binary())})

    begun = False
    for k in range(rounds):
        n, total = 0, np.zeros(len(network.flat()))
        trained = kinds.filter(F.col("turn") == k).groupBy("block").applyInArrow(weighted(k, begun), "n long, weights binary")
        # Blocks are trained side by side and their sums written; the driver then reads a few sums of these.
        sums = stored(trained.mapInArrow(add, "n long, weights binary"), "weights")
        for r in sums.coalesce(16).mapInArrow(add, "n long, weights binary").toLocalIterator():
            n, total = n + r["n"], total + np.frombuffer(r["weights"])
        if n:
            network.set_flat(total / n)
            begun = True
    return network


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", classes: int = CLASSES) -> DataFrame:
    """Add log10 probabilities of each whole text to ``docs``.

    Learns from rows where ``held_out`` is false.  Tokens are the words of the
    text with A to Z in lower case, then one end.  New columns: ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (tokens drawn on their own, by smoothed counts) and ``score``
    (the model).  Both models keep one slot of the same weight for unseen words,
    the base one in all, the other one among the rare words of each class.

    A null text is empty: only its end is scored.  Equal texts score alike.  An
    empty table gives no rows.  New columns whose names are taken get a leading
    underscore.
    """
    names = fresh(docs.columns, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    train, block, row = fresh([*docs.columns, *names], "train", "block", "row")
    docs = docs.withColumn(names[0], F.coalesce(held_out, F.lit(False)))
    learned = docs.filter(~F.col(names[0])).select(F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    endings = Endings.counted(learned.select("text"), classes)

    count = block_count(docs, text)
    framed = dealt(docs.withColumn(train, ~F.col(names[0])), count, block, row, key, text)
    ask, asked = _ask(endings, count, block, text, train)
    total, summed = _sum(classes)
    answers = stored(framed.select(block, text, train).groupBy(block).applyInArrow(ask, asked).groupBy("bucket").applyInArrow(total, summed), "word-counts")

    slots, frequent = Slots.counted(answers, classes)
    network = _trained(learned, endings, slots)

    # Totals per class are a few numbers per key bucket; they are added up before they reach the driver.
    def add(batches):
        sums = np.zeros(2 * classes, np.int64)
        for batch in batches:
            for part in unpacked(pa.chunked_array([batch["classes"]]), np.int64):
                sums += part
        yield pa.record_batch({"sums": pa.array([packed(sums)], pa.binary())})

    sums = np.zeros(2 * classes, np.int64)
    for r in answers.filter("block = -1").select("classes").mapInArrow(add, "sums binary").collect():
        sums += np.frombuffer(r["sums"], np.int64)
    tokens, types = sums[:classes], sums[classes:]
    n, v = int(tokens.sum()), int(types.sum())
    rare = np.log10(tokens - frequent + ADDED * (types - (slots.sizes - 1) + 1))

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        words, kinds, lengths = _tokens(table[text], endings)
        distinct, where = np.unique(words, return_inverse=True)
        learn = np.repeat(table[train].to_numpy(zero_copy_only=False), lengths)
        count = np.bincount(where, learn, len(distinct)).astype(np.int64)
        if len(answers):
            known = np.concatenate(unpacked(answers["words"], np.uint64))
            count[np.searchsorted(distinct, known)] = np.concatenate(unpacked(answers["totals"], np.int64))
        of_token = np.log10(count + ADDED)[where]
        starts = np.append(0, np.cumsum(lengths)[:-1])[: len(lengths)]
        summed = lambda x: np.add.reduceat(x, starts) if len(lengths) else np.zeros(0)
        base = summed(of_token) - lengths * np.log10(n + ADDED * (v + 1))
        outputs = slots.of(words, kinds)
        within = np.where(outputs == slots.rare[kinds], of_token - rare[kinds], 0)
        score = summed(within) + network.log_likelihoods(np.split(outputs, np.cumsum(lengths))[:-1]) / np.log(10)
        new = (lengths, summed((count > 0)[where].astype(np.int64)), np.full(len(lengths), n), base, score)
        table = table.drop_columns([train, block, row])
        for name, values, kind in zip(names[1:], new, (*[pa.int64()] * 3, *[pa.float64()] * 2)):
            table = table.append_column(name, pa.array(values, kind))
        return table

    schema = docs.select("*", *(F.lit(0).cast("long").alias(n) for n in names[1:4]), *(F.lit(0.0).alias(n) for n in names[4:])).schema
    return framed.groupBy(block).cogroup(answers.filter("block >= 0").groupBy("block")).applyInArrow(finish, schema)


def text_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text of ``documents``; a tenth of the documents is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0).drop("text")
