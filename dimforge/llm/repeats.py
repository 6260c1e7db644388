"""Find passages that earlier documents hold, over a whole corpus, without comparing documents in pairs.

1. Each block of documents lists the anchors of its windows.  Key buckets tell
   every block which anchors other documents share and which document has each
   first.
2. The first document's windows become reference text, dealt to shards by that
   document; the same windows of later documents are streamed against the
   shard's index.  A match is a repeat, for the holder is always earlier.
3. Streamed windows that the first holder lacks are compared with each other by
   two 64-bit hashes; the smallest ``doc_id`` keeps its copy.
4. The repeats return to their blocks, next to the texts.

A passage that many blocks share is split: its reference goes to several
copies of the shard, each streaming the texts of a few blocks, and equal
stretches of one block are streamed once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimforge.llm.blocks import block_count, byte_rows, dealt, fresh, group_starts, integers, packed, unpacked
from dimforge.llm.windows import anchors_of_texts, hashes_at, mix

# Blocks whose texts one copy of a shard streams.
BLOCKS_PER_COPY = 64
# Shards per block of the corpus: building an index takes many times the memory of its text.
SHARDS_PER_BLOCK = 4


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat, and how it is found.

    ``symbols`` reads a text's UTF-8 bytes as an array (bytes, or a number per
    word), ``numbers`` turns such an array into 64-bit numbers for hashing, and
    ``index(fragments, length)`` builds an index with ``matches(patterns)``.
    ``core`` symbols make an anchor.
    """

    length: int
    core: int
    dtype: type
    symbols: Callable[[np.ndarray], np.ndarray]
    numbers: Callable[[np.ndarray], np.ndarray]
    index: Callable[[list[np.ndarray], int], object]


def _announce(rule: Repeats, blocks: int, block: str, key: str, text: str):
    def run(table: pa.Table) -> pa.Table:
        docs = integers(table[key])
        anchors, holders = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        texts = (rule.numbers(rule.symbols(body)) for body in byte_rows(table[text]))
        for of, found, _, _ in anchors_of_texts(texts, rule.length, rule.core):
            anchors.append(found)
            holders.append(docs[of])
        anchor, holder = np.concatenate(anchors), np.concatenate(holders)
        order = np.argsort(anchor)
        anchor, holder = anchor[order], holder[order]
        starts = group_starts(anchor)
        first = np.minimum.reduceat(holder, starts) if len(starts) else holder
        several = first < np.maximum.reduceat(holder, starts) if len(starts) else first > 0
        anchor = anchor[starts]
        # Buckets are ranges of anchors, so that they are in order too.
        bucket = ((anchor >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        cuts = group_starts(bucket)
        spans = list(zip(cuts, np.append(cuts[1:], len(bucket))))
        return pa.table({
            "bucket": pa.array([int(bucket[a]) for a, _ in spans], pa.int64()),
            "source": pa.array([table[block][0].as_py()] * len(spans), pa.int32()),
            "anchors": pa.array([packed(anchor[a:b]) for a, b in spans], pa.binary()),
            "first": pa.array([packed(first[a:b]) for a, b in spans], pa.binary()),
            "several": pa.array([packed(np.packbits(several[a:b])) for a, b in spans], pa.binary()),
        })

    return run, "bucket long, source int, anchors binary, first binary, several binary"


def _answer(table: pa.Table) -> pa.Table:
    """Tell each block which of its anchors several documents hold, who is first, and in how many blocks."""
    parts = unpacked(table["anchors"], np.uint64)
    anchor = np.concatenate(parts)
    first = np.concatenate(unpacked(table["first"], np.int64))
    several = np.concatenate([np.unpackbits(s, count=len(p)) for s, p in zip(unpacked(table["several"], np.uint8), parts)])
    block = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    order = np.argsort(anchor, kind="stable")
    starts = group_starts(anchor[order])
    sizes = np.diff(np.append(starts, len(anchor)))
    least, most = np.minimum.reduceat(first[order], starts), np.maximum.reduceat(first[order], starts)
    shared = np.repeat((least < most) | (np.maximum.reduceat(several[order], starts) > 0), sizes)
    order = order[shared]
    least, sizes = np.repeat(least, sizes)[shared], np.repeat(sizes, sizes)[shared]
    again = np.argsort(block[order], kind="stable")
    order, least, sizes = order[again], least[again], sizes[again]
    cuts = group_starts(block[order])
    spans = list(zip(cuts, np.append(cuts[1:], len(order))))
    return pa.table({
        "block": pa.array([table["source"][int(block[order[a]])].as_py() for a, _ in spans], pa.int32()),
        "anchors": pa.array([packed(anchor[order[a:b]]) for a, b in spans], pa.binary()),
        "first": pa.array([packed(least[a:b]) for a, b in spans], pa.binary()),
        "blocks": pa.array([packed(sizes[a:b].astype(np.int32)) for a, b in spans], pa.binary()),
    })


ANSWER = "block int, anchors binary, first binary, blocks binary"
FRAGMENT = "shard long, copy int, copies int, reference boolean, block int, symbols binary, docs binary, rows binary, starts binary"


def _cut(rule: Repeats, shards: int, block: str, row: str, key: str, text: str):
    """Cut the windows with shared anchors out of a block's texts, and deal them to shards."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        empty = pa.schema([("shard", pa.int64()), ("copy", pa.int32()), ("copies", pa.int32()), ("reference", pa.bool_()),
                           ("block", pa.int32()), ("symbols", pa.binary()), ("docs", pa.binary()), ("rows", pa.binary()), ("starts", pa.binary())])
        if not len(table) or not len(answers):
            return empty.empty_table()
        anchor = np.concatenate(unpacked(answers["anchors"], np.uint64))
        order = np.argsort(anchor)
        anchor = anchor[order]
        first = np.concatenate(unpacked(answers["first"], np.int64))[order]
        copies = 1 + np.concatenate(unpacked(answers["blocks"], np.int32))[order] // BLOCKS_PER_COPY
        number, fragments = table[block][0].as_py(), {}
        docs, rows, symbols = integers(table[key]), integers(table[row]), [rule.symbols(body) for body in byte_rows(table[text])]
        for of, found, starts, ends in anchors_of_texts(map(rule.numbers, symbols), rule.length, rule.core):
            at = np.minimum(np.searchsorted(anchor, found), len(anchor) - 1)
            known = anchor[at] == found
            at, of, starts, ends = at[known], of[known], starts[known], ends[known]
            holder, spread = first[at], copies[at]
            # Neighbouring runs with the same first holder and number of shard copies make one fragment.
            joint = (of[1:] == of[:-1]) & (starts[1:] == ends[:-1]) & (holder[1:] == holder[:-1]) & (spread[1:] == spread[:-1])
            begins = np.flatnonzero(np.concatenate([[True], ~joint]))[: len(of)]
            last = np.append(begins[1:], len(of))[: len(begins)] - 1
            for i, a, end, whose, wide in zip(of[begins].tolist(), starts[begins].tolist(), ends[last].tolist(), holder[begins].tolist(), spread[begins].tolist()):
                doc = int(docs[i])
                piece = symbols[i][a : end + rule.length - 1].tobytes()
                same = fragments.setdefault((whose, wide, whose == doc, piece), ([], [], []))
                for kept, value in zip(same, (doc, int(rows[i]), a)):
                    kept.append(value)
        out = []
        for (holder, spread, reference, piece), places in fragments.items():
            shard = int(mix(np.array([holder], np.int64).view(np.uint64))[0] % np.uint64(shards))
            docs, rows, starts = ((b"", b"", b"") if reference else (packed(np.array(p, np.int64)) for p in places))
            for copy in range(spread) if reference else (number % spread,):
                out.append((shard, copy, spread, reference, number, piece, docs, rows, starts))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out), empty)], schema=empty) if out else empty.empty_table()

    return run


# Repeats as (block, row, begin, finish); windows that other copies of the shard may settle as (two hashes, document, block, row, begin).
FOUND = "bucket long, repeats binary, open binary"


def _match(rule: Repeats, buckets: int):
    """Stream a shard's later texts against the index of its reference texts."""

    def run(table: pa.Table) -> pa.Table:
        reference = table["reference"].to_numpy(zero_copy_only=False)
        pieces = unpacked(table["symbols"], rule.dtype)
        streamed = np.flatnonzero(~reference)
        patterns = [pieces[i] for i in streamed]
        # Stretches that several blocks send are streamed once.
        distinct: dict[bytes, int] = {}
        which = [distinct.setdefault(p.tobytes(), len(distinct)) for p in patterns]
        unique = [np.frombuffer(p, rule.dtype) for p in distinct]
        held = [pieces[i] for i in np.flatnonzero(reference)]
        found = rule.index(held, rule.length).matches(unique) if held and unique else [np.zeros(len(p) - rule.length + 1, bool) for p in unique]
        out: list[tuple] = []
        waiting: list[np.ndarray] = [np.zeros((0, 6), np.int64)]
        block, copies = table["block"].to_pylist(), table["copies"].to_pylist()
        docs, rows, starts = (unpacked(table[c], np.int64) for c in ("docs", "rows", "starts"))

        # Windows that the first holder lacks: among the rest, the smallest document keeps its copy.
        rest = [np.flatnonzero(~f) for f in found]
        partly = [(p, r) for p, r in zip(unique, rest) if len(r)]
        before = np.cumsum([0, *(len(p) for p, _ in partly)])
        places = np.concatenate([np.zeros(0, np.int64), *(r + b for (_, r), b in zip(partly, before))])
        texts = rule.numbers(np.concatenate([np.zeros(0, rule.dtype), *(p for p, _ in partly)]))
        one, two = (hashes_at(texts, places, rule.length, k) for k in (0, 1))
        least = np.full(len(unique), np.iinfo(np.int64).max)
        for i, k in zip(streamed, which):
            least[k] = min(least[k], docs[i].min())
        sizes = [len(r) for r in rest]
        owner = np.repeat(least, sizes)
        order = np.lexsort((owner, two, one))
        new = np.concatenate([[True], (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])])[: len(order)]
        smallest = np.empty(len(order), np.int64)
        smallest[order] = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else 0
        cuts = np.append(0, np.cumsum(sizes))

        def add(i: int, row: int, start: int, hit: np.ndarray) -> None:
            edges = [0, len(hit)] if hit.all() else np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
            for a, b in np.reshape(edges, (-1, 2)).tolist():
                out.append((block[i], row, start + a, start + b + rule.length - 1))

        for i, k in zip(streamed.tolist(), which):
            part = slice(cuts[k], cuts[k + 1])
            for doc, row, start in zip(docs[i].tolist(), rows[i].tolist(), starts[i].tolist()):
                hit = found[k]
                if len(rest[k]):
                    hit = hit.copy()
                    hit[rest[k]] = smallest[part] < doc
                add(i, row, start, hit)
                if copies[i] > 1:  # other copies of this shard may hold the window in an earlier document
                    least_here = np.flatnonzero(smallest[part] == doc)
                    fixed = np.broadcast_to(np.array([doc, block[i], row]), (len(least_here), 3))
                    waiting.append(np.column_stack([one[part][least_here].view(np.int64), two[part][least_here].view(np.int64), fixed, rest[k][least_here] + start]))
        left = np.concatenate(waiting)
        bucket = ((left[:, 0].view(np.uint64) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        left, bucket = left[order], bucket[order]
        cuts = group_starts(bucket)
        sent = [(int(bucket[a]), b"", packed(left[a:b])) for a, b in zip(cuts, np.append(cuts[1:], len(bucket)))]
        # Finished spans only need to go on to their blocks: copies of a common shard take different ways.
        sent.append((int(table["shard"][0].as_py()) * 31 + int(table["copy"][0].as_py()), packed(np.array(out, np.int64)), b""))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*sent), (pa.int64(), pa.binary(), pa.binary()))], ["bucket", "repeats", "open"])

    return run


def _settle(length: int):
    """Among copies of a shard, too, the smallest document keeps its window."""

    def run(table: pa.Table) -> pa.Table:
        spans = np.concatenate(unpacked(table["repeats"], np.int64)).reshape(-1, 4)
        left = np.concatenate(unpacked(table["open"], np.int64)).reshape(-1, 6)
        left = left[np.lexsort((left[:, 2], left[:, 1], left[:, 0]))]
        starts = np.flatnonzero(np.concatenate([[True], (left[1:, :2] != left[:-1, :2]).any(axis=1)])[: len(left)])
        least = np.repeat(left[starts, 2], np.diff(np.append(starts, len(left))))
        gone = left[least < left[:, 2]]
        spans = np.concatenate([spans, np.column_stack([gone[:, 3:6], gone[:, 5] + length])])
        return pa.table([pa.array(spans[:, 0].astype(np.int32)), *(pa.array(spans[:, k]) for k in (1, 2, 3))], ["block", "row", "begin", "finish"])

    return run


def mark_repeats(docs: DataFrame, rule: Repeats, report: Callable[[pa.Table, list[np.ndarray]], pa.Table], schema: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give ``report`` each block of ``docs`` with, per row, which symbols an earlier document repeats.

    ``report(table, covered)`` gets the columns of ``docs`` and a boolean array
    per row, and returns a table of ``schema``.
    """
    block, row = fresh(docs.columns, "block", "row")
    count = block_count(docs, text)
    framed = dealt(docs, count, block, row, key, text)
    announce, announced = _announce(rule, count, block, key, text)
    answers = framed.groupBy(block).applyInArrow(announce, announced).groupBy("bucket").applyInArrow(_answer, ANSWER)
    fragments = framed.groupBy(block).cogroup(answers.groupBy("block")).applyInArrow(_cut(rule, SHARDS_PER_BLOCK * count, block, row, key, text), FRAGMENT)
    found = fragments.groupBy("shard", "copy").applyInArrow(_match(rule, count), FOUND)
    spans = found.groupBy("bucket").applyInArrow(_settle(rule.length), "block int, row long, begin long, finish long")

    def finish(table: pa.Table, spans: pa.Table) -> pa.Table:
        at: dict[int, list[int]] = {}
        for i, r in enumerate(spans["row"].to_pylist()):
            at.setdefault(r, []).append(i)
        begin, end = spans["begin"].to_numpy(), spans["finish"].to_numpy()
        covered = []
        for r, body in zip(integers(table[row]).tolist(), byte_rows(table[text])):
            mine = at.get(r, ())
            mark = np.zeros(len(rule.symbols(body)) if mine else 0, bool)
            for i in mine:
                mark[begin[i] : end[i]] = True
            covered.append(mark)
        return report(table.drop_columns([block, row]), covered)

    return framed.groupBy(block).cogroup(spans.groupBy("block")).applyInArrow(finish, schema)
