"""Repair conversations with the fewest edits, so that user and assistant take turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# States of a conversation by its last role: none yet, system, user, assistant.  It may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Whose turn comes next, which messages may stay in a state, and what inserts it takes to end there.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
DELETE, INSERT, REROLE = 3, 2, 2
COSTS = {"K": 0, "D": DELETE, "I": INSERT, "R": REROLE}
ENDING = (0, 2 * INSERT, INSERT, 0)
FAR = 1 << 60
# ASCII white space.
_BLANKS = "\t\n\x0b\f\r "

Costs = tuple[int, int, int, int]
EDITED = "conv string, turn bigint, was string, text string, fault string, edit string, role string"
SUMMARY = "conv string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def moves(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that handle a message in a state, in ASCII order: (edit, cost, new state).

    A ``symbol`` is the first letter of the role and that of the fault.
    """
    yield "D", DELETE, state
    if symbol[1] not in "bd":
        extra = int(symbol[1] == "t")
        if (state, symbol[0]) in KEPT:
            yield "K", extra, KEPT[state, symbol[0]]
        yield "R", REROLE + extra, NEXT[state]


@lru_cache(maxsize=4096)
def power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Least cost from each state to each other over 2 ** exponent messages of one symbol."""
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(a + row[j] for a, row in zip(line, half)) for j in range(4)) for line in half)
    out = [[FAR] * 4 for _ in range(4)]
    for start in range(4):
        state, paid = start, 0
        # More than two inserts in a row lead nowhere new.
        for _ in range(3):
            for _, cost, new in moves(symbol, state):
                out[start][new] = min(out[start][new], paid + cost)
            state, paid = NEXT[state], paid + INSERT
    return tuple(map(tuple, out))


def before(symbol: str, count: int, after: Costs) -> Costs:
    """Least cost to the end from each state, ``count`` equal messages before ``after`` holds."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            after = tuple(min(a + b for a, b in zip(line, after)) for line in power(symbol, exponent))
    return after


def _edits_of(symbol: str, count: int, state: int, after: Costs):
    """Yield (edit, new state) for a run of equal messages; returns the last state."""
    if count > 1:
        later = 1 << ((count - 1).bit_length() - 1)
        state = yield from _edits_of(symbol, count - later, state, before(symbol, later, after))
        return (yield from _edits_of(symbol, later, state, after))
    now = before(symbol, 1, after)
    while True:
        options = [(edit, cost + after[new], new) for edit, cost, new in moves(symbol, state)]
        options.append(("I", INSERT + now[NEXT[state]], NEXT[state]))
        edit, state = min((edit, new) for edit, cost, new in options if cost == now[state])
        yield edit, state
        if edit != "I":
            return state


def cheapest_edits(runs: list[tuple[str, int]]) -> Iterator[tuple[str, int]]:
    """The cheapest edits of a conversation, each with the state after it; of several, the first in ASCII order.

    ``runs`` are equal consecutive messages as (symbol, count).  A run costs as
    many steps as its count has binary digits until edits are read off.
    """
    ends = [ENDING]
    for symbol, count in reversed(runs):
        ends.append(before(symbol, count, ends[-1]))
    state = START
    for (symbol, count), after in zip(runs, reversed(ends[:-1])):
        state = yield from _edits_of(symbol, count, state, after)
    while ENDING[state]:
        state = NEXT[state]
        yield "I", state


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batched(rows: Iterable[dict], names: str, count: int = 2_000, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of at most ``count`` rows and about ``size`` characters of text."""
    fields = [f.split() for f in names.split(", ")]
    schema = pa.schema([(name, pa.int64() if kind == "bigint" else pa.string()) for name, kind in fields])
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += len(row.get("text") or "")
        if len(held) >= count or length >= size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _edited(rows: Iterable[dict]) -> Iterator[dict]:
    """Messages with their edits.  Of each conversation, all symbols come first, then all texts.

    So the edits are known when the first text arrives, and no text is held.
    """
    for conv, messages in groupby(rows, itemgetter("conv")):
        runs, edits = [], None
        insert = lambda state: {"conv": conv, "edit": "I", "role": ROLES[state], "text": ""}
        for row in messages:
            symbol = row["symbol"]
            if symbol:
                runs.append((symbol, runs.pop()[1] + 1 if runs and runs[-1][0] == symbol else 1))
                continue
            edits = edits or cheapest_edits(runs)
            for edit, state in edits:
                if edit != "I":
                    break
                yield insert(state)
            kept = {k: row[k] for k in ("conv", "turn", "was", "text", "fault")}
            yield kept | {"edit": edit, "role": ROLES[state] if edit == "R" else row["was"]}
        for _, state in edits:
            yield insert(state)


def repair(conversations: DataFrame) -> DataFrame:
    """Messages of ``conversations`` (conv_id, turn, role, text) with the edits that repair them.

    A repaired conversation is empty, or has user and assistant take turns, the
    user first and the assistant last, after one system message at most.  Of
    all ways to get there, the cheapest is taken: deleting a message costs 3,
    giving it another role 2, inserting an empty one 2, and each truncated
    message that stays 1.  Blank and duplicate messages must go.

    Returns (conv, turn, was, text, fault, edit, role): ``was`` is the role
    before the edit and ``role`` that after it; ``edit`` is K (keep), D (delete),
    R (another role) or I (insert).  Messages come sorted within their
    conversation, and each conversation lies in one partition.

    Messages go by turn, null turns first, equal turns by role and text.  A null
    role or text counts as one blank, and null ids are one conversation.  A
    message is ``blank`` without any character but white space, ``duplicate`` if
    role and text were seen before, and ``truncated`` unless it ends in a full
    stop, an exclamation mark or a question mark.  Other columns are left out.
    A long conversation streams through one task, which holds two characters
    for each run of equal messages and leaves sorting to Spark.
    """
    kind = conversations.schema["conv_id"].dataType
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = conversations.select(F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("long").alias("turn"), blank("role").alias("was"), blank("text").alias("text"))
    seen = F.row_number().over(Window.partitionBy("conv", "was", "text").orderBy("turn"))
    place = F.row_number().over(Window.partitionBy("conv").orderBy("turn", "was", "text"))
    end = F.substring(F.rtrim("text", F.lit(_BLANKS)), -1, 1)
    fault = F.when(end == "", "blank").when(seen > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    # The windows find each conversation in its partition already, so messages are shuffled once.
    marked = rows.repartition("conv").withColumn("fault", fault).withColumn("place", place)
    first = F.substring("was", 1, 1)
    symbol = F.concat(F.when(first.isin("s", "u", "a"), first).otherwise("-"), F.coalesce(F.substring("fault", 1, 1), F.lit("-")))
    twice = marked.withColumn("symbol", F.explode(F.array(symbol, F.lit(""))))
    ordered = twice.withColumn("text", F.when(F.col("symbol") == "", F.col("text"))).sortWithinPartitions("conv", F.col("symbol") == "", "place")
    edited = ordered.mapInArrow(lambda batches: _batched(_edited(_rows(batches)), EDITED), EDITED)
    return edited.withColumn("conv", F.col("conv").cast(kind))


def _summary(conv: str | None, messages: Iterable[dict]) -> dict:
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    audit, digest, mark, before = bytearray(), hashlib.sha256(), "", None
    low = last = None
    turns = 0
    for row in messages:
        edit = row["edit"]
        audit += edit.encode()
        counts["cost"] += COSTS[edit] + (row["fault"] == "truncated" and edit != "D")
        if edit != "D":
            digest.update(f"{mark}{row['role']}:{row['text']}".encode())
            mark = "\n"
        if edit == "I":
            continue
        if row["fault"]:
            counts[row["fault"]] += 1
        first = row["was"][:1]
        counts["illegal"] += before is not None and before + first not in ("su", "ua", "au")
        before = first
        if row["turn"] is not None and row["turn"] != last:
            low, last, turns = row["turn"] if low is None else low, row["turn"], turns + 1
    gaps = last - low + 1 - turns if turns else 0
    return {"conv": conv, "gaps": gaps, **counts, "audit": audit.decode(), "repaired_sha256": digest.hexdigest()}


def repair_summary(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and how ``repair`` mends it.

    Per ``conv_id``: ``gaps`` (turns missing between the first and the last),
    messages that are ``blank``, ``duplicate`` or ``truncated``, ``illegal``
    (neighbours whose roles don't follow each other), the ``cost`` of the
    edits, ``audit`` (their letters in order) and ``repaired_sha256`` (digest of
    the repaired messages, ``role:text``, one per line).
    """
    run = lambda batches: _batched((_summary(conv, rows) for conv, rows in groupby(_rows(batches), itemgetter("conv"))), SUMMARY)
    edited = repair(conversations)
    kind = edited.schema["conv"].dataType
    # Sorted messages stay in their partition, so this needs no shuffle.
    summed = edited.withColumn("conv", F.col("conv").cast("string")).mapInArrow(run, SUMMARY)
    return summed.select(F.col("conv").cast(kind).alias("conv_id"), *[c for c in summed.columns if c != "conv"])
