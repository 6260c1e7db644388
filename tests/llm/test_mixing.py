"""Targets against a plain loop, and what the mix takes against the targets."""

import random
from collections import defaultdict

import pytest

from dimforge.llm import mixing
from dimforge.llm.mixing import mix_sources, mixed_documents


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and rest * weight[s] / free > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else rest * weight[s] / free for s in names}
        full |= over


@pytest.mark.parametrize("leaf", [10**9, 40])
def test_taken_words_come_near_targets(spark, monkeypatch, leaf):
    monkeypatch.setattr(mixing, "LEAF_WORDS", leaf * 20)
    monkeypatch.setattr(mixing, "LEAF_ROWS", leaf)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    r = random.Random(4)
    rows = [(i, r.choice(["a", "a", "a", "b", "é", None, "z"]), r.randrange(0, 60)) for i in range(700)]
    rows += [(9000, "tiny", 2), (9001, "none", 0), (9001, "none", None), (None, "a", 5), (5, "a", 7), (5, "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mix_sources(docs, "size").collect()
    assert len(got) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for row in got:
        sizes[row.source] += row["size"] or 0
        taken[row.source] += (row["size"] or 0) * row.copies
        targets[row.source] = row.target
        assert 0 <= row.copies <= 3
    want = plain_targets(sizes)
    for s, t in want.items():
        assert targets[s] == pytest.approx(t)
        assert abs(taken[s] - t) <= 60
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3), "size").collect()))


def test_expected_copies(spark):
    """Over many keys, a document is taken as often as its source's target says, whatever its size."""
    rows = [(i, s, 10 + i % 50) for i in range(3000) for s in ("a", "b")]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), "size").collect()
    short = [r.copies for r in got if r.source == "a" and r["size"] < 20]
    long = [r.copies for r in got if r.source == "a" and r["size"] > 50]
    assert sum(short) / len(short) == pytest.approx(2 / 3, abs=0.08)
    assert sum(long) / len(long) == pytest.approx(2 / 3, abs=0.08)


def test_rows_repeat(spark, documents):
    docs = documents([(1, "one two", "a"), (2, "one", "b"), (3, None, "b"), (4, "x y z", None)])
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_documents(documents([])).count() == 0


def test_documents_without_words_are_left_out(spark, documents):
    docs = documents([(1, None, "a"), (2, "", "a"), (3, " \n", "a"), (4, "one two three", "a"), (5, "x " * 40, "b")])
    assert {r.doc_id for r in mixed_documents(docs).collect()} == {4, 5}
