"""Signatures against true likeness, and classes against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from dimforge.llm import near_duplicates as near_duplicates_module
from dimforge.llm.blocks import NO_ID
from dimforge.llm.near_duplicates import BANDS, ROWS, first_of_each, near_duplicates, numbered_shingles, signature


def shingles(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def likeness(a, b):
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


def test_signature_follows_likeness():
    r = random.Random(3)
    for size in (3, 40, 900):
        a = [f"w{r.randrange(99)}" for _ in range(size + 4)]
        b = a[: size // 2 + 2] + [f"v{r.randrange(99)}" for _ in range(size // 3 + 1)]
        one, two = (signature(numbered_shingles(np.frombuffer(" ".join(t).encode(), np.uint8)), 4096) for t in (a, b))
        assert (one == two).mean() == pytest.approx(likeness(shingles(" ".join(a)), shingles(" ".join(b))), abs=0.04)


def test_classes_match_all_pairs(spark, documents):
    r = random.Random(6)
    texts = []
    for base in range(12):
        words = [f"w{r.randrange(2000)}" for _ in range(r.choice([30, 120, 400]))]
        for _ in range(r.choice([1, 2, 25])):
            copy = list(words)
            for _ in range(r.choice([0, 0, len(words) // 100 + 1, len(words) // 8])):
                copy[r.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += ["one two", "ONE  two", "", None, "la " * 50, "la " * 49, "la " * 300]
    r.shuffle(texts)
    rows = list(enumerate(texts)) + [(None, "only here")]
    found = {row.doc_id: row.class_id for row in near_duplicates(documents(rows)).collect()}
    sets = {NO_ID if k is None else k: shingles(t) for k, t in rows}
    parent = {k: k for k in sets}

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and likeness(sets[a], sets[b]) >= 0.8:
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    assert found == {k: top(k) for k in sets}


@pytest.mark.parametrize("elements", [1 << 15, 1 << 12])
def test_edited_copies_join_their_original(spark, documents, monkeypatch, elements):
    monkeypatch.setattr(near_duplicates_module, "PART_ELEMENTS", elements)
    r = random.Random(8)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words)]
    for n in range(500):
        copy = list(words)
        for k in r.sample(range(0, 195, 6), 4):
            copy[k] = f"new{n}"
        texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    assert all(likeness(sets[0], s) >= 0.8 for s in sets) and sum(likeness(sets[1], s) < 0.8 for s in sets) > 400
    # Which texts share a band is up to chance; of those that do, no link may be missing.
    signed = np.array([signature(numbered_shingles(np.frombuffer(t.encode(), np.uint8))) for t in texts]).reshape(501, BANDS, ROWS)
    classes = np.arange(501)
    for a in range(501):
        for b in np.flatnonzero((signed == signed[a]).all(axis=2).any(axis=1)):
            if classes[a] != classes[b] and likeness(sets[a], sets[b]) >= 0.8:
                classes[np.isin(classes, [classes[a], classes[b]])] = min(classes[a], classes[b])
    assert (classes == 0).sum() >= 495
    found = {row.doc_id: row.class_id for row in near_duplicates(documents(list(enumerate(texts)))).collect()}
    assert found == dict(enumerate(classes))


def test_one_of_each_stays(spark, documents):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents([(4, text), (2, text + " more"), (7, "clean"), (8, None), (9, "")])
    kept = first_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 8, 9]
    assert first_of_each(documents([])).count() == 0


def test_rows_without_an_id_of_their_own(spark, documents):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (None, text), (None, "clean"), (None, "also clean"), (5, text + " more"), (5, "other words"), (6, "twice"), (6, "twice"), (None, "again"), (None, "again"), (None, None)]
    kept = [(r.doc_id, r.text) for r in first_of_each(documents(rows)).collect()]
    assert sorted(kept, key=str) == sorted([(1, text), (None, "clean"), (None, "also clean"), (5, "other words"), (6, "twice"), (None, "again"), (None, None)], key=str)
