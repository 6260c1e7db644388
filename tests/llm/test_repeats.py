"""Repeated passages against a plain search over all texts."""

import random

import numpy as np
import pytest

import dimforge.llm.blocks as blocks
from dimforge.llm import repeats
from dimforge.llm.byte_dedup import remove_repeated_bytes, without_repeated_bytes
from dimforge.llm.windows import anchor_runs, byte_numbers
from dimforge.llm.word_dedup import remove_repeated_words


def covered(rows, length):
    """Per row, which symbols a window that starts in a row with a smaller key covers."""
    first = {}
    for key, symbols in rows:
        for i in range(len(symbols) - length + 1):
            w = tuple(symbols[i : i + length])
            first[w] = min(first.get(w, key), key)
    out = []
    for key, symbols in rows:
        mark = [False] * len(symbols)
        for i in range(len(symbols) - length + 1):
            if first[tuple(symbols[i : i + length])] < key:
                mark[i : i + length] = [True] * length
        out.append(mark)
    return out


def corpus(seed=5):
    """Texts with shared passages, edited copies, inner repeats and odd rows."""
    r = random.Random(seed)
    words = [f"w{i}é" for i in range(60)]
    say = lambda n: [r.choice(words) for _ in range(n)]
    passages = [say(40) for _ in range(4)]
    rows = []
    for i in range(60):
        text = say(r.randrange(0, 60))
        for _ in range(r.randrange(0, 3)):
            p = r.choice(passages)
            a = r.randrange(0, 20)
            text = text + p[a : a + r.randrange(5, 40)] + say(r.randrange(0, 8))
        rows.append((r.randrange(0, 200), r.choice([" ", "\n", "  "]).join(text)))
    rows += [(300 + i, rows[3][1]) for i in range(20)]
    rows += [(400, "ha " * 200), (401, "ha " * 150), (402, None), (403, ""), (None, rows[3][1]), rows[5], rows[5]]
    return rows


@pytest.mark.parametrize("split", [False, True])
def test_bytes_match_plain_search(spark, documents, monkeypatch, split):
    if split:  # many blocks, and passages common enough to need several copies of a shard
        monkeypatch.setattr(repeats, "BLOCKS_PER_COPY", 2)
        monkeypatch.setattr(repeats, "block_count", lambda *a: 7)
    rows = corpus()
    keyed = [(blocks.NO_ID if k is None else k, (t or "").encode()) for k, t in rows]
    want = sorted(
        (k, len(t), sum(c), bytes(b for b, gone in zip(t, c) if not gone)) for (k, t), c in zip(keyed, covered(keyed, 50))
    )
    got = remove_repeated_bytes(documents(rows)).collect()
    assert sorted((blocks.NO_ID if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == want
    assert all((r.n_spans > 0) == (r.n_removed > 0) for r in got)


@pytest.mark.parametrize("split", [False, True])
def test_words_match_plain_search(spark, documents, monkeypatch, split):
    if split:
        monkeypatch.setattr(repeats, "BLOCKS_PER_COPY", 2)
        monkeypatch.setattr(repeats, "block_count", lambda *a: 7)
    rows = corpus(8)
    keyed = [(blocks.NO_ID if k is None else k, (t or "").split()) for k, t in rows]
    want = sorted((k, len(t), sum(c), " ".join(w for w, gone in zip(t, c) if not gone)) for (k, t), c in zip(keyed, covered(keyed, 12)))
    got = remove_repeated_words(documents(rows), length=12).collect()
    assert sorted((blocks.NO_ID if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == want


def test_clashing_columns_and_empty_table(spark, documents):
    docs = documents([(1, "a" * 60), (2, "a" * 70)]).selectExpr("*", "1 AS block", "'x' AS kept", "2 AS row")
    got = {r.doc_id: r for r in remove_repeated_bytes(docs).collect()}
    assert (got[2].n_removed, got[2].kept, bytes(got[2]["_kept"]), got[1].n_removed) == (70, "x", b"", 0)
    assert remove_repeated_bytes(documents([])).count() == 0
    assert remove_repeated_words(documents([])).count() == 0


def test_cut_text_stays_valid(spark, documents):
    shared = "é" * 30
    docs = documents([(1, "x" + shared), (2, "ab" + shared + "cd"), (3, "clean")])
    got = {r.doc_id: r for r in without_repeated_bytes(docs).collect()}
    assert got[2].text == "abcd" and got[2].n_chars == 4
    assert got[3].text == "clean" and got[1].text == "x" + shared
    # The two accented letters differ in their first byte only; what is left of the second one goes too.
    docs = documents([(1, "ĩ" + "z" * 60), (2, "a é" + "z" * 60 + "b")])
    assert [r.text for r in without_repeated_bytes(docs).orderBy("doc_id").collect()] == ["ĩ" + "z" * 60, "a b"]


def test_replacement_characters_outside_a_cut_stay(spark, documents):
    # Broken characters as crawled texts have them, made up for this test.
    docs = documents([(1, "z" * 60), (2, "a\ufffdb" + "z" * 60 + "\ufffd")])
    assert [r.text for r in without_repeated_bytes(docs).orderBy("doc_id").collect()] == ["z" * 60, "a\ufffdb\ufffd"]


def test_ranges_of_anchors_are_equally_full():
    text = np.random.default_rng(3).integers(97, 123, 200_000)
    anchors, _ = anchor_runs(byte_numbers()[text], 50, 25)
    sizes = np.bincount((anchors >> np.uint64(60)).astype(int), minlength=16)
    assert sizes.max() < 1.2 * sizes.mean()
