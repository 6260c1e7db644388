"""Licence, toxicity, quality, benchmark and fingerprint operators on small rows.

All texts, insults included, are made up for the tests.
"""

import random
import re

import numpy as np
import pytest

from dimforge.llm.decontamination import find_passages, without_passages
from dimforge.llm.fingerprints import edit_report, fingerprint, likeness, units
from dimforge.llm.licences import evaluate, scan, scan_licences
from dimforge.llm.quality import score_quality
from dimforge.llm.toxicity import score_toxicity

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_licence_expressions():
    assert evaluate("MIT OR Apache-2.0 AND GPL-2.0") == ({"mit", "apache", "gpl"}, 0.95)
    assert evaluate("(MIT OR Apache-2.0) AND GPL-2.0-only -->") == ({"mit", "apache", "gpl"}, 0.3)
    assert evaluate("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl"}, 0.65)
    assert evaluate("((MIT") == ({"mit"}, 0.95)
    assert evaluate("MIT OR") == ({"mit"}, 0.95)
    assert evaluate("or") is None


def test_licence_scan(spark, documents):
    rows = [(1, "Under the MIT-License. É CC BY, cc by"), (2, None), (3, ""), (4, "x\n# SPDX-License-Identifier: BSD-3-Clause OR MIT\nmit licenses"), (1, "gnu general public license " * 900)]
    got = sorted(scan_licences(documents(rows)).collect(), key=lambda r: (r.doc_id, r.n_words))
    found = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got]
    assert found == [
        (1, 9, 3, 2, 7, "cc-by,mit", "cc-by,mit"), (1, 3600, 900, 0, 3596, "gpl", "gpl"), (2, 0, 0, None, None, "", ""),
        (3, 0, 0, None, None, "", ""), (4, 11, 0, None, None, "", "bsd,mit"),
    ]
    assert scan_licences(documents([])).count() == 0


def test_licence_places_in_a_long_text():
    notice = "cc by apache license gnu general public license so "
    found = scan(notice * 40_000)
    assert found[:4] == (360_000, 120_000, 0, 359_995)
    r = random.Random(7)
    words = [r.choice("cc by mit license apache gnu general public".split()) for _ in range(3_000)]
    starts = [i for i in range(len(words)) for phrase in ("gnu general public license", "apache license", "cc by", "mit license") if words[i : i + len(phrase.split())] == phrase.split()]
    assert scan(" ".join(words))[1:4] == (len(starts), min(starts), max(starts))


def test_toxicity_and_quality_on_held_out_texts(spark, documents):
    r = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words = [f"w{r.randrange(400)}" for _ in range(r.randrange(5, 80))]
        toxic, good = i % 5 == 0, i % 4 != 0
        if toxic:
            words[r.randrange(len(words))] = r.choice(["idiot", "grobnar", "grobnik"])
        rows.append((i, " ".join(words) if good else " ".join(w + "$$$" for w in words)))
        labels.append((i, int(good), int(toxic)))
    rows += [(1000, None), (1001, ""), (None, "w1 w2")]
    marks = spark.createDataFrame([*labels, (3, None, None)], "doc_id long, quality int, toxic int")
    docs = documents(rows)
    learn = docs["doc_id"] % 3 != 0
    toxic = {x.doc_id: x for x in score_toxicity(docs, marks, learn=learn).collect()}
    good = {x.doc_id: x for x in score_quality(docs, marks, learn=learn).collect()}
    assert len(toxic) == len(good) == len(rows)
    out = [x for x in labels if x[0] % 3 == 0]
    assert sum(toxic[i].predicted == t for i, _, t in out) / len(out) > 0.97
    assert sum(good[i].predicted == q for i, q, _ in out) / len(out) > 0.97
    assert toxic[1000].score == toxic[1001].score < 0.5
    none = marks.filter("false")
    assert {x.predicted for x in score_toxicity(docs, none).collect()} == {0}
    assert {x.score for x in score_quality(docs, none).collect()} == {0.5}


@pytest.mark.parametrize("size", [3, 10])
def test_passages_match_plain_search(spark, documents, size):
    r = random.Random(size)
    say = lambda n: [f"t{r.randrange(12)}" for _ in range(n)]
    items = [("a", " ".join(say(20))), ("b", "T1, t2"), ("c", None), ("d", ""), (None, "t3 t4 t5 t6"), ("e", "É t1")]
    rows = [(i, " ".join([*say(r.randrange(0, 30)), *items[0][1].split()[r.randrange(9) :], *say(3)])) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "é t1"), rows[0], (53, "T1 " * 500 + "t2")]
    windows = []
    for name, text in items:
        words = terms(text)
        windows += [(name, words[a : a + size]) for a in range(max(1, len(words) - size + 1)) if words]
    want = []
    for key, text in rows:
        words, hit, names = terms(text), set(), set()
        for name, window in windows:
            for a in range(len(words) - len(window) + 1):
                if words[a : a + len(window)] == window:
                    hit |= set(range(a, a + len(window)))
                    names |= {name} - {None}
        want.append((key, len(words), len(hit), sorted(names)))
    table = spark.createDataFrame(items, "item_id string, text string")
    got = [(x.doc_id, x.n_words, x.n_hit, x["items"]) for x in find_passages(documents(rows), table, size).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_documents_with_passages_go(spark, documents):
    passage = " ".join(f"q{i}" for i in range(12))
    table = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents([(1, "clean"), (2, f"so {passage} it"), (3, None)])
    assert sorted(r.doc_id for r in without_passages(docs, table).collect()) == [1, 3]
    assert without_passages(docs, table.filter("false")).count() == 3


@pytest.mark.parametrize("ranges", [1, 4])
def test_edited_texts(spark, documents, monkeypatch, ranges):
    import dimforge.llm.fingerprints as fingerprints

    monkeypatch.setattr(fingerprints, "block_count", lambda *a: ranges)
    r = random.Random(9)
    rows = [(3 * i, " ".join(f"é{r.randrange(5000)}" for _ in range(r.choice([0, 1, 7, 200])))) for i in range(30)]
    rows += [(1, None), (2, "same text here"), (4, "same text here")]
    r.shuffle(rows)
    got = {x.doc_id: x for x in edit_report(documents(rows)).collect()}
    ordered = sorted((k, t or "") for k, t in rows)
    for (key, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        assert (got[key].n_chars, got[key].edited) == (len(text), text[: len(text) - half] + after[:half])
        assert len(text) < 500 or 0 < got[key].near_edited < 1
        assert got[key].near_next == (1 if text.split() == after.split() else pytest.approx(0, abs=0.1))
    assert got[2].fingerprint == got[4].fingerprint
    assert edit_report(documents([])).count() == 0


def test_fingerprints_of_text_without_blanks():
    r = random.Random(3)
    say = lambda n: "".join(chr(r.randrange(0x4E00, 0x5600)) for _ in range(n))
    prints = lambda text: fingerprint(np.frombuffer(text.encode(), np.uint8))
    text = say(3000)
    assert likeness(prints(text), prints(text[:1500] + "x" + text[1501:])) > 0.9
    assert likeness(prints(text), prints(say(3000))) < 0.1
    mixed = "one " + "é𝄞a中" * 20 + " two"
    body = mixed.encode()
    assert [body[a:b].decode() for a, b in zip(*units(np.frombuffer(body, np.uint8)))] == ["one", *"é𝄞a中" * 20, "two"]
