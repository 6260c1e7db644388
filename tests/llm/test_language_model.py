"""Base scores against plain counts, gradients against differences, and the model on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm import language_model
from dimforge.llm.language_model import score_texts
from dimforge.llm.recurrent import GatedNetwork


def texts(n=400, seed=1):
    r = random.Random(seed)
    by_kind = [[r.choice("abcdef") + r.choice(["ing", "tion"]) for _ in range(40)], [r.choice("uvwxyz") + r.choice(["eaux", "ment"]) for _ in range(40)]]
    return [" ".join(r.choice(by_kind[i % 2]) for _ in range(r.randrange(5, 60))) for i in range(n)]


@pytest.mark.parametrize("blocks", [1, 5])
def test_scores(spark, documents, monkeypatch, blocks):
    monkeypatch.setattr(language_model, "block_count", lambda *a: blocks)
    rows = list(enumerate(texts())) + [(1000, None), (1001, ""), (1002, "ÀB Ab\x0bzz"), (1003, "ab " * 3000), (None, "ab")]
    got = score_texts(documents(rows), F.col("doc_id") % 10 == 0).collect()
    tokens = {k: [*"".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").split(), None] for k, t in rows}
    seen = Counter(w for k, ws in tokens.items() if k is None or k % 10 for w in ws)
    n, v = sum(seen.values()), len(seen)
    assert len(got) == len(rows)
    for r in got:
        ws = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in seen for w in ws), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws))
        assert r.score < 0
    out = [r for r in got if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out) + 0.2 * sum(r.n_tokens for r in out)


def test_long_texts_are_learned(spark, documents, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_WORDS", 40_000)
    parts = texts(2)
    r = random.Random(2)
    rows = [(k, " ".join(r.choices(parts[k % 2].split(), k=4_000))) for k in range(90)]
    assert min(len(t) for _, t in rows) > 16_384
    got = [r for r in score_texts(documents(rows), F.col("doc_id") >= 80).collect() if r.held_out]
    assert sum(r.score for r in got) > sum(r.base_score for r in got) + 0.2 * sum(r.n_tokens for r in got)


def test_chances_add_up_to_one():
    network = GatedNetwork([1, 3, 1], 4)
    network.fit([np.array([1, 2, 3, 0]), np.array([4, 4, 0])], updates=30)
    start = network.log_likelihoods([np.array([2, 1])])[0]
    after = [network.log_likelihoods([np.array([2, 1, k])])[0] - start for k in range(5)]
    assert sum(map(math.exp, after)) == pytest.approx(1, abs=1e-5)


def test_gradient():
    network = GatedNetwork([1, 2, 1], 3, seed=2)
    r = np.random.default_rng(3)
    network.weights = {k: v + r.standard_normal(v.shape) * 0.2 for k, v in network.weights.items()}
    rows = np.array([[4, 1, 2, 0, 4, 3], [4, 2, 2, 1, 3, 0]]).T
    zero = np.zeros((2, 3))

    def loss():
        lanes = [[1, 2, 0], [3], [2, 2, 1, 3, 0]]
        return -network.log_likelihoods([np.array(x) for x in lanes]).sum() / 9

    _, slopes = network._window(rows, zero)
    for name, w in network.weights.items():
        for at in [(0,) * w.ndim, tuple(s - 1 for s in w.shape), tuple(s // 2 for s in w.shape)]:
            old = w[at]
            w[at] = old + 1e-3
            up = loss()
            w[at] = old - 1e-3
            down = loss()
            w[at] = old
            assert slopes[name][at] == pytest.approx((up - down) / 2e-3, abs=2e-5)


def test_empty_table(spark, documents):
    assert score_texts(documents([]), F.col("doc_id") % 10 == 0).count() == 0


def test_word_within_a_class_depends_on_the_words_before():
    network = GatedNetwork([1, 2, 2], 6)
    # The second word of each class follows only the second word of the other.
    first, second = np.array([1, 3] * 6 + [0]), np.array([4, 2] * 6 + [0])
    network.fit([first, second] * 50, updates=400)
    same, other = network.log_likelihoods([np.array([1, 3, 1, 3]), np.array([1, 3, 2, 3])])
    assert same > other + 1
