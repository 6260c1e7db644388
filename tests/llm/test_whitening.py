import numpy as np

from dimforge.llm.whitening import eigenvectors, whiten


def turned(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return q, (q * np.array(values)) @ q.T


def test_eigenvectors_to_double_precision():
    for values in ([9, 5, 2, 1, 0.5], [1.0] * 6, [3, 1 + 1e-9, 1, 1 - 1e-9, 1e-7, 0], [2, 2, 2, 1, 1, 0], np.linspace(8, 1, 40)):
        q, a = turned(values)
        found, x = eigenvectors((a + a.T) / 2)
        assert np.abs(found - values).max() < 1e-14 * 40
        assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-14
        assert np.abs(a @ x - x * found).max() < 1e-14 * 40
    q, a = turned([9, 5, 2, 1, 0.5])
    assert np.abs(np.abs((q * eigenvectors(a)[1]).sum(axis=0)) - 1).max() < 1e-15 * 9
    assert eigenvectors(np.zeros((2, 2)))[0].tolist() == [0, 0] and len(eigenvectors(np.zeros((0, 0)))[0]) == 0


def test_vectors_of_close_eigenvalues_are_upright():
    for seed in range(40):
        for values in ([3, 1 + 1e-9, 1, 1 - 1e-9, 1e-7, 0], [2, 2, 2, 1, 1, 0]):
            a = turned(values, seed)[1]
            found, x = eigenvectors((a + a.T) / 2)
            assert np.abs(x.T @ x - np.eye(6)).max() < 1e-14 and np.abs(a @ x - x * found).max() < 1e-14 * 40


def test_whitened_vectors_against_one_array(spark):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    # Copies, vectors with a hole or without end, and a short one.
    rows += [(1000 + i, data[0].tolist(), "x") for i in range(200)]
    rows += [(None, None, "x"), (5, [None] + [0.0] * 6, "x"), (6, [float("nan")] * 7, "x"), (7, [float("-inf")] * 7, "x"), (8, [0.5], "x"), (8, [0.5], "x")]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")).collect()
    assert len(got) == 502 and got[0].n == "x"
    x = np.floor(np.concatenate([data, [[0.5] + [0] * 6]]).astype(float) * 256)
    x = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    for r in got:
        own = np.floor(np.array((r.embedding + [0.0] * 6)[:7]) * 256)
        assert np.allclose(np.abs(r.whitened), np.abs((own - x.mean(axis=0)) @ vectors / np.sqrt(values)), atol=1e-8)
        assert r.deviation == sum((len(x) * int(a) - int(b)) ** 2 for a, b in zip(own, x.sum(axis=0)))
        assert r._n == len(x) and r.identity_error < 1e-9
        assert np.allclose(r.explained, values / np.trace(np.cov(x.T, bias=True)))


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 3.0])], "vec_id long, embedding array<double>")
    one = whiten(table.filter("vec_id < 3")).collect()
    assert [(r.whitened, r.deviation, r.explained) for r in one] == [([None, None], 0, [0.0, 0.0])] * 2
    assert sorted(abs(round(r.whitened[0], 9)) for r in whiten(table).collect()) == [1, 1, 1]
    assert {r.whitened[1] for r in whiten(table).collect()} == {None}
    assert whiten(table.limit(0)).count() == 0
    assert [r.whitened for r in whiten(spark.createDataFrame([(1, [])], table.schema)).collect()] == [[]]
