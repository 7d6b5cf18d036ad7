"""Whitening against numpy's eigenvectors, on small made-up vectors."""

import numpy as np
import pytest

from mapextract.llm import queries, whitening

NAN = float("nan")


@pytest.fixture(scope="module")
def made_up():
    """Ids and vectors of made-up numbers: correlated, repeated, and some that can't be used."""
    random = np.random.default_rng(5)
    rows = (random.normal(size=(400, 6)) @ random.normal(size=(6, 20)) + random.normal(size=(400, 20)) * 0.2).astype("f4")
    good = [(i, [float(c) for c in row]) for i, row in enumerate(rows)]
    good += [(1000 + i, good[7][1]) for i in range(200)] + [(None, good[3][1]), (3, good[3][1])]
    bad = [(2000, None), (2001, [None] + good[0][1][1:]), (2002, [NAN] + good[0][1][1:]), (2003, [float("-inf")] * 20),
           (2004, []), (2005, [1.0, 2.0])]
    return good, bad


def test_whitened_embeddings_equal_numpys(spark, made_up, tmp_path):
    good, bad = made_up
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in good + bad], "vec_id LONG, embedding ARRAY<FLOAT>, n INT, x STRING")
    frame.repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(rows) == 16 * len(good)

    x = np.floor(64 * np.array([v for _, v in good])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov((fit - total / n).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert {r["n"] for r in rows} == {n}
    exact = {i: sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, total)) for (i, _), row in zip(good, x)}
    assert all(r["deviation"] == exact[r["vec_id"]] for r in rows)
    (error,) = {r["identity_error"] for r in rows}
    assert error < 1e-9
    for k in range(16):
        (explained,) = {r["explained"] for r in rows if r["component"] == k + 1}
        assert explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        plain = {i: v for (i, _), v in zip(good, (x - total / n) @ vectors[:, k] / np.sqrt(values[k]))}
        got = {r["vec_id"]: r["whitened"] for r in rows if r["component"] == k + 1}
        sign = np.sign(got[0] * plain[0])
        assert all(got[i] == pytest.approx(sign * plain[i], abs=1e-7) for i in plain)


def test_components_end_where_the_vectors_do_not_vary(spark):
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], "vec_id LONG, embedding ARRAY<DOUBLE>")
    fit, error = whitening.fit_whitening(whitening.in_steps(flat))
    assert len(fit.explained) == 1 and fit.explained[0] == pytest.approx(1) and error < 1e-9
    assert whitening.fit_whitening(whitening.in_steps(flat.where("vec_id = 4"))) is None
    assert whitening.fit_whitening(whitening.in_steps(flat.where("false"))) is None


def test_factor_and_rotation_keep_the_scatter():
    random = np.random.default_rng(2)
    for rank, size in ((7, 7), (3, 12), (1, 4), (33, 33)):
        half = random.normal(size=(size, rank)) * 10.0 ** random.integers(-3, 3, rank)
        scatter = half @ half.T
        factor = whitening.pivoted_cholesky(scatter)
        assert factor.shape[1] == rank and np.allclose(factor @ factor.T, scatter, atol=1e-9 * scatter.max())
        values, units = whitening.principal_components(scatter)
        assert np.allclose(units.T @ units, np.eye(rank), atol=1e-9)
        assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1][:rank], rtol=1e-6, atol=1e-12 * scatter.max())


def test_very_large_entries_keep_exact_deviations(spark):
    vectors = whitening.in_steps(spark.createDataFrame([(i, [10.0**i, -1.0]) for i in range(12)], "vec_id LONG, embedding ARRAY<DOUBLE>"))
    fit, _ = whitening.fit_whitening(vectors)
    x = {r["id"]: r["x"] for r in vectors.collect()}
    exact = {i: sum((12 * c - s) ** 2 for c, s in zip(row, map(sum, zip(*x.values())))) for i, row in x.items()}
    assert {r["id"]: int(r["deviation"]) for r in whitening.apply_whitening(vectors, fit).collect()} == exact
