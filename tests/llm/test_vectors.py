"""Whitening and clustering against plain numpy on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from crashkit.llm import clustering, whitening

SCHEMA = "vec_id long, embedding array<float>, cluster int, x string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(6, 6)) * 0.2
    rows = [(i, (rng.normal(size=6) @ mixed).astype(np.float32).tolist(), 1, "x") for i in range(300)]
    rows += [(7, rows[7][1], 1, "x"), (None, rows[3][1], 1, "x"), (400, None, 1, "x"), (401, [], 1, "x")]
    return rows + [(402, [float("nan")] * 6, 1, "x"), (403, [None] * 6, 1, "x"), (404, [float("inf")] * 6, 1, "x"), (405, [0.5] * 3, 1, "x")]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _usable(rows, shift):
    kept = [r for r in rows if r[1] and len(r[1]) == 6 and None not in r[1] and np.isfinite(r[1]).all()]
    return [r[0] for r in kept], np.array([[int(np.floor(1024 * float(c))) + shift for c in r[1]] for r in kept])


def test_components_are_those_of_the_covariance():
    rng = np.random.default_rng(0)
    for n, rank in ((1, 1), (7, 7), (12, 5), (64, 64)):
        half = rng.normal(size=(n, rank)) * np.logspace(0, -4, rank)
        covariance = half @ half.T
        values, directions = whitening.principal_components(covariance)
        assert len(values) == rank
        assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][:rank], rtol=1e-6, atol=1e-16 * n)
        assert np.allclose(directions.T @ directions, np.eye(rank), atol=1e-12)
        assert np.allclose(covariance @ directions, directions * values, atol=1e-13 * n)
    assert len(whitening.principal_components(np.zeros((3, 3)))[0]) == 0


def test_whitened_vectors(vectors, rows):
    ids, x = _usable(rows, 100_000)
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    want = (x - sums / n) @ directions / np.sqrt(values)
    found = whitening.whiten(vectors, components=4).collect()
    assert len(found) == n and {r["n"] for r in found} == {n}
    by_deviation = {int(((n * v - sums) ** 2).sum()): w for v, w in zip(x, want)}
    signs = None
    for r in found:
        w = by_deviation[int(r["deviation"])]
        signs = np.sign(w * r["whitened"]) if signs is None else signs
        assert np.allclose(signs * r["whitened"], w, atol=1e-9)
        assert np.allclose(r["explained"], values / np.trace(covariance), rtol=1e-9)
        assert 0 <= r["identity_error"] < 1e-9


def test_whitening_without_variance(spark, vectors):
    same = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.25], 0, ""), (2, [0.5, 0.25], 0, "")], SCHEMA)).collect()
    assert [(r["deviation"], r["whitened"]) for r in same] == [(0, []), (0, [])]
    line = whitening.whiten(spark.createDataFrame([(i, [i / 8, i / 4], 0, "") for i in range(5)], SCHEMA)).collect()
    assert {len(r["whitened"]) for r in line} == {1}
    assert whitening.whiten(vectors.limit(0)).count() == 0


def test_large_entries_stay_exact(spark):
    rows = [(i, [float(v) for v in (2**39 - i * 7**9, i * i)], 0, "") for i in range(6)]
    x = [[int(np.float32(c)) * 1024 + 100_000 for c in r[1]] for r in rows]
    sums = [sum(v) for v in zip(*x)]
    found = {r["vec_id"]: int(r["deviation"]) for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: sum((6 * e - s) ** 2 for e, s in zip(v, sums)) for i, v in enumerate(x)}


def test_tree_finds_the_nearest_and_the_lower_number_on_ties():
    rng = np.random.default_rng(1)
    for k, spread in ((1, 5), (8, 3), (60, 4), (60, 1000)):
        centroids = rng.integers(-spread, spread, (k, 3))
        vectors = rng.integers(-spread, spread, (500, 3))
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        number, distance = clustering.VantageTree(centroids).nearest(vectors)
        assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_clusters_equal_brute_force(vectors, rows):
    ids, x = _usable(rows, 0)
    keys = [(i is None, hashlib.sha256(f"3:{i}".encode()).hexdigest(), v.tolist()) for i, v in zip(ids, x)]
    centroids = x[sorted(range(len(x)), key=keys.__getitem__)[:5]].copy()
    for at in range(5):
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for c in set(nearest) if at < 4 else ():
            centroids[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    least = distances.min(axis=1)
    want = sorted(
        (str(i), int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for i, c, d in zip(ids, nearest, least)
    )
    found = clustering.cluster_vectors(vectors, clusters=5, rounds=4, dims=6).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == want


def test_few_vectors_and_none(vectors):
    assert clustering.cluster_vectors(vectors.where("vec_id in (1, 2)"), dims=6).select("cluster").distinct().count() == 2
    assert clustering.cluster_vectors(vectors, dims=5).count() == 0
