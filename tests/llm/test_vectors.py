"""Whitening and clustering of vectors, against numpy and brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast.llm import centroids, whitening
from formcast.llm.singular import leading
from formcast.llm.vectors import complete

CHANCE = np.random.default_rng(5)


def turned(values):
    """A matrix with the given singular values and random directions."""
    n = len(values)
    left, right = (np.linalg.qr(CHANCE.normal(size=(n, n)))[0] for _ in range(2))
    return left @ np.diag(values) @ right


MATRICES = {
    "one": np.array([[3.0]]), "two": turned([2, 1]), "any": CHANCE.normal(size=(40, 40)), "equal": np.eye(10),
    "equal and turned": turned([1.0] * 12), "in groups": turned([3.0, 3, 3, 2, 2, 1, 1, 1, 1, 0.5]),
    "nearly equal": turned(1 + 1e-12 * np.arange(10)), "from large to small": turned(10.0 ** -np.arange(12)),
    "two directions": turned([5.0, 4, 0, 0, 0, 0]), "still dimensions": np.diag([1.0, 0, 2, 0, 3, 0]), "nothing": np.zeros((5, 5)),
    "close pairs": np.diag(np.abs(np.arange(-20.0, 21))) + np.diag(np.ones(40), 1),
}


@pytest.mark.parametrize("name", MATRICES)
def test_leading_directions_match_numpy(name):
    matrix = MATRICES[name]
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    rank = min(8, int((expected > 1e-20 * max(expected[0], 1e-300)).sum()))
    values, vectors = leading(matrix, 8)
    assert len(vectors) == rank
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-15 * expected[0])
    assert np.allclose(vectors @ vectors.T, np.eye(rank), atol=1e-12)
    assert np.allclose(vectors @ matrix.T @ matrix, values[:rank, None] * vectors, atol=1e-12 * max(expected[0], 1))


ODD = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None] + [0.0] * 4), (904, [math.nan] + [0.0] * 5),
       (905, [math.inf] + [0.0] * 5)]


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors of six numbers: some equal, one without an id, some given twice, some to be left out."""
    rows = [(k, (CHANCE.normal(size=6) * [9, 5, 3, 1, 1, 1]).round(2).tolist()) for k in range(300)]
    rows += [(None, [0.5] * 6), rows[3], rows[3], (400, rows[4][1]), *ODD]
    return rows, spark.createDataFrame([(i, v, 1, "x", 2.0) for i, v in rows],
                                       "number long, v array<double>, id int, vector string, cluster double").repartition(5)


def kept(rows, scale, offset=0):
    good = [(i, v) for i, v in rows if v and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    return [i for i, _ in good], np.floor(scale * np.array([v for _, v in good])).astype(np.int64) + offset


def test_only_complete_vectors_count(vectors):
    rows, df = vectors
    assert df.where(complete(F.col("v"), 6)).count() == len(rows) - len(ODD)


def test_whitened_vectors_match_numpy(vectors):
    rows, df = vectors
    ids, x = kept(rows, 64.0, 100_000)
    got = whitening.whitened(df, "number", "v", dims=6, components=4, scale=64.0, offset=100_000).collect()
    apart = len(x) * x - x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = apart / len(x) @ directions[:, :1:-1] / np.sqrt(values[:1:-1])
    order = {(i, d): tuple(w) for i, d, w in zip(ids, (apart ** 2).sum(1).tolist(), expected)}
    signs = np.sign(sum(np.array(r.whitened) * order[r.id, r.deviation] for r in got))
    assert len(got) == len(ids)
    for r in got:
        assert np.allclose(np.array(r.whitened) * signs, order[r.id, r.deviation], atol=1e-9)
    assert np.allclose(got[0].explained, values[:1:-1] / values.sum()) and got[0].identity_error < 1e-10


def test_whitening_without_variance(vectors):
    _, df = vectors
    assert whitening.whitened(df.limit(0), "number", "v", dims=6).count() == 0
    same = whitening.whitened(df.where("number = 3"), "number", "v", dims=6).collect()
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in same] == [(3, 0, [], None)] * 3


def test_squares_that_pass_64_bits_are_null():
    assert whitening.squares(np.array([[3, 4], [2 ** 32, 0]])).to_pylist() == [25, None]


def test_clusters_match_brute_force(vectors):
    rows, df = vectors
    ids, x = kept(rows, 8.0)
    first = sorted(range(len(ids)), key=lambda k: (ids[k] is None, -(ids[k] or 0), rows[k][1]))[:7]
    centres = x[first].copy()
    for turn in range(4):
        distance = ((x[:, None] - centres) ** 2).sum(2)
        cluster = distance.argmin(1)
        for at in set(cluster) if turn < 3 else ():
            centres[at] = x[cluster == at].sum(0) // (cluster == at).sum()
    found, got, totals = centroids.clustered(df, "number", "v", -F.col("number"), dims=6, clusters=7, scale=8.0)
    assert (got == centres).all()
    expected = list(zip(ids, cluster.tolist(), distance.min(1).tolist()))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert totals == {at: ((cluster == at).sum(), distance.min(1)[cluster == at].sum()) for at in set(cluster)}


def test_clusters_of_few_vectors(vectors):
    _, df = vectors
    none, _, totals = centroids.clustered(df.limit(0), "number", "v", F.col("number"), dims=6)
    assert none.count() == 0 and totals == {}
    found, centres, _ = centroids.clustered(df.where("number = 3"), "number", "v", F.col("number"), dims=6)
    assert len(centres) == 3 and [(r.cluster, r.distance) for r in found.collect()] == [(0, 0)] * 3
