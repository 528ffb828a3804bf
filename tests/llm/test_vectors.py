"""Clustering and hard negatives against plain comparisons of all vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from incidentlens.llm.centroids import clustered, nearest_centroids
from incidentlens.llm.negatives import Rows, hard_negatives, pairs_from

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, cluster string, id string, score string"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", "x", "x", "x") for i, v, label in rows], SCHEMA)


def _some_vectors(n: int, size: int, seed: int) -> list[tuple[int, list[float], int]]:
    random = np.random.default_rng(seed)
    centres = random.normal(size=(5, size))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 5] + random.normal(size=size) * 0.7], int(random.integers(0, 4))) for i in range(n)]
    return rows + [(n + i, rows[3][1], 1) for i in range(20)]  # one vector many times


ODD = [(1001, None, 1), (1002, [], 1), (1003, [1.0, None], 2), (1004, [math.nan] * 8, 2), (1005, [math.inf] * 8, 2), (1006, [1.0] * 3, 2)]


def _plain_clusters(rows, clusters, rounds):
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[v for v in vectors.values() if near(v)[1] == n] for n in range(clusters)]
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    found = {i: near(v) for i, v in vectors.items()}
    inertia = [sum(d for d, n in found.values() if n == c) for c in range(clusters)]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, n, d, inertia[n], sum(inertia), names[n]) for i, (d, n) in found.items()}


def test_clusters_equal_a_plain_k_means(spark):
    rows = _some_vectors(180, 8, 1)
    found = clustered(_table(spark, rows + ODD), clusters=6, rounds=4, size=8)
    assert {tuple(r) for r in found.collect()} == _plain_clusters(rows, 6, 4)


def test_search_by_mean_and_deviation_finds_the_nearest_centroid():
    random = np.random.default_rng(2)
    for scale in (3, 1000, 1 << 27):
        centroids, vectors = random.integers(-scale, scale, (9, 4)), random.integers(-scale, scale, (500, 4))
        centroids[5], vectors[0] = centroids[2], centroids[2]
        apart = ((vectors[:, None] - centroids) ** 2).sum(2)
        chosen, best = nearest_centroids(centroids, vectors)
        assert (chosen == apart.argmin(1)).all() and (best == apart.min(1)).all()


def test_few_and_repeated_vectors_can_be_clustered(spark):
    same = _table(spark, [(1, [0.5] * 8, 1), (1, [0.5] * 8, 1), (None, [3e38] * 8, None)])
    rows = clustered(same, size=8).collect()
    assert [(r["vec_id"], r["distance"]) for r in sorted(rows, key=lambda r: r["vec_id"] or 0)] == [(None, 0), (1, 0), (1, 0)]
    assert clustered(same.where("vec_id = 7"), size=8).count() == 0


def _plain_negatives(rows, every):
    vectors = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    out = set()
    for a in [i for i in vectors if i % every == 0]:
        label, own = vectors[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v, strict=True)), i) for i, (_, v) in vectors.items() if i != a)
        for p, positive in [(-s, i) for s, i in scored if vectors[i][0] == label][:5]:
            fits = [(-s, i) for s, i in scored if vectors[i][0] != label and 50 * p <= -100 * s <= 95 * p][:3]
            out |= {(a, positive, n, i, p, s) for n, (s, i) in enumerate(fits, 1)}
    return out


def test_hard_negatives_equal_comparing_all_rows(spark):
    rows = _some_vectors(600, 20, 3)
    odd = [(i + 2000, v, label) for i, v, label in ODD] + [(5000, [1.0] * 20, None), (None, [1.0] * 20, 1), rows[0]]
    found = hard_negatives(_table(spark, rows + odd), every=10)
    assert {tuple(r) for r in found.collect()} == _plain_negatives(rows, 10)


def test_windows_that_a_small_sample_starts_too_high_are_filled(spark, monkeypatch):
    from incidentlens.llm import negatives
    rows = _some_vectors(400, 12, 4)
    whole = negatives.first_in_windows
    monkeypatch.setattr(negatives, "first_in_windows", lambda *a: whole(*a, sample_rows=5))
    assert {tuple(r) for r in hard_negatives(_table(spark, rows), every=20).collect()} == _plain_negatives(rows, 20)


def test_pairs_above_a_threshold_are_complete():
    random = np.random.default_rng(6)
    make = lambda n: Rows(np.arange(n), np.zeros(n, np.int64), (random.normal(size=(n, 20)) * 200 * 0.8 ** np.arange(20)).astype(np.int64))
    anchors, rows = make(7), make(300)
    scores = anchors.vectors @ rows.vectors.T
    least = np.quantile(scores, 0.95, axis=1).astype(np.int64)
    a, r, score = pairs_from(anchors, rows, least)
    assert {*zip(a.tolist(), r.tolist(), strict=True)} == {*zip(*(x.tolist() for x in np.nonzero(scores >= least[:, None])), strict=True)}
    assert (score == scores[a, r]).all()


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives(_table(spark, ODD[:2])).count() == 0
    assert hard_negatives(_table(spark, _some_vectors(30, 4, 1)).where(F.col("vec_id") % 50 > 0)).count() == 0
