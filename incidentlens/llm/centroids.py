"""Exact k-means over whole-number vectors, with equal-average equal-variance search for the nearest centroid.

For vectors of ``n`` components, the squared distance is at least ``n`` times
the squared difference of their means plus the squared difference of their
deviations. Centroids are sorted by mean and tried outwards from a vector's
own mean; the search ends once the means alone are too far apart, and skips
centroids whose deviation rules them out. The rest are compared in 64-bit
integers, so results are the same however the rows are split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.vectors import matrix, whole_vectors
from incidentlens.session import stored

LARGEST = 1 << 27
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def nearest_centroids(centroids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, of equal ones the first, and the squared distance to it."""
    size = vectors.shape[1]
    order = np.argsort(centroids.sum(1), kind="stable")
    totals, c_totals = vectors.sum(1), centroids.sum(1)[order]
    squares, c_squares = (vectors * vectors).sum(1), (centroids * centroids).sum(1)[order]
    spread = lambda squares, totals: np.sqrt(np.maximum(0, squares - totals.astype(np.float64) ** 2 / size))
    deviation, c_deviation = spread(squares, totals), spread(c_squares, c_totals)
    slack = 1e-7 * (squares + c_squares.max()) + 1e-3  # more than the bounds below can be off by rounding
    right = np.searchsorted(c_totals, totals)
    left = right - 1
    best, chosen = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), np.int64)
    rows = np.arange(len(vectors))
    while len(rows):
        to_left = np.where(left[rows] >= 0, totals[rows] - c_totals[left[rows]], np.inf)
        to_right = np.where(right[rows] < len(order), c_totals[np.minimum(right[rows], len(order) - 1)] - totals[rows], np.inf)
        apart = np.minimum(to_left, to_right) ** 2 / size
        near = (apart < np.inf) & (apart <= best[rows] + slack[rows])
        rows, apart, leftward = rows[near], apart[near], (to_left <= to_right)[near]
        at = np.where(leftward, left[rows], right[rows])
        left[rows] -= leftward
        right[rows] += ~leftward
        open_ = apart + (deviation[rows] - c_deviation[at]) ** 2 <= best[rows] + slack[rows]
        tried, number = rows[open_], order[at[open_]]
        apart = ((vectors[tried] - centroids[number]) ** 2).sum(1)
        better = (apart < best[tried]) | (apart == best[tried]) & (number < chosen[tried])
        best[tried[better]], chosen[tried[better]] = apart[better], number[better]
    return chosen, best


def _assigned(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance = nearest_centroids(centroids, matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])
    return points.select("vec_id", "vector").mapInArrow(rows, "vec_id long, cluster int, distance long")


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round. Every task adds up its own vectors first."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if len(batch):
                vectors = matrix(batch.column(0))
                cluster, _ = nearest_centroids(centroids, vectors)
                for c in np.unique(cluster):
                    totals[c] += [*vectors[cluster == c].sum(0), (cluster == c).sum()]
        used = np.flatnonzero(totals[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(list(totals[used]), pa.list_(pa.int64()))],
                                         ["cluster", "totals"])

    parts = points.select("vector").mapInArrow(sums, "cluster int, totals array<long>")
    rows = (parts.select("cluster", F.posexplode("totals").alias("place", "total"))
            .groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect())  # one number per component
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for r in rows:
        totals[r["cluster"], r["place"]] = r["total"]
    used = totals[:, -1] > 0
    moved = centroids.copy()
    moved[used] = totals[used, :-1] // totals[used, -1:]
    return moved


def clustered(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """One row per vector with its cluster, the squared distance to its centroid, and what the clusters add up to.

    Only vectors of ``size`` components take part, none of them null or not
    finite; each component becomes a whole number of 1/``scale``. The first
    centroids are the vectors whose ``seed`` and vec_id hash lowest. A round
    moves every centroid to the rounded-down mean of its vectors; one without
    vectors stays. Rows that repeat an id or a vector count like any other, and
    a row without an id is only chosen as a first centroid if others are too
    few. With fewer vectors than ``clusters`` each is a centroid of its own;
    an empty table gives no rows.
    """
    spark = vectors.sparkSession
    points = stored(whole_vectors(vectors.where(F.size("embedding") == size), scale, LARGEST), "points")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r["vector"] for r in first], np.int64)
    for _ in range(rounds):
        before, centroids = centroids, _moved(points, centroids)
        if (before == centroids).all():
            break
    members = stored(_assigned(points, centroids), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, own, sum(inertia.values()), names[c]) for c, own in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(about), "cluster").select(*[part.split()[0] for part in RESULT.split(", ")])
