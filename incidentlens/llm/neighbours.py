"""Approximate nearest neighbours with a hierarchical k-means tree, searched best bin first."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.llm.sampling import sampled_by_key
from incidentlens.session import stored

BLOCK_ROWS = 4096


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be compared: no null, zero or non-finite vector."""
    v = F.col("embedding").cast("array<double>")
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select(F.col("vec_id").cast("long"), v.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.forall("embedding", fine) & F.exists("embedding", lambda x: x != 0)))


@dataclass
class Tree:
    """Inner nodes hold their children's centres; leaves are numbered from 0."""

    centres: list[np.ndarray]
    children: list[list[int]]  # below 0: leaf ~child
    leaves: int

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf under the nearest centre at each level."""
        out, todo = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            near = np.argmin(_squares(vectors[rows], self.centres[node]), axis=1)
            for n, child in enumerate(self.children[node]):
                if len(own := rows[near == n]):
                    if child < 0:
                        out[own] = ~child
                    else:
                        todo.append((child, own))
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, always opening the nearest bin seen so far."""
        found, queue = [], [(0.0, 0)]
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(~node)
                continue
            for distance, child in zip(_squares(query[None], self.centres[node])[0].tolist(), self.children[node], strict=True):
                heapq.heappush(queue, (distance, child))
        return found


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def grow_tree(sample: np.ndarray, branches: int = 8, leaf_rows: int = 64, rounds: int = 8, seed: int = 3) -> Tree:
    """Splits the sample by k-means again and again until a part has at most ``leaf_rows`` vectors."""
    tree, random = Tree([], [], 0), np.random.default_rng(seed)

    def split(rows: np.ndarray) -> int:
        distinct = np.unique(rows, axis=0)
        if len(rows) <= leaf_rows and tree.centres or len(distinct) < 2 and tree.centres:
            tree.leaves += 1
            return ~(tree.leaves - 1)
        centres = distinct[random.choice(len(distinct), min(branches, len(distinct)), replace=False)]
        for _ in range(rounds):
            near = np.argmin(_squares(rows, centres), axis=1)
            centres = np.stack([rows[near == n].mean(0) if (near == n).any() else centres[n] for n in range(len(centres))])
        near = np.argmin(_squares(rows, centres), axis=1)
        node = len(tree.centres)
        tree.centres.append(centres)
        tree.children.append([])
        tree.children[node] = [split(rows[near == n]) if len(distinct) > 1 else split(rows[:0]) for n in range(len(centres))]
        return node

    split(sample)
    return tree


def _nearest(queries: np.ndarray, ids: np.ndarray, points: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` nearest points other than itself, by exact distance and then id."""
    for n, query in enumerate(queries):
        distance = np.sqrt(((points - query) ** 2).sum(1))
        others = np.flatnonzero(ids != own[n])
        if len(others) > k:
            edge = np.partition(distance[others], k - 1)[k - 1]
            others = others[distance[others] <= edge]
        order = others[np.lexsort((ids[others], distance[others]))][:k]
        yield n, ids[order], distance[order]


def _top(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def calibrated_visits(tree: Tree, points: DataFrame, sample: pd.DataFrame, k: int, recall: float, queries: int = 128) -> int:
    """The fewest leaf visits that find ``recall`` of the true neighbours of some sampled vectors.

    Their true neighbours come from comparing them with every row, block by block.
    """
    asked = np.stack(sample["embedding"].to_numpy())[:queries]
    own = sample["vec_id"].to_numpy()[:queries]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                ids = frame["vec_id"].to_numpy()
                leaf = dict(zip(ids.tolist(), frame["leaf"].tolist(), strict=True))
                for n, near, distance in _nearest(asked, ids, np.stack(frame["embedding"].to_numpy()), own, k):
                    yield pd.DataFrame({"query_id": n, "vec_id": near, "score": distance, "leaf": [leaf[i] for i in near.tolist()]})

    truth = _top(points.mapInPandas(compare, "query_id long, vec_id long, score double, leaf long"), k).collect()
    order = [{leaf: n for n, leaf in enumerate(tree.visits(q, tree.leaves))} for q in asked]
    needed = np.sort([order[r["query_id"]][r["leaf"]] + 1 for r in truth])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]) if len(needed) else 1


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97, sample_rows: int = 20_000) -> DataFrame:
    """Each query's ``k`` nearest other rows found: query_id, rank, vec_id, score (Euclidean distance), visits.

    The tree is grown on at most ``sample_rows`` vectors; every row is then put
    into its leaf. Of equal vectors only the ``k + 1`` smallest ids can be an
    answer, so a vector that very many rows share adds no more rows than that.
    Leaves and the queries that visit them are cut into blocks, which meet in
    tasks of bounded size. ``recall`` is the share of true neighbours that the
    number of leaf visits is calibrated to; a query that so finds fewer than
    ``k`` rows visits all leaves.

    Rows that ``usable`` leaves out take no part, nor do vectors of another
    length than most. Rows that repeat an id with the same vector count once.
    """
    spark = vectors.sparkSession
    fine = usable(vectors)
    lengths = fine.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double, visits int")
    fine = fine.where(F.size("embedding") == lengths[0]["n"])
    asked = usable(queries).where(F.size("embedding") == lengths[0]["n"]).dropDuplicates()
    same = Window.partitionBy("embedding").orderBy("vec_id")
    points = fine.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy").dropDuplicates()
    sample = sampled_by_key(fine, "vec_id", sample_rows, F.lit(True)).toPandas()
    tree = grow_tree(np.unique(np.stack(sample["embedding"].to_numpy()), axis=0))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(leaf=tree.leaf_of(np.stack(frame["embedding"].to_numpy())))

    leaf_points = stored(points.mapInPandas(place, "vec_id long, embedding array<double>, leaf long"), "leaves")
    visits = calibrated_visits(tree, leaf_points, sample, k, recall)
    sizes = {r["leaf"]: r["count"] for r in leaf_points.groupBy("leaf").count().collect()}

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            leaves = []
            for q in frame["embedding"]:
                first = tree.visits(q, visits)
                leaves.append(first if sum(sizes.get(x, 0) for x in first) > k else list(range(tree.leaves)))
            yield frame.assign(leaf=leaves)

    routed = stored(asked.mapInPandas(route, "vec_id long, embedding array<double>, leaf array<long>")
                    .withColumn("visits", F.size("leaf")).withColumn("leaf", F.explode("leaf")), "routes")
    cuts = lambda df, name: df.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    blocks = stored(cuts(leaf_points, "point_blocks").join(cuts(routed, "query_blocks"), "leaf"), "blocks")  # a row per leaf
    own = lambda total: F.pmod(F.xxhash64("vec_id"), F.col(total)).cast("int")
    every = lambda total: F.explode(F.sequence(F.lit(0), F.col(total) - 1))
    left = (routed.join(F.broadcast(blocks), "leaf")
            .select("leaf", own("query_blocks").alias("qb"), every("point_blocks").alias("pb"), "vec_id", "embedding", "visits"))
    right = (leaf_points.join(F.broadcast(blocks), "leaf")
             .select(F.col("leaf").alias("p_leaf"), own("point_blocks").alias("p_pb"), every("query_blocks").alias("p_qb"),
                     F.col("vec_id").alias("vec_id"), F.col("embedding").alias("embedding")))

    def search(q: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(q) and len(p):
            for n, near, distance in _nearest(np.stack(q["embedding"].to_numpy()), p["vec_id"].to_numpy(),
                                              np.stack(p["embedding"].to_numpy()), q["vec_id"].to_numpy(), k):
                parts.append(pd.DataFrame({"query_id": q["vec_id"].iloc[n], "vec_id": near, "score": distance, "visits": q["visits"].iloc[n]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "visits": []})

    found = (left.groupBy("leaf", "qb", "pb").cogroup(right.groupBy("p_leaf", "p_qb", "p_pb"))
             .applyInPandas(search, "query_id long, vec_id long, score double, visits int"))
    return _top(found, k).select("query_id", "rank", "vec_id", "score", "visits")
