"""Connected components of a large set of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.session import stored


GROUP_LINKS = "pivot long, a long, b long"


def _unite(root: dict[int, int], left: list[int], right: list[int]) -> dict[int, int]:
    """Adds links to ``root``, which leads every node to a smaller one of its component, or to itself."""
    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for x, y in zip(left, right, strict=True):
        low, high = sorted((top(x), top(y)))
        root[high] = low
    return root


def _tree_links(root: dict[int, int]) -> np.ndarray:
    return np.array([(x, up) for x, up in root.items() if up != x], np.int64).reshape(-1, 2)


def forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Few pairs with the same components as the given ones."""
    return _tree_links(_unite({}, left.tolist(), right.tolist()))


def group_links(pivot: int, links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(links), pivot)), pa.array(links[:, 0]), pa.array(links[:, 1])], ["pivot", "a", "b"])


def thinned(links: DataFrame) -> DataFrame:
    """At most one link per node and group with the same components, from links (pivot, a, b) found in groups.

    Blocks of a large group each report links of their own, many more than its
    nodes. They stream through one task for each group, which holds only the nodes.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, root, done = None, {}, []
        for batch in batches:
            marks, a, b = (c.to_numpy() for c in batch.columns)
            for part in np.split(np.arange(len(marks)), np.flatnonzero(np.diff(marks)) + 1):
                if len(part):
                    if marks[part[0]] != pivot:
                        done.append(_tree_links(root))
                        pivot, root = marks[part[0]], {}
                    _unite(root, a[part].tolist(), b[part].tolist())
            kept = np.concatenate([*done, np.zeros((0, 2), np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(kept[:, 0]), pa.array(kept[:, 1])], ["a", "b"])
            done = []
        kept = _tree_links(root)
        yield pa.RecordBatch.from_arrays([pa.array(kept[:, 0]), pa.array(kept[:, 1])], ["a", "b"])

    return links.repartition("pivot").sortWithinPartitions("pivot").mapInArrow(merge, "a long, b long")


def gathered(links: DataFrame) -> DataFrame:
    """Links (a, b) with the same components, b the smaller: the smaller neighbours of a node are linked to the smallest of them.

    Nodes that many groups have linked to as many leaders keep one link each,
    and the leaders, which are few, are linked among themselves.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    near = down.withColumn("low", F.min("b").over(Window.partitionBy("a")))
    return (near.select(F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
            .where("a != b").distinct())


def connected(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it reaches) for every node of ``links`` (a, b).

    Each round gives a node the smallest label among its neighbours and then
    the label of that label, which halves the distances left. Every round is
    written to the shared work folder.
    """
    few = stored(gathered(links), "links")
    both = few.union(few.select("b", "a"))
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), F.col("component").alias("near")), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        onward = labels.select(F.col("node").alias("low"), F.col("component").alias("beyond"))
        step = stored(lower.join(onward, "low", "left")
                      .select("node", "old", F.least("low", F.coalesce("beyond", "low")).alias("component")), "labels")
        labels = step.drop("old")
        if step.where("old != component").isEmpty():
            return labels
