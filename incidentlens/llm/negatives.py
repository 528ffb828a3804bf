"""Hard negatives for contrastive training, by threshold joins over an inverted index of vector parts.

An anchor asks for the best-scoring rows within windows of scores. Each window
starts at a threshold that a bounded sample suggests; windows that do not fill
are asked again down to their lower end, so the result is exact.

Within a block of rows, components are cut into short segments. A row is
listed under its leading segments only: the rest is left out once its norm is
too small to lift any score to the lowest threshold. Scores are added up
segment by segment along those lists. A pair whose sum plus the product of the
norms left out stays below the anchor's threshold is dropped; the others are
finished in 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.llm.sampling import sampled_by_key
from incidentlens.llm.vectors import matrix, whole_vectors
from incidentlens.session import stored

LARGEST = 1 << 24
SEGMENT = 8
TILE_ROWS = 8192
TILE_ANCHORS = 256
BLOCK_ROWS = 1 << 18
LOWEST, HIGHEST = -(1 << 62), 1 << 62
WINDOWS = "array<struct<positive:long,low:long,high:long,start:long>>"


@dataclass
class Rows:
    """Ids, labels and vectors, with the norm of what follows each segment."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        self.values = self.vectors.astype(np.float64)
        parts = np.add.reduceat(self.values**2, np.arange(0, self.values.shape[1], SEGMENT), axis=1)
        self.rest = np.sqrt(np.hstack([np.cumsum(parts[:, ::-1], axis=1)[:, ::-1], np.zeros((len(parts), 1))]))

    def __getitem__(self, rows: slice) -> Rows:
        return Rows(self.ids[rows], self.labels[rows], self.vectors[rows])


def _once(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Rows:
    """One row for each id: of several the one with the smallest label, then vector."""
    order = np.lexsort((*vectors.T[::-1], labels, ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    first = np.append(True, np.diff(ids[order]) != 0)
    return Rows(*(x[order[first]] for x in (ids, labels, vectors)))


def pairs_from(anchors: Rows, rows: Rows, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of every pair that scores at least ``least`` of its anchor."""
    segments = anchors.rest.shape[1] - 1
    spare = rows.rest * anchors.rest.max(0) < least.min()
    listed = np.where(spare.any(1), spare.argmax(1), segments)  # how many segments list a row
    order = np.argsort(-listed, kind="stable")
    listed, values = listed[order], rows.values[order]
    scores = np.zeros((len(anchors.ids), len(order)))
    for s in range(segments):
        n = np.searchsorted(-listed, -s)  # the rows listed under this segment come first
        part = slice(s * SEGMENT, (s + 1) * SEGMENT)
        scores[:, :n] += anchors.values[:, part] @ values[:n, part].T
    most = scores + anchors.rest[:, listed] * rows.rest[order, listed]
    slack = 1e-9 * anchors.rest[:, 0] * rows.rest[:, 0].max() + 1e-3  # covers rounding
    a, r = np.nonzero(most >= (least - slack)[:, None])
    r = order[r]
    exact = np.concatenate([np.zeros(0, np.int64), *(
        np.einsum("ij,ij->i", anchors.vectors[a[n : n + 65536]], rows.vectors[r[n : n + 65536]]) for n in range(0, len(a), 65536))])
    fits = exact >= least[a]
    return a[fits], r[fits], exact[fits]


def _first_of_windows(place: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Which of the entries are among the ``k`` best of their window; equal scores go to the smaller id."""
    order = np.lexsort((ids, -score, place))
    new = np.append(True, np.diff(place[order]) != 0)[: len(order)]
    start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - start < k]


def best_in_windows(anchors: Rows, windows: list[np.ndarray], rows: Rows, same_label: bool, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """anchor, positive, row and score of the first ``k`` rows in every window (owner, positive, start, high), tile by tile."""
    owner, positive, start, high = windows
    for a in range(0, len(anchors.ids), TILE_ANCHORS):
        some = anchors[a : a + TILE_ANCHORS]
        mine = np.flatnonzero((owner >= a) & (owner < a + TILE_ANCHORS))  # sorted by owner
        least = np.full(len(some.ids), HIGHEST)
        np.minimum.at(least, owner[mine] - a, start[mine])
        first = np.searchsorted(owner[mine] - a, np.arange(len(some.ids) + 1))
        held: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        for r in range(0, len(rows.ids), TILE_ROWS):
            tile = rows[r : r + TILE_ROWS]
            pa_, pr, score = pairs_from(some, tile, least)
            fits = ((some.labels[pa_] == tile.labels[pr]) == same_label) & (some.ids[pa_] != tile.ids[pr])
            pa_, pr, score = pa_[fits], pr[fits], score[fits]
            times = np.diff(first)[pa_]
            pair = np.repeat(np.arange(len(pa_)), times)
            window = mine[np.repeat(first[pa_], times) + np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times)]
            inside = (score[pair] >= start[window]) & (score[pair] <= high[window])
            found = [window[inside], tile.ids[pr[pair[inside]]], score[pair[inside]]]
            held = [np.concatenate(x) for x in zip(held, found, strict=True)]
            best = _first_of_windows(*held, k)
            held = [x[best] for x in held]
        if len(held[0]):
            yield anchors.ids[owner[held[0]]], positive[held[0]], held[1], held[2]


def _asked(batch: pa.RecordBatch) -> tuple[Rows, list[np.ndarray]]:
    """Anchors and windows of a batch with columns id, label, vector, windows."""
    anchors = Rows(batch.column("id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("vector")))
    lists = batch.column("windows")
    owner = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
    fields = lists.flatten()
    return anchors, [owner, *(fields.field(n).to_numpy() for n in ("positive", "low", "high", "start"))]


def _with_starts(asks: DataFrame, rows: DataFrame, total: int, same_label: bool, k: int, sample_rows: int) -> DataFrame:
    """Starts each window where about four times ``k`` rows should score higher, judging by a sample."""
    drawn = sampled_by_key(rows, "id", sample_rows, F.lit(True)).select("id", "label", "vector").toArrow().combine_chunks()
    batch = drawn.to_batches()[0]
    sample = asks.sparkSession.sparkContext.broadcast((batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2))))
    place = max(1, -(-4 * k * len(batch) // total))

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = sample.value
        for batch in batches:
            anchors, (owner, positive, low, high, start) = _asked(batch)
            start = low.copy()
            for a in range(len(anchors.ids)):
                fits = ((labels == anchors.labels[a]) == same_label) & (ids != anchors.ids[a])
                scores = np.sort(vectors[fits] @ anchors.vectors[a])
                for w in range(*np.searchsorted(owner, [a, a + 1])):
                    end = np.searchsorted(scores, high[w], "right")
                    if end >= place:
                        start[w] = max(low[w], scores[end - place])
            fields = pa.StructArray.from_arrays([pa.array(x) for x in (positive, low, high, start)], ["positive", "low", "high", "start"])
            ends = pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.ListArray.from_arrays(ends, fields)], batch.schema.names)

    return asks.mapInArrow(starts, asks.schema)


def _joined(rows: DataFrame, asks: DataFrame, blocks: int, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows in each window, with the lower end of the window at its ``start``.

    Rows are dealt into blocks by id. Every block meets all anchors, which pass
    through it batch by batch.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, block = None, [], None
        for batch in batches:
            marks = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), len(marks)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                part, mark = batch.slice(a, b - a), int(marks[a])
                if mark % 2 == 0:
                    if mark != current:
                        current, parts, block = mark, [], None
                    parts.append((part.column("id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("vector"))))
                elif current == mark - 1:
                    block = block or _once(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                    anchors, (owner, positive, _, high, start) = _asked(part)
                    for found in best_in_windows(anchors, [owner, positive, start, high], block, same_label, k):
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["anchor_id", "positive", "vec_id", "score"])

    columns = ["block", "asks", "id", "label", "vector", "windows"]
    stay = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "label", "vector",
                       F.lit(None).cast(WINDOWS).alias("windows"))
    travel = asks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(True))
    dealt = stay.unionByName(travel.select(*columns)).repartition(blocks, "block").sortWithinPartitions("block", "asks")
    found = dealt.mapInArrow(search, "anchor_id long, positive long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def first_in_windows(rows: DataFrame, asks: DataFrame, total: int, same_label: bool, k: int, sample_rows: int = 8192) -> DataFrame:
    """anchor_id, positive, vec_id, score and rank of the ``k`` best other rows in each window of ``asks``."""
    blocks = max(-(-total // BLOCK_ROWS), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    asks = stored(_with_starts(asks, rows, total, same_label, k, sample_rows), "windows")
    found = stored(_joined(rows, asks, blocks, same_label, k), "window-rows")
    key = ["anchor_id", "positive"]
    filled = found.where(F.col("rank") == k).select(*key)
    windows = asks.select("id", "label", "vector", F.explode("windows").alias("w")).where("w.start > w.low")
    unfilled = stored(windows.withColumns({"anchor_id": F.col("id"), "positive": F.col("w.positive")}).join(filled, key, "left_anti")
                      .groupBy("id", "label", "vector")
                      .agg(F.collect_list(F.struct("w.positive", "w.low", "w.high", F.col("w.low").alias("start"))).cast(WINDOWS).alias("windows")),
                      "unfilled")
    if unfilled.isEmpty():
        return found
    again = unfilled.select(F.col("id").alias("anchor_id"), F.explode("windows.positive").alias("positive"))
    return found.join(again, key, "left_anti").unionByName(_joined(rows, unfilled, blocks, same_label, k))


def hard_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256) -> DataFrame:
    """The best-scoring rows of other labels that score clearly below a positive, for each anchor and positive.

    ``vectors`` has vec_id, label and embedding; anchors are the rows whose
    vec_id is divisible by ``every``. A score is the inner product with the
    anchor, in whole numbers of 1/``scale``; equal scores go to the smaller
    vec_id. An anchor's positives are its best ``positives`` rows of the same
    label. A negative scores from ``least`` to ``most`` percent of its positive.

    Rows without an id or label, or with a null or non-finite component, take
    no part, nor do vectors of another length than most. Of rows that share an
    id one counts: that with the smallest label, then vector. Empty tables and
    anchors without positives or negatives give no rows.
    """
    spark = vectors.sparkSession
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    fine = whole_vectors(vectors.where("vec_id is not null and label is not null"), scale, LARGEST, F.col("label").cast("int"))
    rows = stored(fine.withColumnRenamed("vec_id", "id"), "labelled-vectors")
    lengths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == lengths[0]["n"])
    anchors = (rows.where(F.col("id") % every == 0).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r"))
               .select("id", "r.label", "r.vector"))
    whole = F.array(F.struct(F.col("id").alias("positive"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"), F.lit(LOWEST).alias("start")))
    near = first_in_windows(rows, anchors.withColumn("windows", whole.cast(WINDOWS)), lengths[0]["count"], True, positives)
    pairs = stored(near.select("anchor_id", F.col("vec_id").alias("positive"), F.col("score").alias("positive_score"))
                   .withColumn("low", F.expr(f"-((-{least} * positive_score - pmod(-{least} * positive_score, 100)) div 100)"))
                   .withColumn("high", F.expr(f"({most} * positive_score - pmod({most} * positive_score, 100)) div 100")), "positives")
    windows = (pairs.where("low <= high").groupBy(F.col("anchor_id").alias("id"))
               .agg(F.collect_list(F.struct("positive", "low", "high", F.col("low").alias("start"))).cast(WINDOWS).alias("windows")))
    found = first_in_windows(rows, anchors.join(windows, "id"), lengths[0]["count"], False, negatives)
    return (found.join(pairs, ["anchor_id", "positive"])
            .select("anchor_id", F.col("positive").alias("positive_id"), F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
