"""Moves number arrays between tasks: packed by bucket before a shuffle, joined again after it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.session import stored


def bucket_count(spark: SparkSession) -> int:
    """A few buckets for each shuffle partition, so that buckets shrink as the session is set up for more data."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed_schema(names: list[str]) -> str:
    return ", ".join(["bucket int", *(f"{n} binary" for n in names)])


def packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with the bytes of each column's values for it, in their given order."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    edges = [*first.tolist(), len(order)]
    arrays = [pa.array(found.astype(np.int32))]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def by_bucket(df: DataFrame) -> DataFrame:
    return df.repartition("bucket").sortWithinPartitions("bucket")


def runs(batches: Iterator[pa.RecordBatch], keys: int = 1) -> Iterator[list[list]]:
    """Column values of all rows that agree in the first ``keys`` columns; the rows must come sorted by them."""
    held: list[list] | None = None
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        if not len(batch):
            continue
        marks = list(zip(*columns[:keys], strict=True))
        cuts = [0, *(n for n in range(1, len(marks)) if marks[n] != marks[n - 1]), len(marks)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            part = [c[a:b] for c in columns]
            if held is not None and tuple(c[0] for c in held[:keys]) == marks[a]:
                for all_rows, more in zip(held, part, strict=True):
                    all_rows.extend(more)
            else:
                if held is not None:
                    yield held
                held = part
    if held is not None:
        yield held


def unpacked(blobs: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), kind)


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, ``__row``: in order of doc_id, then of a hash of the text; nulls last.

    For steps that tell documents apart, where ids may be missing or repeated.
    Where none is, the ids are the numbers and no text is moved.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("__row", F.col("doc_id").cast("long"))
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    return stored(docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__row", F.monotonically_increasing_id()), "numbered-rows")
