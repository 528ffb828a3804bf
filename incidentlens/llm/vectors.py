"""Vectors of whole numbers, for steps whose results must not depend on rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, scale: int, largest: int, *others: Column) -> DataFrame:
    """vec_id, the ``others`` and ``vector``: each component times ``scale``, rounded down.

    Rows without a vector, and those with a null or non-finite component, are
    left out. Results beyond ``largest`` either way count as ``largest``, so
    that sums of squares stay within 64 bits.
    """
    v = F.col("embedding").cast("array<double>")
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    bounded = lambda x: F.least(F.greatest(x * scale, F.lit(float(-largest))), F.lit(float(largest)))
    return (vectors.where(F.forall(v, fine))
            .select(F.col("vec_id").cast("long"), *others, F.transform(v, lambda x: F.floor(bounded(x)).cast("int")).alias("vector")))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as one array of 64-bit numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)
