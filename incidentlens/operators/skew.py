"""Key lookups that stay balanced when one key holds a large share of the rows.

A plain shuffled join sends every row of a key to one task. The feed has a
placeholder report number on about a tenth of all rows, and any key may in
principle hold a third of them. ``lookup_by_key`` splits the rows instead:

1. Rows per key are counted with a partial-and-final aggregate.
2. Keys with at least ``hot_rows`` rows are hot. There are at most
   ``total_rows / hot_rows`` of them, so their looked-up values form a table
   with a proven size bound; it is broadcast, and hot rows join it where they
   lie, without moving.
3. The remaining rows take an ordinary shuffled join, in which no key has
   more than ``hot_rows`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a single key is treated as hot.
HOT_KEY_ROWS = 100_000


def lookup_by_key(rows: DataFrame, lookup: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``rows`` left-joined to ``lookup`` (unique in ``key``), with hot keys joined by broadcast."""
    counts = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    hot = counts.where(F.col("_rows") >= hot_rows).select(key)
    hot_lookup = hot.join(lookup, key, "left")
    cold = rows.join(F.broadcast(hot), key, "left_anti").join(lookup, key, "left")
    hot_part = rows.join(F.broadcast(hot_lookup), key, "inner")
    return cold.unionByName(hot_part)


def key_flag(keys: DataFrame, key: str, flag: str) -> DataFrame:
    """A lookup table of distinct ``keys`` carrying a true ``flag``."""
    return keys.select(key).distinct().withColumn(flag, F.lit(True))
