"""Positions in a total order, numbered by all tasks together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.session import stored


def ranked(df: DataFrame, order: list[Column], group: str | None = None, name: str = "rank") -> DataFrame:
    """Adds each row's position from 1 in ``order``, within ``group`` if one is named.

    Rows are dealt to tasks by ranges of (group, order), so one large group is
    spread over many tasks. Each range numbers its own rows and adds the rows
    that the ranges before it hold. Nulls of the group column are one group.
    """
    keys = ([F.col(group).asc_nulls_first()] if group else []) + order
    parts = stored(df.repartitionByRange(*keys).withColumn("__range", F.spark_partition_id()), "ranges")
    of_group = [F.col(group)] if group else []
    sizes = parts.groupBy("__range", *of_group).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(*of_group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("__range").alias("__of_range"), *([F.col(group).alias("__of_group")] if group else []),
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    numbered = parts.withColumn(
        "__own", F.row_number().over(Window.partitionBy("__range", *of_group).orderBy(*order)))
    same = F.col("__range") == F.col("__of_range")
    if group:
        same &= F.col(group).eqNullSafe(F.col("__of_group"))
    return (numbered.join(offsets, same)
            .withColumn(name, F.col("__before") + F.col("__own"))
            .drop("__range", "__of_range", "__of_group", "__own", "__before"))
