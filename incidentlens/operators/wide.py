"""The whole store as a wide table, with a column for every field that any record has."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def field_names(store: DataFrame) -> dict[str, list[str]]:
    """Each column name with the field names that it stands for, in code point order.

    Field names that agree in lower case share a column. One pass over the
    records finds them; their number is that of the table's columns.
    """
    names = store.select(F.explode(F.map_keys("record")).alias("field")).distinct()
    found = defaultdict(list)
    for row in sorted(names.select(F.lower("field").alias("column"), "field").collect()):
        found[row["column"]].append(row["field"])
    return dict(found)


def wide_store(store: DataFrame, names: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per record with a text column for each of ``names``, by default every field found.

    Text is kept as it is; an absent field and an explicit null are both null.
    Where several fields share a column, a row takes its first non-null value.
    """
    names = field_names(store) if names is None else names
    return store.select(*[F.coalesce(*[F.try_element_at("record", F.lit(field)) for field in fields]).alias(column)
                          for column, fields in names.items()])


def fill_report(table: DataFrame) -> DataFrame:
    """How many rows of each text column hold a value, empty text included, and how many distinct ones.

    Values are counted in one pass: equal ones are added up before they are
    shuffled, so a value that most rows share costs one row per task.
    """
    if not table.columns:
        return table.sparkSession.createDataFrame([], "column_name string, value_count bigint, distinct_count bigint")
    quoted = [f"`{c.replace('`', '``')}`" for c in table.columns]
    entries = [F.struct(F.lit(n).alias("place"), F.col(c).alias("value")) for n, c in enumerate(quoted)]
    values = table.select(F.explode(F.array(*entries)).alias("e")).groupBy("e.place", "e.value").agg(F.count("e.value").alias("n"))
    counts = values.groupBy("place").agg(F.sum("n").alias("value_count"), F.count("value").alias("distinct_count"))
    return counts.select(F.array(*map(F.lit, table.columns))[F.col("place")].alias("column_name"), "value_count", "distinct_count")
