"""What a merge changes in the clean table, found from the touched records alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.operators.upsert import merge_fields
from incidentlens.session import stored
from incidentlens.sources.store import FIELD_META, FIELD_META_TYPE, STORE_COLUMNS


def touched_records(store: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store rows of the keys that ``updates`` carries, before and after merging them.

    The rows before are stored, so that the whole store is searched for them once.
    """
    before = store.join(updates.select("report_number").distinct(), "report_number", "left_semi")
    if FIELD_META not in store.columns:
        before = before.withColumn(FIELD_META, F.lit(None).cast(FIELD_META_TYPE))
    before = stored(before.select(*STORE_COLUMNS, FIELD_META), "touched")
    return before, merge_fields(before, updates)


def row_changes(before: DataFrame, after: DataFrame, key: str = "report_number") -> DataFrame:
    """Rows added, changed or removed between two tables with the same columns and one row per ``key``.

    ``changed_columns`` names the columns that differ; it is empty for added
    and removed rows. The other columns hold the new row, or the old one if it
    was removed. Equal rows are left out.
    """
    old = before.select(F.col(key).alias("_old_key"), F.struct("*").alias("_old"))
    new = after.select(F.col(key).alias("_new_key"), F.struct("*").alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in before.columns if c != key
    ]))
    columns = F.when(change == "changed", differing).otherwise(F.array().cast("array<string>"))
    return (
        old.join(new, F.col("_old_key") == F.col("_new_key"), "full")
        .select(change.alias("change"), columns.alias("changed_columns"), F.coalesce("_new", "_old").alias("_row"))
        .where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
        .select(f"_row.{key}", "change", "changed_columns", *[f"_row.{c}" for c in before.columns if c != key])
    )
