"""Incident counts per zone and category, kept current while feed records stream in.

Each batch is merged into the store. Only the records it touches are cleaned
and placed in zones, once as the old store version has them and once as the new
one does; the difference is added to the counts. Counts are written as versions that name the store
version they belong to. If that is not the latest one, because a run stopped
between the two writes or another job wrote to the store, they are counted anew
from the whole store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.operators.cleaning import clean_incidents, typed_incidents
from incidentlens.operators.spatial import zone_join
from incidentlens.session import stored
from incidentlens.sources.feed import feed_records
from incidentlens.sources.keyed_store import current_store, merge_into_store, read_store_version
from incidentlens.sources.store import latest_version, next_version_path, read_latest
from incidentlens.streaming.ingest import landing_stream

KEYS = ["zone_id", "zone_name", "crime_against_category"]


def zone_category_totals(store: DataFrame, geometry: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Clean incidents of a store per zone and crime-against category, with ``keys`` only those of its report numbers."""
    typed = typed_incidents(store, "record", F.col("report_number").alias("_key"))
    if keys is not None:
        typed = typed.join(keys.select(F.col("report_number").alias("_key")).distinct(), "_key", "left_semi")
    joined = zone_join(clean_incidents(typed.drop("_key")), geometry)
    return joined.where(F.col("zone_id").isNotNull()).groupBy(*KEYS).agg(F.count("*").cast("bigint").alias("incident_count"))


def _write_counts(counts: DataFrame, root: str, store_version: int) -> None:
    counts.withColumn("store_version", F.lit(store_version)).write.parquet(next_version_path(counts.sparkSession, root))


def current_counts(base_store: DataFrame, geometry: DataFrame, store_root: str, counts_root: str) -> DataFrame:
    """The counts of the latest store version, or of ``base_store`` while there is none."""
    spark = base_store.sparkSession
    version = latest_version(spark, store_root) or 0
    counts = read_latest(spark, counts_root)
    # One row without a zone names the store version even when no zone has incidents.
    if counts is None or counts.where(F.col("store_version") == version).isEmpty():
        _write_counts(_marked(zone_category_totals(current_store(base_store, store_root), geometry)), counts_root, version)
        counts = read_latest(spark, counts_root)
    return counts.where(F.col("zone_id").isNotNull()).select(*KEYS, "incident_count")


def _marked(counts: DataFrame) -> DataFrame:
    row = counts.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in counts.schema])
    return counts.unionByName(row)


def count_batch(batch: DataFrame, base_store: DataFrame, geometry: DataFrame, store_root: str, counts_root: str) -> None:
    """Merges one batch into the store and brings the counts up to date."""
    counts = current_counts(base_store, geometry, store_root, counts_root)
    before = current_store(base_store, store_root)
    updates = stored(feed_records(batch), "batch")
    version = merge_into_store(updates, store_root, base_store)
    after = read_store_version(base_store.sparkSession, store_root, version)
    change = zone_category_totals(after, geometry, updates).unionByName(
        zone_category_totals(before, geometry, updates).withColumn("incident_count", -F.col("incident_count")))
    summed = counts.unionByName(change).groupBy(*KEYS).agg(F.sum("incident_count").alias("incident_count"))
    updated = stored(_marked(summed.where(F.col("incident_count") != 0)), "counts")
    _write_counts(updated, counts_root, version)


def run_until_caught_up(spark: SparkSession, landing_path: str, base_store: DataFrame, geometry: DataFrame, store_root: str,
                        counts_root: str, checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Counts everything landed so far and returns the current counts. A restart resumes from the checkpoint."""
    query = (
        landing_stream(spark, landing_path, max_files_per_trigger=max_files_per_trigger).writeStream
        .foreachBatch(lambda batch, _: count_batch(batch, base_store, geometry, store_root, counts_root))
        .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return current_counts(base_store, geometry, store_root, counts_root)
