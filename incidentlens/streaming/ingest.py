"""Continuous ingestion: the landing folder as a file stream, merged batch by batch.

The stream has no cursor, watermark or lateness limit: every landed record is
merged, however late it arrives, because the merge is keyed and idempotent.
The streaming checkpoint records which landed files each batch read, so a
restart processes only files that arrived since.

Each batch is merged into the latest version of the store, which then names the
stream and the batch; a batch that is run again after a failure finds itself
there and writes nothing. Unparseable and keyless records are skipped. The store
may already have versions of other runs or streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from incidentlens.session import stored
from incidentlens.sources.feed import feed_records
from incidentlens.sources.keyed_store import Batch, current_store, merge_into_store
from incidentlens.sources.store import empty_store, store_view

FEED_SCHEMA = "seq bigint, fetched_at timestamp, page_day date, page_offset int, body string"


def merge_batch(landed: DataFrame, store_root: str, base_store: DataFrame | None = None, batch: Batch | None = None) -> None:
    """Merges landed rows into the latest version of the store, or into ``base_store`` while there is none."""
    merge_into_store(stored(feed_records(landed), "batch"), store_root, base_store, batch)


def landing_stream(spark: SparkSession, landing_path: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder's Parquet files as a stream of landed feed rows."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def stream_ingest(spark: SparkSession, landing_path: str, store_root: str, checkpoint_path: str,
                  base_store: DataFrame | None = None, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts the merge stream; with ``available_now`` it stops once everything landed is merged.

    The checkpoint folder names the stream in the store's versions.
    """
    writer = (
        landing_stream(spark, landing_path, file_glob, max_files_per_trigger)
        .writeStream
        .foreachBatch(lambda df, number: merge_batch(df, store_root, base_store, Batch(checkpoint_path, number)))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(spark: SparkSession, landing_path: str, store_root: str, checkpoint_path: str,
                        base_store: DataFrame | None = None, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the stream over everything landed so far and returns the latest store version."""
    query = stream_ingest(spark, landing_path, store_root, checkpoint_path, base_store, file_glob,
                          max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store_view(current_store(base_store if base_store is not None else empty_store(spark), store_root))
