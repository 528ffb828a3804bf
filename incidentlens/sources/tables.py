"""Reading the jobs' input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLE = "feed_records"
STORE_TABLE = "incident_store"
ZONES_TABLE = "zones"
PAGES_TABLE = "feed_pages"
ZONE_FILES_TABLE = "zone_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def one_path_pattern(path: str) -> str:
    """A pattern that only ``path`` matches: a stream reads a table's folder as it is, but a single file only by pattern."""
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# Tables of fewer splits than this are small enough to be dealt out anew.
NARROW_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Spreads a scan of very few splits over every core.

    A table written as a single row group is read by one task whatever the
    split size. Parsing JSON bodies and record maps costs far more than
    moving the raw rows, so such a scan is dealt round-robin first. A table of
    ``NARROW_SPLITS`` splits or more is returned as it is, without a shuffle,
    even on a cluster with more cores than that.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if df.rdd.getNumPartitions() < min(parallelism, NARROW_SPLITS) else df


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed: one row per record a daily fetch returned."""
    return spread(read_table(spark, data_dir, FEED_TABLE))


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed raw store: one row per report number with its field map."""
    return spread(read_table(spark, data_dir, STORE_TABLE))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone polygons as GeoJSON text with their labels."""
    return read_table(spark, data_dir, ZONES_TABLE)
