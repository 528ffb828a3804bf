"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Settings every job assumes. Timestamps in the data are wall-clock values with
# no zone; pinning the session zone keeps the few zone-aware conversions exact.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Without ``shuffle_partitions`` a local session gets 8 and a cluster keeps its own setting.
    """
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        conf = {"spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}
    builder = SparkSession.builder.master(master).appName("incidentlens")
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
                       **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach; jobs
    write their versioned stores, exports and checkpoints under it. Only a
    local session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
    # spark.checkpoint.dir cannot be changed on a running session; the context's
    # checkpoint folder can, and later calls find it through getCheckpointDir().
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="incidentlens-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no other run uses, under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes a frame below the shared work folder and reads it back.

    Later steps then start from files that survive a lost executor, and a
    costly frame that is used twice is computed once.
    """
    return written(df, new_work_dir(df.sparkSession, purpose))


def written(df: DataFrame, path: str) -> DataFrame:
    """Writes a frame to the new folder ``path`` and reads it back."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_and_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Like :func:`written`, and how many rows it wrote, counted as they pass."""
    seen = Observation()
    back = written(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return back, seen.get["rows"]
