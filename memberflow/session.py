"""Spark session settings and the shared working folder used for checkpoints and copies."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "memberflow",
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect.

    Adaptive execution re-plans joins from runtime sizes, coalesces small shuffle partitions and
    splits skewed join partitions (one contact can hold a tenth of all payments).  Timestamps are
    wall-clock values without a zone, so the session zone is pinned to UTC.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Jobs checkpoint small intermediate results; Spark removes those files once the DataFrames
        # that use them are garbage collected, so a long-lived session does not fill the folder.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


FILE_FACTOR = "spark.sql.sources.fileCompressionFactor"


def size_tables_in_memory(spark: SparkSession) -> None:
    """Lets Spark choose joins by the size that tables have in memory, not in their files.

    Two columns of a contact take one or two bytes in Parquet but 40 or more in a hash table.  By file size, millions
    of contacts would pass for a small table and be gathered whole on Spark's driver and on every executor.  With
    this factor large tables are shuffled; what adaptive execution then measures as small is still broadcast.
    A factor that the session's owner has set is kept.
    """
    if float(spark.conf.get(FILE_FACTOR)) == 1:
        spark.conf.set(FILE_FACTOR, "30")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).  A local session
    that has none gets a fresh folder; on a cluster the setting is required, because executors share no
    temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="memberflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder, so later steps neither redo nor lose it."""
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
