"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"

BROADCAST_ROWS = 1_000_000
"""Rows up to which a table of a few numbers a row is sent to every executor."""


def build_session(master: str | None = None, app_name: str = "gridform",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and Arrow transfer enabled.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (a few hundred MB of shuffle per partition); locally pass e.g.
    ``local[8]`` and the core count.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  When that is unset and Spark
    runs in local mode, a fresh temporary folder is created and registered as
    the checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"Set {CHECKPOINT_DIR} to a shared folder (for example on HDFS or S3).")
    folder = tempfile.mkdtemp(prefix="gridform-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_DIR, folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written as a new Parquet table, with the writer's ``options``, and read
    back: its lineage is cut, and a lost executor costs no recomputation."""
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attachable(table: DataFrame, size: Column | None = None) -> DataFrame:
    """A stored narrow table, marked for broadcast if it has few rows, or few
    elements where a row's ``size`` varies; a larger one is left to a shuffle join."""
    if size is None:
        few = table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    else:
        few = (table.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_ROWS
    return F.broadcast(table) if few else table
