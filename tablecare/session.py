"""Session helpers: a tuned SparkSession and the shared folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tablecare", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job here relies on.

    Times are wall-clock values without a zone, so the session runs in UTC.
    AQE re-plans joins and partition counts at runtime, which keeps the many
    small catalog joins broadcast (after measuring them) and splits skewed
    shuffle partitions. On a cluster, set ``shuffle_partitions`` generously
    (for example a few thousand) and let AQE coalesce small partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or persist tables write below it, so every
    executor sees the same files. It must be set by the deployment.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        # A folder registered with SparkContext.setCheckpointDir serves as well.
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder with the SparkContext for ``DataFrame.checkpoint``."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared folder; ``unique`` appends a fresh run folder."""
    path = "/".join([checkpoint_root(spark), "tablecare", *parts])
    if unique:
        path += "/" + uuid.uuid4().hex
    return path
