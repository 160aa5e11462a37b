"""Current physical statistics kept up to date from the statistics stream.

The table is cut into buckets by work key. A micro-batch reads only the buckets that
its keys fall into, keeps for every key the rows of its newest scan (those held and
those that arrived taken together), and writes each of these buckets anew under its
batch id. So rows of one scan that arrive in several batches add up, and late rows of
an earlier scan change nothing.

Readers take the newest version of every bucket. A batch's cost follows the current
rows of its buckets, however long the stream has run, and the stream keeps no state
beyond its source offsets. Rows are stored with all their columns, because two rows
are duplicates only if they are equal in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import WORK_KEY
from ..operators.snapshots import SNAPSHOT_COLUMNS

STATS_SCHEMA = ("database_id bigint, object_id bigint, index_id int, partition_number int, "
                "alloc_unit_type string, index_level int, index_depth int, "
                "avg_fragmentation_pct double, fragment_count bigint, page_count bigint, "
                "scan_mode string, snapshot_at timestamp_ntz, collected_at timestamp_ntz")
_STORED = STATS_SCHEMA + ", bucket int, batch_id bigint"
#: Buckets of a table; a stream must keep the number that it started with.
BUCKETS = 64


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_STORED).parquet(path)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], _STORED)


def newest_versions(stored: DataFrame) -> DataFrame:
    """The rows of each bucket's last version.

    Only partition values are read to find them, and the bounded list of versions prunes
    the scan.
    """
    versions = stored.groupBy("bucket").agg(F.max("batch_id").alias("batch_id")).collect()
    by_batch: dict[int, list[int]] = {}
    for r in versions:
        by_batch.setdefault(r.batch_id, []).append(r.bucket)
    chosen = F.lit(False)
    for batch_id, buckets in by_batch.items():
        chosen |= (F.col("batch_id") == batch_id) & F.col("bucket").isin(buckets)
    return stored.where(chosen)


def newest_scans(rows: DataFrame) -> DataFrame:
    """The different rows of each work key's newest scan, from one shuffle by work key.

    Ranking drops older scans before that shuffle already.
    """
    newest = Window.partitionBy(*WORK_KEY).orderBy(F.col("snapshot_at").desc())
    return (rows.dropna(subset=[*WORK_KEY, "snapshot_at"]).withColumn("_scan", F.rank().over(newest))
            .where("_scan = 1").drop("_scan").distinct())


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str,
                  buckets: int = BUCKETS) -> None:
    rows = batch.withColumn("bucket", F.pmod(F.xxhash64(*WORK_KEY), F.lit(buckets)).cast("int")).persist()
    touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
    held = newest_versions(_stored(spark, table_path).where(
        F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id)))
    (newest_scans(rows.unionByName(held.drop("batch_id")))
     .withColumn("batch_id", F.lit(batch_id).cast("bigint")).repartition("bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "batch_id").parquet(table_path))
    rows.unpersist()


def start(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
          max_files_per_trigger: int | None = None):
    """Keep the current statistics table at ``table_path`` from the rows in ``source_dir``."""
    reader = spark.readStream.schema(STATS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return (reader.parquet(source_dir)
                  .writeStream.outputMode("append")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, batch_id: process_batch(
                      spark, batch, batch_id, table_path))
                  .trigger(availableNow=True)
                  .start())


def read(spark: SparkSession, table_path: str) -> DataFrame:
    """The current statistics: each work key's rows of its newest scan."""
    return newest_versions(_stored(spark, table_path)).select(*SNAPSHOT_COLUMNS)
