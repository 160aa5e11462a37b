"""Loading raw collected rows into clean, partitioned tables, and merging catalog snapshots.

Clean tables are partitioned by day and written with dynamic partition
overwrite: a batch is merged with the stored rows of its days, so late rows join
their day and reloading a day never doubles it.
Rejected rows go to a quarantine table with the reason, partitioned the
same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import SCAN_KEY, WORK_KEY
from ..functions.names import SYSTEM_DATABASES, norm_name
from ..session import ensure_checkpoint_dir

PHYS_COLUMNS = ["database_id", "object_id", "index_id", "partition_number", "alloc_unit_type",
                "index_level", "index_depth", "avg_fragmentation_pct", "fragment_count",
                "page_count", "scan_mode", "snapshot_at", "collected_at"]
POLL_KEY = ["database_id", "file_id", "polled_at"]
POLL_COLUMNS = POLL_KEY + ["logical_name", "physical_name", "file_type", "size_pages",
                           "used_pages", "max_size_pages"]


def stored_days(spark: SparkSession, batch: DataFrame, path: str, day_col: str) -> DataFrame | None:
    """Rows already stored under ``path`` for the days that ``batch`` has, or None."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return None
    return stored.join(batch.select(day_col).distinct(), day_col, "left_semi")


def write_days(df: DataFrame, path: str, day_col: str) -> None:
    """Overwrite exactly the days present in ``df`` under ``path``.

    The rows are saved first, since they may come from the days they replace. A
    rebalance on the day lets AQE gather each day into few files and split a day that
    holds a large share of the rows across several tasks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    (df.checkpoint(eager=True).hint("rebalance", day_col)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(day_col)
       .parquet(path))


def merge_days(spark: SparkSession, raw: DataFrame, clean: Callable, time_col: str, day_col: str,
               clean_path: str, quarantine_path: str) -> None:
    """Add a raw batch to the stored days it belongs to; loading it again adds nothing."""
    day = F.to_date(time_col)
    kept, rejected = clean(raw)
    new = kept.withColumn(day_col, day)
    stored = stored_days(spark, new, clean_path, day_col)
    if stored is not None:
        new = clean(stored.drop(day_col).unionByName(kept, allowMissingColumns=True))[0].withColumn(day_col, day)
    write_days(new, clean_path, day_col)
    out = rejected.withColumn(day_col, day)
    held = stored_days(spark, out, quarantine_path, day_col)
    if held is not None:
        out = held.unionByName(out.exceptAll(held.select(out.columns)))
    write_days(out, quarantine_path, day_col)


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    out = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def phys_stats_reason() -> Column:
    """Why a raw statistics row is rejected, or NULL if it is valid."""
    frag = F.col("avg_fragmentation_pct")
    return _first_reason([
        (frag.isNull(), "fragmentation is NULL"),
        (F.isnan(frag), "fragmentation is NaN"),
        ((frag < 0) | (frag > 100), "fragmentation outside 0..100"),
        (F.col("page_count") < 0, "negative page_count"),
        (F.col("index_level") >= F.col("index_depth"), "index_level not below index_depth"),
    ])


def clean_phys_stats(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected): one valid row per scan key; invalid rows with their reason.

    Among differing valid rows of a scan key the latest collected wins, then
    the greater page count; the choice is a partial aggregate per key.
    """
    checked = raw.withColumn("reason", phys_stats_reason())
    rejected = checked.filter(F.col("reason").isNotNull())
    valid = checked.filter(F.col("reason").isNull())
    rest = [c for c in PHYS_COLUMNS if c not in SCAN_KEY + ["collected_at", "page_count"]]
    best = F.max(F.struct("collected_at", "page_count", *rest)).alias("b")
    clean = (valid.groupBy(*SCAN_KEY).agg(best)
                  .select(*SCAN_KEY, "b.*")
                  .select(*PHYS_COLUMNS))
    return clean, rejected


def ingest_phys_stats(spark: SparkSession, raw: DataFrame, clean_path: str,
                      quarantine_path: str) -> DataFrame:
    """Write clean statistics by snapshot day and rejected rows to quarantine; return the clean table."""
    merge_days(spark, raw, clean_phys_stats, "snapshot_at", "snapshot_day", clean_path, quarantine_path)
    return spark.read.parquet(clean_path).select(*PHYS_COLUMNS)


def file_poll_reason() -> Column:
    """Why a raw poll is rejected, or NULL if it is valid (unknown used space is valid)."""
    return _first_reason([
        (F.col("size_pages") < 0, "negative size_pages"),
        (F.col("used_pages") < 0, "negative used_pages"),
        (F.col("used_pages") > F.col("size_pages"), "used_pages above size_pages"),
    ])


def clean_file_polls(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected): one row per (file, poll time), ties to greater size then used space."""
    checked = raw.withColumn("reason", file_poll_reason())
    rejected = checked.filter(F.col("reason").isNotNull())
    valid = checked.filter(F.col("reason").isNull())
    best = F.max(F.struct("size_pages", F.coalesce("used_pages", F.lit(-1)).alias("_u"),
                          "used_pages", "logical_name", "physical_name", "file_type",
                          "max_size_pages")).alias("b")
    clean = (valid.groupBy(*POLL_KEY).agg(best)
                  .select(*POLL_KEY, "b.logical_name", "b.physical_name", "b.file_type",
                          "b.size_pages", "b.used_pages", "b.max_size_pages"))
    return clean, rejected


def ingest_file_polls(spark: SparkSession, raw: DataFrame, clean_path: str,
                      quarantine_path: str) -> DataFrame:
    """Write the clean poll history by poll day (late polls land in their own day)."""
    merge_days(spark, raw, clean_file_polls, "polled_at", "poll_day", clean_path, quarantine_path)
    return spark.read.parquet(clean_path).select(*POLL_COLUMNS)


CATALOG_COLUMNS = ["database_id", "server_name", "database_name", "state", "recovery_model",
                   "object_count", "is_system", "present"]


def catalog_snapshot(db_info: DataFrame, db_objects: DataFrame) -> DataFrame:
    """The current catalog: each database with its object count and system flag."""
    counts = db_objects.groupBy("database_id").agg(F.count(F.lit(1)).alias("object_count"))
    return (db_info.join(counts, "database_id", "left")
                   .select("database_id", "server_name", "database_name", "state",
                           "recovery_model",
                           F.coalesce("object_count", F.lit(0)).cast("bigint").alias("object_count"),
                           norm_name(F.trim("database_name")).isin(*SYSTEM_DATABASES)
                            .alias("is_system"),
                           F.lit(True).alias("present")))


def _current_version(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    try:
        table = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None, 0
        raise
    version = table.agg(F.max("version")).first()[0] or 0
    return table.filter(F.col("version") == version).select(*CATALOG_COLUMNS), int(version)


def merge_catalog_snapshot(spark: SparkSession, snapshot: DataFrame, path: str) -> DataFrame:
    """Upsert ``snapshot`` into the fleet catalog at ``path`` by database id.

    Databases in the snapshot take its values; databases the table knew but
    the snapshot lacks keep their last row with ``present = false``. Each
    merge writes the whole catalog (one row per database) as a new version,
    so readers see either the old or the new version, and merging the same
    snapshot again yields the same rows.
    """
    current, version = _current_version(spark, path)
    snap = snapshot.select(*CATALOG_COLUMNS)
    if current is None:
        merged = snap
    else:
        gone = (current.join(snap.select("database_id"), "database_id", "left_anti")
                       .withColumn("present", F.lit(False)))
        merged = snap.unionByName(gone)
    (merged.withColumn("version", F.lit(version + 1))
           .write.mode("append").partitionBy("version").parquet(path))
    return (spark.read.parquet(path).filter(F.col("version") == version + 1)
                 .select(*CATALOG_COLUMNS))


def load_scans(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Add a batch of scan rows to the table at ``path``, one sorted folder per scan day.

    A row that is stored already, equal in every column, is not added again. Only days
    that get new rows are written; the files of all others stay as they are, so loading a
    batch again writes nothing. Returns, per day, the rows added.
    """
    ensure_checkpoint_dir(spark)
    new = batch.withColumn("snapshot_day", F.to_date("snapshot_at")).distinct()
    stored = stored_days(spark, new, path, "snapshot_day")
    added = (new if stored is None else new.subtract(stored.select(*new.columns))).checkpoint(eager=True)
    if not added.isEmpty():
        whole = added
        if stored is not None:
            whole = stored.join(added.select("snapshot_day").distinct(), "snapshot_day", "left_semi").unionByName(added)
        # Saved first, since the rows come from the days that they replace.
        (whole.repartitionByRange("snapshot_day", *WORK_KEY).sortWithinPartitions("snapshot_day", *WORK_KEY)
         .checkpoint(eager=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_day").parquet(path))
    return added.groupBy("snapshot_day").agg(F.count("*").alias("rows_added"))
