"""Column statistics of registered Parquet tables, refreshed only where files changed.

A table's statistics are stale when the fingerprint of its current file list
differs from the one stored with its statistics. Each stale table is read
once; every column's row count, NULL count, approximate distinct count,
minimum and maximum come from a single aggregation, and all stale tables are
combined into one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import layout as lay
from ..sources.footers import table_files

COLUMN_STATS_SCHEMA = ("database_id bigint, object_id bigint, column_name string, "
                       "row_count bigint, null_count bigint, distinct_count bigint, "
                       "min_value string, max_value string, fingerprint string, "
                       "files_modified_at timestamp_ntz")

_ORDERABLE = (T.NumericType, T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType,
              T.BooleanType, T.BinaryType)


def current_fingerprints(spark: SparkSession, registry: DataFrame) -> DataFrame:
    """Fingerprint of each registered table's current files (see ``layout.table_fingerprints``)."""
    listing = table_files(spark, registry).select("table_id", "file_path", "file_bytes",
                                                  "modified_at")
    return lay.table_fingerprints(registry, listing)


def stale_tables(spark: SparkSession, registry: DataFrame,
                 previous: DataFrame | None = None) -> DataFrame:
    """Registry rows whose files changed since ``previous`` statistics (all if none)."""
    fps = current_fingerprints(spark, registry).select(
        "table_id", "fingerprint", F.col("last_modified").alias("files_modified_at"))
    reg = registry.join(fps, "table_id")
    if previous is None:
        return reg
    known = previous.select(F.col("object_id").alias("table_id"), "fingerprint").distinct()
    return reg.join(known, ["table_id", "fingerprint"], "left_anti")


def _table_stats(spark: SparkSession, row, rsd: float) -> DataFrame | None:
    df = spark.read.option("basePath", row.location).parquet(row.location)
    aggs, names = [], []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        names.append(f.name)
        aggs += [F.count_if(c.isNull()).alias(f"n{len(names)}"),
                 F.approx_count_distinct(c, rsd).alias(f"d{len(names)}")]
        if isinstance(f.dataType, _ORDERABLE):
            aggs += [F.min(c).cast("string").alias(f"lo{len(names)}"),
                     F.max(c).cast("string").alias(f"hi{len(names)}")]
        else:
            aggs += [F.lit(None).cast("string").alias(f"lo{len(names)}"),
                     F.lit(None).cast("string").alias(f"hi{len(names)}")]
    if not names:
        return None
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                 F.col(f"d{i}").alias("distinct_count"), F.col(f"lo{i}").alias("min_value"),
                 F.col(f"hi{i}").alias("max_value"))
        for i, n in enumerate(names, start=1)]))
    return (wide.select("rows", stacked.alias("s"))
                .select(F.lit(row.database_id).cast("bigint").alias("database_id"),
                        F.lit(row.table_id).cast("bigint").alias("object_id"),
                        "s.column_name", F.col("rows").cast("bigint").alias("row_count"),
                        F.col("s.null_count").cast("bigint").alias("null_count"),
                        # An estimate never exceeds the number of non-NULL values.
                        F.least(F.col("s.distinct_count"), F.col("rows") - F.col("s.null_count"))
                         .cast("bigint").alias("distinct_count"),
                        "s.min_value", "s.max_value",
                        F.lit(row.fingerprint).alias("fingerprint"),
                        # From text, so the driver's time zone cannot shift it.
                        F.lit(None if row.files_modified_at is None
                              else row.files_modified_at.isoformat(sep=" "))
                         .cast("timestamp_ntz").alias("files_modified_at")))


def refresh_statistics(spark: SparkSession, registry: DataFrame,
                       previous: DataFrame | None = None, rsd: float = 0.02) -> DataFrame:
    """Fresh column statistics of every table whose files changed since ``previous``.

    Tables whose fingerprint matches ``previous`` are skipped, so a second
    refresh over unchanged tables computes nothing. Tables without files
    have no statistics.
    """
    out = None
    for row in stale_tables(spark, registry, previous).collect():
        part = _table_stats(spark, row, rsd)
        if part is not None:
            out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], COLUMN_STATS_SCHEMA)
    return out


def statistics_staleness(registry: DataFrame, listing: DataFrame,
                         statistics: DataFrame) -> DataFrame:
    """Per registered table: are its statistics older than its newest file, and by how much.

    ``listing`` holds the tables' current files (``table_id``, ``file_path``,
    ``file_bytes``, ``modified_at``); ``statistics`` holds column statistics
    rows, each with the fingerprint and newest file time of the file set it
    was computed from. A table is fresh when some statistics row carries the
    fingerprint of its current file set, and stale otherwise (no statistics,
    or files added, rewritten or removed since). ``statistics_as_of`` is the
    newest file time its latest statistics saw, and ``files_changed_since``
    counts current files modified after it (all files without statistics).
    Tables without files are left out. All steps are grouped aggregates and
    joins on the table id.
    """
    current = lay.table_fingerprints(registry, listing)
    latest = (statistics.groupBy(F.col("object_id").alias("table_id"))
                        .agg(F.max("files_modified_at").alias("statistics_as_of")))
    newer = (listing.select("table_id", "file_path", "modified_at").distinct()
                    .join(latest, "table_id")
                    .filter(F.col("modified_at") > F.col("statistics_as_of"))
                    .groupBy("table_id")
                    .agg(F.countDistinct("file_path").cast("bigint").alias("_newer")))
    matching = (statistics.select(F.col("object_id").alias("_tid"),
                                  F.col("fingerprint").alias("_fp")).distinct()
                          .withColumn("_fresh", F.lit(True)))
    stale = F.col("_fresh").isNull()
    return (registry.select("table_id", "database_id", "table_name")
                    .join(current, "table_id")
                    .join(latest, "table_id", "left")
                    .join(matching, (F.col("table_id") == F.col("_tid"))
                          & (F.col("fingerprint") == F.col("_fp")), "left")
                    .join(newer, "table_id", "left")
                    .select("table_id", "database_id", "table_name",
                            F.col("files").cast("bigint").alias("files"),
                            F.col("last_modified").alias("newest_file_at"),
                            "statistics_as_of",
                            F.when(F.col("statistics_as_of").isNull(), F.col("files"))
                             .otherwise(F.coalesce("_newer", F.lit(0))).cast("bigint")
                             .alias("files_changed_since"),
                            stale.alias("stale")))


def analyze_catalog_tables(spark: SparkSession, table_names: list[str]) -> None:
    """Refresh optimizer statistics of tables registered in Spark's catalog.

    For catalog tables Spark keeps its own column statistics, used by the
    cost-based optimizer; ``ANALYZE TABLE`` recomputes them in a distributed
    job per table.
    """
    for name in table_names:
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
