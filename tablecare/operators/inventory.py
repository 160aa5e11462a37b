"""Catalog inventories: databases, names, heaps, partitions, columns, objects, exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import INDEX_KEY, OBJECT_KEY
from ..functions.names import SYSTEM_DATABASES, norm_name


def database_state_summary(db_info: DataFrame) -> DataFrame:
    """Databases per server by state, updateability and recovery model, and how many are system."""
    return (db_info.groupBy("server_name", "state_desc", "updateability", "recovery_model")
                   .agg(F.count(F.lit(1)).alias("databases"),
                        F.count_if(norm_name("database_name").isin(*SYSTEM_DATABASES))
                         .cast("bigint").alias("system")))


def duplicate_database_names(db_info: DataFrame) -> DataFrame:
    """Names held by two or more databases once case and trailing spaces are ignored."""
    return (db_info.groupBy(norm_name("database_name").alias("norm_name"))
                   .agg(F.countDistinct("database_id").alias("databases"),
                        F.countDistinct("server_name").alias("servers"),
                        F.countDistinct("database_name").alias("spellings"))
                   .filter(F.col("databases") >= 2))


def heap_tables(db_indexes: DataFrame, db_partitions: DataFrame, db_objects: DataFrame) -> DataFrame:
    """Tables without a clustered index (index 0), with their partitions, rows and other indexes."""
    idx = db_indexes.dropDuplicates(INDEX_KEY)
    heaps = idx.filter(F.col("index_id") == 0).select(*OBJECT_KEY)
    others = (idx.filter(F.col("index_id") != 0).groupBy(*OBJECT_KEY)
                 .agg(F.count(F.lit(1)).alias("nonclustered")))
    parts = (db_partitions.filter(F.col("index_id") == 0).groupBy(*OBJECT_KEY)
                          .agg(F.count(F.lit(1)).alias("partitions"),
                               F.sum("row_count").alias("row_count")))
    names = db_objects.select(*OBJECT_KEY, "schema_name", "object_name").dropDuplicates(OBJECT_KEY)
    return (heaps.join(names, OBJECT_KEY, "left")
                 .join(parts, OBJECT_KEY, "left")
                 .join(others, OBJECT_KEY, "left")
                 .select(*OBJECT_KEY, "schema_name", "object_name",
                         F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
                         F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                         F.coalesce("nonclustered", F.lit(0)).cast("bigint").alias("nonclustered")))


def partition_skew(db_partitions: DataFrame) -> DataFrame:
    """How unevenly rows spread over the partitions of each partitioned index."""
    per = (db_partitions.groupBy(*INDEX_KEY)
                        .agg(F.count(F.lit(1)).alias("partitions"),
                             F.sum("row_count").cast("bigint").alias("total_rows"),
                             F.max("row_count").cast("bigint").alias("max_rows"))
                        .filter(F.col("partitions") >= 2))
    skew = F.when(F.col("total_rows") != 0,
                  F.col("max_rows").cast("double") * F.col("partitions") / F.col("total_rows"))
    return per.withColumn("skew", skew)


def column_type_inventory(db_columns: DataFrame) -> DataFrame:
    """Columns per database by type and whether they are of unlimited length."""
    return (db_columns.groupBy("database_id", "system_type_id",
                               (F.col("max_length") == -1).alias("is_max"))
                      .agg(F.count(F.lit(1)).alias("columns"),
                           F.countDistinct("object_id").alias("tables")))


def distinct_objects_per_server_approx(db_objects: DataFrame, db_info: DataFrame,
                                       rsd: float = 0.01) -> DataFrame:
    """Object rows and an estimate of distinct object names per server.

    HyperLogLog++ sketches merge map-side, so no server's names are gathered
    in one place; ``rsd`` is the relative standard deviation of the estimate.
    """
    return (db_objects.select("database_id", "object_name")
                      .join(db_info.select("database_id", "server_name"), "database_id")
                      .groupBy("server_name")
                      .agg(F.count(F.lit(1)).alias("objects"),
                           F.approx_count_distinct("object_name", rsd).cast("bigint")
                            .alias("approx_names")))


def disabled_indexes(db_indexes: DataFrame, db_objects: DataFrame) -> DataFrame:
    """Disabled indexes with their table names; maintenance must not plan them."""
    names = db_objects.select(*OBJECT_KEY, "object_name").dropDuplicates(OBJECT_KEY)
    return (db_indexes.filter(F.col("is_disabled")).dropDuplicates(INDEX_KEY)
                      .select(*INDEX_KEY, "index_name")
                      .join(names, OBJECT_KEY, "left")
                      .select(*INDEX_KEY, "index_name", "object_name"))


def orphan_exclusions(exclusions: DataFrame, db_indexes: DataFrame,
                      db_objects: DataFrame) -> DataFrame:
    """Exclusions pointing at indexes no longer in the catalog, or with a stale object name."""
    idx = db_indexes.select(*INDEX_KEY).distinct().withColumn("_found", F.lit(True))
    names = (db_objects.select(*OBJECT_KEY, F.col("object_name").alias("_current"))
                       .dropDuplicates(OBJECT_KEY))
    joined = (exclusions.join(idx, INDEX_KEY, "left").join(names, OBJECT_KEY, "left"))
    reason = (F.when(F.col("_found").isNull(), F.lit("missing"))
               .when(F.col("object_name") != F.col("_current"), F.lit("renamed")))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                  .select(*INDEX_KEY, "exclusion_mask", "reason"))


def exclusion_calendar(exclusions: DataFrame, db_partitions: DataFrame) -> DataFrame:
    """Per weekday (1 Sunday .. 7 Saturday): excluded indexes and their partitions."""
    spark = exclusions.sparkSession
    # Seven rows, one per weekday: a table of fixed size.
    days = spark.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    parts = db_partitions.groupBy(*INDEX_KEY).agg(F.count(F.lit(1)).alias("_parts"))
    entries = (exclusions.select(*INDEX_KEY, "exclusion_mask")
                         .join(parts, INDEX_KEY, "left")
                         .withColumn("_parts", F.coalesce("_parts", F.lit(0))))
    hits = (entries.withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
                   .filter(F.col("exclusion_mask")
                           .bitwiseAND(F.call_function("shiftleft", F.lit(1), F.col("weekday") - 1)) != 0)
                   .groupBy("weekday")
                   .agg(F.count(F.lit(1)).alias("indexes"), F.sum("_parts").alias("partitions")))
    return (days.join(F.broadcast(hits), "weekday", "left")
                .select("weekday", F.coalesce("indexes", F.lit(0)).cast("bigint").alias("indexes"),
                        F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions")))
