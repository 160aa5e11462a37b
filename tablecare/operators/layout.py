"""Layout of sorted Parquet tables, measured from row-group key ranges.

A *zone* is a run of adjacent rows summarised as ``(key_min, key_max)`` of the
table's sort key: a row group read from a file footer, or a fixed number of
adjacent rows when measured from the data. Sorting a partition's zones by
``(key_min, key_max)``, a zone is *out of order* when its ``key_min`` is below
the ``key_max`` of the zone before it, and

    fragmentation = 100 * out_of_order / greatest(zones - 1, 1).

The score depends only on the key ranges, never on file names or task order.
Zones whose ranges overlap chain into *islands*; a reorganize rewrites only
islands with more than one zone, a rebuild rewrites everything.

All windows here run over zone summaries (one row per row group), never
over table rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.space import bytes_to_pages, free_space_mb, free_space_pct, pages_to_mb

PART_KEY = ["table_id", "partition_path"]


def sorted_tables(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("sort_key").isNotNull())


def _zone_order(*ties: str):
    return Window.partitionBy(*PART_KEY).orderBy("key_min", "key_max", *ties)


def partition_files(zones: DataFrame) -> DataFrame:
    """Distinct files of each partition with their size."""
    return (zones.groupBy(*PART_KEY, "file_path")
                 .agg(F.max("file_bytes").alias("file_bytes")))


def _first_key(key: dict | int) -> tuple:
    """A key bound as Spark orders it: a number, or the filled fields of ``KEY_TYPE``."""
    if not isinstance(key, dict):
        return (key,)
    real = key["real"]
    if real is not None:  # NaN is greater than all numbers
        return (real != real, 0.0 if real != real else real)
    return tuple(v for v in key.values() if v is not None)


def _count_disorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each partition's sorted zones in a task: their number, how many begin below the
    end of the one before, the first zone and the end of the last one."""
    current, run, schema = None, None, None
    for batch in batches:
        schema = pa.schema([*batch.schema, ("last_max", batch.schema.field("key_max").type), ("zones", pa.int64()),
                            ("disorder", pa.int64())])
        done = []
        for table, path, least, greatest in zip(*(c.to_pylist() for c in batch.columns)):
            if (table, path) != current:
                done += [run] if run else []
                current = (table, path)
                run = [table, path, least, greatest, greatest, 1, 0]
            else:
                run[5] += 1
                run[6] += _first_key(least) < _first_key(run[4])
                run[4] = greatest
        if done:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if run:
        yield pa.record_batch([pa.array([c], f.type) for c, f in zip(run, schema)], schema=schema)


def fragmentation_of(zones: DataFrame, spread: bool = False) -> DataFrame:
    """``zones`` and ``fragmentation`` per partition from zones with both key bounds.

    With ``spread``, the zones of all partitions are sorted together over all tasks. Each
    task counts the disorder inside its stretch, and one row per stretch carries the end
    of its last zone to the next. So a partition with a billion zones is no single task.
    """
    keyed = zones.filter(F.col("key_min").isNotNull() & F.col("key_max").isNotNull())
    order = [*PART_KEY, "key_min", "key_max"]
    before = F.col("key_max")
    if spread:
        kind = keyed.schema["key_max"].dataType.simpleString()
        keyed = (keyed.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
                 .mapInArrow(_count_disorder, f"table_id bigint, partition_path string, key_min {kind}, key_max {kind}, "
                                              f"last_max {kind}, zones bigint, disorder bigint"))
        before = F.col("last_max")
    else:
        keyed = keyed.withColumns({"zones": F.lit(1), "disorder": F.lit(0)})
    flagged = keyed.withColumn(
        "_ooo", F.coalesce(F.col("key_min") < F.lag(before).over(_zone_order()), F.lit(False)).cast("int"))
    return (flagged.groupBy(*PART_KEY)
                   .agg(F.sum("zones").alias("zones"), F.sum(F.col("_ooo") + F.col("disorder")).alias("_ooo"))
                   .select(*PART_KEY, "zones",
                           (F.lit(100.0) * F.col("_ooo")
                            / F.greatest(F.col("zones") - 1, F.lit(1))).alias("fragmentation")))


def layout_stats_limited(registry: DataFrame, zones: DataFrame, spread: bool = False) -> DataFrame:
    """Fragmentation and page count of every partition of every sorted table.

    Zones are row groups from file footers (key bounds from their statistics).
    ``partition_number`` ranks partition paths within a table from 1 (an
    unpartitioned table is one partition); a partition without usable key
    statistics gets NULL fragmentation. ``spread`` suits partitions with very many zones.
    """
    z = zones.join(sorted_tables(registry).select("table_id"), "table_id", "left_semi")
    pages = (partition_files(z).groupBy(*PART_KEY)
                               .agg(bytes_to_pages(F.sum("file_bytes")).alias("page_count")))
    frag = fragmentation_of(z, spread)
    numbered = pages.withColumn(
        "partition_number",
        F.dense_rank().over(Window.partitionBy("table_id")
                            .orderBy(F.col("partition_path").asc_nulls_first())).cast("int"))
    return (numbered.join(frag, [numbered[c].eqNullSafe(frag[c]) for c in PART_KEY], "left")
                    .select(numbered["table_id"], numbered["partition_path"], "partition_number",
                            F.lit(1).alias("index_id"), F.lit(0).alias("index_level"),
                            F.coalesce(frag["zones"], F.lit(0)).cast("bigint").alias("zones"),
                            frag["fragmentation"], numbered["page_count"]))


def zone_island_members(registry: DataFrame, zones: DataFrame) -> DataFrame:
    """Each keyed zone with the island number and island size it belongs to."""
    z = (zones.join(sorted_tables(registry).select("table_id"), "table_id", "left_semi")
              .filter(F.col("key_min").isNotNull() & F.col("key_max").isNotNull()))
    w = _zone_order("file_path", "row_group")
    running = F.max("key_max").over(w.rowsBetween(Window.unboundedPreceding, -1))
    numbered = (z.withColumn("_start", F.when(F.col("key_min") < running, 0).otherwise(1))
                 .withColumn("island_no", F.sum("_start").over(
                     w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint")))
    return numbered.withColumn(
        "island_zones", F.count(F.lit(1)).over(Window.partitionBy(*PART_KEY, "island_no")))


def zone_islands(registry: DataFrame, zones: DataFrame) -> DataFrame:
    """Islands of overlapping row groups per sorted partition, in key order.

    A zone starts a new island unless its ``key_min`` is below the greatest
    ``key_max`` of all zones before it. Islands with more than one zone are
    what a reorganize rewrites.
    """
    return (zone_island_members(registry, zones)
            .groupBy(*PART_KEY, "island_no")
            .agg(F.count(F.lit(1)).alias("zones"),
                 F.countDistinct("file_path").alias("files"),
                 F.min("key_min").alias("key_min"),
                 F.max("key_max").alias("key_max"),
                 F.sum("compressed_bytes").cast("bigint").alias("compressed_bytes"))
            .withColumn("needs_work", F.col("zones") > 1))


def reorganize_cost(registry: DataFrame, zones: DataFrame) -> DataFrame:
    """Bytes a rebuild rewrites against bytes a reorganize rewrites, per sorted partition."""
    z = zones.join(sorted_tables(registry).select("table_id"), "table_id", "left_semi")
    files = partition_files(z)
    touched = (zone_island_members(registry, zones)
               .filter(F.col("island_zones") > 1)
               .select(*PART_KEY, "file_path").distinct()
               .withColumn("_touched", F.lit(True)))
    marked = files.join(touched, [files[c].eqNullSafe(touched[c])
                                  for c in PART_KEY + ["file_path"]], "left") \
                  .select(files["table_id"], files["partition_path"], files["file_path"],
                          files["file_bytes"], F.coalesce("_touched", F.lit(False)).alias("t"))
    return (marked.groupBy(*PART_KEY)
                  .agg(F.count(F.lit(1)).alias("files"),
                       F.count_if("t").cast("bigint").alias("files_touched"),
                       F.sum("file_bytes").cast("bigint").alias("rebuild_bytes"),
                       F.coalesce(F.sum(F.when(F.col("t"), F.col("file_bytes"))), F.lit(0))
                        .cast("bigint").alias("reorganize_bytes")))


def table_files(zones: DataFrame) -> DataFrame:
    """One row per (table, file): size, used bytes, rows, row groups, last change."""
    return (zones.groupBy("table_id", "file_path")
                 .agg(F.max("file_bytes").alias("file_bytes"),
                      F.max("modified_at").alias("modified_at"),
                      F.sum("compressed_bytes").alias("compressed_bytes"),
                      F.sum("row_count").cast("bigint").alias("row_count"),
                      F.count("row_group").alias("row_groups")))


def file_inventory(registry: DataFrame, zones: DataFrame) -> DataFrame:
    """Each data file of each registered table, with allocated and used pages."""
    files = table_files(zones.join(registry.select("table_id"), "table_id", "left_semi"))
    return (files.join(registry.select("table_id", "database_id"), "table_id")
                 .select("table_id", "database_id",
                         F.substring_index("file_path", "/", -1).alias("logical_name"),
                         F.col("file_path").alias("physical_name"),
                         bytes_to_pages("file_bytes").alias("size_pages"),
                         bytes_to_pages("compressed_bytes").alias("used_pages"),
                         "row_count", "row_groups"))


def parquet_space_report(registry: DataFrame, zones: DataFrame) -> DataFrame:
    """Size, used space and overhead of each registered table in MB and percent."""
    files = table_files(zones).select(
        "table_id", bytes_to_pages("file_bytes").alias("size_pages"),
        bytes_to_pages("compressed_bytes").alias("used_pages"))
    per_table = (files.groupBy("table_id")
                      .agg(F.count(F.lit(1)).alias("files"),
                           F.sum("size_pages").cast("bigint").alias("size_pages"),
                           F.sum("used_pages").cast("bigint").alias("used_pages")))
    return (registry.select("table_id", "database_id", "table_name")
                    .join(per_table, "table_id")
                    .select("table_id", "database_id", "table_name", "files", "size_pages",
                            "used_pages", pages_to_mb("size_pages").alias("file_size_mb"),
                            free_space_mb("size_pages", "used_pages").alias("free_space_mb"),
                            free_space_pct("size_pages", "used_pages").alias("free_space_pct")))


def table_fingerprints(registry: DataFrame, zones: DataFrame) -> DataFrame:
    """A fingerprint of each table's file list, equal exactly when the file sets are equal.

    The fingerprint combines per-file hashes with sums, which do not depend
    on order and aggregate map-side, so no table's file list is gathered in
    one place. Two independent 64-bit hashes summed as decimals (no
    overflow), with the file count, make accidental equality negligible.
    """
    files = (zones.select("table_id", "file_path", "file_bytes", "modified_at").distinct()
                  .withColumn("_h1", F.xxhash64("file_path", "file_bytes", "modified_at")
                              .cast("decimal(20,0)"))
                  .withColumn("_h2", F.xxhash64(F.lit("tablecare"), "modified_at", "file_bytes",
                                                "file_path").cast("decimal(20,0)")))
    per_table = (files.groupBy("table_id")
                      .agg(F.countDistinct("file_path").alias("files"),
                           F.count(F.lit(1)).alias("_entries"),
                           F.max("modified_at").alias("last_modified"),
                           F.sum("_h1").alias("_s1"), F.sum("_h2").alias("_s2")))
    bytes_per_table = (files.groupBy("table_id", "file_path").agg(F.max("file_bytes").alias("b"))
                            .groupBy("table_id").agg(F.sum("b").cast("bigint").alias("total_bytes")))
    fp = F.sha2(F.concat_ws("|", F.col("_entries").cast("string"), F.col("_s1").cast("string"),
                            F.col("_s2").cast("string")), 256)
    return (registry.select("table_id")
                    .join(per_table, "table_id")
                    .join(bytes_per_table, "table_id")
                    .select("table_id", "files", "total_bytes", "last_modified",
                            fp.alias("fingerprint")))


def parquet_maintenance_plan(registry: DataFrame, layout: DataFrame, zones: DataFrame,
                             min_fragmentation: float = 5.0, rebuild_threshold: float = 30.0,
                             min_pages_exclusive: int = 8) -> DataFrame:
    """Which partitions of which sorted tables to repair, with what action, worst first."""
    from ..functions.ranking import global_seq

    parts = (zones.groupBy("table_id")
                  .agg(F.countDistinct(F.coalesce("partition_path", F.lit("\u0000")))
                       .cast("bigint").alias("partition_count")))
    frag = F.col("fragmentation")
    todo = (layout.filter(frag.isNotNull() & ~F.isnan(frag) & (frag >= F.lit(min_fragmentation))
                          & (F.col("page_count") > min_pages_exclusive))
                  .join(registry.select("table_id", "location",
                                        (F.size("large_columns") > 0).alias("has_lob")),
                        "table_id")
                  .join(parts, "table_id"))
    action = (F.when(F.col("partition_count") > 1, F.lit("REORGANIZE_PARTITION"))
               .when(F.col("has_lob"), F.lit("REORGANIZE"))
               .when(frag >= F.lit(rebuild_threshold), F.lit("REBUILD"))
               .otherwise(F.lit("REORGANIZE")))
    todo = todo.withColumn("action", action).withColumn(
        "_path_order", F.coalesce("partition_path", F.lit("")))
    todo = todo.withColumn("_has_path", F.col("partition_path").isNotNull())
    order = [("fragmentation", False), ("table_id", True), ("_has_path", True),
             ("_path_order", True)]
    ranked = global_seq(todo, order)
    return ranked.select("table_id", "partition_path", "location", "fragmentation", "page_count",
                         "partition_count", "has_lob", "action", "seq")
