"""Jobs over the registry of Parquet tables and the row groups of their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import layout as lay
from ..session import work_path
from ..sources.catalog import open_fleet
from .audit import source_tag


def _reg_zones(spark: SparkSession, data_dir: str):
    cat = open_fleet(spark, data_dir)
    return cat.table_registry, cat.file_zones


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return lay.file_inventory(*_reg_zones(spark, data_dir))


def layout_stats_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    return lay.layout_stats_limited(*_reg_zones(spark, data_dir))


def zone_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    return lay.zone_islands(*_reg_zones(spark, data_dir))


def reorganize_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return lay.reorganize_cost(*_reg_zones(spark, data_dir))


def parquet_space_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lay.parquet_space_report(*_reg_zones(spark, data_dir))


def table_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return lay.table_fingerprints(*_reg_zones(spark, data_dir))


def parquet_maintenance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan from footer statistics, saved to the plan table before anything is rewritten."""
    registry, zones = _reg_zones(spark, data_dir)
    plan = lay.parquet_maintenance_plan(registry, lay.layout_stats_limited(registry, zones), zones)
    path = work_path(spark, "parquet_plan", source_tag(data_dir))
    plan.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) for tests.

_SORTED_ZONES_SQL = """
z AS (SELECT * FROM file_zones
      WHERE table_id IN (SELECT table_id FROM table_registry WHERE sort_key IS NOT NULL)),
kz AS (SELECT * FROM z WHERE key_min IS NOT NULL AND key_max IS NOT NULL),
pf AS (SELECT table_id, partition_path, file_path, max(file_bytes) AS file_bytes FROM z GROUP BY ALL),
fr AS (
  SELECT table_id, partition_path, count(*) AS zones,
         100.0 * count(*) FILTER (WHERE ooo) / greatest(count(*) - 1, 1) AS fragmentation
  FROM (SELECT *, coalesce(key_min < lag(key_max) OVER (PARTITION BY table_id, partition_path
                                                        ORDER BY key_min, key_max), false) AS ooo
        FROM kz) GROUP BY ALL),
pg AS (SELECT table_id, partition_path, CAST((sum(file_bytes) + 8191) // 8192 AS BIGINT) AS page_count
       FROM pf GROUP BY ALL),
ls AS (
  SELECT pg.table_id, pg.partition_path,
         CAST(dense_rank() OVER (PARTITION BY pg.table_id ORDER BY pg.partition_path NULLS FIRST)
              AS INTEGER) AS partition_number,
         1 AS index_id, 0 AS index_level, CAST(coalesce(fr.zones, 0) AS BIGINT) AS zones,
         fr.fragmentation, pg.page_count
  FROM pg LEFT JOIN fr ON pg.table_id = fr.table_id
                       AND pg.partition_path IS NOT DISTINCT FROM fr.partition_path),
isl AS (
  SELECT *, sum(CASE WHEN key_min < rmax THEN 0 ELSE 1 END) OVER (
              PARTITION BY table_id, partition_path ORDER BY key_min, key_max
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island_no
  FROM (SELECT *, max(key_max) OVER (PARTITION BY table_id, partition_path ORDER BY key_min, key_max
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rmax
        FROM kz))
"""

LAYOUT_STATS_LIMITED_SQL = "WITH " + _SORTED_ZONES_SQL + "SELECT * FROM ls"

ZONE_ISLANDS_SQL = "WITH " + _SORTED_ZONES_SQL + """
SELECT table_id, partition_path, CAST(island_no AS BIGINT) AS island_no, count(*) AS zones,
       count(DISTINCT file_path) AS files, min(key_min) AS key_min, max(key_max) AS key_max,
       CAST(sum(compressed_bytes) AS BIGINT) AS compressed_bytes, count(*) > 1 AS needs_work
FROM isl GROUP BY ALL
"""

REORGANIZE_COST_SQL = "WITH " + _SORTED_ZONES_SQL + """,
big AS (SELECT table_id, partition_path, island_no FROM isl GROUP BY ALL HAVING count(*) > 1),
touched AS (
  SELECT DISTINCT i.table_id, i.partition_path, i.file_path FROM isl i JOIN big b
    ON i.table_id = b.table_id AND i.partition_path IS NOT DISTINCT FROM b.partition_path
   AND i.island_no = b.island_no)
SELECT pf.table_id, pf.partition_path, count(*) AS files,
       count(t.file_path) AS files_touched,
       CAST(sum(pf.file_bytes) AS BIGINT) AS rebuild_bytes,
       CAST(coalesce(sum(pf.file_bytes) FILTER (WHERE t.file_path IS NOT NULL), 0) AS BIGINT)
         AS reorganize_bytes
FROM pf LEFT JOIN touched t ON pf.table_id = t.table_id
  AND pf.partition_path IS NOT DISTINCT FROM t.partition_path AND pf.file_path = t.file_path
GROUP BY pf.table_id, pf.partition_path
"""

_FILES_SQL = """
tf AS (
  SELECT table_id, file_path, max(file_bytes) AS file_bytes, sum(compressed_bytes) AS cb,
         CAST(sum(row_count) AS BIGINT) AS row_count, count(*) AS row_groups
  FROM file_zones GROUP BY ALL)
"""

FILE_INVENTORY_SQL = "WITH " + _FILES_SQL + """
SELECT tf.table_id, r.database_id, regexp_extract(tf.file_path, '[^/]*$') AS logical_name,
       tf.file_path AS physical_name, CAST((file_bytes + 8191) // 8192 AS BIGINT) AS size_pages,
       CAST((cb + 8191) // 8192 AS BIGINT) AS used_pages, row_count, row_groups
FROM tf JOIN table_registry r USING (table_id)
"""

PARQUET_SPACE_REPORT_SQL = "WITH " + _FILES_SQL + """,
t AS (
  SELECT table_id, count(*) AS files,
         CAST(sum((file_bytes + 8191) // 8192) AS BIGINT) AS size_pages,
         CAST(sum((cb + 8191) // 8192) AS BIGINT) AS used_pages
  FROM tf GROUP BY ALL)
SELECT t.table_id, r.database_id, r.table_name, files, size_pages, used_pages,
       size_pages // 128 AS file_size_mb, (size_pages - used_pages) // 128 AS free_space_mb,
       CASE WHEN size_pages <> 0
            THEN CAST((200 * (size_pages - used_pages) + size_pages) // (2 * size_pages) AS VARCHAR)
                 || '.00%' END AS free_space_pct
FROM t JOIN table_registry r USING (table_id)
"""

PARQUET_MAINTENANCE_PLAN_SQL = "WITH " + _SORTED_ZONES_SQL + """,
pc AS (SELECT table_id, count(DISTINCT coalesce(partition_path, chr(0))) AS partition_count
       FROM z GROUP BY ALL),
todo AS (
  SELECT ls.table_id, ls.partition_path, r.location, ls.fragmentation, ls.page_count,
         pc.partition_count, len(r.large_columns) > 0 AS has_lob
  FROM ls JOIN table_registry r USING (table_id) JOIN pc USING (table_id)
  WHERE ls.fragmentation >= 5.0 AND ls.page_count > 8)
SELECT *, CASE WHEN partition_count > 1 THEN 'REORGANIZE_PARTITION'
               WHEN has_lob THEN 'REORGANIZE'
               WHEN fragmentation >= 30.0 THEN 'REBUILD' ELSE 'REORGANIZE' END AS action,
       row_number() OVER (ORDER BY fragmentation DESC, table_id, partition_path NULLS FIRST) AS seq
FROM todo
"""
