"""Jobs that load raw collected rows into clean tables and merge the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ingest as ing
from ..session import work_path
from ..sources.catalog import open_fleet
from .audit import source_tag


def ingest_phys_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    tag = source_tag(data_dir)
    return ing.ingest_phys_stats(spark, open_fleet(spark, data_dir).index_phys_stats,
                                 work_path(spark, "phys_stats", tag),
                                 work_path(spark, "phys_stats_quarantine", tag))


def ingest_file_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    tag = source_tag(data_dir)
    return ing.ingest_file_polls(spark, open_fleet(spark, data_dir).db_files,
                                 work_path(spark, "file_polls", tag),
                                 work_path(spark, "file_polls_quarantine", tag))


def merge_catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current catalog into a fresh fleet catalog table and return it."""
    cat = open_fleet(spark, data_dir)
    path = work_path(spark, "fleet_catalog", source_tag(data_dir), unique=True)
    return ing.merge_catalog_snapshot(spark, ing.catalog_snapshot(cat.db_info, cat.db_objects), path)


# Reference SQL (DuckDB dialect) for tests.

INGEST_PHYS_STATS_SQL = """
SELECT database_id, object_id, index_id, partition_number, alloc_unit_type, index_level,
       index_depth, avg_fragmentation_pct, fragment_count, page_count, scan_mode, snapshot_at,
       collected_at
FROM index_phys_stats
WHERE avg_fragmentation_pct IS NOT NULL AND NOT isnan(avg_fragmentation_pct)
  AND avg_fragmentation_pct BETWEEN 0 AND 100 AND page_count >= 0 AND index_level < index_depth
QUALIFY row_number() OVER (
  PARTITION BY database_id, object_id, index_id, partition_number, alloc_unit_type, index_level,
               snapshot_at
  ORDER BY collected_at DESC, page_count DESC, index_depth DESC, avg_fragmentation_pct DESC,
           fragment_count DESC NULLS LAST, scan_mode DESC) = 1
"""

INGEST_FILE_POLLS_SQL = """
SELECT database_id, file_id, polled_at, logical_name, physical_name, file_type, size_pages,
       used_pages, max_size_pages
FROM db_files
WHERE NOT coalesce(size_pages < 0 OR used_pages < 0 OR used_pages > size_pages, false)
QUALIFY row_number() OVER (PARTITION BY database_id, file_id, polled_at
  ORDER BY size_pages DESC, coalesce(used_pages, -1) DESC, logical_name DESC,
           physical_name DESC, file_type DESC, max_size_pages DESC) = 1
"""

MERGE_CATALOG_SNAPSHOT_SQL = """
SELECT d.database_id, d.server_name, d.database_name, d.state, d.recovery_model,
       coalesce(o.n, 0) AS object_count,
       lower(trim(database_name)) IN ('master', 'tempdb', 'model', 'msdb') AS is_system,
       true AS present
FROM db_info d LEFT JOIN (SELECT database_id, count(*) AS n FROM db_objects GROUP BY 1) o
  USING (database_id)
"""
