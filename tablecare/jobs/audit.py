"""Jobs over the maintenance event log."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit as au
from ..sources.catalog import open_fleet
from ..session import work_path


def source_tag(data_dir: str) -> str:
    """A short stable tag of an input folder, so tables of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.fold_maintenance_log(open_fleet(spark, data_dir).defrag_events)


# Version of the log table layout; a new layout starts a new table.
LOG_TABLE_VERSION = "v2"


def fold_maintenance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the events, append new rows to the log table, and return the table's log."""
    path = work_path(spark, "maintenance_log", LOG_TABLE_VERSION, source_tag(data_dir))
    au.append_log(spark, _log(spark, data_dir), path)
    return au.read_log(spark, path)


def work_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.work_progress(open_fleet(spark, data_dir).defrag_events)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.run_summary(_log(spark, data_dir))


def open_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.open_actions(_log(spark, data_dir))


def pages_maintained_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.pages_maintained_daily(_log(spark, data_dir))


def action_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.action_duration_quantiles_approx(_log(spark, data_dir))


def action_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.action_duration_model(_log(spark, data_dir))


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return au.maintenance_effect(au.fold_maintenance_log(cat.defrag_events),
                                 cat.index_phys_stats)


def audit_maintenance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule that a logged action should have followed but did not."""
    cat = open_fleet(spark, data_dir)
    return au.rule_breaches(_log(spark, data_dir), cat.defrag_exclusions, cat.db_info, cat.db_partitions, cat.db_columns)


# Reference SQL (DuckDB dialect) for tests.

FOLD_SQL = """
ev AS (SELECT DISTINCT * FROM defrag_events),
st AS (
  SELECT run_id, seq, server_name, database_id, object_id, index_id, partition_number,
         object_name, fragmentation, page_count, sql_command, event_at AS started_at
  FROM ev WHERE event_kind = 'start'
  QUALIFY row_number() OVER (PARTITION BY run_id, seq
    ORDER BY event_at,
             (server_name IS NULL)::INT + (database_id IS NULL)::INT + (object_id IS NULL)::INT
             + (index_id IS NULL)::INT + (partition_number IS NULL)::INT
             + (object_name IS NULL)::INT + (fragmentation IS NULL)::INT
             + (page_count IS NULL)::INT + (sql_command IS NULL)::INT,
             server_name, database_id, object_id, index_id, partition_number,
             object_name, fragmentation, page_count, sql_command) = 1),
en AS (SELECT run_id, seq, min(event_at) AS ended_at FROM ev WHERE event_kind = 'end' GROUP BY ALL),
log AS (
  SELECT st.*, en.ended_at,
         CAST(epoch(date_trunc('second', en.ended_at))
              - epoch(date_trunc('second', st.started_at)) AS BIGINT) AS duration_seconds
  FROM st LEFT JOIN en USING (run_id, seq)),
kinded AS (
  SELECT *, CASE WHEN contains(sql_command, 'Rebuild') THEN 'REBUILD'
                 WHEN contains(sql_command, 'ReOrganize Partition') THEN 'REORGANIZE_PARTITION'
                 ELSE 'REORGANIZE' END AS kind
  FROM log)
"""

FOLD_MAINTENANCE_LOG_SQL = "WITH " + FOLD_SQL + "SELECT * FROM log"

WORK_PROGRESS_SQL = """
WITH a AS (
  SELECT run_id, seq, bool_or(event_kind = 'start') AS started, bool_or(event_kind = 'end') AS ended,
         max(event_at) AS last_at
  FROM defrag_events GROUP BY ALL)
SELECT run_id, count(*) FILTER (WHERE started) AS total,
       count(*) FILTER (WHERE started AND ended) AS done,
       count(*) FILTER (WHERE started) - count(*) FILTER (WHERE started AND ended) AS pending,
       max(last_at) AS last_event_at
FROM a GROUP BY run_id HAVING count(*) FILTER (WHERE started) > 0
"""

RUN_SUMMARY_SQL = "WITH " + FOLD_SQL + """
SELECT run_id, min(server_name) AS server_name, count(*) AS actions,
       count(*) FILTER (WHERE ended_at IS NULL) AS failed,
       CAST(sum(page_count) AS BIGINT) AS pages,
       CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS duration_seconds,
       min(started_at) AS started_at, max(ended_at) AS ended_at
FROM log GROUP BY run_id
"""

OPEN_ACTIONS_SQL = "WITH " + FOLD_SQL + """
SELECT run_id, seq, database_id, object_id, index_id, partition_number, sql_command, started_at
FROM log WHERE ended_at IS NULL
"""

PAGES_MAINTAINED_DAILY_SQL = "WITH " + FOLD_SQL + """
SELECT server_name, CAST(started_at AS DATE) AS day, count(*) AS actions,
       CAST(sum(page_count) AS BIGINT) AS pages, CAST(sum(duration_seconds) AS BIGINT) AS seconds
FROM log WHERE ended_at IS NOT NULL GROUP BY ALL
"""

ACTION_DURATION_MODEL_SQL = "WITH " + FOLD_SQL + """
SELECT kind, count(*) AS n,
       regr_intercept(CAST(duration_seconds AS DOUBLE), CAST(page_count AS DOUBLE)) AS intercept,
       regr_slope(CAST(duration_seconds AS DOUBLE), CAST(page_count AS DOUBLE)) AS slope,
       regr_r2(CAST(duration_seconds AS DOUBLE), CAST(page_count AS DOUBLE)) AS r2
FROM kinded WHERE duration_seconds IS NOT NULL
GROUP BY kind HAVING count(*) >= 2 AND var_pop(CAST(page_count AS DOUBLE)) > 0
"""

MAINTENANCE_EFFECT_SQL = "WITH " + FOLD_SQL + """,
leaf AS (
  SELECT database_id, object_id, index_id, partition_number, snapshot_at,
         max(avg_fragmentation_pct) FILTER (WHERE index_level = 0
             AND avg_fragmentation_pct IS NOT NULL AND NOT isnan(avg_fragmentation_pct)) AS leaf_pct
  FROM index_phys_stats GROUP BY ALL),
nxt AS (
  SELECT l.run_id, l.seq, l.fragmentation AS before_pct, s.snapshot_at AS next_snapshot_at,
         s.leaf_pct AS after_pct
  FROM log l JOIN leaf s USING (database_id, object_id, index_id, partition_number)
  WHERE l.ended_at IS NOT NULL AND s.snapshot_at > l.ended_at
  QUALIFY row_number() OVER (PARTITION BY l.run_id, l.seq ORDER BY s.snapshot_at) = 1)
SELECT run_id, seq, before_pct, next_snapshot_at, after_pct, before_pct - after_pct AS drop_pct
FROM nxt WHERE after_pct IS NOT NULL
"""

# Per run and table, over a view ``reports`` of a run's rewrite reports.
MAINTENANCE_RUN_REPORT_SQL = """
SELECT run_id, seq, table_id, max(action) AS action, max(location) AS location,
       max(bytes_rewritten) AS bytes_rewritten, max(bytes_copied) AS bytes_copied,
       CASE WHEN max(bytes_rewritten) + max(bytes_copied) > 0
            THEN round(100.0 * max(bytes_rewritten)
                       / (max(bytes_rewritten) + max(bytes_copied)), 2) END AS rewritten_pct,
       count(*) FILTER (WHERE phase = 'before') AS partitions,
       sum(page_count) FILTER (WHERE phase = 'before') AS pages_before,
       sum(page_count) FILTER (WHERE phase = 'after') AS pages_after,
       CASE WHEN sum(page_count) FILTER (WHERE phase = 'before'
                                          AND fragmentation IS NOT NULL) > 0
            THEN round(sum(fragmentation * page_count) FILTER (WHERE phase = 'before')
                       / sum(page_count) FILTER (WHERE phase = 'before'
                                                  AND fragmentation IS NOT NULL), 2)
            END AS fragmentation_before,
       CASE WHEN sum(page_count) FILTER (WHERE phase = 'after'
                                          AND fragmentation IS NOT NULL) > 0
            THEN round(sum(fragmentation * page_count) FILTER (WHERE phase = 'after')
                       / sum(page_count) FILTER (WHERE phase = 'after'
                                                  AND fragmentation IS NOT NULL), 2)
            END AS fragmentation_after,
       max(fragmentation) FILTER (WHERE phase = 'before') AS worst_fragmentation_before,
       max(fragmentation) FILTER (WHERE phase = 'after') AS worst_fragmentation_after
FROM reports
GROUP BY run_id, seq, table_id
"""

AUDIT_MAINTENANCE_LOG_SQL = "WITH " + FOLD_SQL + """,
runs AS (SELECT run_id, 1 << dayofweek(min(started_at)) AS bit FROM log GROUP BY run_id),
facts AS (
  SELECT k.*, bit,
    (SELECT count(*) FROM db_partitions p WHERE p.database_id = k.database_id AND p.object_id = k.object_id
       AND p.index_id = k.index_id) AS parts,
    (SELECT count(*) FROM db_columns c WHERE c.database_id = k.database_id AND c.object_id = k.object_id
       AND (c.system_type_id IN (34, 35, 99) OR c.max_length = -1)) AS lobs
  FROM kinded k JOIN runs USING (run_id)),
breaches AS (
  SELECT *, 'heap' AS rule FROM facts WHERE index_id = 0
  UNION ALL SELECT *, 'small' FROM facts WHERE page_count <= 8
  UNION ALL SELECT *, 'low' FROM facts WHERE fragmentation < 5.0 AND NOT isnan(fragmentation)
  UNION ALL SELECT *, 'database' FROM facts WHERE database_id IN (
    SELECT database_id FROM db_info WHERE lower(rtrim(database_name, ' ')) IN ('master', 'tempdb'))
  UNION ALL SELECT *, 'excluded' FROM facts f WHERE EXISTS (
    SELECT 1 FROM defrag_exclusions e WHERE e.database_id = f.database_id AND e.object_id = f.object_id
      AND e.index_id = f.index_id AND e.exclusion_mask & f.bit <> 0)
  UNION ALL SELECT *, 'action' FROM facts
    WHERE sql_command IS NOT NULL AND fragmentation IS NOT NULL AND NOT isnan(fragmentation)
      AND database_id IS NOT NULL AND object_id IS NOT NULL AND index_id IS NOT NULL
      AND kind <> CASE WHEN parts > 1 THEN 'REORGANIZE_PARTITION' WHEN lobs > 0 THEN 'REORGANIZE'
                       WHEN fragmentation >= 30.0 THEN 'REBUILD' ELSE 'REORGANIZE' END)
SELECT run_id, seq, rule, server_name, database_id, object_id, index_id, partition_number FROM breaches
"""
