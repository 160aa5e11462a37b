"""Jobs of fleet inventories, statistics trends and the nightly schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import advisor as adv
from ..operators import audit as au
from ..operators import inventory as inv
from ..operators import trends as tr
from ..operators.snapshots import DEFAULT_STATS_AS_OF, latest_rows
from ..plans.maintenance import PlanOptions, maintenance_plan
from ..plans.schedule import nightly_schedule as _schedule
from ..plans.simulation import simulate_policies
from ..sources.catalog import open_fleet
from .advisor import _LATEST_ROWS_SQL, advisor_ctes
from .audit import FOLD_SQL

AS_OF = DEFAULT_STATS_AS_OF


def fragmentation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which an index partition stayed in need of maintenance."""
    cat = open_fleet(spark, data_dir)
    return tr.fragmentation_episodes(cat.index_stats_history, au.fold_maintenance_log(cat.defrag_events))


def simulate_maintenance_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work and mean fragmentation that other thresholds would have led to."""
    cat = open_fleet(spark, data_dir)
    return simulate_policies(cat.index_stats_history, cat.db_partitions, cat.db_columns)


def database_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.database_state_summary(open_fleet(spark, data_dir).db_info)


def duplicate_database_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.duplicate_database_names(open_fleet(spark, data_dir).db_info)


def heap_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return inv.heap_tables(cat.db_indexes, cat.db_partitions, cat.db_objects)


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.partition_skew(open_fleet(spark, data_dir).db_partitions)


def column_type_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.column_type_inventory(open_fleet(spark, data_dir).db_columns)


def distinct_objects_per_server_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return inv.distinct_objects_per_server_approx(cat.db_objects, cat.db_info)


def disabled_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return inv.disabled_indexes(cat.db_indexes, cat.db_objects)


def orphan_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return inv.orphan_exclusions(cat.defrag_exclusions, cat.db_indexes, cat.db_objects)


def exclusion_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return inv.exclusion_calendar(cat.defrag_exclusions, cat.db_partitions)


def late_poll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.late_poll_report(open_fleet(spark, data_dir).index_phys_stats)


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.snapshot_coverage(open_fleet(spark, data_dir).index_phys_stats)


def fragmentation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.fragmentation_trend(open_fleet(spark, data_dir).index_phys_stats)


def fragmentation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.fragmentation_forecast(open_fleet(spark, data_dir).index_phys_stats)


def fragmentation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return tr.fragmentation_histogram(cat.index_phys_stats, cat.db_info, AS_OF)


def fragmentation_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return tr.fragmentation_quantiles_approx(cat.index_phys_stats, cat.db_info, AS_OF)


def worst_indexes_per_server(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    cands = adv.select_candidates(latest_rows(cat.index_phys_stats, AS_OF),
                                  adv.select_databases(cat.db_info))
    planned = adv.apply_exclusions(cands, cat.defrag_exclusions, AS_OF)
    return tr.worst_indexes_per_server(planned, cat.db_info, 10)


def new_work_since_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return tr.new_work_since(cat.index_phys_stats, cat.db_info, AS_OF, 7)


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.repeat_offenders(open_fleet(spark, data_dir).index_phys_stats)


def orphan_phys_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return tr.orphan_phys_stats(cat.index_phys_stats, cat.db_partitions, cat.db_info)


def nightly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    plan = maintenance_plan(cat, PlanOptions())
    model = au.action_duration_model(au.fold_maintenance_log(cat.defrag_events))
    return _schedule(plan, model, 14400.0)


# Reference SQL (DuckDB dialect) for tests.

DATABASE_STATE_SUMMARY_SQL = """
SELECT server_name, state_desc, updateability, recovery_model, count(*) AS databases,
       count(*) FILTER (WHERE lower(rtrim(database_name, ' ')) IN ('master', 'tempdb', 'model', 'msdb'))
         AS system
FROM db_info GROUP BY ALL
"""

DUPLICATE_DATABASE_NAMES_SQL = """
SELECT lower(rtrim(database_name, ' ')) AS norm_name, count(DISTINCT database_id) AS databases,
       count(DISTINCT server_name) AS servers, count(DISTINCT database_name) AS spellings
FROM db_info GROUP BY 1 HAVING count(DISTINCT database_id) >= 2
"""

HEAP_TABLES_SQL = """
WITH idx AS (SELECT DISTINCT database_id, object_id, index_id FROM db_indexes),
obj AS (SELECT database_id, object_id, any_value(schema_name) AS schema_name,
               any_value(object_name) AS object_name FROM db_objects GROUP BY ALL)
SELECT h.database_id, h.object_id, o.schema_name, o.object_name,
       (SELECT count(*) FROM db_partitions p WHERE p.database_id = h.database_id
          AND p.object_id = h.object_id AND p.index_id = 0) AS partitions,
       CAST(coalesce((SELECT sum(row_count) FROM db_partitions p WHERE p.database_id = h.database_id
          AND p.object_id = h.object_id AND p.index_id = 0), 0) AS BIGINT) AS row_count,
       (SELECT count(*) FROM idx i WHERE i.database_id = h.database_id
          AND i.object_id = h.object_id AND i.index_id <> 0) AS nonclustered
FROM idx h LEFT JOIN obj o USING (database_id, object_id)
WHERE h.index_id = 0
"""

PARTITION_SKEW_SQL = """
SELECT database_id, object_id, index_id, count(*) AS partitions,
       CAST(sum(row_count) AS BIGINT) AS total_rows, max(row_count) AS max_rows,
       CASE WHEN sum(row_count) <> 0 THEN max(row_count) * count(*) / sum(row_count) END AS skew
FROM db_partitions GROUP BY ALL HAVING count(*) >= 2
"""

COLUMN_TYPE_INVENTORY_SQL = """
SELECT database_id, system_type_id, max_length = -1 AS is_max, count(*) AS columns,
       count(DISTINCT object_id) AS tables
FROM db_columns GROUP BY ALL
"""

DISABLED_INDEXES_SQL = """
SELECT i.database_id, i.object_id, i.index_id, i.index_name, o.object_name
FROM (SELECT DISTINCT database_id, object_id, index_id, index_name FROM db_indexes
      WHERE is_disabled) i
LEFT JOIN (SELECT DISTINCT database_id, object_id, object_name FROM db_objects) o
  USING (database_id, object_id)
"""

ORPHAN_EXCLUSIONS_SQL = """
WITH o AS (SELECT DISTINCT database_id, object_id, object_name AS cur FROM db_objects),
j AS (
  SELECT e.*, EXISTS (SELECT 1 FROM db_indexes i WHERE i.database_id = e.database_id
                      AND i.object_id = e.object_id AND i.index_id = e.index_id) AS found, o.cur
  FROM defrag_exclusions e LEFT JOIN o USING (database_id, object_id))
SELECT database_id, object_id, index_id, exclusion_mask,
       CASE WHEN NOT found THEN 'missing' ELSE 'renamed' END AS reason
FROM j WHERE NOT found OR object_name <> cur
"""

EXCLUSION_CALENDAR_SQL = """
WITH days AS (SELECT CAST(range AS INTEGER) AS weekday FROM range(1, 8)),
pc AS (SELECT database_id, object_id, index_id, count(*) AS n FROM db_partitions GROUP BY ALL),
e AS (SELECT e.exclusion_mask, coalesce(pc.n, 0) AS n FROM defrag_exclusions e
      LEFT JOIN pc USING (database_id, object_id, index_id))
SELECT d.weekday,
       count(e.exclusion_mask) AS indexes,
       CAST(coalesce(sum(e.n), 0) AS BIGINT) AS partitions
FROM days d LEFT JOIN e ON (e.exclusion_mask & (1 << (d.weekday - 1))) <> 0
GROUP BY d.weekday
"""

LATE_POLL_REPORT_SQL = """
SELECT CAST(snapshot_at AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(collected_at) - epoch_us(snapshot_at) > 24 * 3600e6) AS late,
       max((epoch_us(collected_at) - epoch_us(snapshot_at)) / 3600e6) AS max_delay_hours
FROM index_phys_stats GROUP BY 1
"""

SNAPSHOT_COVERAGE_SQL = """
SELECT CAST(date_trunc('week', snapshot_at) AS DATE) AS week, count(DISTINCT database_id) AS databases,
       count(DISTINCT (database_id, object_id, index_id, partition_number)) AS work_keys,
       count(DISTINCT (database_id, object_id, index_id, partition_number))
         FILTER (WHERE scan_mode = 'DETAILED') AS detailed_keys,
       count(*) AS rows
FROM index_phys_stats GROUP BY 1
"""

ORPHAN_PHYS_STATS_SQL = """
SELECT s.database_id, s.object_id, s.index_id, s.partition_number,
       CASE WHEN s.database_id NOT IN (SELECT database_id FROM db_info) THEN 'database'
            ELSE 'partition' END AS reason,
       count(*) AS rows
FROM index_phys_stats s
WHERE s.database_id NOT IN (SELECT database_id FROM db_info)
   OR NOT EXISTS (SELECT 1 FROM db_partitions p WHERE p.database_id = s.database_id
                  AND p.object_id = s.object_id AND p.index_id = s.index_id
                  AND p.partition_number = s.partition_number)
GROUP BY ALL
"""

REPEAT_OFFENDERS_SQL = """
SELECT database_id, object_id, index_id, partition_number, count(DISTINCT snapshot_at) AS flagged_snapshots,
       min(snapshot_at) AS first_flagged, max(snapshot_at) AS last_flagged
FROM index_phys_stats
WHERE index_id > 0 AND index_level = 0 AND page_count > 8 AND avg_fragmentation_pct IS NOT NULL
  AND NOT isnan(avg_fragmentation_pct) AND avg_fragmentation_pct >= 5.0
GROUP BY ALL HAVING count(DISTINCT snapshot_at) >= 3
"""

FRAGMENTATION_HISTOGRAM_SQL = "WITH " + advisor_ctes(minimum=0.0) + """
SELECT d.server_name, CAST(least(floor(c.fragmentation / 10) * 10, 90) AS INTEGER) AS band,
       count(*) AS work_keys, CAST(sum(c.page_count) AS BIGINT) AS pages
FROM cand c JOIN db_info d USING (database_id) GROUP BY ALL
"""

WORST_INDEXES_PER_SERVER_SQL = "WITH " + _LATEST_ROWS_SQL + """
SELECT * FROM (
  SELECT d.server_name,
         CAST(row_number() OVER (PARTITION BY d.server_name ORDER BY k.fragmentation DESC,
              k.page_count DESC, k.database_id, k.object_id, k.index_id, k.partition_number)
              AS INTEGER) AS rank,
         k.database_id, k.object_id, k.index_id, k.partition_number, k.fragmentation, k.page_count
  FROM kept k LEFT JOIN db_info d USING (database_id)) WHERE rank <= 10
"""

NEW_WORK_SINCE_LAST_WEEK_SQL = "WITH " + advisor_ctes() + ",\n" + advisor_ctes(
    "2024-03-24 00:00:00", "2") + """
SELECT a.database_id, a.object_id, a.index_id, a.partition_number, a.fragmentation, a.page_count,
       (SELECT max(avg_fragmentation_pct) FROM latest2 l
        WHERE l.database_id = a.database_id AND l.object_id = a.object_id
          AND l.index_id = a.index_id AND l.partition_number = a.partition_number
          AND l.index_level = 0 AND l.avg_fragmentation_pct IS NOT NULL
          AND NOT isnan(l.avg_fragmentation_pct)) AS prev_fragmentation
FROM cand a ANTI JOIN cand2 b USING (database_id, object_id, index_id, partition_number)
"""

FRAGMENTATION_TREND_SQL = """
WITH leaf AS (
  SELECT database_id, object_id, index_id, partition_number, snapshot_at,
         max(avg_fragmentation_pct) AS v,
         (epoch_us(snapshot_at) - epoch_us(TIMESTAMP '2024-01-01 00:00:00')) / (7 * 86400e6) AS w
  FROM index_phys_stats
  WHERE index_level = 0 AND avg_fragmentation_pct IS NOT NULL AND NOT isnan(avg_fragmentation_pct)
  GROUP BY ALL)
SELECT database_id, object_id, index_id, partition_number, count(*) AS snapshots,
       arg_min(v, snapshot_at) AS first_pct, arg_max(v, snapshot_at) AS last_pct,
       regr_slope(v, w) AS slope_pct_per_week
FROM leaf GROUP BY ALL HAVING count(*) >= 2
"""

FRAGMENTATION_EPISODES_SQL = "WITH " + FOLD_SQL + """,
leaf AS (
  SELECT database_id, object_id, index_id, partition_number, snapshot_at, max(avg_fragmentation_pct) AS f
  FROM index_stats_history
  WHERE index_id > 0 AND index_level = 0 AND page_count > 8 AND NOT isnan(avg_fragmentation_pct)
    AND avg_fragmentation_pct BETWEEN 0 AND 100
  GROUP BY ALL),
placed AS (
  SELECT *, lead(snapshot_at) OVER w AS next_at,
         row_number() OVER w - row_number() OVER (PARTITION BY database_id, object_id, index_id, partition_number, f >= 5
                                                  ORDER BY snapshot_at) AS island
  FROM leaf WINDOW w AS (PARTITION BY database_id, object_id, index_id, partition_number ORDER BY snapshot_at)),
episodes AS (
  SELECT database_id, object_id, index_id, partition_number, min(snapshot_at) AS first_at, max(snapshot_at) AS last_at,
         count(*) AS snapshots, max(f) AS peak_pct, arg_max_null(next_at, snapshot_at) AS cleared_at
  FROM placed WHERE f >= 5 GROUP BY database_id, object_id, index_id, partition_number, island)
SELECT e.*, (SELECT count(*) FROM log l
             WHERE l.database_id = e.database_id AND l.object_id = e.object_id AND l.index_id = e.index_id
               AND l.partition_number = e.partition_number AND l.ended_at > e.first_at
               AND (e.cleared_at IS NULL OR l.ended_at <= e.cleared_at)) AS actions
FROM episodes e
"""
