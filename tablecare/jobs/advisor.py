"""Jobs of the index maintenance advisor over a fleet catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import advisor as adv
from ..operators import snapshots as snap
from ..operators.audit import fold_maintenance_log
from ..plans.maintenance import PlanOptions, fragmentation_report as _frag_report
from ..plans.maintenance import maintenance_plan as _plan
from ..plans.maintenance import remaining_work
from ..plans.scripts import script_lines, unresolved_work, write_scripts
from ..session import work_path
from ..sources.catalog import open_fleet
from .audit import FOLD_SQL

AS_OF = snap.DEFAULT_STATS_AS_OF


def _candidates(cat, as_of=AS_OF, min_fragmentation=adv.DEFAULT_MIN_FRAGMENTATION) -> DataFrame:
    databases = adv.select_databases(cat.db_info)
    return adv.select_candidates(snap.latest_rows(cat.index_phys_stats, as_of), databases,
                                 min_fragmentation)


def select_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    return adv.select_databases(open_fleet(spark, data_dir).db_info)


def latest_phys_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.latest_phys_snapshot(open_fleet(spark, data_dir).index_phys_stats, AS_OF)


def scope_table(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return snap.scope_table(cat.index_phys_stats, cat.db_info, cat.db_objects, as_of=AS_OF)


def collect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return snap.collect_snapshots(cat.index_phys_stats, cat.db_info)


def select_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _candidates(open_fleet(spark, data_dir))


def apply_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return adv.apply_exclusions(_candidates(cat), cat.defrag_exclusions, AS_OF)


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return adv.partition_counts(cat.db_indexes, cat.db_partitions)


def lob_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    return adv.lob_flags(cat.db_objects, cat.db_columns)


def classify_action(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    out = adv.classify_action(_candidates(cat), cat.db_partitions, cat.db_columns)
    return out.select(*adv.WORK_KEY, "fragmentation", "partition_count", "has_lob", "action")


def _optioned(cat) -> DataFrame:
    classified = adv.classify_action(_candidates(cat), cat.db_partitions, cat.db_columns)
    return adv.rebuild_options(classified, cat.db_info, cat.srv_info)


def rebuild_options(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _optioned(open_fleet(spark, data_dir))
    return out.select(*adv.WORK_KEY, "server_name", "action", "online", "max_dop")


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    remaining = adv.apply_exclusions(_candidates(cat), cat.defrag_exclusions, AS_OF)
    named = adv.resolve_names(remaining, cat.db_info, cat.db_objects, cat.db_indexes)
    return named.select(*adv.WORK_KEY, "server_name", "database_name", "schema_name",
                        "object_name", "index_name")


def render_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    named = adv.resolve_names(_optioned(cat), cat.db_info, cat.db_objects, cat.db_indexes,
                              with_server=False)
    return adv.render_commands(named).select(*adv.WORK_KEY, "action", "command")


def prioritize(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = open_fleet(spark, data_dir)
    remaining = adv.apply_exclusions(_candidates(cat), cat.defrag_exclusions, AS_OF)
    return adv.prioritize(remaining).select(*adv.WORK_KEY, "fragmentation", "seq")


def maintenance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(open_fleet(spark, data_dir), PlanOptions())


def fragmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _frag_report(_plan(open_fleet(spark, data_dir), PlanOptions()))


def resume_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planned work still to do after interrupted runs."""
    cat = open_fleet(spark, data_dir)
    return remaining_work(_plan(cat, PlanOptions()), fold_maintenance_log(cat.defrag_events), cat.index_phys_stats, AS_OF)


def maintenance_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One script per server; the files, and the work left out of them, are written too."""
    cat = open_fleet(spark, data_dir)
    folder = work_path(spark, "maintenance_scripts", unique=True)
    _plan(cat, PlanOptions()).write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    script_lines(plan, adv.select_databases(cat.db_info)).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    write_scripts(lines, f"{folder}/scripts")
    unresolved_work(plan).write.parquet(f"{folder}/unresolved")
    return lines


# Reference SQL (DuckDB dialect, tables registered as views by name) that
# states each result independently of the Spark code, for tests.

def advisor_ctes(as_of: str = "2024-03-31 00:00:00", sfx: str = "", minimum: float = 5.0,
                 bit: int = 1) -> str:
    """The advisor's steps as DuckDB CTEs; ``sfx`` suffixes every CTE name.

    ``bit`` is the exclusion-mask bit of the run's weekday (1 = Sunday, the
    default run time 2024-03-31 being a Sunday).
    """
    return """
s{sfx} AS (SELECT * FROM index_phys_stats WHERE snapshot_at <= TIMESTAMP '{as_of}'),
latest{sfx} AS (
  SELECT s{sfx}.* FROM s{sfx} JOIN (
    SELECT database_id, object_id, index_id, partition_number, max(snapshot_at) AS m
    FROM s{sfx} GROUP BY ALL) l USING (database_id, object_id, index_id, partition_number)
  WHERE s{sfx}.snapshot_at = l.m),
dbs{sfx} AS (
  SELECT database_id, server_name, database_name FROM db_info
  WHERE state = 0 AND lower(rtrim(database_name, ' ')) NOT IN ('master', 'tempdb')),
cand{sfx} AS (
  SELECT database_id, object_id, index_id, partition_number,
         avg_fragmentation_pct AS fragmentation, page_count
  FROM latest{sfx}
  WHERE index_id > 0 AND index_level = 0 AND page_count > 8
    AND avg_fragmentation_pct IS NOT NULL AND NOT isnan(avg_fragmentation_pct)
    AND avg_fragmentation_pct >= {minimum}
    AND database_id IN (SELECT database_id FROM dbs{sfx})
  QUALIFY row_number() OVER (PARTITION BY database_id, object_id, index_id, partition_number
                             ORDER BY avg_fragmentation_pct DESC, page_count DESC) = 1),
kept{sfx} AS (
  SELECT * FROM cand{sfx} c WHERE NOT EXISTS (
    SELECT 1 FROM defrag_exclusions e
    WHERE e.database_id = c.database_id AND e.object_id = c.object_id
      AND e.index_id = c.index_id AND (e.exclusion_mask & {bit}) <> 0)),
pc{sfx} AS (SELECT database_id, object_id, index_id, count(*) AS n FROM db_partitions GROUP BY ALL),
lob{sfx} AS (
  SELECT database_id, object_id,
         count(*) FILTER (WHERE system_type_id IN (34, 35, 99) OR max_length = -1) AS n
  FROM db_columns GROUP BY ALL),
classified{sfx} AS (
  SELECT c.*, coalesce(pc.n, 0) AS partition_count, coalesce(lob.n, 0) > 0 AS has_lob,
    CASE WHEN coalesce(pc.n, 0) > 1 THEN 'REORGANIZE_PARTITION'
         WHEN coalesce(lob.n, 0) > 0 THEN 'REORGANIZE'
         WHEN c.fragmentation >= 30.0 THEN 'REBUILD' ELSE 'REORGANIZE' END AS action
  FROM cand{sfx} c LEFT JOIN pc{sfx} pc USING (database_id, object_id, index_id)
  LEFT JOIN lob{sfx} lob USING (database_id, object_id)),
optioned{sfx} AS (
  SELECT c.*, d.server_name,
    CASE WHEN c.action = 'REBUILD'
         THEN coalesce(v.edition_id IN (1804890536, 610778273, -2117995310), false) END AS online,
    CAST(NULL AS INTEGER) AS max_dop
  FROM classified{sfx} c LEFT JOIN db_info d USING (database_id)
  LEFT JOIN srv_info v ON v.server_name = d.server_name),
names{sfx} AS (
  SELECT c.database_id, c.object_id, c.index_id, c.partition_number,
    d.server_name,
    '[' || replace(d.database_name, ']', ']]') || ']' AS database_name,
    '[' || replace(o.schema_name, ']', ']]') || ']' AS schema_name,
    '[' || replace(o.object_name, ']', ']]') || ']' AS object_name,
    '[' || replace(i.index_name, ']', ']]') || ']' AS index_name
  FROM cand{sfx} c LEFT JOIN db_info d USING (database_id)
  LEFT JOIN (SELECT DISTINCT database_id, object_id, schema_name, object_name FROM db_objects) o
    USING (database_id, object_id)
  LEFT JOIN (SELECT DISTINCT database_id, object_id, index_id, index_name FROM db_indexes
             WHERE index_type > 0) i USING (database_id, object_id, index_id)),
rendered{sfx} AS (
  SELECT o.*, n.database_name, n.schema_name, n.object_name, n.index_name,
    coalesce('Alter Index ' || n.index_name || ' On ' || n.database_name || '.' || n.schema_name
             || '.' || n.object_name || ' ' ||
      CASE o.action WHEN 'REORGANIZE_PARTITION'
                      THEN 'ReOrganize Partition = ' || CAST(o.partition_number AS VARCHAR)
                    WHEN 'REBUILD'
                      THEN 'Rebuild With (Online = ' || CASE WHEN o.online THEN 'On' ELSE 'Off' END || ')'
                    ELSE 'ReOrganize' END, 'error!') AS command
  FROM optioned{sfx} o JOIN names n USING (database_id, object_id, index_id, partition_number))
""".format(as_of=as_of, sfx=sfx, minimum=minimum, bit=bit)


_LATEST_ROWS_SQL = advisor_ctes()

SELECT_DATABASES_SQL = """
SELECT database_id, server_name, database_name FROM db_info
WHERE state = 0 AND lower(rtrim(database_name, ' ')) NOT IN ('master', 'tempdb')
"""

LATEST_PHYS_SNAPSHOT_SQL = "WITH " + _LATEST_ROWS_SQL + """
SELECT database_id, object_id, index_id, partition_number, alloc_unit_type, index_level,
       avg_fragmentation_pct, page_count, scan_mode, snapshot_at FROM (SELECT DISTINCT * FROM latest)
"""

SCOPE_TABLE_SQL = "WITH " + _LATEST_ROWS_SQL + """
SELECT database_id, object_id, index_id, partition_number, alloc_unit_type, index_level,
       avg_fragmentation_pct, page_count, snapshot_at FROM (SELECT DISTINCT * FROM latest)
"""

SELECT_CANDIDATES_SQL = "WITH " + _LATEST_ROWS_SQL + "SELECT * FROM cand"

APPLY_EXCLUSIONS_SQL = "WITH " + _LATEST_ROWS_SQL + "SELECT * FROM kept"

CLASSIFY_ACTION_SQL = "WITH " + _LATEST_ROWS_SQL + """
SELECT database_id, object_id, index_id, partition_number, fragmentation, partition_count,
       has_lob, action FROM classified
"""

REBUILD_OPTIONS_SQL = "WITH " + _LATEST_ROWS_SQL + """
SELECT database_id, object_id, index_id, partition_number, server_name, action, online, max_dop
FROM optioned
"""

RESOLVE_NAMES_SQL = "WITH " + _LATEST_ROWS_SQL + """
SELECT n.* FROM names n SEMI JOIN kept USING (database_id, object_id, index_id, partition_number)
"""

RENDER_COMMANDS_SQL = "WITH " + _LATEST_ROWS_SQL + """
SELECT database_id, object_id, index_id, partition_number, action, command FROM rendered
"""

PRIORITIZE_SQL = "WITH " + _LATEST_ROWS_SQL + """
SELECT database_id, object_id, index_id, partition_number, fragmentation,
       row_number() OVER (ORDER BY fragmentation DESC, database_id, object_id, index_id,
                          partition_number) AS seq
FROM kept
"""

MAINTENANCE_PLAN_SQL = "WITH " + _LATEST_ROWS_SQL + """
SELECT r.database_id, r.object_id, r.index_id, r.partition_number, r.fragmentation, r.page_count,
       r.server_name, r.database_name, r.schema_name, r.object_name, r.index_name,
       r.partition_count, r.has_lob, r.action, r.online, r.max_dop, r.command,
       row_number() OVER (ORDER BY r.fragmentation DESC, r.database_id, r.object_id, r.index_id,
                          r.partition_number) AS seq
FROM rendered r SEMI JOIN kept USING (database_id, object_id, index_id, partition_number)
"""

FRAGMENTATION_REPORT_SQL = "WITH " + _LATEST_ROWS_SQL + """
SELECT r.database_id, r.database_name, r.object_id, r.object_name, r.index_id, r.index_name,
       r.fragmentation, r.page_count
FROM rendered r SEMI JOIN kept USING (database_id, object_id, index_id, partition_number)
"""

PARTITION_COUNTS_SQL = """
SELECT i.database_id, i.object_id, i.index_id, coalesce(p.n, 0) AS partition_count
FROM db_indexes i LEFT JOIN (
  SELECT database_id, object_id, index_id, count(*) AS n FROM db_partitions GROUP BY ALL) p
  USING (database_id, object_id, index_id)
"""

LOB_FLAGS_SQL = """
SELECT o.database_id, o.object_id, coalesce(c.n, 0) > 0 AS has_lob, coalesce(c.n, 0) AS lob_columns
FROM db_objects o LEFT JOIN (
  SELECT database_id, object_id,
         count(*) FILTER (WHERE system_type_id IN (34, 35, 99) OR max_length = -1) AS n
  FROM db_columns GROUP BY ALL) c USING (database_id, object_id)
"""

COLLECT_SNAPSHOTS_SQL = """
SELECT d.server_name, d.database_name, s.database_id, s.object_id, s.index_id, s.partition_number,
       s.index_level, s.avg_fragmentation_pct, s.page_count, s.snapshot_at
FROM index_phys_stats s LEFT JOIN db_info d USING (database_id)
WHERE s.snapshot_at >= TIMESTAMP '2024-03-18 00:00:00'
  AND s.snapshot_at < TIMESTAMP '2024-03-25 00:00:00'
"""

RESUME_MAINTENANCE_SQL = "WITH " + _LATEST_ROWS_SQL + "," + FOLD_SQL + """,
scans AS (SELECT database_id, object_id, index_id, partition_number, max(snapshot_at) AS scan FROM latest GROUP BY ALL),
tries AS (
  SELECT database_id, object_id, index_id, partition_number, count(*) AS open_attempts,
         max(started_at) AS last_attempt_at, coalesce(bool_or(ended_at <= TIMESTAMP '2024-03-31'), false) AS finished
  FROM log JOIN scans USING (database_id, object_id, index_id, partition_number)
  WHERE started_at > scan AND started_at <= TIMESTAMP '2024-03-31' GROUP BY ALL)
SELECT r.database_id, r.object_id, r.index_id, r.partition_number, r.fragmentation, r.action, r.command,
       coalesce(t.open_attempts, 0) AS open_attempts, t.last_attempt_at,
       row_number() OVER (ORDER BY r.fragmentation DESC, r.database_id, r.object_id, r.index_id,
                          r.partition_number) AS seq
FROM rendered r SEMI JOIN kept USING (database_id, object_id, index_id, partition_number)
LEFT JOIN tries t USING (database_id, object_id, index_id, partition_number)
WHERE NOT coalesce(t.finished, false)
"""

MAINTENANCE_SCRIPTS_SQL = "WITH " + _LATEST_ROWS_SQL + """,
plan AS (
  SELECT r.*, row_number() OVER (ORDER BY r.fragmentation DESC, r.database_id, r.object_id, r.index_id,
                                 r.partition_number) AS seq
  FROM rendered r SEMI JOIN kept USING (database_id, object_id, index_id, partition_number)),
lines AS (
  SELECT server_name, 0 AS part, seq AS place, 0 AS half, command AS line FROM plan WHERE command <> 'error!'
  UNION ALL SELECT server_name, 0, seq, 1, 'WaitFor Delay ''00:00:05'';' FROM plan WHERE command <> 'error!'
  UNION ALL SELECT server_name, 1, database_id, 0,
    'Use [' || replace(database_name, ']', ']]') || ']; Execute sp_updatestats;' FROM dbs)
SELECT server_name, row_number() OVER (PARTITION BY server_name ORDER BY part, place, half) AS line_no, line FROM lines
"""
