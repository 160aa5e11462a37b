"""A maintenance run over registered Parquet tables.

Measure (saved, so that planning and repair read the same zones) -> plan (saved
before anything changes) -> for each table, in the
order of its worst action: log the start of its actions, rewrite the table
into one new verified version, log their ends -> refresh statistics. The run
stops at the first failure and leaves the start events of that table's
actions without an end, which ``open_actions`` reports. The log is an
append-only event table, folded on read.

The partitions of one table that need work are repaired by one rewrite, so
the table's untouched files are copied once per run rather than once per
partition; those actions share their start and end times.

Only plan rows reach the driver; every measurement, rewrite, copy and
statistic is a Spark job.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.params import (DEFAULT_MIN_FRAGMENTATION, DEFAULT_REBUILD_THRESHOLD,
                                INVALID_MIN_FRAGMENTATION, INVALID_REBUILD_THRESHOLD, MIN_PAGES_EXCLUSIVE,
                                valid_pct)
from ..functions.timeutil import weekday_bit
from ..operators import audit as au
from ..operators import layout as lay
from ..operators import measure as ms
from ..operators import rewrite as rw
from ..operators.statistics import refresh_statistics

REPORT_SCHEMA = ("run_id string, seq bigint, table_id bigint, action string, phase string, "
                 "partition_path string, zones bigint, fragmentation double, page_count bigint, "
                 "bytes_rewritten bigint, bytes_copied bigint, location string")

EVENT_SCHEMA = ("run_id string, seq bigint, event_kind string, event_at timestamp_ntz, "
                "ingested_at timestamp_ntz, server_name string, database_id bigint, "
                "object_id bigint, index_id int, partition_number int, object_name string, "
                "fragmentation double, page_count bigint, sql_command string")


@dataclass
class RunOptions:
    as_of: str | dt.datetime = "2024-03-31 00:00:00"
    scan_mode: str = "LIMITED"
    zone_rows: int = 1024
    min_pages_exclusive: int = MIN_PAGES_EXCLUSIVE
    min_fragmentation: float | None = DEFAULT_MIN_FRAGMENTATION
    rebuild_threshold: float | None = DEFAULT_REBUILD_THRESHOLD
    online_rebuild: bool = True
    max_dop: int | None = None
    rebuild_stats: bool = True
    server_name: str = "spark"
    statistics_path: str | None = None  # persistent statistics table; only changed tables refresh

    def scan(self) -> ms.Scan:
        return ms.Scan(self.scan_mode, self.zone_rows)


class MaintenanceFailed(RuntimeError):
    """An action failed; its start event stays without an end."""


def exclude_today(registry: DataFrame, exclusions: DataFrame, as_of) -> DataFrame:
    """Drop tables whose exclusion mask has the run's weekday bit (tables are index 1)."""
    bit = weekday_bit(as_of)
    today = (exclusions.filter((F.col("index_id") == 1)
                               & (F.col("exclusion_mask").bitwiseAND(F.lit(bit)) != 0))
                       .select("database_id", F.col("object_id").alias("table_id")))
    return registry.join(today, ["database_id", "table_id"], "left_anti")


def build_plan(registry: DataFrame, exclusions: DataFrame | None, zones: DataFrame,
               opts: RunOptions) -> DataFrame:
    """Thresholded, excluded and numbered maintenance of the measured tables."""
    if exclusions is not None:
        registry = exclude_today(registry, exclusions, opts.as_of)
    return lay.parquet_maintenance_plan(
        registry, lay.layout_stats_limited(registry, zones), zones,
        valid_pct(opts.min_fragmentation, INVALID_MIN_FRAGMENTATION),
        valid_pct(opts.rebuild_threshold, INVALID_REBUILD_THRESHOLD), opts.min_pages_exclusive)


def partition_numbering(zones: DataFrame) -> DataFrame:
    """Partition numbers (1.. in path order) of the measured tables' partitions."""
    w = Window.partitionBy("table_id").orderBy(F.col("partition_path").asc_nulls_first())
    return (zones.select("table_id", "partition_path").distinct()
            .withColumn("partition_number", F.dense_rank().over(w).cast("int")))


def refresh_run_statistics(spark: SparkSession, registry: DataFrame, root: str,
                           statistics_path: str | None) -> DataFrame:
    """Statistics of tables whose files changed since the statistics table last saw them.

    Without a statistics table every table is measured and the result is
    kept with the run. With one, its stored fingerprints decide which tables
    are stale; their fresh statistics are appended to it and returned.
    """
    if statistics_path is None:
        path = f"{root}/column_stats"
        refresh_statistics(spark, registry).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
    try:
        previous = spark.read.parquet(statistics_path)
        previous.schema
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        previous = None
    staged = f"{root}/column_stats"
    refresh_statistics(spark, registry, previous).write.mode("errorifexists").parquet(staged)
    fresh = spark.read.parquet(staged)
    fresh.write.mode("append").parquet(statistics_path)
    return fresh


def _events(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _report_rows(run_id: str, seq: int, table_id: int, report: dict) -> list[tuple]:
    """One row per partition and phase (before / after) of a table's rewrite report."""
    return [(run_id, seq, table_id, report["action"], phase, p["partition_path"], p["zones"],
             p["fragmentation"], p["page_count"], report["bytes_rewritten"],
             report["bytes_copied"], report["location"])
            for phase in ("before", "after") for p in report[phase]]


def table_batches(plan_rows: list) -> list[list]:
    """Plan rows grouped by table, tables in the order of their first (worst) action."""
    batches: dict = {}
    for row in plan_rows:
        batches.setdefault(row.table_id, []).append(row)
    return list(batches.values())


def _rewrite(spark: SparkSession, spec, actions: list, target: str, opts: RunOptions, zones: DataFrame) -> dict:
    """One new version of a table that carries out all of its planned actions."""
    scan = opts.scan()
    own = None if scan.whole() != scan else zones.where(F.col("table_id") == spec.table_id)
    if actions[0].action == "REBUILD":
        return rw.rebuild_table(spark, spec, target, opts.max_dop, scan, own)
    if all(a.action == "REORGANIZE_PARTITION" for a in actions):
        return rw.reorganize_partition(spark, spec, [a.partition_path for a in actions], target, opts.max_dop, scan, own)
    return rw.reorganize_table(spark, spec, target, None, opts.max_dop, scan, own)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_maintenance(spark: SparkSession, registry: DataFrame, exclusions: DataFrame | None,
                    work_root: str, opts: RunOptions | None = None) -> dict:
    """Run maintenance; returns the run id, the folded log, the new registry and statistics.

    ``work_root`` is a fresh folder for this run: the saved plan, the event
    log, the new table versions, the rewrite reports (``reports``, one row
    per table partition before and after) and the statistics are written
    below it.
    """
    opts = opts or RunOptions()
    run_id = uuid.uuid4().hex
    root = work_root.rstrip("/")
    plan_path, events_path = f"{root}/plan", f"{root}/events"
    reports_path = f"{root}/reports"
    ms.measured_zones(spark, registry, opts.scan()).write.mode("errorifexists").parquet(f"{root}/zones")
    zones = spark.read.parquet(f"{root}/zones")
    build_plan(registry, exclusions, zones, opts).write.mode("errorifexists").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    numbers = partition_numbering(zones)
    plan_rows = (plan.join(numbers, [plan["table_id"] == numbers["table_id"],
                                     plan["partition_path"].eqNullSafe(numbers["partition_path"])],
                           "left")
                     .select(plan["*"], numbers["partition_number"])
                     .orderBy("seq").collect())
    specs = {r.table_id: rw.TableSpec.from_row(r) for r in registry.collect()}
    reports = []
    for actions in table_batches(plan_rows):
        spec = specs[actions[0].table_id]
        target = f"{root}/tables/{spec.table_id}/v{actions[0].seq}"
        started = _now()
        _events(spark, events_path, [
            (run_id, a.seq, "start", started, started, opts.server_name, spec.database_id,
             spec.table_id, 1, a.partition_number, spec.table_name, a.fragmentation,
             a.page_count,
             f"{a.action} {spec.location}" + (f" PARTITION {a.partition_path}"
                                              if a.action == "REORGANIZE_PARTITION" else ""))
            for a in actions])
        try:
            report = _rewrite(spark, spec, actions, target, opts, zones)
        except Exception as exc:
            raise MaintenanceFailed(
                f"actions {[a.seq for a in actions]} on table {spec.table_id} failed: {exc}") \
                from exc
        ended = _now()
        _events(spark, events_path, [(run_id, a.seq, "end", ended, ended, opts.server_name)
                                     + (None,) * 8 for a in actions])
        specs[spec.table_id] = rw.TableSpec(**{**spec.__dict__, "location": report["location"]})
        reports.append({"seq": actions[0].seq, "seqs": [a.seq for a in actions],
                        "table_id": spec.table_id, **report})
        rows = _report_rows(run_id, actions[0].seq, spec.table_id, report)
        if rows:
            (spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1)
                  .write.mode("append").parquet(reports_path))
    new_registry = spark.createDataFrame(
        [(s.table_id, s.database_id, s.table_name, s.location, s.sort_key, s.partition_columns,
          s.large_columns) for s in specs.values()],
        "table_id bigint, database_id bigint, table_name string, location string, "
        "sort_key string, partition_columns array<string>, large_columns array<string>")
    stats = None
    if opts.rebuild_stats:
        stats = refresh_run_statistics(spark, new_registry, root, opts.statistics_path)
    if plan_rows:
        log = au.fold_maintenance_log(spark.read.parquet(events_path))
    else:
        log = au.fold_maintenance_log(spark.createDataFrame([], EVENT_SCHEMA))
    report_table = (spark.read.parquet(reports_path) if reports
                    else spark.createDataFrame([], REPORT_SCHEMA))
    return {"run_id": run_id, "log": log, "zones": zones, "registry": new_registry, "statistics": stats,
            "reports": reports, "report_table": report_table,
            "plan": spark.read.parquet(plan_path)}


def run_outcome(spark: SparkSession, registry: DataFrame, result: dict, opts: RunOptions) -> DataFrame:
    """What a run did to each measured partition: rows, fragmentation before and after, action.

    ``registry`` and ``opts`` are those that the run was given. Tables are measured again
    where they are now; ``action`` is NULL where nothing was planned.
    """
    zones = ms.measured_zones(spark, result["registry"], opts.scan())
    facts = [
        lay.layout_stats_limited(registry, result["zones"]).withColumnRenamed("fragmentation", "fragmentation_before"),
        lay.layout_stats_limited(result["registry"], zones).withColumnRenamed("fragmentation", "fragmentation_after"),
        zones.select(*lay.PART_KEY, "row_count"),
        result["plan"].select(*lay.PART_KEY, "action"),
    ]
    columns = ["row_count", "fragmentation_before", "action", "fragmentation_after"]
    rows = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    return rows.groupBy(*lay.PART_KEY).agg(*[
        (F.sum(c) if c == "row_count" else F.max(c)).alias(c) for c in columns])
