"""Physical index statistics: current snapshots, narrowing and weekly collection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import OBJECT_KEY, WORK_KEY
from ..functions.names import name_matches
from ..functions.timeutil import as_datetime, ts_ntz

DEFAULT_STATS_AS_OF = "2024-03-31 00:00:00"

SNAPSHOT_COLUMNS = WORK_KEY + ["alloc_unit_type", "index_level", "avg_fragmentation_pct",
                               "page_count", "scan_mode", "snapshot_at"]


def latest_rows(stats: DataFrame, as_of=DEFAULT_STATS_AS_OF) -> DataFrame:
    """All rows of each work key's most recent scan at or before ``as_of``.

    The latest time per key is a partial (map-side) aggregate, so a key with
    many rows is reduced before the shuffle; the semi join back on
    (key, snapshot_at) is split by AQE if one key dominates.
    """
    scoped = stats.filter(F.col("snapshot_at") <= ts_ntz(as_of))
    latest = scoped.groupBy(*WORK_KEY).agg(F.max("snapshot_at").alias("snapshot_at"))
    return scoped.join(latest, WORK_KEY + ["snapshot_at"], "left_semi")


def distinct_latest_rows(stats: DataFrame, as_of=DEFAULT_STATS_AS_OF) -> DataFrame:
    """``latest_rows`` with rows that are equal in every column of ``stats`` once."""
    return latest_rows(stats, as_of).distinct()


def latest_phys_snapshot(stats: DataFrame, as_of=DEFAULT_STATS_AS_OF) -> DataFrame:
    """Current statistics: rows of each work key's latest scan, exact duplicates once.

    NULL and NaN fragmentation are kept; rows collected late still count for
    the scan they belong to.
    """
    return distinct_latest_rows(stats, as_of).select(*SNAPSHOT_COLUMNS)


def scope_table(stats: DataFrame, db_info: DataFrame, db_objects: DataFrame,
                database_name: str | None = None, schema_name: str | None = None,
                object_name: str | None = None, as_of=DEFAULT_STATS_AS_OF) -> DataFrame:
    """Latest statistics narrowed to one ``database.schema.table``; no names keeps all.

    Names compare case-insensitively, ignoring trailing spaces. The match is
    on (database_id, object_id), so an object id reused in another database is
    not kept. An unknown name selects nothing.
    """
    rows = distinct_latest_rows(stats, as_of)
    if database_name is not None or schema_name is not None or object_name is not None:
        dbs = db_info.select("database_id", "database_name")
        if database_name is not None:
            dbs = dbs.filter(name_matches("database_name", database_name))
        objs = db_objects.select(*OBJECT_KEY, "schema_name", "object_name")
        if schema_name is not None:
            objs = objs.filter(name_matches("schema_name", schema_name))
        if object_name is not None:
            objs = objs.filter(name_matches("object_name", object_name))
        keys = objs.join(dbs.select("database_id"), "database_id", "left_semi").select(*OBJECT_KEY)
        rows = rows.join(keys, OBJECT_KEY, "left_semi")
    return rows.select(*WORK_KEY, "alloc_unit_type", "index_level", "avg_fragmentation_pct",
                       "page_count", "snapshot_at")


def collect_snapshots(stats: DataFrame, db_info: DataFrame,
                      week_start="2024-03-18 00:00:00") -> DataFrame:
    """One week of statistics from every database in one fixed schema, duplicates kept.

    Each row is tagged with its server and database name (NULL if the
    database is unknown); it is a union of every database's scan, so no row is
    merged or dropped.
    """
    start = ts_ntz(week_start)
    end = ts_ntz(as_datetime(week_start) + dt.timedelta(days=7))
    week = stats.filter((F.col("snapshot_at") >= start) & (F.col("snapshot_at") < end))
    names = db_info.select("database_id", "server_name", "database_name")
    return (week.join(names, "database_id", "left")
                .select("server_name", "database_name", *WORK_KEY, "index_level",
                        "avg_fragmentation_pct", "page_count", "snapshot_at"))

