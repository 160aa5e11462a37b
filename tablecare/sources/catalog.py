"""The fleet catalog: one Parquet table per collected relation.

A collector gathers metadata from every database server of a fleet and lands
it as Parquet: servers, databases, files and their size polls, objects,
indexes, partitions, columns, physical index statistics, maintenance
exclusions, the maintenance event log, and a registry of Parquet tables with
the row groups of their files. ``Fleet`` opens them lazily by name; nothing is
read until a query runs, and Catalyst prunes columns and pushes filters into
each scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

FLEET_TABLES = (
    "srv_info", "db_info", "db_files", "db_objects", "db_indexes", "db_partitions",
    "db_columns", "index_phys_stats", "defrag_exclusions", "defrag_events",
    "table_registry", "file_zones", "index_stats_history",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one collected relation from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass
class Fleet:
    """Lazily opened catalog relations of one collection folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in FLEET_TABLES:
            raise AttributeError(name)
        return self.table(name)


def open_fleet(spark: SparkSession, data_dir: str) -> Fleet:
    return Fleet(spark, data_dir)
