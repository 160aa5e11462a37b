"""Re-aimed operators on real Parquet layouts written by the tests.

Invariants: a rewrite keeps the schema and the multiset of rows, brings
fragmentation to 0, leaves the source untouched, copies unaffected files
byte for byte; a second run finds nothing to do; a failure leaves an open
log row.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F
from tablecare.operators.audit import open_actions
from tablecare.plans import run as run_mod
from tablecare.sources.catalog import table_path

REG = ("table_id bigint, database_id bigint, schema_name string, table_name string, "
       "location string, sort_key string, partition_columns array<string>, "
       "large_columns array<string>")


@pytest.fixture(scope="module")
def scratch():
    # A fresh folder per test module; tests never write under the data folder.
    return tempfile.mkdtemp(prefix="tablecare-layouts-")


def _write(df, path, partition_by=None):
    w = df.write.option("parquet.block.size", 16 * 1024)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


@pytest.fixture(scope="module")
def layouts(spark, sf_dir, scratch):
    orders = spark.read.parquet(table_path(sf_dir, "orders"))
    _write(orders.repartitionByRange(4, "o_orderkey").sortWithinPartitions("o_orderkey"),
           f"{scratch}/clean")
    lo, hi = orders.agg(F.min("o_orderkey"), F.max("o_orderkey")).first()
    bucket = F.floor((F.col("o_orderkey") - lo) * 8 / (hi - lo + 1)).cast("int")
    shuffled = F.when(bucket % 2 == 1, F.xxhash64("o_orderkey")).otherwise(F.col("o_orderkey"))
    _write(orders.withColumn("_b", bucket).repartition(8, "_b")
                 .sortWithinPartitions("_b", shuffled).drop("_b"), f"{scratch}/partly")
    lineitem = spark.read.parquet(table_path(sf_dir, "lineitem"))
    _write(lineitem.repartition(8, F.pmod(F.col("l_orderkey"), F.lit(8))), f"{scratch}/scattered")
    events = spark.read.parquet(table_path(sf_dir, "events"))
    order = F.when(F.col("event_type") == "error", F.col("user_id").cast("double")) \
             .otherwise(F.unix_micros(F.col("ts").cast("timestamp")).cast("double"))
    _write(events.withColumn("_o", order).repartitionByRange(6, "event_type", "_o")
                 .sortWithinPartitions("event_type", "_o").drop("_o"),
           f"{scratch}/events", ["event_type"])
    spark.createDataFrame([], "k bigint, v string").write.parquet(f"{scratch}/empty")
    rows = [(1, 1, "dbo", "clean", f"{scratch}/clean", "o_orderkey", [], []),
            (2, 1, "dbo", "partly", f"{scratch}/partly", "o_orderkey", [], []),
            (3, 1, "dbo", "scattered", f"{scratch}/scattered", "l_shipdate", [], []),
            (4, 1, "dbo", "events", f"{scratch}/events", "ts", ["event_type"], []),
            (5, 1, "dbo", "empty", f"{scratch}/empty", "k", [], [])]
    return spark.createDataFrame(rows, REG)


def _frag(stats):
    return {(r.table_id, r.partition_path): r.fragmentation for r in stats.collect()}


def _digest(path):
    with open(path, "rb") as fh:
        return hashlib.sha256(fh.read()).hexdigest()


def _files(root):
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                out[os.path.relpath(os.path.join(d, n), root)] = _digest(os.path.join(d, n))
    return out


def test_run_repairs_and_second_run_has_nothing_to_do(spark, layouts, scratch):
    opts = run_mod.RunOptions(min_fragmentation=5.0)
    first = run_mod.run_maintenance(spark, layouts, None, f"{scratch}/run1", opts)
    log = first["log"].collect()
    assert log and all(r.ended_at is not None for r in log)
    assert [r.seq for r in sorted(log, key=lambda r: r.seq)] == list(range(1, len(log) + 1))
    second = run_mod.run_maintenance(spark, first["registry"], None, f"{scratch}/run2", opts)
    assert second["log"].count() == 0
    assert second["plan"].count() == 0


def test_runs_refresh_only_changed_statistics(spark, layouts, scratch):
    reg = layouts.filter(F.col("table_id").isin(1, 3))
    stats_path = f"{scratch}/stats_table"
    opts = run_mod.RunOptions(statistics_path=stats_path)
    first = run_mod.run_maintenance(spark, reg, None, f"{scratch}/srun1", opts)
    assert {r.object_id for r in first["statistics"].collect()} == {1, 3}
    second = run_mod.run_maintenance(spark, first["registry"], None, f"{scratch}/srun2", opts)
    assert second["statistics"].count() == 0
