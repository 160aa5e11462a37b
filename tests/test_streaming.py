"""Streaming jobs: results equal the batch definitions, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablecare.operators.audit import fold_maintenance_log
from tablecare.operators.snapshots import distinct_latest_rows, latest_phys_snapshot
from tablecare.sources.catalog import table_path
from tablecare.streaming import alerts, maintenance_log, phys_stats

from .compare import assert_same_rows


class _Rows:
    """Adapter so a collected Spark result can stand in for a DuckDB cursor."""

    def __init__(self, df):
        self.description = [(c,) for c in df.columns]
        self._rows = [tuple(r) for r in df.collect()]

    def fetchall(self):
        return self._rows


def _two_phase(spark, df, order_col, start, tmp):
    src, out, ckpt = f"{tmp}/src", f"{tmp}/out", f"{tmp}/ckpt"
    ordered = df.withColumn("_q", F.ntile(4).over(Window.orderBy(order_col)))
    for phase in ((1, 2), (3, 4)):
        for q in phase:
            ordered.filter(F.col("_q") == q).drop("_q").coalesce(1).write.mode("append").parquet(src)
        start(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    return out


def test_log_stream_equals_fold(spark, small_dir):
    events = spark.read.parquet(table_path(small_dir, "defrag_events"))
    out = _two_phase(spark, events, "ingested_at", maintenance_log.start, tempfile.mkdtemp())
    assert_same_rows(maintenance_log.read(spark, out), _Rows(fold_maintenance_log(events)))


def test_late_end_event_closes_action(spark):
    schema = maintenance_log.EVENT_SCHEMA
    t0 = dt.datetime(2024, 1, 1, 1, 0, 0)
    start = ("r1", 1, "start", t0, t0, "s", 1, 2, 1, 1, "o", 50.0, 100, "cmd")
    late_end = ("r1", 1, "end", t0 + dt.timedelta(seconds=3), t0 + dt.timedelta(days=3), "s") \
        + (None,) * 8
    tmp = tempfile.mkdtemp()
    src, out, ckpt = f"{tmp}/src", f"{tmp}/out", f"{tmp}/ckpt"
    spark.createDataFrame([start, start], schema).write.mode("append").parquet(src)
    maintenance_log.start(spark, src, out, ckpt).awaitTermination()
    first = maintenance_log.read(spark, out).collect()
    assert len(first) == 1 and first[0].ended_at is None
    spark.createDataFrame([late_end], schema).write.mode("append").parquet(src)
    maintenance_log.start(spark, src, out, ckpt).awaitTermination()
    rows = maintenance_log.read(spark, out).collect()
    assert len(rows) == 1 and rows[0].duration_seconds == 3


def test_stats_stream_keeps_newest_snapshot(spark, small_dir):
    stats = spark.read.parquet(table_path(small_dir, "index_phys_stats"))
    out = _two_phase(spark, stats, "collected_at", phys_stats.start, tempfile.mkdtemp())
    want = latest_phys_snapshot(stats, "2100-01-01 00:00:00")
    assert_same_rows(phys_stats.read(spark, out), _Rows(want))


def test_late_poll_moves_an_alert_earlier(spark):
    schema = alerts.POLL_SCHEMA
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)

    def poll(hours, used, file_id=1):
        return (1, file_id, "f", "/f", "ROWS", 1000, used, 2000, t0 + dt.timedelta(hours=hours))

    tmp = tempfile.mkdtemp()
    src, out, ckpt = f"{tmp}/src", f"{tmp}/out", f"{tmp}/ckpt"
    # Hour 0 has room, hour 2 is low: one alert at hour 2; file 2 stays low from its first poll.
    spark.createDataFrame([poll(0, 100), poll(2, 950), poll(3, 960), poll(0, 990, 2)],
                          schema).write.mode("append").parquet(src)
    alerts.start(spark, src, out, ckpt).awaitTermination()
    first = sorted((r.file_id, r.polled_at) for r in alerts.read(spark, out).collect())
    assert first == [(1, t0 + dt.timedelta(hours=2)), (2, t0)]
    # A late low poll at hour 1 takes the alert; hour 2 now follows a low poll.
    spark.createDataFrame([poll(1, 920)], schema).write.mode("append").parquet(src)
    alerts.start(spark, src, out, ckpt).awaitTermination()
    second = sorted((r.file_id, r.polled_at) for r in alerts.read(spark, out).collect())
    assert second == [(1, t0 + dt.timedelta(hours=1)), (2, t0)]


def test_stats_stream_ignores_late_older_scans_and_adds_split_rows(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8)

    def row(snapshot, level, frag):
        return (1, 2, 1, 1, "IN_ROW_DATA", level, 2, frag, 3, 100, "LIMITED", snapshot, snapshot)

    tmp = tempfile.mkdtemp()
    src, out, ckpt = f"{tmp}/src", f"{tmp}/out", f"{tmp}/ckpt"
    schema = phys_stats.STATS_SCHEMA
    spark.createDataFrame([row(t2, 0, 40.0)], schema).write.mode("append").parquet(src)
    phys_stats.start(spark, src, out, ckpt).awaitTermination()
    # A late row of the older scan changes nothing; a late row of the newest scan adds to it.
    spark.createDataFrame([row(t1, 0, 90.0)], schema).write.mode("append").parquet(src)
    phys_stats.start(spark, src, out, ckpt).awaitTermination()
    assert [r.avg_fragmentation_pct for r in phys_stats.read(spark, out).collect()] == [40.0]
    spark.createDataFrame([row(t2, 1, 10.0)], schema).write.mode("append").parquet(src)
    phys_stats.start(spark, src, out, ckpt).awaitTermination()
    got = sorted((r.index_level, r.avg_fragmentation_pct)
                 for r in phys_stats.read(spark, out).collect())
    assert got == [(0, 40.0), (1, 10.0)]


def test_stats_stream_reads_only_the_buckets_of_a_batch(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, i, 1, 1, "IN_ROW_DATA", 0, 2, 40.0, 3, 100, "LIMITED", at, at) for i in range(40)]
    table = tempfile.mkdtemp() + "/table"
    phys_stats.process_batch(spark, spark.createDataFrame(rows, phys_stats.STATS_SCHEMA), 0, table)
    phys_stats.process_batch(spark, spark.createDataFrame(rows[:1], phys_stats.STATS_SCHEMA), 1, table)
    stored = spark.read.parquet(table)
    assert stored.where("batch_id = 1").select("bucket").distinct().count() == 1
    assert phys_stats.read(spark, table).count() == 40


def test_newest_scans_take_one_shuffle(spark, small_dir):
    stats = spark.read.parquet(table_path(small_dir, "index_phys_stats"))
    newest = phys_stats.newest_scans(stats.unionByName(stats))
    assert_same_rows(newest.select(*stats.columns), _Rows(distinct_latest_rows(stats, "9999-12-31 00:00:00")
                                                                 .select(*stats.columns)))
    plan = newest._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 1
