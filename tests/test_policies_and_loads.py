"""Replayed policies against a plain loop, and late scans that write only their own days."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import tempfile
from collections import defaultdict

import pytest

from tablecare.operators.audit import rule_breaches
from tablecare.operators.ingest import load_scans
from tablecare.plans.maintenance import remaining_work
from tablecare.plans.simulation import simulate_policies
from tablecare.streaming.phys_stats import STATS_SCHEMA

START = dt.datetime(2024, 1, 1)
PARTITIONS = "database_id long, object_id long, index_id int, partition_number int"
COLUMNS = "database_id long, object_id long, system_type_id int, max_length int"
LOG = ("run_id string, seq long, server_name string, database_id long, object_id long, index_id int, partition_number int, "
       "object_name string, fragmentation double, page_count long, sql_command string, started_at timestamp_ntz, "
       "ended_at timestamp_ntz, duration_seconds long")


def scan(obj, week, frag, pages=100, level=0, index=1, collected=0):
    at = START + dt.timedelta(weeks=week)
    return (1, obj, index, 1, "IN_ROW_DATA", level, 2, frag, 3, pages, "LIMITED", at, at + dt.timedelta(days=collected))


def test_policies_equal_a_plain_loop(spark):
    rng = random.Random(4)
    rows = [scan(obj, week, rng.choice([None, float("nan"), 0.0, 4.9, 5.0, rng.uniform(0, 100)]), rng.choice([8, 9, 500]))
            for obj in range(30) for week in range(rng.randint(1, 12)) for _ in range(2)]
    parts = [(1, obj, 1, p) for obj in range(30) for p in range(1, 3 if obj % 3 == 0 else 2)]
    columns = [(1, obj, 35 if obj % 5 == 0 else 56, 4) for obj in range(30)]
    got = simulate_policies(spark.createDataFrame(rows + rows[:5], STATS_SCHEMA), spark.createDataFrame(parts, PARTITIONS),
                            spark.createDataFrame(columns, COLUMNS)).collect()
    worst = defaultdict(dict)
    for r in rows:
        frag, pages = r[7], r[9]
        if frag is not None and frag == frag and pages > 8:
            worst[r[1]][r[11]] = max(worst[r[1]].get(r[11], (-1, 0)), (frag, pages))
    assert len(got) == 12
    for policy in got:
        counts, weighted, seen = [0] * 4, 0.0, 0
        for obj, scans in worst.items():
            level = before = None
            for _, (frag, pages) in sorted(scans.items()):
                level = frag if level is None else min(100, level + max(0, frag - before))
                before = frag
                weighted, seen = weighted + level * pages, seen + pages
                if level >= policy.min_fragmentation:
                    rebuild = level >= policy.rebuild_threshold and obj % 3 and obj % 5
                    counts[0 if rebuild else 1] += 1
                    counts[2 if rebuild else 3] += pages
                    level = 0
        assert [policy.rebuilds, policy.reorganizes, policy.rebuild_pages, policy.reorganize_pages] == counts
        assert policy.mean_fragmentation == pytest.approx(weighted / seen)


def test_late_scans_write_only_their_days(spark):
    path = tempfile.mkdtemp() + "/scans"
    first = [scan(obj, week, 10.0) for obj in (3, 1, 2) for week in (0, 1)]
    load_scans(spark, spark.createDataFrame(first + first[:2], STATS_SCHEMA), path)

    def files():
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/*/*.parquet")}

    before = files()
    late = spark.createDataFrame([scan(0, 0, None, collected=9), scan(0, 0, None, collected=9), first[0], scan(5, 2, 1.0)],
                                 STATS_SCHEMA)
    added = {r.snapshot_day: r.rows_added for r in load_scans(spark, late, path).collect()}
    assert added == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 15): 1}
    after = files()
    assert {f for f in before if after.get(f) == before[f]} == {f for f in before if "2024-01-08" in f}
    day = spark.read.parquet(path).where("snapshot_day = '2024-01-01'")
    assert [r.object_id for r in day.collect()] == [0, 1, 2, 3]
    assert load_scans(spark, late, path).count() == 0 and files() == after


def action(seq, started, ended=None, run="r", obj=1, index=1, frag=50.0, pages=100, command="Rebuild With (Online = On)"):
    return (run, seq, "s", 1, obj, index, 1, "o", frag, pages, command, started, ended, None)


def test_each_rule_has_a_breach_and_a_passing_case(spark):
    sunday = dt.datetime(2024, 1, 7, 23, 50)
    monday = sunday + dt.timedelta(hours=1)
    log = spark.createDataFrame([
        action(1, sunday), action(2, monday, obj=2), action(3, monday, index=0), action(4, monday, pages=8),
        action(5, monday, frag=4.9), action(6, monday, command="ReOrganize"), action(7, monday, frag=None, pages=None),
        action(8, monday, run="m", obj=2)], LOG)
    masks = spark.createDataFrame([(1, 2, 1, 1)], "database_id long, object_id long, index_id int, exclusion_mask int")
    names = spark.createDataFrame([(1, "Sales")], "database_id long, database_name string")
    parts, columns = spark.createDataFrame([], PARTITIONS), spark.createDataFrame([], COLUMNS)
    got = {(r.run_id, r.seq, r.rule) for r in rule_breaches(log, masks, names, parts, columns).collect()}
    # The run began on a Sunday, so its work past midnight still breaks Sunday's exclusion.
    assert got == {("r", 2, "excluded"), ("r", 3, "heap"), ("r", 4, "small"), ("r", 5, "low"), ("r", 5, "action"),
                   ("r", 6, "action")}
    system = spark.createDataFrame([(1, "TempDB  ")], "database_id long, database_name string")
    assert {r.rule for r in rule_breaches(log.where("seq = 1"), masks, system, parts, columns).collect()} == {"database"}


def test_finished_open_and_outdated_attempts(spark):
    stats = spark.createDataFrame([scan(obj, 1, 50.0 + obj) for obj in range(4)], STATS_SCHEMA)
    plan = stats.selectExpr("database_id", "object_id", "index_id", "partition_number", "avg_fragmentation_pct fragmentation",
                            "'REBUILD' action", "'c' command", "object_id seq")
    later, earlier = START + dt.timedelta(days=8), START + dt.timedelta(days=3)
    log = spark.createDataFrame([action(1, later, later, obj=1), action(2, later, obj=2),
                                 action(3, later + dt.timedelta(hours=1), obj=2), action(4, earlier, earlier, obj=3)], LOG)
    left = sorted(remaining_work(plan, log, stats, "2024-02-01").collect(), key=lambda r: r.seq)
    assert [(r.object_id, r.open_attempts, r.seq) for r in left] == [(3, 0, 1), (2, 2, 2), (0, 0, 3)]
    assert left[1].last_attempt_at == later + dt.timedelta(hours=1)
