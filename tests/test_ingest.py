"""Clean loads, quarantine, reruns and catalog merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablecare.jobs import ingest as J
from tablecare.operators import ingest as ing
from tablecare.session import work_path
from tablecare.sources.catalog import open_fleet

from .compare import assert_same_rows

CASES = [
    ("ingest_phys_stats", J.INGEST_PHYS_STATS_SQL),
    ("ingest_file_polls", J.INGEST_FILE_POLLS_SQL),
    ("merge_catalog_snapshot", J.MERGE_CATALOG_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(J, name)(spark, sf_dir), duck.execute(sql))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same_rows(getattr(J, name)(spark, odd_dir), duck_odd.execute(sql))


def test_rerun_replaces_days_and_quarantines(spark, odd_dir, duck_odd):
    raw = open_fleet(spark, odd_dir).index_phys_stats
    clean = work_path(spark, "test_phys", unique=True)
    quarantine = work_path(spark, "test_phys_q", unique=True)
    first = ing.ingest_phys_stats(spark, raw, clean, quarantine).count()
    second = ing.ingest_phys_stats(spark, raw, clean, quarantine).count()
    assert first == second
    rejected = spark.read.parquet(quarantine)
    want = duck_odd.execute("""
        SELECT count(*) FROM index_phys_stats
        WHERE avg_fragmentation_pct IS NULL OR isnan(avg_fragmentation_pct)
           OR avg_fragmentation_pct < 0 OR avg_fragmentation_pct > 100 OR page_count < 0
           OR index_level >= index_depth""").fetchone()[0]
    assert rejected.count() == want
    assert rejected.filter(F.col("reason").isNull()).count() == 0


def test_merge_marks_missing_databases(spark, small_dir):
    cat = open_fleet(spark, small_dir)
    path = work_path(spark, "test_catalog", unique=True)
    snap = ing.catalog_snapshot(cat.db_info, cat.db_objects)
    full = ing.merge_catalog_snapshot(spark, snap, path).count()
    dropped_id = snap.agg(F.min("database_id")).first()[0]
    after = ing.merge_catalog_snapshot(spark, snap.filter(F.col("database_id") != dropped_id), path)
    rows = {r.database_id: r for r in after.collect()}
    assert len(rows) == full
    assert rows[dropped_id].present is False
    assert sum(1 for r in rows.values() if not r.present) == 1
    again = ing.merge_catalog_snapshot(spark, snap, path)
    assert again.filter(~F.col("present")).count() == 0 and again.count() == full


def test_late_rows_join_their_day(spark, small_dir):
    """A late batch of a day that is stored already adds its rows and erases none."""
    polls = open_fleet(spark, small_dir).db_files.where("used_pages IS NULL OR used_pages <= size_pages")
    clean, quarantine = (work_path(spark, "test_late", unique=True) for _ in range(2))
    late = F.pmod(F.xxhash64("database_id", "file_id", "polled_at"), F.lit(10)) == 0
    ing.ingest_file_polls(spark, polls.where(~late), clean, quarantine)
    both = ing.ingest_file_polls(spark, polls.where(late), clean, quarantine).count()
    assert both == ing.clean_file_polls(polls)[0].count()
    assert ing.ingest_file_polls(spark, polls.where(late), clean, quarantine).count() == both
