"""Layout measures of registered Parquet tables against reference SQL."""

from __future__ import annotations

import pytest

from tablecare.jobs import layout as J

from .compare import assert_same_rows

CASES = [
    ("file_inventory", J.FILE_INVENTORY_SQL),
    ("layout_stats_limited", J.LAYOUT_STATS_LIMITED_SQL),
    ("zone_islands", J.ZONE_ISLANDS_SQL),
    ("reorganize_cost", J.REORGANIZE_COST_SQL),
    ("parquet_space_report", J.PARQUET_SPACE_REPORT_SQL),
    ("parquet_maintenance_plan", J.PARQUET_MAINTENANCE_PLAN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(J, name)(spark, sf_dir), duck.execute(sql), tol=1e-9)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same_rows(getattr(J, name)(spark, odd_dir), duck_odd.execute(sql), tol=1e-9)


def test_fingerprints_follow_file_sets(spark, sf_dir, duck):
    fps = {r.table_id: r for r in J.table_fingerprints(spark, sf_dir).collect()}
    sets = duck.execute("""
        SELECT table_id, list(DISTINCT (file_path, file_bytes, modified_at)
                              ORDER BY (file_path, file_bytes, modified_at)) AS s,
               count(DISTINCT file_path), max(modified_at)
        FROM file_zones WHERE table_id IN (SELECT table_id FROM table_registry) GROUP BY ALL
    """).fetchall()
    assert len(fps) == len(sets)
    by_set = {}
    for table_id, s, n, last in sets:
        assert fps[table_id].files == n and fps[table_id].last_modified == last
        by_set.setdefault(str(s), set()).add(fps[table_id].fingerprint)
    assert all(len(v) == 1 for v in by_set.values())
    assert len({f.fingerprint for f in fps.values()}) == len(by_set)
