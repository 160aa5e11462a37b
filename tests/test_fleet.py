"""Fleet inventories and statistics analytics against reference SQL and brute force."""

from __future__ import annotations

import math

import pytest

from tablecare.jobs import fleet as J

from .compare import assert_same_rows

CASES = [
    ("database_state_summary", J.DATABASE_STATE_SUMMARY_SQL),
    ("duplicate_database_names", J.DUPLICATE_DATABASE_NAMES_SQL),
    ("heap_tables", J.HEAP_TABLES_SQL),
    ("partition_skew", J.PARTITION_SKEW_SQL),
    ("column_type_inventory", J.COLUMN_TYPE_INVENTORY_SQL),
    ("disabled_indexes", J.DISABLED_INDEXES_SQL),
    ("orphan_exclusions", J.ORPHAN_EXCLUSIONS_SQL),
    ("exclusion_calendar", J.EXCLUSION_CALENDAR_SQL),
    ("late_poll_report", J.LATE_POLL_REPORT_SQL),
    ("snapshot_coverage", J.SNAPSHOT_COVERAGE_SQL),
    ("orphan_phys_stats", J.ORPHAN_PHYS_STATS_SQL),
    ("repeat_offenders", J.REPEAT_OFFENDERS_SQL),
    ("fragmentation_histogram", J.FRAGMENTATION_HISTOGRAM_SQL),
    ("worst_indexes_per_server", J.WORST_INDEXES_PER_SERVER_SQL),
    ("new_work_since_last_week", J.NEW_WORK_SINCE_LAST_WEEK_SQL),
    ("fragmentation_trend", J.FRAGMENTATION_TREND_SQL),
    ("fragmentation_episodes", J.FRAGMENTATION_EPISODES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(J, name)(spark, sf_dir), duck.execute(sql), tol=1e-6)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same_rows(getattr(J, name)(spark, odd_dir), duck_odd.execute(sql), tol=1e-6)


def test_distinct_objects_within_error(spark, sf_dir, duck):
    got = {r.server_name: r for r in J.distinct_objects_per_server_approx(spark, sf_dir).collect()}
    want = duck.execute("""
        SELECT d.server_name, count(*), count(DISTINCT o.object_name)
        FROM db_objects o JOIN db_info d USING (database_id) GROUP BY 1""").fetchall()
    assert len(got) == len(want)
    for server, objects, names in want:
        assert got[server].objects == objects
        assert abs(got[server].approx_names - names) <= 0.05 * names


def test_fragmentation_quantiles_within_rank_error(spark, sf_dir, duck):
    got = {r.server_name: r for r in J.fragmentation_quantiles_approx(spark, sf_dir).collect()}
    from tablecare.jobs.advisor import advisor_ctes
    sql = "WITH " + advisor_ctes(minimum=0.0) + """
        SELECT d.server_name, list(c.fragmentation ORDER BY c.fragmentation)
        FROM cand c JOIN db_info d USING (database_id) GROUP BY 1"""
    want = duck.execute(sql).fetchall()
    assert len(got) == len(want)
    for server, vals in want:
        n = len(vals)
        r = got[server]
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= slack


def test_nightly_schedule_matches_sequential_packing(spark, sf_dir):
    rows = J.nightly_schedule(spark, sf_dir).toPandas()
    from tablecare.jobs.advisor import maintenance_plan
    plan = maintenance_plan(spark, sf_dir).select("database_id", "object_id", "index_id",
                                                  "partition_number", "seq").toPandas()
    assert len(rows) == len(plan)
    assert set(rows.seq) == set(plan.seq)
    for server, grp in rows.groupby(rows.server_name.fillna("\0"), sort=False):
        grp = grp.sort_values("seq")
        night, total = 1, 0.0
        for est, got_night, got_offset in zip(grp.est_seconds, grp.night, grp.start_offset):
            assert est >= 1.0
            if total > 0 and total + est > 14400.0:
                night, total = night + 1, 0.0
            assert (got_night, got_offset) == (night, pytest.approx(total)), server
            total += est
