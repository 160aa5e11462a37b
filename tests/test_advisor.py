"""The maintenance advisor against reference SQL on the sf0.01 fleet tables."""

from __future__ import annotations

import pytest

from tablecare.jobs import advisor as J

from .compare import assert_same_rows

CASES = [
    ("select_databases", J.SELECT_DATABASES_SQL, False),
    ("latest_phys_snapshot", J.LATEST_PHYS_SNAPSHOT_SQL, False),
    ("scope_table", J.SCOPE_TABLE_SQL, False),
    ("resume_maintenance", J.RESUME_MAINTENANCE_SQL, False),
    ("maintenance_scripts", J.MAINTENANCE_SCRIPTS_SQL, False),
    ("select_candidates", J.SELECT_CANDIDATES_SQL, False),
    ("apply_exclusions", J.APPLY_EXCLUSIONS_SQL, False),
    ("classify_action", J.CLASSIFY_ACTION_SQL, False),
    ("rebuild_options", J.REBUILD_OPTIONS_SQL, False),
    ("resolve_names", J.RESOLVE_NAMES_SQL, False),
    ("render_commands", J.RENDER_COMMANDS_SQL, False),
    ("prioritize", J.PRIORITIZE_SQL, False),
    ("maintenance_plan", J.MAINTENANCE_PLAN_SQL, False),
    ("fragmentation_report", J.FRAGMENTATION_REPORT_SQL, False),
    ("partition_counts", J.PARTITION_COUNTS_SQL, False),
    ("lob_flags", J.LOB_FLAGS_SQL, False),
    ("collect_snapshots", J.COLLECT_SNAPSHOTS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, sql, ordered):
    df = getattr(J, name)(spark, sf_dir)
    assert_same_rows(df, duck.execute(sql), ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql, ordered):
    df = getattr(J, name)(spark, odd_dir)
    assert_same_rows(df, duck_odd.execute(sql), ordered=ordered)
