"""The maintenance log against reference SQL, plus hand-made boundary cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tablecare.jobs import audit as J
from tablecare.operators import audit as au

from .compare import assert_same_rows

CASES = [
    ("fold_maintenance_log", J.FOLD_MAINTENANCE_LOG_SQL),
    ("work_progress", J.WORK_PROGRESS_SQL),
    ("run_summary", J.RUN_SUMMARY_SQL),
    ("open_actions", J.OPEN_ACTIONS_SQL),
    ("pages_maintained_daily", J.PAGES_MAINTAINED_DAILY_SQL),
    ("action_duration_model", J.ACTION_DURATION_MODEL_SQL),
    ("audit_maintenance_log", J.AUDIT_MAINTENANCE_LOG_SQL),
    ("maintenance_effect", J.MAINTENANCE_EFFECT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(J, name)(spark, sf_dir), duck.execute(sql), tol=1e-6)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same_rows(getattr(J, name)(spark, odd_dir), duck_odd.execute(sql), tol=1e-6)


def test_fold_is_idempotent(spark, sf_dir):
    first = J.fold_maintenance_log(spark, sf_dir).count()
    again = J.fold_maintenance_log(spark, sf_dir)
    assert again.count() == first
    assert again.select("run_id", "seq").distinct().count() == first


EVENT_SCHEMA = ("run_id string, seq bigint, event_kind string, event_at timestamp_ntz, "
                "ingested_at timestamp_ntz, server_name string, database_id bigint, "
                "object_id bigint, index_id int, partition_number int, object_name string, "
                "fragmentation double, page_count bigint, sql_command string")


def _ev(run, seq, kind, at, ingested=None):
    t = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=at)
    detail = (1, 2, 1, 1, "o", 40.0, 100, "Alter Index [i] On [d].[s].[o] ReOrganize") \
        if kind == "start" else (None,) * 8
    return (run, seq, kind, t, ingested or t, "srv") + detail


def test_second_boundaries_and_open_actions(spark):
    rows = [_ev("r", 1, "start", 0.9), _ev("r", 1, "end", 1.1),
            _ev("r", 2, "start", 10.1), _ev("r", 2, "end", 10.9),
            _ev("r", 3, "start", 20.0),
            _ev("r", 3, "start", 20.0),           # exact duplicate event
            _ev("r", 4, "end", 30.0),             # end without a start
            _ev("r", 5, "start", 40.0), _ev("r", 5, "end", 45.0),
            _ev("r", 5, "end", 44.0, ingested=dt.datetime(2024, 2, 1))]  # earlier end, late
    log = {r.seq: r for r in au.fold_maintenance_log(spark.createDataFrame(rows, EVENT_SCHEMA))
           .collect()}
    assert sorted(log) == [1, 2, 3, 5]
    assert log[1].duration_seconds == 1
    assert log[2].duration_seconds == 0
    assert log[3].ended_at is None and log[3].duration_seconds is None
    assert log[5].duration_seconds == 4
    progress = au.work_progress(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()[0]
    assert (progress.total, progress.done, progress.pending) == (4, 3, 1)


def test_duration_quantiles_within_rank_error(spark, sf_dir, duck):
    got = {r.kind: r for r in J.action_duration_quantiles_approx(spark, sf_dir).collect()}
    values = duck.execute("WITH " + J.FOLD_SQL + """
        SELECT kind, list(duration_seconds ORDER BY duration_seconds) FROM kinded
        WHERE duration_seconds IS NOT NULL GROUP BY kind""").fetchall()
    assert values
    for kind, vals in values:
        r = got[kind]
        n = len(vals)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - want) for k in ranks) <= slack, (kind, q, v)
