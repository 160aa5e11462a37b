"""Forecasts and progress on made-up histories, against NumPy and by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tablecare.operators.audit import plan_progress
from tablecare.operators.trends import fragmentation_forecast, fragmentation_trend

STATS = ("database_id bigint, object_id bigint, index_id int, partition_number int, "
         "alloc_unit_type string, index_level int, avg_fragmentation_pct double, "
         "page_count bigint, snapshot_at timestamp_ntz")


def _history(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for week, pct in enumerate([10.0, 14.0, 21.0, 24.0]):
        at = t0 + dt.timedelta(days=7 * week, hours=3)
        rows.append((1, 1, 1, 1, "IN_ROW_DATA", 0, pct, 50, at))
        rows.append((1, 1, 1, 1, "LOB_DATA", 0, pct - 5, 50, at))       # lower: not the leaf max
        rows.append((1, 1, 1, 1, "IN_ROW_DATA", 1, 99.0, 5, at))        # non-leaf level: ignored
    rows.append((1, 2, 1, 1, "IN_ROW_DATA", 0, 40.0, 50, t0))           # one snapshot
    rows.append((1, 3, 1, 1, "IN_ROW_DATA", 0, float("nan"), 50, t0))   # no valid value
    return spark.createDataFrame(rows, STATS), t0


def test_linear_forecast_matches_numpy(spark):
    stats, t0 = _history(spark)
    got = {r.object_id: r for r in fragmentation_forecast(stats).collect()}
    days = np.array([7 * w + 3 / 24 for w in range(4)])
    slope, icpt = np.polyfit(days, np.array([10.0, 14.0, 21.0, 24.0]), 1)
    want = icpt + slope * (days[-1] + 7)
    assert got[1].method == "linear" and got[1].forecast_pct == pytest.approx(want)
    assert got[2].method == "last_value" and got[2].forecast_pct == 40.0
    assert 3 not in got
    trend = {r.object_id: r for r in fragmentation_trend(stats).collect()}
    assert trend[1].snapshots == 4 and trend[1].first_pct == 10.0 and trend[1].last_pct == 24.0
    assert trend[1].slope_pct_per_week == pytest.approx(slope * 7)
    assert 2 not in trend


def test_plan_progress(spark):
    plan = spark.createDataFrame([(1, 10), (2, 11), (3, 12)], "seq bigint, object_id bigint")
    log = spark.createDataFrame(
        [("r", 1, dt.datetime(2024, 1, 1)), ("r", 2, None), ("other", 3, dt.datetime(2024, 1, 1))],
        "run_id string, seq bigint, ended_at timestamp_ntz")
    marked, totals = plan_progress(plan, log, "r")
    assert {r.seq: r.done for r in marked.collect()} == {1: True, 2: False, 3: False}
    t = totals.first()
    assert (t.total, t.pending) == (3, 2)
