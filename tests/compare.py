"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_df, duck_result, ordered: bool = False, tol: float = 1e-6):
    """``duck_result`` is an executed DuckDB cursor (``con.execute(sql)``)."""
    columns = list(spark_df.columns)
    duck_cols = [d[0] for d in duck_result.description]
    assert duck_cols == columns, (duck_cols, columns)
    want = [tuple(_norm(x) for x in r) for r in duck_result.fetchall()]
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (i, c, g, w)
            else:
                assert a == b, (i, c, g, w)
