"""File space reports against reference SQL, plus the rounding boundary cases."""

from __future__ import annotations

import pytest

from tablecare.functions.space import free_space_mb, free_space_pct, pages_to_mb


def test_rounding_boundaries(spark):
    rows = [(1024, 896, 8, 1, "13.00%"), (383, 0, 2, 2, "100.00%"), (256, 1, 2, 1, "100.00%"),
            (128, 128, 1, 0, "0.00%"), (200, 171, 1, 0, "15.00%"), (0, 0, 0, 0, None),
            (256, None, 2, None, None)]
    df = spark.createDataFrame([r[:2] for r in rows], "size bigint, used bigint")
    got = df.select(pages_to_mb("size").alias("mb"), free_space_mb("size", "used").alias("free"),
                    free_space_pct("size", "used").alias("pct")).collect()
    assert [(r.mb, r.free, r.pct) for r in got] == [r[2:] for r in rows]
