"""Reading footers from cluster storage, and numbering with many buckets."""

from __future__ import annotations

import gc

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablecare.functions.ranking import global_seq


def test_many_buckets_number_rows_in_order(spark):
    rows = spark.range(20_000).selectExpr("id", "id * 7919 % 1000 AS size")
    got = global_seq(rows, [("size", False), ("id", True)], rows_per_bucket=20).orderBy("seq").collect()
    want = sorted(((r["size"], r["id"]) for r in got), key=lambda x: (-x[0], x[1]))
    assert [(r["size"], r["id"]) for r in got] == want
    assert [r["seq"] for r in got] == list(range(1, 20_001))
