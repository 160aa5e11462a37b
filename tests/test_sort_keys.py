"""Tables sorted by keys of any type are measured, planned and repaired."""

from __future__ import annotations

import datetime as dt
import decimal
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tablecare.plans.run import RunOptions, run_maintenance, run_outcome

REGISTRY = ("table_id bigint, database_id bigint, table_name string, location string, sort_key string, "
            "partition_columns array<string>, large_columns array<string>")


@pytest.fixture(scope="module")
def registry(spark):
    """Half of each table's files are in order; partition values hold a space and a plus sign."""
    root = tempfile.mkdtemp(prefix="tablecare-keys-")
    base = spark.range(8000).select(
        "id", F.format_string("k%05d", "id").alias("text"), (F.col("id") / 7).cast("decimal(20,5)").alias("amount"),
        F.timestamp_seconds("id").alias("at"), F.element_at(F.array(F.lit("a b"), F.lit("c+d")), (F.col("id") % 2 + 1)
                                                             .cast("int")).alias("part"))
    late = F.when(F.col("id") % 5 == 0, F.col("id") + 8000).otherwise(F.col("id"))
    rows = []
    for i, key in enumerate(["text", "amount", "at"], start=1):
        (base.withColumn("_o", late).repartitionByRange(4, "part", "_o").sortWithinPartitions("part", "_o").drop("_o")
         .write.partitionBy("part").parquet(f"{root}/{key}"))
        rows.append((i, 1, key, f"{root}/{key}", key, ["part"], []))
    return spark.createDataFrame(rows, REGISTRY)


def test_a_run_repairs_keys_of_every_type(spark, registry):
    opts = RunOptions(scan_mode="DETAILED", zone_rows=100, min_pages_exclusive=-1, rebuild_stats=False)
    result = run_maintenance(spark, registry, None, tempfile.mkdtemp() + "/run", opts)
    outcome = run_outcome(spark, registry, result, opts).collect()
    assert len(outcome) == 6
    for r in outcome:
        assert r.row_count == 4000 and r.action == "REORGANIZE_PARTITION"
        assert r.fragmentation_before > 5 and r.fragmentation_after == 0
