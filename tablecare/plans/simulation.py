"""What other maintenance thresholds would have cost and allowed, replayed over past scans.

An index partition's fragmentation after a repair depends on the thresholds, so the
replay carries a level of its own for each policy: the growth between two scans is taken
from the history, and a repair sets the level to zero.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import WORK_KEY
from ..operators.advisor import with_lob_flag, with_partition_count
from ..operators.trends import worst_leaf_rows

COUNTS = ["rebuilds", "reorganizes", "rebuild_pages", "reorganize_pages"]
_TOTALS = "policy int, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", weighted double, pages bigint"


def simulate_policies(history: DataFrame, db_partitions: DataFrame, db_columns: DataFrame,
                      minimums: Sequence[float] = (5.0, 10.0, 20.0, 30.0),
                      rebuild_thresholds: Sequence[float] = (30.0, 50.0, 80.0)) -> DataFrame:
    """Work and mean fragmentation under every pair of thresholds, in one pass.

    Each index partition's scans stream through one task in the order of time, and only
    the levels of the current one are held. Tasks add up what they saw.
    """
    policies = list(itertools.product(minimums, rebuild_thresholds))
    least, threshold = np.array(policies, float).T

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((4, len(policies)), np.int64)
        weighted, pages_seen = np.zeros(len(policies)), 0
        current, level, before = None, None, 0.0
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in WORK_KEY))
            rest = (batch.column(c).to_pylist() for c in ("fragmentation", "page_count", "rebuildable"))
            for key, found, pages, rebuildable in zip(keys, *rest):
                if key != current:
                    current, level = key, np.full(len(policies), found)
                else:
                    level = np.minimum(100.0, level + max(0.0, found - before))
                before = found
                weighted += level * pages
                pages_seen += pages
                due = level >= least
                rebuilt = due & (level >= threshold) & rebuildable
                done = np.array([rebuilt, due & ~rebuilt])
                counts[:2] += done
                counts[2:] += done * pages
                level = np.where(due, 0.0, level)
        if pages_seen:
            yield pa.record_batch([np.arange(len(policies), dtype=np.int32), *counts, weighted,
                                   np.full(len(policies), pages_seen)], ["policy", *COUNTS, "weighted", "pages"])

    rows = with_lob_flag(with_partition_count(worst_leaf_rows(history), db_partitions), db_columns)
    totals = (rows.withColumn("rebuildable", (F.col("partition_count") <= 1) & ~F.col("has_lob"))
              .repartition(*WORK_KEY).sortWithinPartitions(*WORK_KEY, "snapshot_at")
              .select(*WORK_KEY, "fragmentation", "page_count", "rebuildable").mapInArrow(replay, _TOTALS)
              .groupBy("policy").agg(*[F.sum(c).alias(c) for c in COUNTS],
                                     (F.sum("weighted") / F.sum("pages")).alias("mean_fragmentation")))
    names = history.sparkSession.createDataFrame(
        [(i, float(a), float(b)) for i, (a, b) in enumerate(policies)],
        "policy int, min_fragmentation double, rebuild_threshold double")
    return (names.join(totals, "policy", "left")
            .select("min_fragmentation", "rebuild_threshold",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS], "mean_fragmentation"))
