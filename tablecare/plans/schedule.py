"""Pack the worst-first maintenance plan into nightly windows per server.

Durations come from a least-squares model of logged durations per kind of
action (see ``operators.audit.action_duration_model``). Packing is sequential
by definition (each item depends on the night's running total), so each
server's plan rows are streamed in ``seq`` order through a small stateful
loop: rows are hash-partitioned by server and sorted within partitions,
and ``mapInPandas`` walks them batch by batch with constant memory, so no
server's plan is ever held in one piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import WORK_KEY

SCHEDULE_SCHEMA = ("database_id bigint, object_id bigint, index_id int, partition_number int, "
                   "server_name string, seq bigint, est_seconds double, night int, "
                   "start_offset double")


def estimate_seconds(plan: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``est_seconds`` = greatest(1, intercept + slope * pages) of the action's kind (1 if none)."""
    m = model.select(F.col("kind").alias("action"), "intercept", "slope")
    est = F.greatest(F.lit(1.0), F.col("intercept") + F.col("slope") * F.col("page_count"))
    return (plan.join(F.broadcast(m), "action", "left")
                .withColumn("est_seconds", F.coalesce(est, F.lit(1.0)))
                .drop("intercept", "slope"))


def _pack(window_seconds: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        server, night, total = object(), 0, 0.0
        for pdf in batches:
            nights, offsets = [], []
            for srv, est in zip(pdf["server_name"].tolist(), pdf["est_seconds"].tolist()):
                if srv != server:
                    server, night, total = srv, 1, 0.0
                elif total > 0 and total + est > window_seconds:
                    night, total = night + 1, 0.0
                nights.append(night)
                offsets.append(total)
                total += est
            out = pdf.copy()
            out["night"] = pd.Series(nights, dtype="int32")
            out["start_offset"] = pd.Series(offsets, dtype="float64")
            yield out
    return run


def nightly_schedule(plan: DataFrame, model: DataFrame, window_seconds: float = 14400.0,
                     num_partitions: int | None = None) -> DataFrame:
    """Night number and start offset of each plan row, per server in plan order.

    A row goes into the current night if the night is empty or the row still
    fits in ``window_seconds``; otherwise the next night opens.
    """
    rows = estimate_seconds(plan, model).select(*WORK_KEY, "server_name", "seq", "est_seconds")
    n = num_partitions or int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.repartition(n, "server_name")
                   .sortWithinPartitions(F.col("server_name").asc_nulls_first(), "seq"))
    return ordered.mapInPandas(_pack(float(window_seconds)), SCHEDULE_SCHEMA)
