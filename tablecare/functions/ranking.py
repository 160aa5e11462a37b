"""Ranking without funnelling the data through one task.

A global ``row_number()`` with no ``PARTITION BY`` moves every row into a
single task. ``global_seq`` instead splits the total order into buckets whose
bounds are taken once from a bounded sample (a literal list, so the bucket
of a row never depends on how or how often the plan runs), numbers the rows
inside each bucket, and adds the row count of all earlier buckets. Bucket membership is a
plain function of the row (the bounds are literals), so every branch of the
plan agrees on it, and only one row per bucket is ever combined on one task.

``top_k_per_group`` keeps the first ``k`` per group in two rounds over salted
sub-groups, so one huge group never lands on a single task.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

OrderSpec = Sequence[tuple[str, bool]]  # (column, ascending); columns must not be NULL


def order_columns(order: OrderSpec) -> list[Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def count_reached(bounds: int, reached: Callable[[Column], Column]) -> Column:
    """How many of so many sorted bounds a row sorts at or after, by binary search.

    ``reached`` says whether it does for one bound, numbered from 1. Each step of an array
    expression halves what is left, so the plan stays small however many bounds there are.
    """
    steps = [1 << i for i in reversed(range(bounds.bit_length()))]
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda at, step: F.when((at + step <= bounds) & reached(at + step), at + step).otherwise(at))


def _bucket(order: OrderSpec, bounds: list[tuple]) -> Column:
    """How many of the sorted ``bounds`` a row sorts at or after; they are one array per column."""
    arrays = [F.array(*[F.lit(v) for v in column]) for column in zip(*bounds)]

    def reached(at: Column) -> Column:
        expr = F.lit(True)
        for (c, asc), values in reversed(list(zip(order, arrays))):
            bound = F.get(values, at - 1)
            strictly = (F.col(c) > bound) if asc else (F.col(c) < bound)
            expr = strictly | ((F.col(c) == bound) & expr)
        return expr

    return count_reached(len(bounds), reached)


def _compare(order: OrderSpec, a: tuple, b: tuple) -> int:
    for (_, asc), x, y in zip(order, a, b):
        if x != y:
            less = x < y
            return (-1 if less else 1) if asc else (1 if less else -1)
    return 0


def global_seq(df: DataFrame, order: OrderSpec, seq_col: str = "seq",
               rows_per_bucket: int = 1_000_000, max_buckets: int = 4096,
               sample_per_bucket: int = 64, checkpoint: bool = False) -> DataFrame:
    """Add ``seq`` = 1..n in the strict total order ``order``.

    The order must end in a unique key so that no two rows tie; then the
    numbering is deterministic, and a lost partition recomputes to the same
    numbers. Counting and sampling each evaluate the input once more; with
    ``checkpoint`` the input is first written to the shared checkpoint folder
    so they read it instead (use it when the input is expensive and writing
    is allowed; a dry run writes nothing).
    """
    spark = df.sparkSession
    if checkpoint:
        ensure_checkpoint_dir(spark)
        df = df.checkpoint(eager=True)
    total = df.count()
    buckets = max(1, min(max_buckets, -(-total // max(1, rows_per_bucket))))
    cols = [c for c, _ in order]
    if buckets > 1:
        fraction = min(1.0, buckets * sample_per_bucket / total)
        sample = [tuple(r) for r in df.select(*cols).sample(False, fraction, seed=17).collect()]
        sample.sort(key=functools.cmp_to_key(lambda a, b: _compare(order, a, b)))
        step = len(sample) / buckets
        bounds = [sample[int(i * step)] for i in range(1, buckets) if int(i * step) < len(sample)]
        bucket = _bucket(order, bounds)
    else:
        # One bucket: a plain row_number over at most rows_per_bucket rows.
        local = F.row_number().over(Window.orderBy(*order_columns(order)))
        return df.withColumn(seq_col, local.cast("bigint"))
    bucketed = df.withColumn("_bucket", bucket)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most one row per bucket: a table bounded by max_buckets.
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_columns(order)))
    return (bucketed.withColumn("_local", local)
                    .join(F.broadcast(offsets), "_bucket")
                    .withColumn(seq_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
                    .drop("_bucket", "_local", "_offset"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 64,
                    salt_key: Sequence[str] | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (strict), numbered 1..k.

    Round one keeps the top ``k`` of each (group, salt) sub-group, where the
    salt hashes ``salt_key`` (default: all columns); round two ranks the at
    most ``k * salt_buckets`` survivors of each group.
    """
    key_cols = list(salt_key) if salt_key else df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*key_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (first.drop("_r", "_salt")
                 .withColumn(rank_col, F.row_number().over(w2).cast("int"))
                 .filter(F.col(rank_col) <= k))
