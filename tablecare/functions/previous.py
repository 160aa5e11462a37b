"""The previous row of each row within a key, without one task per key.

A plain ``lag`` over ``Window.partitionBy(key).orderBy(t)`` sorts a key's
whole history in one task, so one file polled far more often than the rest
makes one straggler. Here the window runs per (key, bucket) — for example a
file and a day — which spreads a long history over many tasks. The first row
of each bucket takes its predecessor from the last row of the key's nearest
earlier non-empty bucket, found with a window over one summary row per
(key, bucket). Summary rows never outnumber input rows, and a key's summary
has one row per bucket it has rows in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: Sequence[str], order_col: str, cols: Sequence[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for ``order_col`` and each of ``cols``: the values of the row before.

    ``order_col`` must be non-NULL and unique within a key (collapse ties
    first), and ``bucket`` must not decrease as ``order_col`` grows within a
    key (a day or hour of a timestamp). The first row of a key gets NULLs.
    """
    names = [order_col] + [c for c in cols if c != order_col]
    tagged = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*key, "_bucket").orderBy(order_col)
    local = tagged.withColumn("_is_last", F.lead(order_col).over(in_bucket).isNull())
    for c in names:
        local = local.withColumn("_lag_" + c, F.lag(c).over(in_bucket))
    # The bucket's last rows come from the same window, so both sides share its shuffle.
    last = local.filter("_is_last").select(
        *key, "_bucket", F.struct(*[F.col(c) for c in names]).alias("_last"))
    by_bucket = Window.partitionBy(*key).orderBy("_bucket")
    carry = last.select(*key, "_bucket", F.lag("_last").over(by_bucket).alias("_carry"))
    first_in_bucket = F.col("_lag_" + order_col).isNull()
    out = local.join(carry, list(key) + ["_bucket"], "left")
    for c in names:
        out = out.withColumn(prefix + c, F.when(first_in_bucket, F.col("_carry." + c))
                                          .otherwise(F.col("_lag_" + c)))
    return out.drop("_bucket", "_carry", "_is_last", *["_lag_" + c for c in names])
