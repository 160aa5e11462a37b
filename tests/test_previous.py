"""The two-level previous-row helper against a plain window ``lag``."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablecare.functions.previous import with_previous


def test_previous_row_matches_plain_lag(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    # A hot key with many polls a day, keys with gaps of empty days, single-poll keys.
    for minute in rnd.sample(range(0, 60 * 24 * 20), 3000):
        rows.append((1, 1, t0 + dt.timedelta(minutes=minute), rnd.randint(0, 9)))
    for file_id in range(2, 40):
        for day in rnd.sample(range(0, 60), rnd.randint(1, 6)):
            rows.append((1, file_id, t0 + dt.timedelta(days=day, hours=rnd.randint(0, 23)),
                         None if rnd.random() < 0.2 else rnd.randint(0, 9)))
    rows.append((2, 1, t0, 5))
    df = spark.createDataFrame(rows, "database_id bigint, file_id int, polled_at timestamp_ntz, "
                                     "v int")
    got = with_previous(df, ["database_id", "file_id"], "polled_at", ["v"],
                        F.to_date("polled_at"))
    w = Window.partitionBy("database_id", "file_id").orderBy("polled_at")
    want = df.select("*", F.lag("polled_at").over(w).alias("prev_polled_at"),
                     F.lag("v").over(w).alias("prev_v"))
    cols = ["database_id", "file_id", "polled_at", "v", "prev_polled_at", "prev_v"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == \
        sorted(map(tuple, want.select(*cols).collect()), key=str)
