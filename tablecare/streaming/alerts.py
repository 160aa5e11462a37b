"""Low free space alerts from the file poll stream.

An alert is raised for a poll below the threshold (10% free) whose previous
poll of the same file — in poll time, not arrival order — was not below it,
had unknown used space, or does not exist. Several rows of one file and
time count as one poll: the greatest size, then the greatest used space.

A late poll can change the alert of the poll after it, so every micro-batch

1. appends its polls to a poll history table, one partition per batch id
   (replaced if the batch is replayed after a failure);
2. finds, for each file it touched, the span of poll times whose alerts may
   change: from its earliest new poll to the first older poll after its
   latest new one, plus the poll just before the span as context. Both ends
   are aggregates over the file's history, reduced map-side, so no file's
   history is gathered into one row or one state entry;
3. recomputes the alerts of the span with a window over the span's polls and
   appends one version per poll it decided: raised alerts, and withdrawals
   of earlier alerts that a late poll cancelled.

The stream itself keeps no state beyond its source offsets. The alert table
is append-only; ``read`` keeps the newest version of each (file, poll time).
In-order polls cost a batch only their own rows; a poll that arrives late
also costs the polls of its file between it and the present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.space import distinct_polls
from .sink import batch_writer

POLL_SCHEMA = ("database_id bigint, file_id int, logical_name string, physical_name string, "
               "file_type string, size_pages bigint, used_pages bigint, max_size_pages bigint, "
               "polled_at timestamp_ntz")
ALERT_SCHEMA = ("database_id bigint, file_id int, polled_at timestamp_ntz, size_pages bigint, "
                "used_pages bigint, is_alert boolean, batch_id bigint")
FILE_KEY = ["database_id", "file_id"]


def _is_low(threshold_pct: float):
    size, used = F.col("size_pages"), F.col("used_pages")
    return F.coalesce((size > 0) & used.isNotNull()
                      & (F.lit(100) * (size - used) < F.lit(threshold_pct) * size), F.lit(False))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc) \
                and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def span_bounds(history: DataFrame, new: DataFrame) -> DataFrame:
    """Per touched file: earliest and latest new poll, the poll before and after them."""
    touched = new.groupBy(*FILE_KEY).agg(F.min("polled_at").alias("_lo"),
                                         F.max("polled_at").alias("_hi"))
    t = F.col("polled_at")
    return (history.join(touched, FILE_KEY)
                   .groupBy(*FILE_KEY)
                   .agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
                        F.max(F.when(t < F.col("_lo"), t)).alias("_from"),
                        F.min(F.when(t > F.col("_hi"), t)).alias("_to")))


def span_alerts(history: DataFrame, bounds: DataFrame, threshold_pct: float) -> DataFrame:
    """Every poll of each file's span with whether it raises an alert."""
    t = F.col("polled_at")
    in_span = (t >= F.coalesce("_from", "_lo")) & (t <= F.coalesce("_to", "_hi"))
    rows = history.join(bounds, FILE_KEY).filter(in_span).select(*history.columns)
    polls = distinct_polls(rows).join(bounds.select(*FILE_KEY, "_lo"), FILE_KEY)
    w = Window.partitionBy(*FILE_KEY).orderBy("polled_at")
    return (polls.withColumn("_low", _is_low(threshold_pct))
                 .withColumn("_prev", F.coalesce(F.lag("_low").over(w), F.lit(False)))
                 .filter(t >= F.col("_lo"))
                 .select(*FILE_KEY, "polled_at", "size_pages", "used_pages",
                         (F.col("_low") & ~F.col("_prev")).alias("is_alert")))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, alerts_path: str,
                  history_path: str, threshold_pct: float) -> None:
    """Fold one micro-batch of polls into the history and the alert table."""
    batch_writer(history_path)(batch.select(*[c.split()[0] for c in POLL_SCHEMA.split(", ")]),
                               batch_id)
    history = spark.read.parquet(history_path).filter(F.col("batch_id") <= batch_id) \
                   .drop("batch_id")
    new = spark.read.parquet(history_path).filter(F.col("batch_id") == batch_id)
    bounds = span_bounds(history, new).persist()
    decided = span_alerts(history, bounds, threshold_pct).persist()
    current = current_alerts(_read_or_empty(spark, alerts_path, ALERT_SCHEMA)
                             .filter(F.col("batch_id") < batch_id))
    t = F.col("polled_at")
    earlier = (current.join(bounds, FILE_KEY)
                      .filter((t >= F.col("_lo")) & (t <= F.coalesce("_to", "_hi")))
                      .select(*current.columns))
    raised = decided.filter("is_alert").drop("is_alert")
    withdrawn = earlier.join(raised, FILE_KEY + ["polled_at"], "left_anti")
    versions = (raised.withColumn("is_alert", F.lit(True))
                      .unionByName(withdrawn.withColumn("is_alert", F.lit(False))))
    batch_writer(alerts_path)(versions, batch_id)
    decided.unpersist()
    bounds.unpersist()


def start(spark: SparkSession, source_dir: str, alerts_path: str, checkpoint: str,
          threshold_pct: float = 10.0, max_files_per_trigger: int | None = None,
          history_path: str | None = None):
    """Append alert versions for new polls in ``source_dir`` to ``alerts_path``.

    ``history_path`` holds the polls seen so far (by default inside the
    checkpoint folder, which must be shared like it).
    """
    reader = spark.readStream.schema(POLL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    history_path = history_path or checkpoint.rstrip("/") + "/poll_history"
    return (reader.parquet(source_dir)
                  .writeStream.outputMode("append")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, batch_id: process_batch(
                      spark, batch, batch_id, alerts_path, history_path, float(threshold_pct)))
                  .trigger(availableNow=True)
                  .start())


def current_alerts(versions: DataFrame) -> DataFrame:
    """The newest version of each (file, poll time) that is an alert."""
    newest = F.max(F.struct("batch_id", "is_alert", "size_pages", "used_pages")).alias("v")
    return (versions.groupBy(*FILE_KEY, "polled_at").agg(newest)
                    .filter("v.is_alert")
                    .select(*FILE_KEY, "polled_at", F.col("v.size_pages").alias("size_pages"),
                            F.col("v.used_pages").alias("used_pages")))


def read(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Current alerts: the newest version of each poll that is an alert."""
    return current_alerts(spark.read.parquet(alerts_path))
