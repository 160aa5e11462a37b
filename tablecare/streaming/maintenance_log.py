"""The maintenance log kept up to date from the event stream.

The fold is a streaming aggregation of minima per (run_id, seq), so
duplicates and arrival order do not matter; an end event arriving days
later lowers that action's ``ended_at`` from NULL and the updated row is
written in its batch. The current log is each action's latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.audit import LOG_KEY, finish_fold, fold_aggregates
from .sink import run_stream

EVENT_SCHEMA = ("run_id string, seq bigint, event_kind string, event_at timestamp_ntz, "
                "ingested_at timestamp_ntz, server_name string, database_id bigint, "
                "object_id bigint, index_id int, partition_number int, object_name string, "
                "fragmentation double, page_count bigint, sql_command string")


def start(spark: SparkSession, source_dir: str, log_path: str, checkpoint: str,
          max_files_per_trigger: int | None = None):
    """Fold events from ``source_dir`` into the log table at ``log_path``; returns the query."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folded = reader.parquet(source_dir).groupBy(*LOG_KEY).agg(*fold_aggregates())
    return run_stream(folded, log_path, checkpoint, "update")


def read(spark: SparkSession, log_path: str) -> DataFrame:
    """The current log: per action its latest written state, folded into log rows."""
    rows = spark.read.parquet(log_path)
    latest = (rows.groupBy(*LOG_KEY)
                  .agg(F.max_by(F.struct("s", "ended_at"), "batch_id").alias("v"))
                  .select(*LOG_KEY, "v.s", "v.ended_at"))
    return finish_fold(latest)
