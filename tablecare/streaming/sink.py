"""Idempotent micro-batch sink: one partition per batch id, replaced on replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
              .write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id")
              .parquet(path))
    return write


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) for large key counts.

    Set before the first start of a query; a checkpoint keeps the provider
    it was created with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def run_stream(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update"):
    """Start ``df`` with the batch sink and process what is available now, then stop."""
    return (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(path))
              .trigger(availableNow=True)
              .start())
