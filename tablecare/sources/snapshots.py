"""Gathering one relation from many databases into one fixed schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def collect_snapshots(spark: SparkSession, sources: Mapping[int, str | DataFrame],
                      schema: StructType | str) -> DataFrame:
    """Union of one relation per database, tagged with ``database_id``; duplicates kept.

    ``sources`` maps a database id to a Parquet path or a DataFrame. Paths
    are read with the fixed ``schema`` (no inference); DataFrames are aligned
    to it by name. The result is one plan, so Spark reads all sources in
    parallel rather than one database after another.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    parts = []
    for database_id, src in sources.items():
        df = spark.read.schema(schema).parquet(src) if isinstance(src, str) else \
            src.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        parts.append(df.withColumn("database_id", F.lit(database_id).cast("bigint")))
    if not parts:
        return spark.createDataFrame([], schema).withColumn("database_id", F.lit(None).cast("bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
