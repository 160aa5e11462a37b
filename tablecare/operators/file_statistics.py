"""Column statistics kept per data file, so that an update reads only new files.

Counts, least and greatest values and a sketch of the different values are stored for
every file and column. All of them merge, so the statistics of a table are those of its
current files taken together, whatever was added, replaced or removed since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.footers import plain_path

FILE_KEY = ["file_path", "file_bytes", "modified_at"]
#: Sketches have 2**13 registers: a standard error of 1.2 %, and 8 KB at most.
SKETCH_BITS = 13
_SCHEMA = ("file_path string, file_bytes bigint, modified_at timestamp_ntz, column_name string, row_count bigint, "
           "null_count bigint, sketch binary, min_value double, max_value double, taken_in bigint, version bigint")


def _sketched(value: Column, kind: T.DataType) -> Column:
    """The value in a type that sketches take; equal values stay equal."""
    if isinstance(kind, (T.StringType, T.BinaryType, T.LongType, T.IntegerType)):
        return value
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return (value + F.lit(0.0)).cast("string")  # turns -0.0 into 0.0
    if isinstance(kind, T.AtomicType):
        return value.cast("string")
    return F.to_json(F.struct(value))


def file_statistics(rows: DataFrame) -> DataFrame:
    """One row per file and column of a table read from files, in one pass over the rows."""
    figures = []
    for i, field in enumerate(rows.schema.fields):
        value = F.col(f"`{field.name}`")
        number = value.cast("double") if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
        figures += [F.count_if(value.isNull()).alias(f"n{i}"), F.min(number).alias(f"a{i}"), F.max(number).alias(f"z{i}"),
                    F.hll_sketch_agg(_sketched(value, field.dataType), SKETCH_BITS).alias(f"s{i}")]
    whole = (rows.withColumn("_file", plain_path(F.col("_metadata.file_path"))).groupBy("_file")
             .agg(F.count("*").alias("rows"), *figures))
    columns = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                                 F.col(f"s{i}").alias("sketch"), F.col(f"a{i}").alias("min_value"),
                                 F.col(f"z{i}").alias("max_value")) for i, name in enumerate(rows.columns)])
    return (whole.select(F.col("_file").alias("file_path"), F.col("rows").alias("row_count"), F.explode(columns).alias("c"))
            .select("file_path", "row_count", "c.*"))


def _stored(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The last stored version of the statistics, and its number (0: none yet)."""
    try:
        stored = spark.read.schema(_SCHEMA).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], _SCHEMA), 0
    version = stored.agg(F.max("version")).first()[0] or 0
    return stored.where(F.col("version") == version), version


def update_statistics(spark: SparkSession, files: DataFrame, path: str) -> DataFrame:
    """Bring the statistics at ``path`` up to the table's current ``files``.

    ``files`` is a listing as ``footers.list_files`` gives it. Only files that the stored
    statistics don't know, by path, size and time, are read; those of files that are gone
    are dropped. Returns, per column, how many rows were read.
    """
    stored, version = _stored(spark, path)
    new = [r.file_path for r in files.join(stored.select(*FILE_KEY).distinct(), FILE_KEY, "left_anti")
           .select("file_path").collect()]
    kept = stored.join(files.select(*FILE_KEY), FILE_KEY, "left_semi").drop("version")
    if new:
        kept = kept.unionByName(file_statistics(spark.read.parquet(*new)).join(files.select(*FILE_KEY), "file_path")
                                .withColumn("taken_in", F.lit(version + 1)))
    (kept.withColumn("version", F.lit(version + 1)).write.mode("append").partitionBy("version").parquet(path))
    return (_stored(spark, path)[0].groupBy("column_name")
            .agg(F.sum(F.when(F.col("taken_in") > version, F.col("row_count")).otherwise(0)).alias("rows_read")))


def table_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Rows, NULLs, different values, least and greatest number of every column.

    Different values are estimated, within about 4 %. Columns without numbers have no
    least and greatest value.
    """
    return (_stored(spark, path)[0].groupBy("column_name")
            .agg(F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
                 F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_count"),
                 F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))
            .withColumn("distinct_count", F.least("distinct_count", F.col("row_count") - F.col("null_count"))))
