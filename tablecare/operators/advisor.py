"""Index maintenance advice: which index partitions need work today, what work, in what order.

The steps follow the maintenance procedure's own order, but as set
operations over the whole fleet instead of a loop per database and per item:
choose databases, keep fragmented leaf partitions, drop today's exclusions,
look up names, partition counts and large-object columns with joins, choose
the action and its options, render the command text and number the work
worst-first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import INDEX_KEY, OBJECT_KEY, WORK_KEY
from ..functions.names import NEVER_MAINTAINED, norm_name, quote_name
from ..functions.params import (DEFAULT_MIN_FRAGMENTATION, DEFAULT_REBUILD_THRESHOLD,
                                INVALID_MIN_FRAGMENTATION, INVALID_REBUILD_THRESHOLD,
                                MIN_PAGES_EXCLUSIVE, valid_pct)
from ..functions.ranking import global_seq, order_columns
from ..functions.timeutil import weekday_bit

# Host edition ids whose editions support online rebuild and a parallelism cap.
ONLINE_EDITION_IDS = (1804890536, 610778273, -2117995310)

# System type ids of legacy large-object columns: image, text, ntext.
LOB_TYPE_IDS = (34, 35, 99)

REBUILD = "REBUILD"
REORGANIZE = "REORGANIZE"
REORGANIZE_PARTITION = "REORGANIZE_PARTITION"


def select_databases(db_info: DataFrame, database: str | None = None) -> DataFrame:
    """Online databases other than master and tempdb, optionally only the named one.

    Names compare lower-cased with trailing spaces removed; model and msdb
    are kept.
    """
    name = norm_name("database_name")
    keep = (F.col("state") == 0) & ~name.isin(*NEVER_MAINTAINED)
    if database is not None:
        keep = keep & (name == norm_name(F.lit(database)))
    return db_info.filter(keep).select("database_id", "server_name", "database_name")


def is_fragmented(min_fragmentation: float) -> Column:
    """Fragmentation at or above the minimum; NULL and NaN never pass."""
    frag = F.col("avg_fragmentation_pct")
    return frag.isNotNull() & ~F.isnan(frag) & (frag >= F.lit(min_fragmentation))


def select_candidates(latest_stats: DataFrame, databases: DataFrame,
                      min_fragmentation: float | None = DEFAULT_MIN_FRAGMENTATION) -> DataFrame:
    """Fragmented leaf partitions of indexes (not heaps) above one extent.

    ``latest_stats`` holds the rows of each work key's latest scan. A key can
    have one row per allocation unit; the worst is kept (ties to the larger
    page count) by a partial aggregate, so no key is reshuffled whole.
    """
    minimum = valid_pct(min_fragmentation, INVALID_MIN_FRAGMENTATION)
    rows = (latest_stats
            .filter((F.col("index_id") > 0) & (F.col("index_level") == 0)
                    & (F.col("page_count") > MIN_PAGES_EXCLUSIVE) & is_fragmented(minimum))
            .join(databases.select("database_id"), "database_id", "left_semi"))
    worst = F.max(F.struct(F.col("avg_fragmentation_pct").alias("fragmentation"),
                           F.col("page_count").alias("page_count"))).alias("w")
    return (rows.groupBy(*WORK_KEY).agg(worst)
                .select(*WORK_KEY, "w.fragmentation", "w.page_count"))


def apply_exclusions(candidates: DataFrame, exclusions: DataFrame, as_of) -> DataFrame:
    """Drop every partition of an index whose exclusion mask has today's bit set.

    The weekday is taken once from ``as_of`` (bit 1 Sunday ... 64 Saturday).
    Matching uses all three ids, so the same ids in another database are not
    excluded; stored names play no part.
    """
    bit = weekday_bit(as_of)
    today = (exclusions.filter(F.col("exclusion_mask").bitwiseAND(F.lit(bit)) != 0)
                       .select(*INDEX_KEY))
    return candidates.join(today, INDEX_KEY, "left_anti")


def partition_counts(db_indexes: DataFrame, db_partitions: DataFrame) -> DataFrame:
    """Number of partitions of every index, fragmented or not; 0 if it has none."""
    counts = db_partitions.groupBy(*INDEX_KEY).agg(F.count(F.lit(1)).alias("partition_count"))
    return (db_indexes.select(*INDEX_KEY)
                      .join(counts, INDEX_KEY, "left")
                      .select(*INDEX_KEY, F.coalesce("partition_count", F.lit(0)).cast("bigint")
                              .alias("partition_count")))


def is_lob_column() -> Column:
    return F.col("system_type_id").isin(*LOB_TYPE_IDS) | (F.col("max_length") == -1)


def lob_columns_per_object(db_columns: DataFrame) -> DataFrame:
    """Large-object column count per object that has columns (partial aggregate)."""
    return (db_columns.groupBy(*OBJECT_KEY)
                      .agg(F.count_if(is_lob_column()).cast("bigint").alias("lob_columns")))


def lob_flags(db_objects: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Per object: whether any column is a large object, and how many are.

    The flag is per table: an index of a table with a large-object column is
    never rebuilt, whichever columns the index has.
    """
    counts = lob_columns_per_object(db_columns)
    return (db_objects.select(*OBJECT_KEY)
                      .join(counts, OBJECT_KEY, "left")
                      .select(*OBJECT_KEY,
                              (F.coalesce("lob_columns", F.lit(0)) > 0).alias("has_lob"),
                              F.coalesce("lob_columns", F.lit(0)).cast("bigint").alias("lob_columns")))


def with_partition_count(candidates: DataFrame, db_partitions: DataFrame) -> DataFrame:
    """Add ``partition_count``: all partitions of the candidate's index (0 if none)."""
    counts = db_partitions.groupBy(*INDEX_KEY).agg(F.count(F.lit(1)).alias("partition_count"))
    return (candidates.join(counts, INDEX_KEY, "left")
                      .withColumn("partition_count",
                                  F.coalesce("partition_count", F.lit(0)).cast("bigint")))


def with_lob_flag(candidates: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Add ``has_lob``: the candidate's table has a large-object column."""
    counts = lob_columns_per_object(db_columns)
    return (candidates.join(counts, OBJECT_KEY, "left")
                      .withColumn("has_lob", F.coalesce(F.col("lob_columns") > 0, F.lit(False)))
                      .drop("lob_columns"))


def action_column(rebuild_threshold: float) -> Column:
    """Partitioned: reorganize the partition; large objects: reorganize;
    at or above the threshold: rebuild; otherwise reorganize."""
    return (F.when(F.col("partition_count") > 1, F.lit(REORGANIZE_PARTITION))
             .when(F.col("has_lob"), F.lit(REORGANIZE))
             .when(F.col("fragmentation") >= F.lit(rebuild_threshold), F.lit(REBUILD))
             .otherwise(F.lit(REORGANIZE)))


def classify_action(candidates: DataFrame, db_partitions: DataFrame, db_columns: DataFrame,
                    rebuild_threshold: float | None = DEFAULT_REBUILD_THRESHOLD) -> DataFrame:
    """Add ``partition_count``, ``has_lob`` and ``action`` to each candidate."""
    threshold = valid_pct(rebuild_threshold, INVALID_REBUILD_THRESHOLD)
    out = with_lob_flag(with_partition_count(candidates, db_partitions), db_columns)
    return out.withColumn("action", action_column(threshold))


def supports_online(edition_id: Column) -> Column:
    return F.coalesce(edition_id.isin(*ONLINE_EDITION_IDS), F.lit(False))


def rebuild_options(classified: DataFrame, db_info: DataFrame, srv_info: DataFrame,
                    online_rebuild: bool = True, max_dop: int | None = None) -> DataFrame:
    """Add ``server_name``, ``online`` and ``max_dop`` for rebuilds.

    Online rebuild and a parallelism cap need a supporting edition; the cap
    is lowered to the server's processor count (kept as given when that count
    is unknown). A database whose server is unknown counts as unsupported.
    Other actions get NULL for both.
    """
    servers = srv_info.select("server_name", "edition_id", "processor_count")
    with_server = (classified
                   .join(db_info.select("database_id", "server_name"), "database_id", "left")
                   .join(servers, "server_name", "left"))
    supported = supports_online(F.col("edition_id"))
    is_rebuild = F.col("action") == REBUILD
    online = F.when(is_rebuild, F.lit(bool(online_rebuild)) & supported)
    if max_dop is None:
        dop = F.lit(None).cast("int")
    else:
        cap = F.when(F.col("processor_count").isNull(), F.lit(int(max_dop))) \
               .otherwise(F.least(F.lit(int(max_dop)), F.col("processor_count")))
        dop = F.when(is_rebuild & supported, cap).cast("int")
    return (with_server.withColumn("online", online)
                       .withColumn("max_dop", dop)
                       .drop("edition_id", "processor_count"))


def resolve_names(candidates: DataFrame, db_info: DataFrame, db_objects: DataFrame,
                  db_indexes: DataFrame, with_server: bool = True) -> DataFrame:
    """Add bracket-quoted database, schema, object and index names, and the server.

    Each lookup is a left join on a key that includes ``database_id``, so an
    unresolved row survives with a NULL name. Index names resolve only for
    indexes with ``index_type > 0``; heaps have none. Catalog copies of one
    key are collapsed before joining so no candidate is repeated.
    """
    dbs = db_info.select("database_id", "server_name",
                         quote_name("database_name").alias("database_name"))
    if not with_server:
        dbs = dbs.drop("server_name")
    objs = (db_objects.select(*OBJECT_KEY, quote_name("schema_name").alias("schema_name"),
                              quote_name("object_name").alias("object_name"))
                      .dropDuplicates(OBJECT_KEY))
    idxs = (db_indexes.filter(F.col("index_type") > 0)
                      .select(*INDEX_KEY, quote_name("index_name").alias("index_name"))
                      .dropDuplicates(INDEX_KEY))
    drop = [c for c in ("server_name", "database_name", "schema_name", "object_name", "index_name")
            if c in candidates.columns]
    return (candidates.drop(*drop)
                      .join(dbs, "database_id", "left")
                      .join(objs, OBJECT_KEY, "left")
                      .join(idxs, INDEX_KEY, "left"))


def command_column() -> Column:
    """``Alter Index [i] On [d].[s].[o] <action>``, or ``error!`` if any name is missing."""
    rebuild = F.concat(
        F.lit("Rebuild With (Online = "),
        F.when(F.coalesce(F.col("online"), F.lit(False)), F.lit("On")).otherwise(F.lit("Off")),
        F.when(F.col("max_dop").isNotNull(),
               F.concat(F.lit(", MaxDop = "), F.col("max_dop").cast("string"))).otherwise(F.lit("")),
        F.lit(")"))
    tail = (F.when(F.col("action") == REORGANIZE_PARTITION,
                   F.concat(F.lit("ReOrganize Partition = "), F.col("partition_number").cast("string")))
             .when(F.col("action") == REBUILD, rebuild)
             .otherwise(F.lit("ReOrganize")))
    text = F.concat(F.lit("Alter Index "), F.col("index_name"), F.lit(" On "),
                    F.col("database_name"), F.lit("."), F.col("schema_name"), F.lit("."),
                    F.col("object_name"), F.lit(" "), tail)
    return F.coalesce(text, F.lit("error!"))


def render_commands(planned: DataFrame) -> DataFrame:
    """Add the command text of each action from quoted names and rebuild options."""
    return planned.withColumn("command", command_column())


PRIORITY_ORDER = [("fragmentation", False)] + [(c, True) for c in WORK_KEY]


def prioritize(df: DataFrame, limit: int | None = None, seq_col: str = "seq",
               rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Number the work worst-first: fragmentation descending, then the work key.

    Without a limit the numbering is distributed (see ``global_seq``); with a
    limit ``k`` Spark keeps a partial top-k per task before numbering k rows.
    """
    order = PRIORITY_ORDER
    if limit is not None:
        from pyspark.sql import Window
        top = df.orderBy(*order_columns(order)).limit(int(limit))
        return top.withColumn(seq_col, F.row_number()
                              .over(Window.orderBy(*order_columns(order))).cast("bigint"))
    return global_seq(df, order, seq_col, rows_per_bucket=rows_per_bucket)
