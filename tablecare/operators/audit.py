"""The maintenance log: folding start/end events, progress, run summaries and durations.

Each action of a maintenance run leaves a start event (with what was done)
and, if it finished, an end event. Events arrive late, twice, or never; the
log is always a fold of the events, so the order of arrival does not change
it and folding twice gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import INDEX_KEY, WORK_KEY
from .advisor import classify_action
from ..functions.names import NEVER_MAINTAINED, norm_name
from ..functions.params import DEFAULT_MIN_FRAGMENTATION, DEFAULT_REBUILD_THRESHOLD, MIN_PAGES_EXCLUSIVE
from ..functions.timeutil import whole_seconds_between
from ..session import ensure_checkpoint_dir

LOG_KEY = ["run_id", "seq"]
START_DETAILS = ["server_name", "database_id", "object_id", "index_id", "partition_number",
                 "object_name", "fragmentation", "page_count", "sql_command"]
LOG_COLUMNS = LOG_KEY + START_DETAILS + ["started_at", "ended_at", "duration_seconds"]


def fold_aggregates() -> list[Column]:
    """Aggregates of one action's events: its earliest start (with details) and earliest end.

    Both are minima, so duplicates and arrival order do not matter and Spark
    can combine them map-side, in batch and in a streaming state store alike.
    """
    # Among starts at the same time, the most complete one wins, then the lesser values (NULL last).
    missing = sum((F.col(c).isNull().cast("int") for c in START_DETAILS), F.lit(0))
    start = F.struct(F.col("event_at").alias("started_at"), missing.alias("_missing"),
                     *[part for c in START_DETAILS for part in (F.col(c).isNull().alias("_no_" + c), F.col(c))])
    return [F.min(F.when(F.col("event_kind") == "start", start)).alias("s"),
            F.min(F.when(F.col("event_kind") == "end", F.col("event_at"))).alias("ended_at")]


def finish_fold(grouped: DataFrame) -> DataFrame:
    """Turn the folded aggregates into log rows; keys with no start are dropped."""
    return (grouped.filter(F.col("s").isNotNull())
                   .select(*LOG_KEY, *[F.col("s." + c).alias(c) for c in START_DETAILS],
                           F.col("s.started_at").alias("started_at"), "ended_at")
                   .withColumn("duration_seconds",
                               whole_seconds_between("started_at", "ended_at").cast("bigint"))
                   .select(*LOG_COLUMNS))


def fold_maintenance_log(events: DataFrame) -> DataFrame:
    """One log row per (run_id, seq) with a start event.

    ``ended_at`` is the earliest end event (NULL if the action never
    finished); ``duration_seconds`` counts second boundaries crossed.
    """
    return finish_fold(events.groupBy(*LOG_KEY).agg(*fold_aggregates()))


def append_log(spark: SparkSession, folded: DataFrame, log_path: str) -> int:
    """Append folded rows that the log table at ``log_path`` does not hold yet.

    Rows already present unchanged are skipped, so appending the fold of the
    same events again adds nothing; a row whose action has since finished is
    appended as a new version, and ``read_log`` keeps the finished one.
    """
    ensure_checkpoint_dir(spark)
    try:
        existing = spark.read.parquet(log_path)
        fresh = folded.join(existing, [folded[c].eqNullSafe(existing[c]) for c in LOG_COLUMNS],
                            "left_anti")
    except Exception as exc:  # a missing table has nothing to skip
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        fresh = folded
    staged = fresh.checkpoint(eager=True)
    n = staged.count()
    if n:
        staged.write.mode("append").parquet(log_path)
    return n


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The current log: per action, the finished version if any (earliest end)."""
    rows = spark.read.parquet(log_path)
    missing = sum((F.col(c).isNull().cast("int") for c in START_DETAILS), F.lit(0))
    best = F.min(F.struct(F.col("ended_at").isNull().alias("_open"), F.col("ended_at"),
                          F.col("started_at").isNull().alias("_unstarted"),
                          F.col("started_at").alias("_started"), missing.alias("_missing"),
                          *[F.col(c) for c in LOG_COLUMNS if c not in LOG_KEY + ["ended_at"]]))
    return (rows.groupBy(*LOG_KEY).agg(best.alias("b"))
                .select(*LOG_KEY, *[F.col("b." + c).alias(c) for c in LOG_COLUMNS
                                    if c not in LOG_KEY])
                .select(*LOG_COLUMNS))


def work_progress(events: DataFrame) -> DataFrame:
    """Per run: actions started, finished, still open, and the time of its last event."""
    per_action = (events.groupBy("run_id", "seq")
                        .agg(F.bool_or(F.col("event_kind") == "start").alias("started"),
                             F.bool_or(F.col("event_kind") == "end").alias("ended"),
                             F.max("event_at").alias("last_at")))
    return (per_action.groupBy("run_id")
                      .agg(F.count_if("started").cast("bigint").alias("total"),
                           F.count_if(F.col("started") & F.col("ended")).cast("bigint").alias("done"),
                           F.max("last_at").alias("last_event_at"))
                      .filter(F.col("total") > 0)
                      .select("run_id", "total", "done",
                              (F.col("total") - F.col("done")).alias("pending"), "last_event_at"))


def run_summary(log: DataFrame) -> DataFrame:
    """Per run: server, actions, failures, pages, logged seconds, first start and last end."""
    return log.groupBy("run_id").agg(
        F.min("server_name").alias("server_name"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("ended_at").isNull()).cast("bigint").alias("failed"),
        F.sum("page_count").cast("bigint").alias("pages"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("bigint").alias("duration_seconds"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"))


def open_actions(log: DataFrame) -> DataFrame:
    """Actions that started but never logged an end: where a run stopped at a failure."""
    return (log.filter(F.col("ended_at").isNull())
               .select("run_id", "seq", *WORK_KEY, "sql_command", "started_at"))


def pages_maintained_daily(log: DataFrame) -> DataFrame:
    """Finished actions per server and start day: actions, pages and seconds."""
    return (log.filter(F.col("ended_at").isNotNull())
               .groupBy("server_name", F.to_date("started_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("actions"),
                    F.sum("page_count").cast("bigint").alias("pages"),
                    F.sum("duration_seconds").cast("bigint").alias("seconds")))


def action_kind(command: Column | str = "sql_command") -> Column:
    """Kind of a logged action from its command text (case-sensitive)."""
    c = F.col(command) if isinstance(command, str) else command
    return (F.when(c.contains("Rebuild"), F.lit("REBUILD"))
             .when(c.contains("ReOrganize Partition"), F.lit("REORGANIZE_PARTITION"))
             .otherwise(F.lit("REORGANIZE")))


def action_duration_quantiles_approx(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of action seconds by kind.

    ``percentile_approx`` is a mergeable sketch, so the quantiles come from
    partial aggregates with a rank error of at most ``n / accuracy``.
    """
    timed = log.filter(F.col("duration_seconds").isNotNull())
    q = F.percentile_approx(F.col("duration_seconds").cast("double"), [0.5, 0.95], accuracy)
    return (timed.groupBy(action_kind().alias("kind"))
                 .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
                 .select("kind", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def action_duration_model(log: DataFrame) -> DataFrame:
    """Least-squares seconds = intercept + slope * pages per kind, with its R squared."""
    timed = log.filter(F.col("duration_seconds").isNotNull())
    y = F.col("duration_seconds").cast("double")
    x = F.col("page_count").cast("double")
    return (timed.groupBy(action_kind().alias("kind"))
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.var_pop(x).alias("_vx"),
                      F.regr_intercept(y, x).alias("intercept"),
                      F.regr_slope(y, x).alias("slope"),
                      F.regr_r2(y, x).alias("r2"))
                 .filter((F.col("n") >= 2) & (F.col("_vx") > 0))
                 .select("kind", "n", "intercept", "slope", "r2"))


def leaf_values(stats: DataFrame) -> DataFrame:
    """Per work key and snapshot: greatest valid leaf fragmentation (NULL if none valid)."""
    frag = F.col("avg_fragmentation_pct")
    valid_leaf = F.when((F.col("index_level") == 0) & frag.isNotNull() & ~F.isnan(frag), frag)
    return stats.groupBy(*WORK_KEY, "snapshot_at").agg(F.max(valid_leaf).alias("leaf_pct"))


def maintenance_effect(log: DataFrame, stats: DataFrame) -> DataFrame:
    """Fragmentation logged before each finished action against the next measurement."""
    done = log.filter(F.col("ended_at").isNotNull()).select("run_id", "seq", *WORK_KEY,
                                                            "fragmentation", "ended_at")
    snaps = leaf_values(stats)
    later = (done.join(snaps, WORK_KEY)
                 .filter(F.col("snapshot_at") > F.col("ended_at")))
    nxt = (later.groupBy("run_id", "seq")
                .agg(F.min(F.struct("snapshot_at", "leaf_pct", "fragmentation")).alias("n")))
    return (nxt.filter(F.col("n.leaf_pct").isNotNull())
               .select("run_id", "seq", F.col("n.fragmentation").alias("before_pct"),
                       F.col("n.snapshot_at").alias("next_snapshot_at"),
                       F.col("n.leaf_pct").alias("after_pct"),
                       (F.col("n.fragmentation") - F.col("n.leaf_pct")).alias("drop_pct")))


def audit_log(starts: DataFrame, finishes: DataFrame) -> DataFrame:
    """The maintenance log from separate start and finish records.

    ``starts`` holds (run_id, seq, details..., started_at) written before an
    action runs; ``finishes`` holds (run_id, seq, ended_at) written after it.
    A start without a finish is an unfinished action (NULL end and duration).
    Repeated records collapse: the earliest start and the earliest finish win.
    """
    s = starts.withColumn("event_kind", F.lit("start")).withColumn("event_at", F.col("started_at"))
    f = (finishes.select("run_id", "seq", F.col("ended_at").alias("event_at"))
                 .withColumn("event_kind", F.lit("end")))
    for c in START_DETAILS:
        if c not in s.columns:
            s = s.withColumn(c, F.lit(None))
        f = f.withColumn(c, F.lit(None).cast(s.schema[c].dataType))
    cols = LOG_KEY + ["event_kind", "event_at"] + START_DETAILS
    return fold_maintenance_log(s.select(*cols).unionByName(f.select(*cols)))


def plan_progress(plan: DataFrame, log: DataFrame, run_id: str) -> tuple[DataFrame, DataFrame]:
    """(plan rows with ``done``, one row of totals) for one run.

    A plan row is done when the run's log has a finished action for its
    ``seq``; the totals count all and pending items, as a run does between
    actions.
    """
    finished = (log.filter((F.col("run_id") == run_id) & F.col("ended_at").isNotNull())
                   .select("seq").distinct().withColumn("done", F.lit(True)))
    marked = (plan.join(finished, "seq", "left")
                  .withColumn("done", F.coalesce("done", F.lit(False))))
    totals = marked.agg(F.count(F.lit(1)).alias("total"),
                        F.count_if(~F.col("done")).cast("bigint").alias("pending"))
    return marked, totals


def maintenance_run_report(reports: DataFrame) -> DataFrame:
    """Per run and table: what the rewrite cost and what it bought.

    ``reports`` holds one row per table partition before and after each
    rewrite of a maintenance run. The result gives bytes rewritten against
    bytes copied unchanged, and fragmentation before and after, both
    averaged by pages and as the worst partition. One grouped aggregate,
    combined map-side.
    """
    before, after = F.col("phase") == "before", F.col("phase") == "after"
    pages, frag = F.col("page_count"), F.col("fragmentation")

    def weighted(phase: Column) -> Column:
        num = F.sum(F.when(phase, frag * pages))
        den = F.sum(F.when(phase & frag.isNotNull(), pages))
        return F.when(den > 0, F.round(num / den, 2))

    rewritten, copied = F.max("bytes_rewritten"), F.max("bytes_copied")
    return (reports.groupBy("run_id", "seq", "table_id")
                   .agg(F.max("action").alias("action"),
                        F.max("location").alias("location"),
                        rewritten.alias("bytes_rewritten"), copied.alias("bytes_copied"),
                        F.when(rewritten + copied > 0,
                               F.round(F.lit(100.0) * rewritten / (rewritten + copied), 2))
                         .alias("rewritten_pct"),
                        F.count_if(before).cast("bigint").alias("partitions"),
                        F.sum(F.when(before, pages)).cast("bigint").alias("pages_before"),
                        F.sum(F.when(after, pages)).cast("bigint").alias("pages_after"),
                        weighted(before).alias("fragmentation_before"),
                        weighted(after).alias("fragmentation_after"),
                        F.max(F.when(before, frag)).alias("worst_fragmentation_before"),
                        F.max(F.when(after, frag)).alias("worst_fragmentation_after")))


def rule_breaches(log: DataFrame, exclusions: DataFrame, db_info: DataFrame, db_partitions: DataFrame,
                  db_columns: DataFrame, min_fragmentation: float = DEFAULT_MIN_FRAGMENTATION,
                  rebuild_threshold: float = DEFAULT_REBUILD_THRESHOLD) -> DataFrame:
    """One row per logged action and rule that it should have followed but did not.

    ``heap``: it worked on a heap. ``small``: on an index of at most one extent. ``low``:
    on one that was hardly fragmented. ``database``: in a database that is never
    maintained. ``excluded``: on a weekday when the index is excluded; a run has the
    weekday on which it began, also past midnight. ``action``: its command is not what the
    index's partitions, columns and fragmentation ask for. A rule is not broken where a
    value that it needs is NULL or NaN.
    """
    frag = F.col("fragmentation")
    began = log.groupBy("run_id").agg(F.min("started_at").alias("_began"))
    masks = (exclusions.groupBy(*INDEX_KEY).agg(F.bit_or("exclusion_mask").alias("_mask")))
    names = db_info.select("database_id", norm_name("database_name").alias("_database"))
    judged = classify_action(log.join(began, "run_id").join(masks, INDEX_KEY, "left")
                             .join(names, "database_id", "left"), db_partitions, db_columns, rebuild_threshold)
    known = frag.isNotNull() & ~F.isnan(frag)
    for c in INDEX_KEY:
        known &= F.col(c).isNotNull()
    rules = {
        "heap": F.col("index_id") == 0,
        "small": F.col("page_count") <= MIN_PAGES_EXCLUSIVE,
        "low": frag < min_fragmentation,
        "database": F.col("_database").isin(*NEVER_MAINTAINED),
        "excluded": F.getbit(F.col("_mask"), F.dayofweek("_began") - 1) == 1,
        "action": known & F.col("sql_command").isNotNull() & (action_kind() != F.col("action")),
    }
    broken = F.array_compact(F.array(*[F.when(breach, F.lit(rule)) for rule, breach in rules.items()]))
    return (judged.withColumn("rule", F.explode(broken))
            .select("run_id", "seq", "rule", "server_name", *WORK_KEY))
