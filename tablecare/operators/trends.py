"""Fleet analytics over physical index statistics: arrival, coverage, trends and outliers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import WORK_KEY
from .advisor import is_fragmented, select_candidates, select_databases
from .audit import leaf_values
from .snapshots import latest_rows
from ..functions.params import DEFAULT_MIN_FRAGMENTATION, MIN_PAGES_EXCLUSIVE
from ..functions.ranking import top_k_per_group
from ..functions.timeutil import as_datetime, epoch_micros, ts_ntz

WEEK_ORIGIN = "2024-01-01 00:00:00"


def late_poll_report(stats: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per snapshot day: rows, rows collected more than ``late_hours`` late, longest delay."""
    delay_h = (epoch_micros("collected_at") - epoch_micros("snapshot_at")).cast("double") / 3.6e9
    return (stats.groupBy(F.to_date("snapshot_at").alias("day"))
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(delay_h > F.lit(late_hours)).cast("bigint").alias("late"),
                      F.max(delay_h).alias("max_delay_hours")))


def snapshot_coverage(stats: DataFrame) -> DataFrame:
    """Per week (Monday start): databases, work keys, keys scanned in DETAILED mode, rows."""
    day = F.to_date("snapshot_at")
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    per_key = (stats.groupBy(monday.alias("week"), *WORK_KEY)
                    .agg(F.bool_or(F.col("scan_mode") == "DETAILED").alias("_detailed"),
                         F.count(F.lit(1)).alias("_rows")))
    return (per_key.groupBy("week")
                   .agg(F.countDistinct("database_id").alias("databases"),
                        F.count(F.lit(1)).alias("work_keys"),
                        F.count_if("_detailed").cast("bigint").alias("detailed_keys"),
                        F.sum("_rows").cast("bigint").alias("rows")))


def fragmentation_trend(stats: DataFrame) -> DataFrame:
    """Per work key with leaf values in two or more snapshots: first, last and weekly slope."""
    leaf = leaf_values(stats).filter(F.col("leaf_pct").isNotNull())
    weeks = (epoch_micros("snapshot_at") - epoch_micros(ts_ntz(WEEK_ORIGIN))).cast("double") \
        / (7 * 86_400e6)
    return (leaf.withColumn("_w", weeks)
                .groupBy(*WORK_KEY)
                .agg(F.count(F.lit(1)).alias("snapshots"),
                     F.min_by("leaf_pct", "snapshot_at").alias("first_pct"),
                     F.max_by("leaf_pct", "snapshot_at").alias("last_pct"),
                     F.regr_slope("leaf_pct", "_w").alias("slope_pct_per_week"))
                .filter(F.col("snapshots") >= 2))


def fragmentation_forecast(stats: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Next week's leaf fragmentation per work key from its snapshot history.

    With two or more snapshots a least-squares line is extended
    ``horizon_days`` past the last snapshot; with one, the last value is
    carried forward. Forecasts are clamped to 0..100.
    """
    leaf = leaf_values(stats).filter(F.col("leaf_pct").isNotNull())
    days = (epoch_micros("snapshot_at") - epoch_micros(ts_ntz(WEEK_ORIGIN))).cast("double") / 86_400e6
    fit = (leaf.withColumn("_d", days)
               .groupBy(*WORK_KEY)
               .agg(F.count(F.lit(1)).alias("snapshots"),
                    F.max("snapshot_at").alias("last_snapshot_at"),
                    F.max_by("leaf_pct", "snapshot_at").alias("last_pct"),
                    F.max("_d").alias("_last_d"),
                    F.regr_slope("leaf_pct", "_d").alias("_slope"),
                    F.regr_intercept("leaf_pct", "_d").alias("_icpt")))
    trend = F.col("_icpt") + F.col("_slope") * (F.col("_last_d") + F.lit(float(horizon_days)))
    use_trend = (F.col("snapshots") >= 2) & F.col("_slope").isNotNull()
    raw = F.when(use_trend, trend).otherwise(F.col("last_pct"))
    return fit.select(*WORK_KEY, "snapshots", "last_snapshot_at", "last_pct",
                      (F.col("last_snapshot_at") + F.expr(f"INTERVAL {int(horizon_days)} DAYS"))
                      .alias("forecast_at"),
                      F.least(F.lit(100.0), F.greatest(F.lit(0.0), raw)).alias("forecast_pct"),
                      F.when(use_trend, F.lit("linear")).otherwise(F.lit("last_value"))
                       .alias("method"))


def _candidates(stats: DataFrame, db_info: DataFrame, as_of, min_fragmentation) -> DataFrame:
    return select_candidates(latest_rows(stats, as_of), select_databases(db_info),
                             min_fragmentation)


def fragmentation_histogram(stats: DataFrame, db_info: DataFrame, as_of) -> DataFrame:
    """Current leaf fragmentation in ten-point bands by server (100 falls in band 90)."""
    cands = _candidates(stats, db_info, as_of, 0.0)
    band = F.least(F.floor(F.col("fragmentation") / 10) * 10, F.lit(90)).cast("int")
    return (cands.join(db_info.select("database_id", "server_name"), "database_id")
                 .groupBy("server_name", band.alias("band"))
                 .agg(F.count(F.lit(1)).alias("work_keys"),
                      F.sum("page_count").cast("bigint").alias("pages")))


def fragmentation_quantiles_approx(stats: DataFrame, db_info: DataFrame, as_of,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current leaf fragmentation per server."""
    cands = _candidates(stats, db_info, as_of, 0.0)
    q = F.percentile_approx("fragmentation", [0.5, 0.9, 0.99], accuracy)
    return (cands.join(db_info.select("database_id", "server_name"), "database_id")
                 .groupBy("server_name")
                 .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
                 .select("server_name", "n", F.col("q")[0].alias("p50"),
                         F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def worst_indexes_per_server(planned: DataFrame, db_info: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most fragmented planned partitions of each server, larger ones first on ties.

    The per-server top-k runs in two rounds over salted sub-groups, so a
    server holding most of the fleet's work is not ranked in one task.
    """
    with_server = planned.join(db_info.select("database_id", "server_name"), "database_id", "left")
    order = [F.col("fragmentation").desc(), F.col("page_count").desc()] + \
            [F.col(c).asc() for c in WORK_KEY]
    top = top_k_per_group(with_server, ["server_name"], order, k, salt_key=WORK_KEY)
    return top.select("server_name", "rank", *WORK_KEY, "fragmentation", "page_count")


def new_work_since(stats: DataFrame, db_info: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Work keys that need work at ``as_of`` but did not ``days`` earlier."""
    before = as_datetime(as_of) - dt.timedelta(days=days)
    now = _candidates(stats, db_info, as_of, 5.0)
    then = _candidates(stats, db_info, before, 5.0)
    prev = (leaf_values(latest_rows(stats, before))
            .select(*WORK_KEY, F.col("leaf_pct").alias("prev_fragmentation")))
    return (now.join(then.select(*WORK_KEY), WORK_KEY, "left_anti")
               .join(prev, WORK_KEY, "left")
               .select(*WORK_KEY, "fragmentation", "page_count", "prev_fragmentation"))


def repeat_offenders(stats: DataFrame, min_snapshots: int = 3,
                     min_fragmentation: float = 5.0) -> DataFrame:
    """Work keys above the action threshold in at least ``min_snapshots`` separate scans."""
    flagged = (stats.filter((F.col("index_id") > 0) & (F.col("index_level") == 0)
                            & (F.col("page_count") > 8) & is_fragmented(min_fragmentation))
                    .select(*WORK_KEY, "snapshot_at").distinct())
    return (flagged.groupBy(*WORK_KEY)
                   .agg(F.count(F.lit(1)).alias("flagged_snapshots"),
                        F.min("snapshot_at").alias("first_flagged"),
                        F.max("snapshot_at").alias("last_flagged"))
                   .filter(F.col("flagged_snapshots") >= min_snapshots))


def orphan_phys_stats(stats: DataFrame, db_partitions: DataFrame, db_info: DataFrame) -> DataFrame:
    """Statistics of partitions (or databases) missing from the catalog, which cannot be named."""
    keys = stats.groupBy(*WORK_KEY).agg(F.count(F.lit(1)).alias("rows"))
    parts = db_partitions.select(*WORK_KEY).distinct().withColumn("_p", F.lit(True))
    dbs = db_info.select("database_id").distinct().withColumn("_d", F.lit(True))
    joined = keys.join(parts, WORK_KEY, "left").join(dbs, "database_id", "left")
    reason = (F.when(F.col("_d").isNull(), F.lit("database"))
               .when(F.col("_p").isNull(), F.lit("partition")))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                  .select(*WORK_KEY, "reason", "rows"))


def worst_leaf_rows(history: DataFrame) -> DataFrame:
    """Per index partition and scan: greatest leaf fragmentation and the pages it was found on.

    Heaps, indexes of at most one extent and rows without a valid percentage don't count.
    """
    frag = F.col("avg_fragmentation_pct")
    worst = F.max(F.struct(frag.alias("fragmentation"), F.col("page_count").alias("page_count"))).alias("w")
    return (history.where((F.col("index_id") > 0) & (F.col("index_level") == 0)
                          & (F.col("page_count") > MIN_PAGES_EXCLUSIVE) & frag.between(0, 100))
            .groupBy(*WORK_KEY, "snapshot_at").agg(worst).select(*WORK_KEY, "snapshot_at", "w.*"))


def fragmentation_episodes(history: DataFrame, log: DataFrame,
                           min_fragmentation: float = DEFAULT_MIN_FRAGMENTATION) -> DataFrame:
    """Every unbroken run of scans in which an index partition stayed in need of maintenance.

    ``cleared_at`` is the next scan after it, NULL if there is none yet. ``actions`` counts
    the logged actions that ended after the episode's first scan and by ``cleared_at``.
    """
    by_time = Window.partitionBy(*WORK_KEY).orderBy("snapshot_at")
    bad = F.col("fragmentation") >= min_fragmentation
    starts = bad & ~F.coalesce(F.lag(bad).over(by_time), F.lit(False))
    runs = (worst_leaf_rows(history).withColumn("_next", F.lead("snapshot_at").over(by_time))
            .withColumn("_starts", starts.cast("int"))
            .withColumn("_episode", F.sum("_starts").over(by_time)).where(bad))
    episodes = runs.groupBy(*WORK_KEY, "_episode").agg(
        F.min("snapshot_at").alias("first_at"), F.max("snapshot_at").alias("last_at"),
        F.count("*").alias("snapshots"), F.max("fragmentation").alias("peak_pct"),
        F.max_by("_next", "snapshot_at").alias("cleared_at"))
    ended = log.where("ended_at IS NOT NULL").select(*WORK_KEY, "ended_at")
    actions = (episodes.join(ended, WORK_KEY)
               .where((F.col("ended_at") > F.col("first_at"))
                      & (F.col("cleared_at").isNull() | (F.col("ended_at") <= F.col("cleared_at"))))
               .groupBy(*WORK_KEY, "_episode").agg(F.count("*").alias("actions")))
    return (episodes.join(actions, WORK_KEY + ["_episode"], "left").drop("_episode")
            .withColumn("actions", F.coalesce("actions", F.lit(0))))
