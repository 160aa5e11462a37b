"""The dry-run maintenance plan of a fleet, and the reports built from it.

Select databases -> scope to a table -> candidates from the latest scan ->
drop today's exclusions -> worst-first numbering -> names, partition counts
and large-object flags by joins -> action -> rebuild options -> command text.
Nothing is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import ts_ntz
from ..operators import WORK_KEY
from ..operators import advisor as adv
from ..operators.snapshots import DEFAULT_STATS_AS_OF, latest_rows
from ..operators.snapshots import scope_table as _scope

PLAN_COLUMNS = WORK_KEY + [
    "fragmentation", "page_count", "server_name", "database_name", "schema_name", "object_name",
    "index_name", "partition_count", "has_lob", "action", "online", "max_dop", "command", "seq"]


@dataclass
class PlanOptions:
    """Options of a maintenance run; invalid thresholds are replaced before use."""

    as_of: str = DEFAULT_STATS_AS_OF
    min_fragmentation: float | None = adv.DEFAULT_MIN_FRAGMENTATION
    rebuild_threshold: float | None = adv.DEFAULT_REBUILD_THRESHOLD
    database: str | None = None
    table_name: str | None = None
    online_rebuild: bool = True
    max_dop: int | None = None
    limit: int | None = None


def split_table_name(table_name: str | None) -> tuple[str | None, str | None, str | None]:
    """``database.schema.table`` (brackets optional) into its three parts."""
    if table_name is None:
        return None, None, None
    parts = _split_quoted(table_name)
    if len(parts) != 3:
        raise ValueError(f"table_name must be database.schema.table, got {table_name!r}")
    return parts[0], parts[1], parts[2]


def _split_quoted(name: str) -> list[str]:
    parts, cur, i, quoted = [], [], 0, False
    while i < len(name):
        ch = name[i]
        if quoted:
            if ch == "]" and i + 1 < len(name) and name[i + 1] == "]":
                cur.append("]")
                i += 1
            elif ch == "]":
                quoted = False
            else:
                cur.append(ch)
        elif ch == "[":
            quoted = True
        elif ch == ".":
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    parts.append("".join(cur))
    return parts


def plan_candidates(cat, opts: PlanOptions) -> DataFrame:
    """Candidates after scoping and exclusions, before names and actions."""
    databases = adv.select_databases(cat.db_info, opts.database)
    if opts.table_name is not None:
        db, schema, obj = split_table_name(opts.table_name)
        rows = _scope(cat.index_phys_stats, cat.db_info, cat.db_objects, db, schema, obj,
                      opts.as_of)
    else:
        rows = latest_rows(cat.index_phys_stats, opts.as_of)
    candidates = adv.select_candidates(rows, databases, opts.min_fragmentation)
    return adv.apply_exclusions(candidates, cat.defrag_exclusions, opts.as_of)


def maintenance_plan(cat, opts: PlanOptions | None = None) -> DataFrame:
    """What maintenance would do today, in order, one row per work key."""
    opts = opts or PlanOptions()
    # Number the narrow candidate rows first: every later step is a left join
    # on a unique key or a new column, so rows and their order are unchanged,
    # and the numbering's row count only evaluates the candidate pipeline.
    ranked = adv.prioritize(plan_candidates(cat, opts), opts.limit)
    named = adv.resolve_names(ranked, cat.db_info, cat.db_objects, cat.db_indexes,
                              with_server=False)
    classified = adv.classify_action(named, cat.db_partitions, cat.db_columns,
                                     opts.rebuild_threshold)
    optioned = adv.rebuild_options(classified, cat.db_info, cat.srv_info,
                                   opts.online_rebuild, opts.max_dop)
    return adv.render_commands(optioned).select(*PLAN_COLUMNS)


def fragmentation_report(plan: DataFrame) -> DataFrame:
    """Ids, bracketed names, fragmentation and pages of each plan row, as measured before work.

    There is no partition column, so an index with several planned partitions
    appears several times; rows are not deduplicated.
    """
    return plan.select("database_id", "database_name", "object_id", "object_name", "index_id",
                       "index_name", "fragmentation", "page_count")


def remaining_work(plan: DataFrame, log: DataFrame, stats: DataFrame, as_of) -> DataFrame:
    """The planned work that no run has finished since the scan that called for it.

    An attempt counts if it started after the index partition's latest scan; what was
    done before shows in the scan itself. Work with a finished attempt is left out, the
    rest is numbered anew in plan order, with its unfinished attempts.
    """
    now = ts_ntz(as_of)
    scans = (stats.where(F.col("snapshot_at") <= now).groupBy(*WORK_KEY).agg(F.max("snapshot_at").alias("_scan")))
    planned = plan.join(scans, WORK_KEY, "left")
    attempts = (log.where(F.col("started_at") <= now).join(planned.select(*WORK_KEY, "_scan"), WORK_KEY)
                .where(F.col("started_at") > F.col("_scan"))
                .groupBy(*WORK_KEY)
                .agg(F.count("*").alias("open_attempts"), F.max("started_at").alias("last_attempt_at"),
                     F.bool_or(F.coalesce(F.col("ended_at") <= now, F.lit(False))).alias("_finished")))
    left = (plan.drop("seq").join(attempts, WORK_KEY, "left").where(~F.coalesce("_finished", F.lit(False)))
            .select(*WORK_KEY, "fragmentation", "action", "command",
                    F.coalesce("open_attempts", F.lit(0)).alias("open_attempts"), "last_attempt_at"))
    return adv.prioritize(left)
