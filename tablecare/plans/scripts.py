"""A maintenance plan as one runnable script per server.

A script has the server's commands, worst index first, each followed by a pause, and
then refreshes the statistics of every maintained database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import quote_name
from ..functions.ranking import global_seq

DEFAULT_DELAY = "00:00:05"
UNRESOLVED = "error!"


def script_lines(plan: DataFrame, databases: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """``(server_name, line_no, line)``: all scripts, numbered from 1 per server.

    Plan rows whose names are unresolved give no line. The lines of all servers are
    numbered together across tasks and then counted from each server's first, so a
    server with a third of the work is no task of its own.
    """
    pause = F.lit(f"WaitFor Delay '{delay}';")
    commands = (plan.where(F.col("command") != UNRESOLVED)
                .select("server_name", F.lit(0).alias("part"), F.col("seq").alias("place"),
                        F.posexplode(F.array("command", pause)).alias("half", "line")))
    refresh = F.concat(F.lit("Use "), quote_name("database_name"), F.lit("; Execute sp_updatestats;"))
    statistics = databases.select("server_name", F.lit(1).alias("part"), F.col("database_id").alias("place"),
                                  F.lit(0).alias("half"), refresh.alias("line"))
    order = [(c, True) for c in ("server_name", "part", "place", "half")]
    lines = global_seq(commands.unionByName(statistics), order, "_at")
    first = lines.groupBy("server_name").agg(F.min("_at").alias("_first"))
    return lines.join(first, "server_name").select("server_name", (F.col("_at") - F.col("_first") + 1).alias("line_no"),
                                                   "line")


def unresolved_work(plan: DataFrame) -> DataFrame:
    """Planned work that no command can be written for, since a name is missing."""
    return plan.where(F.col("command") == UNRESOLVED)


def write_scripts(lines: DataFrame, path: str) -> None:
    """One text file per server, in the folder ``server_name=<server>`` below ``path``."""
    (lines.repartition("server_name").sortWithinPartitions("server_name", "line_no")
     .select("server_name", "line").write.partitionBy("server_name").text(path))
