"""Cutting lineage with files that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablecare.session import ensure_checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    A lost executor costs a reread, not a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
