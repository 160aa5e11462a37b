"""Name handling: bracket quoting and case-insensitive name comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the system databases; maintenance skips the first two.
SYSTEM_DATABASES = ("master", "tempdb", "model", "msdb")
NEVER_MAINTAINED = ("master", "tempdb")


def quote_name(col: Column | str) -> Column:
    """``[name]`` with every ``]`` doubled; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("["), F.replace(c, F.lit("]"), F.lit("]]")), F.lit("]"))


def norm_name(col: Column | str) -> Column:
    """Lower case with trailing spaces removed; leading spaces and tabs stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def name_matches(col: Column | str, name: str) -> Column:
    """Case-insensitive, trailing-space-insensitive equality with a literal name."""
    return norm_name(col) == norm_name(F.lit(name))
