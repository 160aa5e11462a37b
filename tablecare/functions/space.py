"""Space arithmetic in 8 KB pages, 128 pages per MB, with integer truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_BYTES = 8192
PAGES_PER_MB = 128


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_div(num: Column | str, den: Column | int) -> Column:
    """SQL ``div``: integer division truncating toward zero."""
    d = den if isinstance(den, Column) else F.lit(den)
    return F.call_function("div", _c(num).cast("bigint"), d.cast("bigint"))


def pages_to_mb(pages: Column | str) -> Column:
    """Whole megabytes, truncated: ``pages div 128``."""
    return int_div(pages, PAGES_PER_MB)


def bytes_to_pages(nbytes: Column | str) -> Column:
    """Pages needed to hold a byte count: ``ceil(bytes / 8192)``, in exact integers."""
    b = _c(nbytes).cast("bigint")
    return int_div(b + F.lit(PAGE_BYTES - 1), PAGE_BYTES)


def free_space_pct(size_pages: Column | str, used_pages: Column | str) -> Column:
    """Free share as text like ``13.00%``.

    The ratio is rounded half-up to two decimals before it is multiplied by
    100, so the text always ends in ``.00%``. Written in integers:
    ``(200 * free + size) div (2 * size)``. NULL when the size is 0 or the
    used space is unknown.
    """
    size = _c(size_pages).cast("bigint")
    used = _c(used_pages).cast("bigint")
    pct = int_div(F.lit(200) * (size - used) + size, F.lit(2) * size)
    return F.when((size != 0) & used.isNotNull(),
                  F.concat(pct.cast("string"), F.lit(".00%")))


def free_space_mb(size_pages: Column | str, used_pages: Column | str) -> Column:
    """Free megabytes after subtracting, truncated; NULL when used space is unknown."""
    return pages_to_mb(_c(size_pages).cast("bigint") - _c(used_pages).cast("bigint"))
