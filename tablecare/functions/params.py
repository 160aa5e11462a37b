"""Parameter checks applied before a threshold is used."""

from __future__ import annotations

import math

# Defaults of the maintenance procedure and what an invalid value becomes.
DEFAULT_MIN_FRAGMENTATION = 5.0
INVALID_MIN_FRAGMENTATION = 10.0
DEFAULT_REBUILD_THRESHOLD = 30.0
INVALID_REBUILD_THRESHOLD = 30.0
MIN_PAGES_EXCLUSIVE = 8  # fewer than one extent (8 pages) is never maintained


def valid_pct(value: float | None, fallback: float) -> float:
    """Return ``value`` if it is a percentage in 0..100, else ``fallback``.

    None and NaN count as invalid, so a missing threshold never lets every
    row through nor silently selects nothing.
    """
    if value is None:
        return fallback
    try:
        v = float(value)
    except (TypeError, ValueError):
        return fallback
    if math.isnan(v) or v < 0.0 or v > 100.0:
        return fallback
    return v
