"""Document fingerprints by winnowing.

Every run of ``gram`` code points is hashed by a rolling hash. Of every ``window``
consecutive hashes the smallest is kept, the rightmost one on a tie, with its
position. Any passage of ``gram + window - 1`` code points that two texts share
therefore leaves at least one common hash in both fingerprints, wherever it stands,
and no hash stands for a run shorter than ``gram``.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecare.llm.arrow_text import text_function, utf8

GRAM = 12
WINDOW = 16
FINGERPRINT = "array<struct<position: int, hash: bigint>>"
#: Hashes held at once; longer texts are taken in stretches that overlap by a window.
STRETCH = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LOW = np.uint64(0xFFFFFFFF)


@functools.cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2**64."""
    steps = np.empty((2, length), np.uint64)
    steps[:, 0] = 1
    steps[:, 1:] = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    up, down = np.multiply.accumulate(steps, axis=1)
    return up, down


def gram_hashes(points: np.ndarray, gram: int) -> np.ndarray:
    """32-bit hash of every run of ``gram`` code points.

    A run's polynomial hash is the difference of two running sums, scaled back to the
    run's start, so each costs the same whatever ``gram`` is.
    """
    up, down = _powers(STRETCH + gram + 1024)
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * down[:len(points)], out=sums[1:])
    rolled = (sums[gram:] - sums[:-gram]) * up[:len(sums) - gram]
    rolled ^= rolled >> np.uint64(32)
    return (rolled * _MIX) >> np.uint64(32)


def winnow(text: bytes, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes that stand for a UTF-8 text, in the order of positions.

    A text shorter than ``gram`` is one run; one with fewer hashes than ``window`` is
    one window; an empty text has no hash.
    """
    points = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    if not len(points):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gram = min(gram, len(points))
    grams = len(points) - gram + 1
    window = min(window, grams)
    kept = []
    for start in range(0, grams - window + 1, STRETCH):
        stop = min(start + STRETCH + window - 1, grams)
        hashes = gram_hashes(points[start:stop + gram - 1], gram)
        # Hash first, then the distance from the end: a tie goes to the rightmost.
        least = hashes << np.uint64(32) | np.arange(len(hashes), 0, -1, dtype=np.uint64)
        width = 1
        while width < window:  # windows of twice the width, from two halves that may overlap
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        least = least[np.flatnonzero(np.diff(least, prepend=~least[:1]))]
        positions = start + len(hashes) - (least & _LOW).astype(np.int64)
        kept.append((positions, (least >> np.uint64(32)).astype(np.int64)))
    positions, hashes = map(np.concatenate, zip(*kept))
    positions, first = np.unique(positions, return_index=True)  # a stretch can repeat the last one
    return positions, hashes[first]


def fingerprint(text: Column | str, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint of a text column: positions and hashes, in the order of positions.

    NULL counts as an empty text, whose fingerprint is empty. Equal texts have equal
    fingerprints. Texts are taken whole, however long they are.
    """
    @text_function(FINGERPRINT)
    def fingerprints(column: pa.Array) -> pa.Array:
        found = [winnow(t, gram, window) for t in utf8(column)]
        ends = np.cumsum([0, *(len(p) for p, _ in found)])
        positions, hashes = map(np.concatenate, zip(*found)) if found else ([], [])
        pairs = pa.StructArray.from_arrays(
            [pa.array(positions, pa.int32()), pa.array(hashes, pa.int64())], ["position", "hash"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    return fingerprints(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of the two fingerprints' different hashes that both have, from 0 to 1.

    Two empty fingerprints are alike (1); an empty one is like no other (0).
    """
    a, b = ((F.col(x) if isinstance(x, str) else x)["hash"] for x in (a, b))
    common, either = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(common / either)


def as_text(prints: Column | str) -> Column:
    """A fingerprint's hashes as one string, eight hexadecimal digits each."""
    hashes = (F.col(prints) if isinstance(prints, str) else prints)["hash"]
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")
