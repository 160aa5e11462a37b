"""Product codes: every vector as one codebook entry per part of its components.

Components are taken as integers (``floor(256 * x)``), so codebooks, distances and
codes are exact and don't depend on how Spark splits the table. A vector is cut into
equal parts, and each part position has its own codebook of ``entries`` vectors.

The nearest entry is found by Orchard's search. Every entry has the list of all
entries, sorted by distance from it. A search walks the list of the best entry so far,
jumps to a better entry's list as soon as it meets one, skips entries it has visited,
and stops where the list lies beyond twice the current distance: by the triangle
inequality nothing nearer can follow.

The codebooks, ``entries`` times the vector's length in numbers, are all that the
driver holds. Each training round adds up parts inside the tasks first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.llm.storage import saved

SCALE = 256
#: Larger components would overflow squared distances in 64 bits.
LARGEST = 1 << 16
_SEARCHES = 1 << 14


@dataclass
class Codebooks:
    """``values[part, entry]`` is an integer vector."""

    values: np.ndarray

    def __post_init__(self):
        gaps = ((self.values[:, :, None] - self.values[:, None]) ** 2).sum(axis=3)
        self.order = np.argsort(gaps, axis=2, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=2)

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.values.ravel().tolist())).encode()).hexdigest()

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of every part; ties go to the lower entry."""
        parts, _, width = self.values.shape
        cut = vectors.reshape(len(vectors), parts, width)
        found = np.empty((2, len(vectors), parts), np.int64)
        for part in range(parts):
            for i in range(0, len(vectors), _SEARCHES):
                found[:, i:i + _SEARCHES, part] = self._search(part, cut[i:i + _SEARCHES, part])
        return found[0], found[1]

    def _search(self, part: int, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Orchard's search for many points at once, each on its own list."""
        entries, order, gaps = self.values[part], self.order[part], self.gaps[part]
        best = np.zeros(len(points), np.int64)
        distance = ((points - entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(points), len(entries)), bool)
        visited[:, 0] = True
        place = np.zeros(len(points), np.int64)
        active = np.arange(len(points))
        while len(active):
            at, own = place[active], best[active]
            going = gaps[own, at] <= 4 * distance[active]  # squares of twice the distance
            active, at, own = active[going], at[going], own[going]
            entry = order[own, at]
            place[active] = at + 1
            fresh = ~visited[active, entry]
            new, entry = active[fresh], entry[fresh]
            visited[new, entry] = True
            length = ((points[new] - entries[entry]) ** 2).sum(axis=1)
            nearer = (length < distance[new]) | ((length == distance[new]) & (entry < best[new]))
            moved = new[nearer]
            best[moved], distance[moved], place[moved] = entry[nearer], length[nearer], 0
            active = active[place[active] < len(entries)]
        return best, distance


def _numbers(column: pa.Array) -> np.ndarray:
    """The lists that aren't NULL, as rows of a matrix."""
    lists = column.drop_null()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _complete(vector: str) -> Column:
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))


def _integers(vector: str, length: int | None = None) -> Column:
    """The vector as integers; NULL if it has another length or components out of range."""
    fits = (F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) <= LARGEST)
    if length is not None:
        fits &= F.size(vector) == length
    return F.when(fits, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def train_codebooks(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding",
                    parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks fitted to all complete vectors; None if there are none.

    They start as the parts of the vectors with the smallest ids. Each round assigns
    every part to its nearest entry and moves the entry to the mean, rounded down.
    """
    complete = vectors.where(_complete(vector)).select(vector_id, _integers(vector).alias("v"))
    first = [r.v for r in complete.where("v IS NOT NULL")
             .orderBy(F.col(vector_id).asc_nulls_last(), "v").limit(entries).collect()]
    if not first:
        return None
    length = len(first[0])
    if not length or length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = np.array([v for v in first if len(v) == length], np.int64)
    books = Codebooks(start.reshape(len(start), parts, -1).swapaxes(0, 1).copy())
    usable = complete.where(F.size("v") == length).select("v")
    for _ in range(rounds):
        books = _moved(usable, books)
    return books


def _moved(usable: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry at the mean of the parts nearest to it; entries without parts stay."""
    parts, entries, width = books.values.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            rows = _numbers(batch.column(0))
            nearest, _ = books.assign(rows)
            counted = np.ones((len(rows), parts, width + 1), np.int64)
            counted[:, :, :width] = rows.reshape(len(rows), parts, width)
            np.add.at(sums, (np.arange(parts), nearest), counted)
        slots = np.flatnonzero(sums)
        yield pa.record_batch({"slot": slots, "total": sums.ravel()[slots]})

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for row in (usable.mapInArrow(totals, "slot long, total long")
                .groupBy("slot").agg(F.sum("total").alias("total")).collect()):
        sums[row.slot] = row.total
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, width:]
    return Codebooks(np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), books.values))


def encode(vector: str, books: Codebooks) -> Column:
    """``struct<code, error>`` of a vector column: two hex digits per part, and the sum
    of squared distances to the entries."""
    length = books.values.shape[0] * books.values.shape[2]

    @F.arrow_udf("struct<code string, error bigint>")
    def coded(column: pa.Array) -> pa.Array:
        nearest, distance = books.assign(_numbers(column))
        codes = iter(row.tobytes().hex() for row in nearest.astype(np.uint8))
        errors = iter(distance.sum(axis=1).tolist())
        known = column.is_valid().to_pylist()
        return pa.StructArray.from_arrays(
            [pa.array([next(codes) if k else None for k in known], pa.string()),
             pa.array([next(errors) if k else None for k in known], pa.int64())], ["code", "error"])

    return coded(_integers(vector, length))


def vector_codes(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding",
                 label: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``(vec_id, label, code, error, label_error, codebooks_sha256)`` of every complete vector.

    ``label_error`` is the error of all vectors with the same label, those without a
    label together. Vectors that are NULL or hold NULL or non-finite components are
    left out. Empty ones, those of another length than the first vector's, and those with
    components beyond ±65,536 stay without a code. Repeated rows count each time; with fewer
    vectors than ``entries`` each starts an entry; an empty table gives no row.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits a part, so at most 256 entries")
    complete = vectors.where(_complete(vector))
    books = train_codebooks(vectors, vector_id, vector, parts, entries, rounds)
    coded = F.lit(None).cast("struct<code string, error bigint>") if books is None else encode(vector, books)
    rows = saved(complete.select(F.col(vector_id).alias("vec_id"), F.col(label).alias("label"), coded.alias("c"))
                 .select("vec_id", "label", "c.*"))
    totals = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (rows.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("codebooks_sha256", F.lit(books and books.digest())))
