"""Removing byte strings that already occurred earlier in the corpus.

A string of ``threshold`` bytes is the start of a suffix, so suffixes need to be
ordered only through that depth. A most-significant-digit radix sort does it: each
pass deals suffixes into groups by their next digit and drops groups of one, and
what is left in a group after the last pass are equal strings.

Not every suffix takes part in every pass. Each window of ``threshold`` bytes has an
anchor, its smallest hashed gram; equal windows have equal anchors at equal places,
and neighbouring windows mostly share theirs. So

1. the first digit is the anchor's gram: one row stands for some dozens of suffixes,
   and most rows are alone and leave;
2. the second digit is the whole stretch that the anchor's windows cover: all but the
   first of equal stretches are settled at once, which is nearly all copied text;
3. what remains are first ones of stretches that differ around a common gram, such as
   the ends of a copied passage. Most of a window lies on one side of the anchor's
   middle, so the gram with half a window's rest on that side is the third digit;
4. only where that half occurs again, the last digit is the single window.

Digits are 64-bit hashes of byte strings; two of them must agree for a match.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecare.llm.arrow_text import text_function, utf8

THRESHOLD = 100
#: Bytes of an anchor's gram, at most this share of the threshold.
GRAM_SHARE = 0.24
#: Bytes hashed at a time; longer texts go through in overlapping stretches.
_STRETCH = 1 << 20
_POSITION = np.uint64((1 << 24) - 1)


@functools.lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, the powers of an odd base, and their inverses."""
    rng = np.random.default_rng(20240229)
    values = rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    base = 0x9E3779B97F4A7C15
    size = _STRETCH + (1 << 16)

    def powers(x: int) -> np.ndarray:
        out = np.full(size, x, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return values, powers(base), powers(pow(base, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Stretch:
    """Hashes of any part of up to ``_STRETCH`` bytes."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = _tables()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])

    def parts(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def _gram(threshold: int) -> int:
    return max(1, int(GRAM_SHARE * threshold))


def anchors(text: bytes, threshold: int) -> np.ndarray:
    """Rows ``(gram, stretch, start, length, before)``, one for each anchor of a text's windows.

    ``before`` tells how far into the stretch the anchor's gram begins.
    """
    gram = _gram(threshold)
    width = threshold - gram + 1
    data = np.frombuffer(text, np.uint8)
    found = []
    for at in range(0, max(0, len(data) - threshold + 1), _STRETCH - threshold + 1):
        part = data[at:at + _STRETCH]
        if len(part) < threshold:
            break
        hashes = Stretch(part)
        places = np.arange(len(part) - gram + 1)
        grams = hashes.parts(places, places + gram)
        # The place in the low bits makes the leftmost of equal grams the smallest.
        least = (grams & ~_POSITION) | places.astype(np.uint64)
        size = 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[:size - width], least[width - size:])
        anchor = (least & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        end = np.append(first[1:], len(anchor)) + threshold - 1
        place = anchor[first]
        stretch = hashes.parts(first, end) + _mixed((place - first).astype(np.uint64))
        found.append(np.stack([grams[place].view(np.int64), stretch.view(np.int64), first + at,
                               end - first, place - first], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 5), np.int64)


def _listed(rows: list[np.ndarray], names: list[str], narrow: set[str]) -> pa.Array:
    """An Arrow list of structs for each of the given two-dimensional arrays."""
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    flat = np.concatenate(rows) if rows else np.zeros((0, len(names)), np.int64)
    columns = [pa.array(flat[:, i].astype(np.int32) if n in narrow else np.ascontiguousarray(flat[:, i]))
               for i, n in enumerate(names)]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, names))


def _anchor_column(threshold: int):
    @text_function("array<struct<gram: long, stretch: long, start: int, length: int, before: int>>")
    def find(column: pa.Array) -> pa.Array:
        return _listed([anchors(t, threshold) for t in utf8(column)],
                       ["gram", "stretch", "start", "length", "before"], {"start", "length", "before"})
    return find


def _half_column(threshold: int):
    """The windows of stretches in two runs, by the side of the anchor that they lean to.

    All windows of a run contain the bytes that its ``half`` hashes.
    """
    gram = _gram(threshold)
    reach = (threshold - gram) // 2

    @text_function("array<struct<gram: long, half: long, start: int, windows: int>>")
    def split(column: pa.Array, marks: pa.Array) -> pa.Array:
        out = []
        for text, stretches in zip(utf8(column), marks.to_pylist()):
            data, rows = np.frombuffer(text, np.uint8), []
            for s in stretches:
                part = Stretch(data[s["start"]:s["start"] + s["length"]])
                count, at = s["length"] - threshold + 1, s["before"]
                left = min(count, max(0, at - reach + 1))
                for first, size, a, b, side in ((0, left, at - reach, at + gram, 0),
                                                (left, count - left, at, at + gram + reach, 1)):
                    if size > 0:
                        half = int(part.parts(np.array([a]), np.array([b])).view(np.int64)[0]) ^ side
                        rows.append((s["gram"], half, s["start"] + first, size))
            out.append(np.array(rows, np.int64).reshape(-1, 4))
        return _listed(out, ["gram", "half", "start", "windows"], {"start", "windows"})
    return split


def _window_column(threshold: int):
    """Single windows of the given runs of a text."""
    @text_function("array<struct<gram: long, window: long, start: int>>")
    def split(column: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, each in zip(utf8(column), runs.to_pylist()):
            data, rows = np.frombuffer(text, np.uint8), [np.zeros((0, 3), np.int64)]
            for s in each:
                part = Stretch(data[s["start"]:s["start"] + s["windows"] + threshold - 1])
                places = np.arange(s["windows"])
                windows = part.parts(places, places + threshold).view(np.int64)
                rows.append(np.stack([np.full(len(places), s["gram"]), windows, places + s["start"]], axis=1))
            out.append(np.concatenate(rows))
        return _listed(out, ["gram", "window", "start"], {"start"})
    return split


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs of ``(start, end)`` spans; spans that touch are one run."""
    runs: list[list[int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [(a, b) for a, b in runs]


def repeated_spans(docs: DataFrame, threshold: int = THRESHOLD, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Every document with the byte spans that repeat an earlier string.

    Gives ``(doc_id, text, spans)`` with ``spans`` an array of ``(start, length)`` that
    may overlap. Earlier means a smaller id, or an earlier start in the same document;
    documents without an id come last, and rows that share one count as separate
    documents in the order of the input. A NULL text is empty.
    """
    base = (docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .withColumn("row", F.monotonically_increasing_id()).repartition("row"))
    found = base.select("row", "doc_id", F.inline(_anchor_column(threshold)("text")))
    order = [F.col("doc_id").asc_nulls_last(), F.col("row"), F.col("start")]
    same_gram = Window.partitionBy("gram")
    grouped = (found
               .withColumn("place", F.row_number().over(Window.partitionBy("gram", "stretch").orderBy(*order)))
               .withColumn("mixed", F.min("stretch").over(same_gram) != F.max("stretch").over(same_gram))
               .where("place > 1 OR mixed"))
    marks = grouped.groupBy("row").agg(F.collect_list(F.struct(
        "gram", "start", "length", "before", (F.col("place") > 1).alias("settled"))).alias("marks"))

    open_marks = marks.select("row", F.filter("marks", lambda m: ~m["settled"]).alias("marks")).where("size(marks) > 0")
    # The id stays in every branch, so that all of them read one and the same shuffle of texts.
    halves = base.join(open_marks, "row").select("row", "doc_id", F.inline(_half_column(threshold)("text", "marks")))
    runs = (halves.withColumn("equal", F.count("*").over(Window.partitionBy("gram", "half"))).where("equal > 1")
            .groupBy("row", "doc_id").agg(F.collect_list(F.struct("gram", "start", "windows")).alias("runs")))
    windows = base.join(runs.drop("doc_id"), "row").select(
        "row", "doc_id", F.inline(_window_column(threshold)("text", "runs"))).repartition("gram")
    equal = Window.partitionBy("gram", "window").orderBy(*order)
    late = (windows.withColumn("place", F.row_number().over(equal)).where("place > 1")
            .groupBy("row").agg(F.collect_list("start").alias("starts")))

    spans = F.concat(
        F.coalesce(F.transform(F.filter("marks", lambda m: m["settled"]),
                               lambda m: F.struct(m["start"].alias("start"), m["length"].alias("length"))),
                   F.array().cast("array<struct<start: int, length: int>>")),
        F.coalesce(F.transform("starts", lambda s: F.struct(s.alias("start"), F.lit(threshold).alias("length"))),
                   F.array().cast("array<struct<start: int, length: int>>")))
    return (base.join(marks, "row", "left").join(late, "row", "left")
            .select("doc_id", "text", spans.alias("spans")))


def cut(data: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    """Size and number of the runs that the spans make up, and the bytes outside them."""
    runs = merged([(s["start"], s["start"] + s["length"]) for s in spans])
    edges = [0, *(x for run in runs for x in run), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return len(data) - len(kept), len(runs), kept


def cut_spans(text: Column | str, spans: Column | str) -> Column:
    """The bytes of a text outside the spans, with the size and number of removed runs.

    The kept bytes can begin or end inside a character, since strings are compared as
    bytes.
    """
    @text_function("n_removed long, n_spans long, kept binary")
    def outside(texts: pa.Array, each: pa.Array) -> pa.Array:
        removed, counts, kept = zip(*map(cut, utf8(texts), each.to_pylist())) if len(texts) else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
            ["n_removed", "n_spans", "kept"])

    return outside(text, spans)


def remove_repeats(docs: DataFrame, threshold: int = THRESHOLD, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every document.

    ``kept`` holds the bytes left after removing each byte that a string of
    ``threshold`` bytes covers which also starts earlier.
    """
    spans = repeated_spans(docs, threshold, doc_id, text)
    return (spans.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                         cut_spans("text", "spans").alias("cut")).select("doc_id", "n_bytes", "cut.*"))
