"""SimHash fingerprints and groups of near-duplicate documents.

Two fingerprints link if few bits differ. Candidates agree on some blocks of
bits: with ``max_bits`` differences spread over ``max_bits + 3`` blocks, at least
three blocks stay untouched, so every linked pair meets under one of the
combinations of three. Each fingerprint also has a table of Hamming distances to
reference fingerprints (pivots). By the triangle inequality a linked pair differs
by at most ``max_bits`` in every coordinate; pairs that differ more are
discarded, and the survivors are verified bit by bit.

A large cluster of near copies can crowd a block combination. There, members are
not paired: each is filed under every value within half the distance, and two
fingerprints link exactly if they are filed under a common value. That costs a
fixed number of rows per fingerprint, however large the crowd is.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecare.llm.arrow_text import text_function, utf8
from tablecare.llm.components import component_labels
from tablecare.llm.storage import saved

SEED = 42
#: Block combinations with more fingerprints are linked through common neighbours.
CROWDED = 32
PIVOTS = 16
_CHUNK = 1 << 16


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of one text as a signed integer; 0 if it has no word."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(shingles), _CHUNK):
        digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles[i:i + _CHUNK]])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > len(shingles))
    return int(packed.view(">i8")[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text column over lower-cased word shingles, as a 64-bit integer."""
    @text_function("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, shingle_words) for t in utf8(column)], pa.int64())

    return fingerprints(text)


def _pivots() -> list[int]:
    """Reference fingerprints: fixed pseudo-random values, the same on every run."""
    return [xxhash.xxh64_intdigest(str(i).encode(), SEED) - (1 << 63) for i in range(PIVOTS)]


def _blocks(max_bits: int) -> list[int]:
    """Masks of the combinations of three bit blocks, as signed integers."""
    count = max_bits + 3
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b | c for a, b, c in itertools.combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(src, dst)`` that connect distinct fingerprints as all near pairs would.

    ``prints`` has a distinct 64-bit column ``fp``. Pairs in crowded combinations
    are replaced by a star through each common neighbour, which joins the same
    fingerprints. ``max_bits`` must be even for that and at most 4.
    """
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    fp = F.col("fp")
    keyed = prints.select(
        "fp", F.posexplode(F.array(*[fp.bitwiseAND(F.lit(m)) for m in _blocks(max_bits)]))
        .alias("combination", "bits"))
    sizes = keyed.groupBy("combination", "bits").agg(F.count("*").alias("members"))
    shared = sizes.where("members > 1")
    keyed = keyed.join(shared, ["combination", "bits"]).select("combination", "bits", "fp", "members")

    calm = keyed.where(F.col("members") <= CROWDED).withColumn(
        "pivots", F.array(*[F.bit_count(fp.bitwiseXOR(F.lit(p))) for p in _pivots()]))
    a, b = calm.alias("a"), calm.alias("b")
    farthest = F.array_max(F.zip_with("a.pivots", "b.pivots", lambda x, y: F.abs(x - y)))
    pairs = (a.join(b, [F.col("a.combination") == F.col("b.combination"),
                        F.col("a.bits") == F.col("b.bits"), F.col("a.fp") < F.col("b.fp"),
                        farthest <= max_bits,
                        F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits])
             .select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst")))

    flips = [0]
    for n in range(1, max_bits // 2 + 1):
        flips += [sum(1 << i for i in bits) for bits in itertools.combinations(range(64), n)]
    flips = [m - (1 << 64) if m >> 63 else m for m in flips]
    crowd = keyed.where(F.col("members") > CROWDED).select("fp").distinct()
    near = crowd.select("fp", F.explode(F.transform(
        F.lit(flips), lambda flip: F.col("fp").bitwiseXOR(flip))).alias("value"))
    hubs = near.groupBy("value").agg(F.min("fp").alias("src"), F.count("*").alias("members"))
    stars = (near.join(hubs.where("members > 1"), "value").where("fp <> src")
             .select("src", F.col("fp").alias("dst")))
    return pairs.union(stars).distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document with an id.

    ``fingerprint`` is the 64-bit value, ``component_id`` the smallest id that is
    reachable over links. NULL, empty and blank texts share fingerprint 0 and link
    like any other. Repeated rows give one row each; an empty table gives none.
    """
    prints = saved(docs.select(F.col(doc_id).alias("doc_id"),
                               simhash(F.col(text), shingle_words).alias("fp"))
                   .where("doc_id IS NOT NULL"))
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(firsts.select("fp"), max_bits)
    labels = component_labels(links)
    named = firsts.join(labels.withColumnRenamed("node", "fp"), "fp", "left")
    group = F.coalesce("component", "fp")
    smallest = named.groupBy(group.alias("component")).agg(F.min("first_id").alias("component_id"))
    classes = (named.withColumn("component", group).join(smallest, "component")
               .select("fp", "component_id"))
    return prints.join(classes, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def keep_first_of_group(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents that have the smallest id of their group; one row for each.

    Rows without an id belong to no group and stay. Of rows that repeat an id, one
    stays.
    """
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    place = F.row_number().over(Window.partitionBy(doc_id).orderBy(F.lit(0)))
    kept = (docs.join(first, doc_id, "left_semi").select(F.struct("*").alias("doc"), doc_id)
            .withColumn("place", place).where("place = 1").select("doc.*"))
    return kept.unionByName(docs.where(F.col(doc_id).isNull()))
