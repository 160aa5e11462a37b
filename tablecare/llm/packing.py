"""Packing token sequences with a grouping genetic algorithm on islands.

Each island holds some documents and evolves packings of them. A crossover takes
whole well-filled sequences from one parent into another, removes the sequences
that now hold a document twice, and best-fits the displaced documents. Elite
sequences, full but for a small slack, are settled; the documents of the others
migrate to fewer islands and are packed again with the leftovers of others, until
one island holds all that remain.
"""

from __future__ import annotations

import bisect
import itertools
import math
import random
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.llm.arrow_text import text_function
from tablecare.llm.storage import saved
from tablecare.llm.tokens import token_ids

CAPACITY = 2048
END_ID = 0
ISLAND_PIECES = 2000
POPULATION = 3
GENERATIONS = 6
#: Full sequences that migrate with each one that is not full.
FILLERS = 3
#: Migration ends when it leaves more than this share of the documents unsettled.
STALLED = 0.9
#: A sequence with at most this share of free tokens is elite.
ELITE_SLACK = 1 / 256

_PIECES = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                              ("ids_crc32", pa.int64())]))


def token_pieces(text: Column, tokenizer_path: str, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> Column:
    """A text's token ids, ended by ``end_id`` and cut into pieces of ``capacity``.

    Gives for each piece its number, start, length and the CRC-32 of its ids as
    little-endian unsigned 32-bit integers. Only texts longer than ``capacity`` are
    cut. A NULL or empty text is one piece that holds ``end_id`` alone.
    """
    end = end_id.to_bytes(4, "little")

    @text_function("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cut(column: pa.Array) -> pa.Array:
        out = []
        for ids in token_ids(column, tokenizer_path):
            ids += end
            out.append([{"piece": k, "start": i // 4, "length": len(ids[i:i + 4 * capacity]) // 4,
                         "ids_crc32": zlib.crc32(ids[i:i + 4 * capacity])}
                        for k, i in enumerate(range(0, len(ids), 4 * capacity))])
        return pa.array(out, _PIECES)

    return cut(text)


def best_fit(lengths: list[int], groups: list[list[int]], displaced: list[int],
             capacity: int) -> list[list[int]]:
    """Put each displaced document into the fullest group that still has room."""
    groups = [list(g) for g in groups]
    room = sorted((capacity - sum(lengths[i] for i in g), k) for k, g in enumerate(groups))
    for i in displaced:
        at = bisect.bisect_left(room, (lengths[i], -1))
        if at == len(room):
            free, k = capacity, len(groups)
            groups.append([])
        else:
            free, k = room.pop(at)
        groups[k].append(i)
        bisect.insort(room, (free - lengths[i], k))
    return groups


def crossover(lengths: list[int], receiver: list[list[int]], donor: list[list[int]],
              share: float, rng: random.Random, capacity: int) -> list[list[int]]:
    """Inject the donor's fullest groups whole, repair the receiver around them."""
    fill = lambda g: sum(map(lengths.__getitem__, g))
    best = sorted(donor, key=fill, reverse=True)[:max(1, int(share * len(donor)))]
    moved = {i for g in best for i in g}
    intact = [g for g in receiver if moved.isdisjoint(g)]
    held = moved.union(*intact)
    displaced = [i for g in receiver for i in g if i not in held]
    rng.shuffle(displaced)
    displaced.sort(key=lambda i: -(lengths[i] // 8))  # longest first, near ties in chance order
    return best_fit(lengths, best + intact, displaced, capacity)


def evolve(lengths: list[int], capacity: int = CAPACITY, seed: int = 0) -> list[list[int]]:
    """Groups of document positions in as few sequences as the search finds.

    Packings of documents in chance order are crossed until the number of sequences
    equals the bound that total length sets. If that takes long, a packing from the longest
    document to the shortest joins them.
    """
    rng = random.Random(seed)
    bound = -(-sum(lengths) // capacity)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])

    def rated(groups: list[list[int]]) -> tuple[int, int, list[list[int]]]:
        return len(groups), -sum(sum(map(lengths.__getitem__, g)) ** 2 for g in groups), groups

    people = sorted(rated(best_fit(lengths, [], rng.sample(order, len(order)), capacity)) for _ in range(POPULATION))
    for generation in range(2 * GENERATIONS):
        if people[0][0] <= bound:
            break
        if generation == GENERATIONS:
            people.append(rated(best_fit(lengths, [], order, capacity)))
        (*_, a), (*_, b) = rng.sample(people, 2)
        people.append(rated(crossover(lengths, a, b, rng.uniform(0.3, 0.9), rng, capacity)))
        people = sorted(people)[:POPULATION]
    return people[0][2]


def _island(epoch: int, last: bool, capacity: int):
    """Packs one island's rows; marks those in elite sequences, all of them at the end."""
    def settle(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("_row", "ascending")])
        lengths = rows["length"].to_pylist()
        sequence, offset, elite = [0] * len(lengths), [0] * len(lengths), [last] * len(lengths)
        first = (epoch << 56) + (key[0].as_py() << 20)
        groups = evolve(lengths, capacity, seed=epoch)
        loose = {k for k, g in enumerate(groups)
                 if capacity - sum(lengths[i] for i in g) > capacity * ELITE_SLACK}
        # Short documents of some full sequences go along, to fill gaps that long ones leave.
        fillers = sorted(set(range(len(groups))) - loose, key=lambda k: -len(groups[k]))
        loose.update(fillers[:FILLERS * len(loose)])
        for k, group in enumerate(groups):
            at, full = 0, last or k not in loose
            for i in group:
                sequence[i], offset[i], elite[i] = first + k, at, full
                at += lengths[i]
        return (rows.append_column("sequence_id", pa.array(sequence, pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64()))
                .append_column("elite", pa.array(elite, pa.bool_())))

    return settle


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    The offsets of a sequence are gapless from 0. Row order and lost executors do
    not matter: an island sorts its rows and draws from a fixed seed.
    """
    left = saved(pieces.withColumn("_row", F.monotonically_increasing_id()))
    schema = left.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"),
                               "elite": F.lit(True)}).schema
    settled: DataFrame | None = None
    before = math.inf
    for epoch in itertools.count():
        rows = left.count()
        islands = max(1, -(-rows // ISLAND_PIECES))
        last = islands == 1 or rows > STALLED * before
        before = rows
        where = F.pmod(F.xxhash64(F.lit(epoch), "_row"), F.lit(islands)).alias("island")
        packed = saved(left.groupBy(where).applyInArrow(_island(epoch, last, capacity), schema))
        elite = packed.where("elite").drop("elite", "_row")
        settled = elite if settled is None else settled.unionByName(elite)
        if last:
            return settled
        left = packed.where("NOT elite").select(left.columns)


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of each document, with its place in a sequence.

    Rows that repeat an id are packed one by one; an empty table gives no rows.
    """
    pieces = (docs.select(F.col(doc_id).alias("doc_id"),
                          F.explode(token_pieces(F.col(text), tokenizer_path, capacity)).alias("p"))
              .select("doc_id", "p.*"))
    return pack(pieces, capacity)
