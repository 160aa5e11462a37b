"""Approximate nearest neighbours on robust-pruned directed graphs.

Vectors are dealt to shards of bounded size. In a shard, a greedy search from the
entry point proposes neighbours for each vector. Pruning keeps a candidate only if
no kept neighbour is closer to it by the relaxation factor, which leaves few edges
in diverse directions. A beam search then answers queries on every shard, and the
best answers of all shards are merged by exact distances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecare.llm.storage import saved

SHARD_VECTORS = 4000
DEGREE = 24
BUILD_BEAM = 48
SEARCH_BEAM = 96
RELAXATION = 1.2
QUERY_BLOCK = 2000
_BATCH = 256


def _distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its own row of points."""
    diff = points - queries[:, None, :]
    return np.einsum("bcd,bcd->bc", diff, diff)


def beam_search(points: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes that a best-first search from ``entry`` meets.

    ``points`` has a last row that stands for no node; ``graph`` pads with its number.
    """
    count, none = len(queries), len(points) - 1
    rows = np.arange(count)
    beam = np.full((count, width), none)
    near = np.full((count, width), np.inf, np.float32)
    done = np.ones((count, width), bool)
    seen = np.zeros((count, none + 1), bool)
    seen[:, [none, entry]] = True
    beam[:, 0], done[:, 0] = entry, False
    near[:, 0] = _distances(queries, points[None, [entry]].repeat(count, 0))[:, 0]
    while len(rows):
        waiting = np.where(done[rows], np.inf, near[rows])
        at = waiting.argmin(axis=1)
        rows, at = rows[alive := np.isfinite(waiting[np.arange(len(rows)), at])], at[alive]
        done[rows, at] = True
        steps = graph[beam[rows, at]]
        fresh = ~seen[rows[:, None], steps]
        seen[rows[:, None], steps] = True
        far = np.where(fresh, _distances(queries[rows], points[steps]), np.inf)
        nodes, every = np.hstack([beam[rows], steps]), np.hstack([near[rows], far])
        best = np.argsort(every, axis=1, kind="stable")[:, :width]
        beam[rows], near[rows] = np.take_along_axis(nodes, best, 1), np.take_along_axis(every, best, 1)
        done[rows] = np.take_along_axis(np.hstack([done[rows], ~fresh]), best, 1)
    return beam, near


def robust_prune(points: np.ndarray, candidates: np.ndarray, near: np.ndarray, degree: int,
                 relaxation: float) -> np.ndarray:
    """Of each row's candidates, up to ``degree`` that no kept one shadows."""
    none = len(points) - 1
    order = np.argsort(near, axis=1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    vectors = points[candidates]
    norms = np.einsum("bcd,bcd->bc", vectors, vectors)
    between = norms[:, :, None] + norms[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
    open_, rows = np.isfinite(near), np.arange(len(candidates))
    kept = np.full((len(candidates), degree), none)
    for i in range(degree):
        pick = open_.argmax(axis=1)
        some = open_[rows, pick]
        if not some.any():
            break
        kept[some, i] = candidates[some, pick[some]]
        open_ &= relaxation ** 2 * between[rows, pick] > near
        open_[rows, pick] = False
    return kept


def build_graph(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Neighbour numbers of each vector, padded with ``len(vectors)``, and the entry point."""
    n = len(vectors)
    points = np.vstack([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float32)
    rng = np.random.default_rng(seed)
    centre = vectors.mean(axis=0, keepdims=True)
    entry = int(((vectors - centre) ** 2).sum(axis=1).argmin())
    graph = np.full((n + 1, DEGREE), n)
    if n > 1:
        start = rng.integers(0, n, (n, DEGREE // 3))
        graph[:n, :DEGREE // 3] = np.where(start == np.arange(n)[:, None], n, start)
    order = rng.permutation(n)
    for relaxation in (1.0, RELAXATION):
        for i in range(0, n, _BATCH):
            own = order[i:i + _BATCH]
            found, _ = beam_search(points, graph, entry, points[own], BUILD_BEAM)
            _connect(points, graph, own, np.hstack([found, graph[own]]), relaxation)
            # Each new neighbour gets an edge back, pruned again if it has too many.
            source, target = np.repeat(own, DEGREE), graph[own].ravel()
            source, target = source[target < n], target[target < n]
            by = np.argsort(target, kind="stable")
            source, target = source[by], target[by]
            ends, first, sizes = np.unique(target, return_index=True, return_counts=True)
            rank = np.arange(len(target)) - np.repeat(first, sizes)
            back = np.full((len(ends), DEGREE), n)
            fits = rank < DEGREE
            back[np.repeat(np.arange(len(ends)), sizes)[fits], rank[fits]] = source[fits]
            _connect(points, graph, ends, np.hstack([graph[ends], back]), relaxation)
    return graph[:n], entry


def _connect(points: np.ndarray, graph: np.ndarray, own: np.ndarray, candidates: np.ndarray,
             relaxation: float) -> None:
    none = len(points) - 1
    for i in range(0, len(own), 1024):
        rows, part = own[i:i + 1024], np.sort(candidates[i:i + 1024], axis=1)
        near = _distances(points[rows], points[part])
        repeated = np.diff(part, axis=1, prepend=-1) == 0
        near[repeated | (part == none) | (part == rows[:, None])] = np.inf
        graph[rows] = robust_prune(points, part, near, graph.shape[1], relaxation)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def build_index(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                copies: int = 11) -> DataFrame:
    """Index every usable vector: ``(dimension, shard, entry, node, ids, vector, neighbours)``.

    Equal vectors are one node with their ``copies`` smallest ids, enough to answer
    queries for ``copies - 1`` neighbours exactly. Vectors of different lengths are
    indexed apart, since no distance is defined between them.
    """
    clean = vectors.select(F.col(vec_id).alias("id"), F.transform(
        F.col(vector), lambda x: x.cast("double") + 0.0).alias("vector")).where(
        usable(F.col("vector")) & F.col("id").isNotNull()).distinct()
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = (clean.withColumn("copy", smallest).where(F.col("copy") <= copies)
             .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    nodes = saved(nodes.withColumn("dimension", F.size("vector")))
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))

    def link(table: pa.Table) -> pa.Table:
        members = table["ids"].to_pylist()
        order = np.argsort([ids[0] for ids in members])  # rows may arrive in any order
        vectors = np.array(table["vector"].to_pylist())[order]
        graph, entry = build_graph(vectors)
        n = len(vectors)
        whole = lambda values: pa.array(values, pa.int32())
        return pa.table({
            "dimension": whole([vectors.shape[1]] * n), "shard": whole(table["shard"].to_pylist()),
            "entry": whole([entry] * n), "node": whole(range(n)),
            "ids": pa.array([members[i] for i in order], pa.list_(pa.int64())),
            "vector": pa.array(list(vectors), pa.list_(pa.float64())),
            "neighbours": pa.array([row[row < n] for row in graph], pa.list_(pa.int32()))})

    schema = ("dimension int, shard int, entry int, node int, ids array<long>, vector array<double>, "
              "neighbours array<int>")
    dealt = nodes.withColumn("shard", F.pmod(F.hash(F.col("ids")[0]), F.lit(shards)))
    return dealt.groupBy("dimension", "shard").applyInArrow(link, schema)


def search(index: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query.

    A query's own id is left out; ``score`` is the Euclidean distance in double
    precision, ties go to the smaller id. Unusable queries give no rows.
    """
    asked = saved(queries.select(F.col(vec_id).alias("query_id"), F.transform(
        F.col(vector), lambda x: x.cast("double") + 0.0).alias("query")).where(
        usable(F.col("query")) & F.col("query_id").isNotNull()).distinct())
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    index = saved(index)
    places = index.select(*[F.col(c).alias(c) for c in ("dimension", "shard")]).distinct()
    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    asked = asked.withColumn("dimension", F.size("query")).withColumn(
        "block", F.pmod(F.hash("query_id"), F.lit(blocks)))
    left = index.select("*", block).groupBy("dimension", "shard", "block")
    right = asked.join(places, "dimension").groupBy("dimension", "shard", "block")

    def answer(shard: pa.Table, asked: pa.Table) -> pa.Table:
        ids, near, of = [], [], []
        if len(shard) and len(asked):
            shard = shard.sort_by("node")
            exact = np.array(shard["vector"].to_pylist())
            n, members = len(exact), shard["ids"].to_pylist()
            graph = np.full((n + 1, DEGREE), n)
            for i, row in enumerate(shard["neighbours"].to_pylist()):
                graph[i, :len(row)] = row
            points = np.vstack([exact, np.zeros((1, exact.shape[1]))]).astype(np.float32)
            wanted = np.array(asked["query"].to_pylist())
            names = asked["query_id"].to_pylist()
            for i in range(0, len(wanted), _BATCH):
                part = wanted[i:i + _BATCH]
                found, _ = beam_search(points, graph, shard["entry"][0].as_py(),
                                       part.astype(np.float32), max(SEARCH_BEAM, 2 * k))
                for name, query, nodes in zip(names[i:], part, found):
                    nodes = nodes[nodes < n]
                    scores = np.sqrt(((exact[nodes] - query) ** 2).sum(axis=1)).tolist()
                    hits = sorted((s, x) for s, node in zip(scores, nodes.tolist())
                                  for x in members[node] if x != name)[:k]
                    of += [name] * len(hits)
                    near += [s for s, _ in hits]
                    ids += [x for _, x in hits]
        return pa.table({"query_id": pa.array(of, pa.int64()), "vec_id": pa.array(ids, pa.int64()),
                         "score": pa.array(near, pa.float64())})

    hits = left.cogroup(right).applyInArrow(answer, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
