"""Approximate nearest neighbours by beam search in robustly pruned graphs.

Vectors are dealt into shards, each with a directed graph. A vector's out-neighbours come from a greedy search for it;
going from near to far, a neighbour is kept only if no kept one lies much closer to it than the vector itself, which
leaves edges in all directions. A query walks each shard's graph from a few fixed starts and always expands the best
vectors in its beam. Searches of many queries go on side by side as array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.storage import stored

_DEGREE = 40
_BEAM = 64
_SLACK = 1.3
_STARTS = 8
_EXPAND = 4
_BLOCK = 512


def beam_search(points: np.ndarray, graph: np.ndarray, targets: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best points found for each target, by inner product, and these products; -1 where there are fewer."""
    n, count, degree = len(points), len(targets), graph.shape[1]
    rows = np.arange(count)[:, None]
    seen, owner = np.zeros((count, n), dtype=bool), np.zeros((count, n), dtype=np.int16)
    starts = np.unique(np.linspace(0, n - 1, _STARTS).astype(int))
    ids = np.full((count, beam), -1)
    near = np.full((count, beam), -np.inf, dtype=np.float32)
    done = np.ones((count, beam), dtype=bool)
    ids[:, : len(starts)], near[:, : len(starts)], done[:, : len(starts)] = starts, targets @ points[starts].T, False
    seen[:, starts] = True
    while not done.all():
        open_near = np.where(done, -np.inf, near)
        pick = np.argpartition(-open_near, _EXPAND, axis=1)[:, :_EXPAND]
        chosen = np.where(open_near[rows, pick] > -np.inf, ids[rows, pick], -1)
        done[rows, pick] = True
        found = np.where(chosen[:, :, None] >= 0, graph[chosen], -1).reshape(count, _EXPAND * degree)
        r, c = np.nonzero(found >= 0)
        v = found[r, c]
        new = ~seen[r, v]
        r, c, v = r[new], c[new], v[new]
        owner[r, v] = c
        once = owner[r, v] == c  # a point met twice in one step counts once
        r, c, v = r[once], c[once], v[once]
        seen[r, v] = True
        products = np.full(found.shape, -np.inf, dtype=np.float32)
        products[r, c] = np.einsum("ij,ij->i", points[v], targets[r])
        ids, near = np.hstack([ids, found]), np.hstack([near, products])
        done = np.hstack([done, ~np.isfinite(products)])
        best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
        ids, near, done = ids[rows, best], near[rows, best], done[rows, best]
    order = np.argsort(-near, axis=1, kind="stable")
    return np.where(np.isfinite(near), ids, -1)[rows, order], near[rows, order]


def prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Choose diverse out-neighbours for the points ``of`` from their candidates (-1: none)."""
    out = np.full((len(of), _DEGREE), -1)
    for a in range(0, len(of), 256):
        p, c = of[a : a + 256], np.sort(candidates[a : a + 256], axis=1)
        rows = np.arange(len(p))
        alive = (c >= 0) & (c != p[:, None])
        alive[:, 1:] &= c[:, 1:] != c[:, :-1]
        vectors = points[c]
        apart = np.where(alive, 1 - np.einsum("ikd,id->ik", vectors, points[p]), np.inf)
        order = np.argsort(apart, axis=1)
        c, apart, alive, vectors = (x[rows[:, None], order] for x in (c, apart, alive, vectors))
        between = 1 - vectors @ vectors.transpose(0, 2, 1)
        for k in range(_DEGREE):
            first = alive.argmax(axis=1)
            some = alive[rows, first]
            if not some.any():
                break
            out[a : a + 256, k] = np.where(some, c[rows, first], -1)
            alive &= ~((_SLACK * between[rows, first] <= apart) & some[:, None])
            alive[rows, first] = False
    return out


def build_graph(points: np.ndarray) -> np.ndarray:
    """Out-neighbours of each point; points are unit vectors in random order."""
    n = len(points)
    graph = np.full((n, _DEGREE), -1)
    first = min(n, 4 * _DEGREE)
    graph[:first] = prune(points, np.arange(first), np.tile(np.arange(first), (first, 1)))
    batches, size = [], first
    while size < n:
        batches.append(np.arange(size, min(n, size + min(size, _BLOCK))))
        size = batches[-1][-1] + 1
    for batch in batches + [np.arange(a, min(n, a + _BLOCK)) for a in range(0, n, _BLOCK)]:
        found, _ = beam_search(points, graph, points[batch], _BEAM)
        graph[batch] = prune(points, batch, np.hstack([found, graph[batch]]))
        source, target = np.repeat(batch, _DEGREE), graph[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        to, begins, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(begins, counts)
        back = np.full((len(to), int(counts.max(initial=0))), -1)
        back[np.repeat(np.arange(len(to)), counts), place] = source
        graph[to] = prune(points, to, np.hstack([graph[to], back]))
    return graph


def on_sphere(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with one more component, whose products with (query, 0) rank as the vectors' own."""
    scaled = vectors / np.linalg.norm(vectors, axis=1).max()
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    return np.column_stack([scaled, rest]).astype(np.float32)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 8192, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product: query_id, rank from 1, id and score.

    Both tables have ids and vectors of one length; a query's own id is no candidate. Scores are exact, in double
    precision; equal ones go to the smaller id. Vectors that are null, zero or hold null or non-finite components take
    no part, as queries or candidates. Equal vectors share a place in the graph, which lists as many of their smallest
    ids as a result can hold. Fewer candidates than ``k`` are all returned; empty tables give no rows.

    A shard holds vectors of similar length only, as a few very long ones would leave all others too close to tell
    apart. The work grows with the number of queries times that of shards: larger shards mean fewer but longer searches.
    """
    number = "x -> x is null or isnan(x) or abs(x) = double('infinity')"
    sound = F.expr(f"v is not null and not exists(v, {number}) and exists(v, x -> x != 0)")

    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(sound)

    everything = usable(vectors).withColumn("key", F.xxhash64("v"))
    same = Window.partitionBy("key", "v").orderBy("id")
    distinct = stored(everything.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).groupBy("key", "v").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    # Powers of two nearest to the vectors' lengths; squares that leave the range of numbers go to the outermost.
    band = F.expr("cast(least(greatest(round(log2(aggregate(v, 0D, (s, x) -> s + x * x)) / 2), -600), 600) as int)").alias("band")
    bands, shards = [], 0
    for row in distinct.groupBy(band).count().orderBy("band").collect():
        parts = -(-row["count"] // shard_rows)
        bands.append((row.band, shards, parts))
        shards += parts
    bands = F.broadcast(vectors.sparkSession.createDataFrame(bands, "band int, first int, parts int"))

    def index(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        points = np.array(table.column("v").to_pylist())
        graph = build_graph(on_sphere(points))
        return pa.table({"shard": table.column("shard")[:1], "points": [points.tobytes()], "graph": [graph.astype(np.int32).tobytes()], "ids": pa.array([table.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64())))})

    shard = (F.col("first") + F.pmod("key", "parts")).cast("int").alias("shard")
    indexed = stored(distinct.select("*", band).join(bands, "band").select(shard, "key", "v", "ids").groupBy("shard").applyInArrow(index, "shard int, points binary, graph binary, ids array<array<long>>"), "graphs")
    asked = usable(queries)
    blocks = max(1, -(-asked.count() // _BLOCK))
    asked = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "v")).alias("queries"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(shards, 1) - 1)))).repartition("shard", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                asking = batch.column("queries")[row].as_py()
                names, targets = np.array([q["id"] for q in asking]), np.array([q["v"] for q in asking])
                points = np.frombuffer(batch.column("points")[row].as_py()).reshape(-1, targets.shape[1])
                graph = np.frombuffer(batch.column("graph")[row].as_py(), dtype=np.int32).reshape(-1, _DEGREE)
                ids = batch.column("ids")[row].as_py()
                unit = targets / np.linalg.norm(targets, axis=1, keepdims=True)
                found, _ = beam_search(on_sphere(points), graph, np.column_stack([unit, np.zeros(len(unit))]).astype(np.float32), max(_BEAM, 2 * k))
                out = []
                for name, target, near in zip(names.tolist(), targets, found):
                    near = near[near >= 0]
                    scores = (points[near] * target).sum(axis=1)
                    best = sorted((-s, i) for s, p in zip(scores.tolist(), near.tolist()) for i in ids[p] if i != name)[:k]
                    out += [(name, i, -s) for s, i in best]
                columns = list(zip(*out)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], names=["query_id", id_col, "score"])

    found = asked.join(indexed, "shard").select("queries", "points", "graph", "ids").mapInArrow(search, f"query_id long, `{id_col}` long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
