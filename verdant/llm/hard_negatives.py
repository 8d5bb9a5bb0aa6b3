"""Mining hard negatives with Fagin's threshold algorithm.

Vectors are dealt into shards. A shard keeps one list of its rows for every dimension, sorted by that component. An
anchor reads each list from the end where its own component makes products large. Rows that come up are scored in full,
and the products of the last components read add up to a bound that no unread row can exceed. A search is over once the
bound lies strictly below the last score wanted, so that ties are still decided by id, or below the window of scores.

The anchors of a block read side by side, and what one has come across is scored for all of them. Components are whole
numbers, so all scores are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.storage import stored
from verdant.llm.vector_copies import SOUND

_SHARD_ROWS = 32_768
_BLOCK = 128
_PART_ANCHORS = 8192
_FIRST_READ = 64


def exact_type(points: np.ndarray, targets: np.ndarray) -> type:
    """The fastest type of number in which all inner products are exact."""
    most = points.shape[1] * float(np.abs(points).max(initial=0)) * float(np.abs(targets).max(initial=0))
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def best_in_windows(points: np.ndarray, lists: np.ndarray, targets: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window the first ``k`` rows by score, then by row number, with their scores.

    A window is (target, lowest score, highest score). ``lists`` has, in each column, the rows sorted by that component
    of ``points``; ``allowed`` says for each target which rows count.
    """
    kind = exact_type(points, targets)
    points, targets = points.astype(kind), targets.astype(kind)
    n, every = len(points), np.arange(points.shape[1])
    unread = np.ones(n, dtype=bool)
    none = np.zeros(0, dtype=np.int64)
    best, going, depth = [(none, none)] * len(windows), range(len(windows)), 0
    while going and unread.any():
        upto = min(n, max(_FIRST_READ, 4 * depth))
        met = np.zeros(n, dtype=bool)
        met[lists[depth:upto]] = True
        met[lists[n - upto : n - depth]] = True
        rows = np.flatnonzero(met & unread)
        unread[rows] = False
        scores = (targets @ points[rows].T).astype(np.int64)
        ends = np.where(targets > 0, points[lists[n - upto], every], points[lists[upto - 1], every])
        bounds = (targets * ends).astype(np.int64 if kind is np.int64 else np.float64).sum(axis=1)
        left = []
        for w in going:
            t, low, high = windows[w]
            fit = np.flatnonzero((scores[t] >= low) & (scores[t] <= high) & allowed[t, rows])
            found, score = np.concatenate([best[w][0], rows[fit]]), np.concatenate([best[w][1], scores[t, fit]])
            if len(found) > k:
                last = np.partition(score, len(score) - k)[len(score) - k]
                found, score = found[score >= last], score[score >= last]
            order = np.lexsort((found, -score))[:k]
            best[w] = found[order], score[order]
            if bounds[t] >= low and (len(order) < k or bounds[t] >= best[w][1][-1]):
                left.append(w)
        going, depth = left, upto
    return best


def _search(rows: DataFrame, anchors: DataFrame, find: Callable[..., list[tuple]], schema: str) -> DataFrame:
    """Run ``find`` on every shard with all anchors of a part, block by block.

    Shards and parts are of limited size, and a task holds one of each at a time, however many blocks there are.
    """
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = pa.schema([(name, pa.int64()) for name in names])
    block = _BLOCK

    def run(table: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [kinds.empty_table()]
        if len(table) and len(anchors):
            table = table.sort_by("id")
            ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
            points = pc.list_flatten(table.column("v")).to_numpy().reshape(len(ids), -1)
            lists = np.argsort(points, axis=0, kind="stable").astype(np.int32)
            for at in range(0, len(anchors), block):
                some = anchors.slice(at, block).to_pylist()
                found = find(points, lists, ids, labels, some, np.array([a["v"] for a in some], dtype=np.int64))
                out.append(pa.table([pa.array([f[i] for f in found], pa.int64()) for i in range(len(names))], schema=kinds))
        return pa.concat_tables(out)

    pair = ("size", "shard", "part")
    return rows.groupBy(*pair).cogroup(anchors.groupBy(*pair)).applyInArrow(run, schema)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Rows of other labels that score high for an anchor, but clearly lower than its positives.

    Components count as whole numbers, ``scale`` times their size rounded down. A row's score is its inner product with
    the anchor; higher scores come first, then smaller ids. ``is_anchor`` is a condition on ``vectors``. An anchor's
    positives are its first ``positives`` other rows of the same label. For each, the first ``negatives`` rows of other
    labels are returned whose score lies between the two ``percent`` of the positive's: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id`` and both scores. There are fewer where not enough rows qualify, and none for a
    positive with a negative score.

    Rows without an id or label, null vectors and those with null or non-finite components take no part. Only vectors of one length
    are compared. Ids are integers and not repeated, scores must fit 64 bits. Other columns are ignored. An empty table
    gives no rows.
    """
    whole = F.expr(f"transform(v, x -> cast(floor({scale} * x) as long))")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.where(f"id is not null and label is not null and {SOUND.format(v='v')}").withColumn("v", whole).withColumn("size", F.size("v")).where("size > 0")
    # Labels only have to be told apart.
    rows = stored(rows.withColumn("label", F.xxhash64("label")), "vectors")
    shards = max(1, -(-rows.count() // _SHARD_ROWS))

    anchors = stored(rows.where("anchor").select("id", "label", "v", "size"), "anchors")
    parts = max(1, -(-anchors.count() // _PART_ANCHORS))

    def dealt(df: DataFrame, into: str, count: int, across: str, copies: int) -> DataFrame:
        """Rows in ``count`` groups by their id, each once for every group of the other side."""
        group = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        return df.withColumn(into, group).withColumn(across, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    index = dealt(rows.select("id", "label", "v", "size"), "shard", shards, "part", parts)

    def find_positives(points, lists, ids, labels, anchors, targets) -> list[tuple]:
        allowed = np.stack([(labels == a["label"]) & (ids != a["id"]) for a in anchors])
        lowest, highest = np.iinfo(np.int64).min, np.iinfo(np.int64).max
        best = best_in_windows(points, lists, targets, allowed, [(t, lowest, highest) for t in range(len(anchors))], positives)
        return [(a["id"], i, s) for a, (found, scores) in zip(anchors, best) for i, s in zip(ids[found].tolist(), scores.tolist())]

    def first(found: DataFrame, k: int, by: list[str], score: str, other: str) -> DataFrame:
        place = Window.partitionBy(*by).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)

    near = _search(index, dealt(anchors, "part", parts, "shard", shards), find_positives, "id long, positive long, score long")
    near = first(near, positives, ["id"], "score", "positive")
    near = stored(near.groupBy("id").agg(F.collect_list(F.struct("positive", "score")).alias("positives")), "positives")

    def find_negatives(points, lists, ids, labels, anchors, targets) -> list[tuple]:
        allowed = np.stack([labels != a["label"] for a in anchors])
        wanted = [(t, p["positive"], p["score"]) for t, a in enumerate(anchors) for p in a["positives"]]
        windows = [(t, -(-percent[0] * s // 100), percent[1] * s // 100) for t, _, s in wanted]
        open_windows = [i for i, (_, low, high) in enumerate(windows) if low <= high]
        best = best_in_windows(points, lists, targets, allowed, [windows[i] for i in open_windows], negatives)
        out = []
        for i, (found, scores) in zip(open_windows, best):
            t, positive, score = wanted[i]
            out += [(anchors[t]["id"], positive, n, score, s) for n, s in zip(ids[found].tolist(), scores.tolist())]
        return out

    found = _search(index, dealt(anchors.join(near, "id"), "part", parts, "shard", shards), find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
