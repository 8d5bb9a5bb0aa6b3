"""Near-equal vectors, found by sorted passes over random projections.

In every pass the vectors of a label are put in order of a fresh hash: the signs of their products with random
directions, one bit after the other. Vectors that point nearly the same way agree in most bits, so they tend to begin
alike and to stand near each other; each is compared with a bounded number of those that follow it. What one pass
separates early another keeps together, and links of all passes are united.

A pass needs no pairs of earlier ones: every vector carries its places in all orders, so a pair that was within reach
of each other before is known to be counted. Tasks therefore return one row for a vector, not one for a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.components import smallest_reachable
from verdant.llm.storage import stored
from verdant.operators.numbering import gap_free_ids

_HASH_BITS = 62
_BLOCK = 2048
_TOGETHER = 5  # passes whose copies of the vectors are on disk at one time

SOUND = "{v} is not null and not exists({v}, x -> x is null or isnan(x) or abs(x) = double('infinity'))"


def projection_hashes(vectors: np.ndarray, passes: int) -> np.ndarray:
    """A column for each pass: the signs of random projections, the first one in the highest bit."""
    directions = np.random.default_rng(31).standard_normal((vectors.shape[1], passes * _HASH_BITS))
    signs = (vectors @ directions > 0).reshape(len(vectors), passes, _HASH_BITS)
    return signs @ (1 << np.arange(_HASH_BITS - 1, -1, -1, dtype=np.int64))


def smallest_linked(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows the first row that links reach."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_equal_vectors(
    vectors: DataFrame, least: float = 0.98, passes: int = 10, reach: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Groups of vectors of one label whose cosine is ``least`` or more.

    One row per vector: its id, ``n_links`` (other vectors linked with it), ``component_id`` (the smallest id that
    links reach, its own included) and ``kept``, true for the first of each group. A pass compares every vector with the
    ``reach`` before and after it in the pass's order; more passes or a longer reach find more of the pairs in very large
    tables. No pair below ``least`` is ever linked. Cosines are computed in double precision.

    Exact copies count as links, but are compared as one. Vectors without a label, null or zero ones, and those with null
    or non-finite components are linked with nothing. Ids are integers and not repeated; rows without an id are left
    out. Other columns are ignored. An empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v")).where("id is not null")
    sound = F.expr(f"label is not null and {SOUND.format(v='v')} and exists(v, x -> x != 0)")
    # Copies agree in their hash, and so does the vector that stands for them.
    copied = ["label", "v"]
    distinct = stored(rows.where(sound).groupBy(*copied).agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")

    def hashes(batch: pa.Array) -> pa.Array:
        found = np.zeros((0, passes), dtype=np.int64)
        if len(batch):
            found = np.empty((len(batch), passes), dtype=np.int64)
            sizes = np.diff(batch.offsets.to_numpy())
            values = batch.flatten().to_numpy()
            for size in np.unique(sizes):
                of = np.flatnonzero(sizes == size)
                at = (batch.offsets.to_numpy()[of] - batch.offsets[0].as_py())[:, None] + np.arange(size)
                part = values[at]
                found[of] = projection_hashes(part / np.abs(part).max(axis=1, keepdims=True), passes)
        return pa.FixedSizeListArray.from_arrays(found.ravel(), passes).cast(pa.list_(pa.int64()))

    hashed = distinct.select("node", "label", F.size("v").alias("size"), F.arrow_udf(hashes, "array<long>")("v").alias("hashes"))
    orders = gap_free_ids(hashed.select("node", "label", "size", F.posexplode("hashes").alias("pass", "hash")), ["pass", "label", "size", "hash", "node"], "place")
    places = orders.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("pass", "place"))).alias("places"))
    placed = stored(distinct.join(places, "node").select("node", "label", "copies", "v", F.expr("transform(places, p -> p.place)").alias("places")), "places")

    def compare(block: pa.Table) -> pa.Table:
        nth = block.column("pass")[0].as_py()
        places = np.array(block.column("places").to_pylist())
        order = np.argsort(places[:, nth])
        block, places = block.take(pa.array(order)), places[order]
        sizes = np.array([len(v) for v in block.column("v").to_pylist()])
        label, copies, home = (np.asarray(block.column(c).to_pylist()) for c in ("label", "copies", "home"))
        left, right = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for size in np.unique(sizes):
            of = np.flatnonzero(sizes == size)
            x = np.array(block.column("v").take(pa.array(of)).to_pylist())
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            i, j = np.nonzero(np.triu(x @ x.T >= least, 1))
            within = places[of[j], nth] - places[of[i], nth] <= reach
            i, j = i[within], j[within]
            left.append(of[i])
            right.append(of[j])
        left, right = np.concatenate(left), np.concatenate(right)
        # The later vector's own block counts the pair, unless an earlier pass has.
        before = (np.abs(places[left, :nth] - places[right, :nth]) <= reach).any(axis=1)
        new = ~before & home[right] & (label[left] == label[right])
        left, right = left[new], right[new]
        links = np.bincount(left, copies[right], len(label)) + np.bincount(right, copies[left], len(label))
        nodes = np.asarray(block.column("node"))
        roots = nodes[smallest_linked(len(nodes), left, right)]
        some = links > 0
        return pa.table({"node": nodes[some], "links": links[some].astype(np.int64), "root": roots[some]})

    found = None
    for first in range(0, passes, _TOGETHER):
        numbers = F.array(*(F.lit(n) for n in range(first, min(passes, first + _TOGETHER))))
        at = F.col("places")[F.col("pass")]
        # A vector also goes to the next block, if that begins within its reach.
        blocks = F.array_distinct(F.array(F.floor(at / _BLOCK), F.floor((at + reach) / _BLOCK)))
        dealt = placed.select("*", F.explode(numbers).alias("pass")).select("*", F.explode(blocks).alias("block")).withColumn("home", F.col("block") == F.floor(at / _BLOCK))
        links = stored(dealt.groupBy("pass", "block").applyInArrow(compare, "node long, links long, root long"), "links")
        found = links if found is None else found.unionByName(links)

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = smallest_reachable(found, "node", "root").withColumnRenamed("root", "reached")
    groups = distinct.join(counts, "node", "left").join(roots, "node", "left")
    groups = groups.select(*copied, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("reached", "node").alias("component_id"))
    joined = rows.join(groups.where("n_links > 0").hint("merge"), copied, "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
