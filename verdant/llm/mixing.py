"""Mixing sources to target weights by proportionate fair scheduling.

Each source's documents form blocks. Were all sources read at once, each at a speed in proportion to its weight, block
``k`` of a source with weight ``w`` would begin at time ``k / w`` and end at ``(k + 1) / w``. Every slot goes to the
block that ends first among those that would have begun by the end of the slot. At every point each source has then had
its share of the slots, less than one block more or less. When a source has no blocks left, the others share its slots
by their weights.

The schedule needs a step for every block, in order. So blocks grow with the corpus, and there are never more than a
fixed number.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.storage import stored

_MOST_BLOCKS = 1_000_000
_SHARD_ROWS = 50_000


def fair_schedule(weights: Mapping[str, float], blocks: Mapping[str, int]) -> list[str]:
    """The source of every slot, until all blocks have one."""
    live = sorted(s for s in blocks if blocks[s])
    over = [(blocks[s] / weights[s], s) for s in live]
    heapq.heapify(over)
    coming = [(0.0, s, 0) for s in live]
    ready: list[tuple[float, str, int]] = []
    total, time, out = sum(weights[s] for s in live), 0.0, []
    for _ in range(sum(blocks[s] for s in live)):
        # The time at which sources read at once would be a block further; those that end on the way leave the rest theirs.
        left = 1.0
        while over and total > 0 and (over[0][0] - time) * total <= left:
            end, s = heapq.heappop(over)
            left -= (end - time) * total
            time = end
            # A new sum for the last sources keeps what rounding took from many others out of theirs.
            total = total - weights[s] if len(over) > 50 else sum(weights[x] for _, x in over)
        if over:
            time += left / total
        while coming and (coming[0][0] < time * (1 - 1e-12) or not ready):
            _, s, k = heapq.heappop(coming)
            heapq.heappush(ready, ((k + 1) / weights[s], s, k))
        _, s, k = heapq.heappop(ready)
        out.append(s)
        if k + 1 < blocks[s]:
            heapq.heappush(coming, ((k + 1) / weights[s], s, k + 1))
    return out


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 2.0, block_rows: int = 16, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Place every document in a mix of the sources: ``source``, ``block``, ``slot`` and ``place`` in the slot.

    Read by slot and place, any stretch of the mix holds the sources by their target ``weights``, to within a block
    each, for as long as they last. A block has ``block_rows`` documents, or as many more as keep the blocks of all sources
    to about a million. Without weights, a source's weight is its number of documents to the power 1 / ``temperature``.
    Within a source the order is random but repeatable.

    No document is dropped or repeated. Null sources are one source, named ''. A source that ``weights`` leaves out
    gets the smallest weight given. Weights must be above 0. Repeated rows and rows without an id are placed each for
    itself; an empty table gives no rows. Sources are taken to be few enough for a list of them.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    shards = max(1, -(-rows.count() // _SHARD_ROWS))
    # A source's documents are numbered in shards, so that a large source is no single group.
    dealt = rows.withColumn("order", F.xxhash64("id", F.lit(17))).withColumn("shard", F.pmod("order", F.lit(shards)))
    numbered = stored(dealt.withColumn("n", F.row_number().over(Window.partitionBy("source", "shard").orderBy("order", "id")) - 1), "mix")
    counts = numbered.groupBy("source", "shard").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("source", "shard", F.coalesce(before, F.lit(0)).alias("before"))
    sizes = {r.source: r.n for r in counts.groupBy("source").agg(F.sum("rows").alias("n")).collect()}
    if weights is None:
        weights = {s: n ** (1 / temperature) for s, n in sizes.items()}
    weights = {s: weights.get(s, min(weights.values())) for s in sizes}
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be above 0")
    block_rows = max(block_rows, -(-sum(sizes.values()) // _MOST_BLOCKS))
    order = fair_schedule(weights, {s: -(-n // block_rows) for s, n in sizes.items()})
    counts_so_far, block = dict.fromkeys(sizes, 0), []
    for s in order:
        block.append(counts_so_far[s])
        counts_so_far[s] += 1
    columns = {"source": pa.array(order, pa.string()), "block": pa.array(block, pa.int64()), "slot": pa.array(range(len(order)), pa.int64())}
    slots = docs.sparkSession.createDataFrame(pa.table(columns))
    row = F.col("before") + F.col("n")
    return (
        numbered.join(offsets, ["source", "shard"])
        .withColumn("block", F.floor(row / block_rows))
        .withColumn("place", row % block_rows)
        .join(slots, ["source", "block"])
        .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "block", "slot", "place")
    )
