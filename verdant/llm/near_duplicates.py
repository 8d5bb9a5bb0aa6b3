"""Joining documents whose word shingles overlap, by parity sketches.

A document is the set of its shingles. Each shingle flips one bit of a sketch, so the bits in which two sketches
differ are at most the shingles in which the sets differ. Sets that are similar enough, of sizes in one band, differ
in at most ``d`` shingles. Cut into ``d + 1`` blocks, their sketches must then agree in at least one block, and the
documents meet under that block's key. Documents that meet, directly or through others, are compared in groups:
sketches first, then the sets themselves. Blocks with very few shingles make documents meet that share a common phrase
and nothing else, so each of their keys is a group of its own. Large groups are dealt out in pairs of chunks.

Copies with equal sets are represented by the smallest id from the start, so thousands of copies cost no more than
their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.components import smallest_reachable
from verdant.llm.storage import stored
from verdant.llm.texts import mix, shingle_sets, text_slices

_BAND_RATIO = 1.5
_FEW_BLOCKS = 24
_FEW_SHINGLES = 2
_CHUNK = 512


def _bands(largest: int) -> np.ndarray:
    """First set size of each band."""
    firsts = [1]
    while firsts[-1] <= largest:
        firsts.append(max(firsts[-1] + 1, int(np.ceil(firsts[-1] * _BAND_RATIO))))
    return np.array(firsts)


_BANDS = _bands(1 << 40)


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set meets every set that is similar enough.

    An empty block says nothing. Sets that agree in empty blocks only differ by exactly one shingle in nearly every
    other block, so a set with an empty block among few also gets the keys of its blocks without any one shingle.

    Keys of blocks with few shingles are odd: sets without anything else in common may share them.
    """
    n = len(shingles)
    band = int(np.searchsorted(_BANDS, n, "right")) - 1
    strong, weak = [], []
    for b in (band, band + 1):
        if b > band and 100 * n < percent * _BANDS[b]:
            continue
        blocks = (100 - percent) * 2 * (int(_BANDS[b + 1]) - 1) // (100 + percent) + 1
        block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)  # rises with the sorted shingles
        starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        parity = np.bitwise_xor.reduceat(shingles, starts)
        place = mix(block[starts] + np.uint64(b << 40))
        sizes = np.diff(np.append(starts, n))
        strong.append(mix(parity ^ place)[sizes > _FEW_SHINGLES])
        weak.append(mix(parity ^ place)[sizes <= _FEW_SHINGLES])
        if len(starts) < blocks <= _FEW_BLOCKS:
            of = np.repeat(np.arange(len(starts)), sizes)
            weak.append(mix(parity[sizes > 1] ^ place[sizes > 1] ^ np.uint64(b + 1)))
            weak.append(mix((parity[of] ^ shingles ^ place[of] ^ np.uint64(b + 1))[sizes[of] > 2]))
    one = np.uint64(1)
    return np.unique(np.concatenate([np.concatenate(strong) & ~one, np.concatenate(weak) | one]))


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Parity sketches of one width, wide enough for the middle of the sets."""
    width = 64 * int(np.clip(np.median([len(s) for s in sets]) // 16, 8, 256))
    out = np.zeros((len(sets), width), dtype=bool)
    for row, s in zip(out, sets):
        row[:] = np.bincount((s % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(out, axis=1).view(np.uint64)


def link_group(ids: list[int], sets: list[np.ndarray], chunks: list[int], percent: int) -> list[tuple[int, int]]:
    """Join the ids of a group that links connect to the smallest such id.

    With two chunks in the group only pairs across them are compared; other groups compare the rest.
    """
    order = sorted(range(len(ids)), key=lambda i: ids[i])
    ids, sets, side = [ids[i] for i in order], [sets[i] for i in order], np.array([chunks[i] for i in order])
    sizes, sketches, root = np.array([len(s) for s in sets]), _sketches(sets), np.arange(len(ids))
    across = len(np.unique(side)) > 1
    for i in range(len(ids) - 1):
        small, large = np.minimum(sizes[i], sizes[i + 1 :]), np.maximum(sizes[i], sizes[i + 1 :])
        near = (root[i + 1 :] != root[i]) & (100 * small >= percent * large)
        if across:
            near &= side[i + 1 :] != side[i]
        near = np.flatnonzero(near) + i + 1
        if not len(near):
            continue
        apart = np.bitwise_count(sketches[near] ^ sketches[i]).sum(axis=1)
        for j in near[(100 + percent) * apart.astype(np.int64) <= (100 - percent) * (sizes[near] + sizes[i])]:
            if root[j] != root[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    low, high = sorted((root[i], root[j]))
                    root[root == high] = low
    return [(ids[i], ids[r]) for i, r in enumerate(root) if i != r]


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Connected groups of documents whose shingle sets have a Jaccard similarity of ``percent`` hundredths or more.

    One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id that links reach. A-Z and a-z
    are the same. A document with fewer than ``width`` words has one shingle, all its words; one without words, or
    a null text, has none and is linked with nothing. Ids are integers and not repeated; other columns are ignored.
    An empty table gives no rows. ``percent`` lies between 70 and 100.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100")
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                sets = shingle_sets(part.words(lower=True), width)
                keys = [block_keys(s, percent) if len(s) else s for s in sets]
                ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
                whole = [int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, part.last - part.first),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets], pa.int64()),
                        pa.array(whole, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([k.view(np.int64) for k in keys]))),
                    ],
                    names=["doc", "n", "total", "parity", "keys"],
                )

    described = stored(docs.mapInArrow(describe, "doc long, n long, total long, parity long, keys array<long>"), "shingles")
    same = ["n", "total", "parity"]
    copies = described.where("n > 0").groupBy(*same).agg(F.min("doc").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    copies = stored(copies, "copies")
    # The tables joined here grow with the input, so none of them is ever broadcast.
    copies = copies.hint("merge")
    repeats = stored(described.select("doc", *same).join(copies, same).select("doc", "first").where("doc > first"), "repeats").hint("merge")
    # Dealt out by key once: both the smallest document under a key and those that meet it come from the same exchange.
    met = described.select("doc", F.explode("keys").alias("key")).repartition("key")
    smallest = met.groupBy("key").agg(F.min("doc").alias("other"), F.count("*").alias("n")).where("n > 1").drop("n")
    odd = F.when(F.col("key") % 2 != 0, F.col("key")).alias("key")
    meetings = stored(met.join(smallest.hint("merge"), "key").select("doc", "other", odd).where("key is not null or doc > other").distinct(), "meetings")

    def of_sets(df: DataFrame, *ends: str) -> DataFrame:
        """A copy's meetings are those of its set."""
        for end in ends:
            df = df.join(repeats.withColumnRenamed("doc", end), end, "left").withColumn(end, F.coalesce("first", end)).drop("first")
        return df.distinct()

    groups = smallest_reachable(of_sets(meetings.where("key is null").select("doc", "other"), "doc", "other"), "doc", "other")
    # Under an odd key, only documents of different groups are still to be compared.
    by_key = of_sets(meetings.where("key is not null").select("doc", "key"), "doc").withColumnRenamed("doc", "node").join(groups.hint("merge"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    unsettled = by_key.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b").select("key")
    more = by_key.join(unsettled, "key").select("node", F.col("key").alias("root"))
    links = stored(_links(docs, groups.unionByName(more), width, percent), "links")
    reached = smallest_reachable(links, "doc", "other")

    first = F.coalesce("first", "doc")
    return (
        described.select("doc", *same)
        .join(copies, same, "left")
        .select("doc", "n", first.alias("first"))
        .join(reached.select(F.col("node").alias("first"), "root"), "first", "left")
        .select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("root", "first").alias("component_id"))
    )


def _links(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the documents of each group and return links that connect what belongs together."""
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / _CHUNK).cast("int").alias("chunks"))
    placed = groups.join(sizes, "root").withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    # Each chunk is compared in itself, as (chunk, chunk), and with every other chunk, as (lower, higher).
    pairs = F.expr("transform(sequence(0, chunks - 1), x -> struct(least(x, chunk) as low, greatest(x, chunk) as high))")
    dealt = placed.select(F.col("node").alias("doc"), "root", "chunk", F.explode(pairs).alias("pair")).select("doc", "root", "chunk", "pair.low", "pair.high")
    task = ["root", "low", "high"]
    members = docs.join(dealt.hint("merge"), "doc").select("doc", "text", "chunk", *task)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, sets, chunks = None, [], [], []

        def links() -> pa.RecordBatch:
            found = link_group(ids, sets, chunks, percent) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["doc", "other"])

        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in task)))
            names, sides = batch.column("doc").to_pylist(), batch.column("chunk").to_pylist()
            for part in text_slices(batch.column("text")):
                for i, s in enumerate(shingle_sets(part.words(lower=True), width), part.first):
                    if keys[i] != now:
                        yield links()
                        now, ids, sets, chunks = keys[i], [], [], []
                    ids.append(names[i])
                    sets.append(s)
                    chunks.append(sides[i])
        yield links()

    return members.repartition(*task).sortWithinPartitions(*task).mapInArrow(compare, "doc long, other long")
