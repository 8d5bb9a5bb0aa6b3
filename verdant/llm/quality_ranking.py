"""Quality scores learned from preferences between pairs of documents (the Bradley-Terry model).

A good document should beat a bad one. The chance that it does is a logistic function of the difference of their
scores, and scores are linear in text measures, so learning is logistic regression on differences of measures. The
score that parts good from bad is the quantile that the share of bad documents names. All labelled documents count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.storage import stored
from verdant.llm.texts import text_slices
from verdant.llm.training import fold_is, with_id
from verdant.operators.numbering import gap_free_ids

# Characters that are counted for each text, per word.
_CLASSES = (b"#*$%&<>", b"|", b"!", b".,;:", b"0123456789", bytes(range(0x41, 0x5B)), b"\n", bytes(range(0x80, 0xC0)))
_WIDTH = 2 * (len(_CLASSES) + 3) + 4
# Documents are dealt into groups of about this size to be paired, with at least about so many of each label.
_GROUP_ROWS = 20_000
_GROUP_LABEL_ROWS = 100


def measures(part) -> np.ndarray:
    """A row of numbers for each text of a slice."""
    words, offsets = part.words(lower=True), part.offsets
    n = np.maximum(np.diff(words.rows), 1)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(sums[at])

    shares = []
    for chars in _CLASSES:
        table = np.zeros(256, dtype=np.uint8)
        table[list(chars)] = 1
        shares.append(per_text(table[part.data], offsets) / n)
    hashes = words.hashes()
    for back in (1, 2, 3):
        same = np.zeros(len(hashes), dtype=bool)
        same[back:] = hashes[back:] == hashes[:-back]
        shares.append(per_text(same, words.rows) / n)
    runs = hashes.copy()
    runs[:-2] = hashes[:-2] * np.uint64(3) ^ hashes[1:-1] * np.uint64(5) ^ hashes[2:] * np.uint64(7)
    distinct = np.array([len(np.unique(runs[a:b])) for a, b in zip(words.rows[:-1], words.rows[1:])])
    length = per_text(np.diff(np.append(words.starts, len(part.data))), words.rows) / n
    columns = [np.minimum(x, 1.0) for x in shares] + [np.sqrt(np.minimum(x, 1.0)) for x in shares] + [1 - distinct / n, np.log1p(length), np.log1p(n), 1 / n]
    return np.column_stack(columns)


def _matrix(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """What ``sums`` gives for the rows of ``x``, added up over all of them; each task returns one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(sums(_matrix(batch.column(0))) for batch in batches if len(batch))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["sums"])

    return np.sum([r.sums for r in rows.select("x").mapInArrow(run, "sums array<double>").collect()], axis=0)


def preference_pairs(labelled: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Differences ``x`` between a good and a bad document; every document of ``labelled`` is in a pair.

    Groups hold both labels: documents of a rare label take part in several.
    """
    groups = -(-sum(counts.values()) // _GROUP_ROWS)
    copies = {label: min(groups, -(-_GROUP_LABEL_ROWS * groups // n)) for label, n in counts.items()}
    times = F.when(F.col("label") == 1, copies[1]).otherwise(copies[0])
    dealt = labelled.withColumn("turn", F.explode(F.sequence(F.lit(0), times - 1)))
    dealt = dealt.select("label", "x", F.pmod(F.xxhash64("doc_id") + F.col("turn"), F.lit(groups)).alias("group"))

    def pair(table: pa.Table) -> pa.Table:
        label, x = table.column("label").to_numpy(), _matrix(table.column("x").combine_chunks())
        pick = np.random.default_rng(7)
        better, worse = (pick.permutation(np.flatnonzero(label == side)) for side in (1, 0))
        count = max(len(better), len(worse)) if len(better) and len(worse) else 0
        return pa.table({"x": pa.array(list(x[np.resize(better, count)] - x[np.resize(worse, count)]), pa.list_(pa.float64()))})

    return dealt.groupBy("group").applyInArrow(pair, "x array<double>")


def learn_preferences(pairs: DataFrame, spread: np.ndarray, decay: float = 1e-3) -> np.ndarray:
    """Weights under which good documents score above bad ones, by Newton's method; each step is one pass over the pairs."""
    weights, width = np.zeros(len(spread)), len(spread)
    for _ in range(25):

        def slopes(apart: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            apart = apart / spread
            chance = 1 / (1 + np.exp(-np.clip(apart @ weights, -30, 30)))
            bend = (apart * (chance * (1 - chance))[:, None]).T @ apart
            return np.concatenate([[len(apart)], apart.T @ (chance - 1), bend.ravel()])

        total = _total(pairs, slopes)
        slope = total[1 : width + 1] / total[0] + decay * weights
        step = np.linalg.solve(total[width + 1 :].reshape(width, width) / total[0] + decay * np.eye(width), slope)
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> DataFrame:
    """A ``score`` from 0 to 1 for each document; 0.5 and more means good.

    ``labels`` has doc_id and the label, 1 for good and 0 for bad; all labelled documents are learned from. Only the
    text counts. Null and empty texts are scored like texts without words. Without labels of both kinds nothing can be
    learned and every score is 0.5. Repeated rows score alike; an empty table gives no rows.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.last - part.first), pa.array(list(measures(part)))], names=["doc_id", "x"])

    # Texts are measured once, for learning and for scoring.
    measured = stored(docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, x array<double>"), "measures")
    known = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    labelled = stored(measured.join(known, "doc_id"), "labelled")
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    n, sums, squares = np.split(_total(labelled, lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)])), [1, 1 + _WIDTH])
    centre = sums / n
    spread = np.sqrt(np.maximum(squares / n - centre**2, 0)) + 1e-6
    weights = learn_preferences(stored(preference_pairs(labelled, counts), "pairs"), spread)

    def scored(rows: DataFrame, limit: float | None) -> DataFrame:
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raw = (_matrix(batch.column(1)) - centre) / spread @ weights if len(batch) else np.zeros(0)
                yield with_id(batch, score=pa.array(raw if limit is None else 1 / (1 + np.exp(-np.clip(raw - limit, -30, 30)))))

        return rows.select("doc_id", "x").mapInArrow(score, "doc_id long, score double")

    # Between the last score that the number of bad documents names and the next one.
    placed = gap_free_ids(scored(labelled, None), ["score", "doc_id"], "place")
    limit = placed.where(F.col("place").isin(counts[0], counts[0] + 1)).agg(F.avg("score")).first()[0]
    return scored(measured, limit)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents, learned from two thirds of the labelled ones; the rest can test the model."""
    kept_back = fold_is("doc_id", 3, 1)
    scored = score_quality(docs, labels.where(~kept_back))
    return scored.select("doc_id", kept_back.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
