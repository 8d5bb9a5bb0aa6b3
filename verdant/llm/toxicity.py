"""Toxicity scores from a factorization machine over hashed terms.

Every term has a weight and a short vector; two terms in one text add the product of their vectors to its score. So
an insult can count for more beside the mention of a group, or for less in a long text, which weights alone can't
express. Terms are hashed to 64 bits. Those are kept whose presence tells toxic from clean documents in the labelled
sample, alone or together with another term, so the many chance words of a long text add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.texts import IN_TERM, lower_terms, text_slices
from verdant.llm.training import fold_is, labelled_sample, with_id

_FACTORS = 8
_BEGINNINGS = (5, 7)  # bytes
_MOST_TERMS = 1000
_TELLING = 24  # the chi-square statistic that a term needs, among so many candidates
_PAIRED_TERMS = 1000  # the most frequent terms, which are also looked at in pairs
_MOST_PAIRS = 500
_TELLING_PAIR = 48  # what a pair's statistic must exceed that of its terms by, among far more candidates
_LENGTHS = 24  # a text's length takes part as one of these terms, by its power of two

_LENGTH_INPUT = 0.2  # small, so that length can shift what terms say but says little itself


def text_terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of a text column: hashes of all terms, and where each text's terms begin and end.

    Terms are the words and, for long ones, their beginnings, under which the forms of a word meet.
    """
    for part in text_slices(lower_terms(column)):
        words = part.words(within=IN_TERM)
        terms = [words.hashes()]
        for k in _BEGINNINGS:
            begins = words.hashes(words.starts, np.minimum(words.starts + k, words.ends)) ^ np.uint64(k)
            terms.append(np.where(words.ends - words.starts > k, begins, np.uint64(0)))
        yield np.column_stack(terms).ravel(), words.rows * len(terms)


@dataclass
class FactorizationMachine:
    terms: np.ndarray  # sorted hashes
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def inputs(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """One row per text: how often each kept term occurs (as 1 + log), then its length."""
        n, width = len(rows) - 1, len(self.terms)
        place = np.minimum(np.searchsorted(self.terms, hashes), max(width - 1, 0))
        hit = np.flatnonzero(self.terms[place] == hashes) if width else np.zeros(0, dtype=np.int64)
        text = np.searchsorted(rows, hit, "right") - 1
        counts = np.bincount(text * width + place[hit], minlength=n * width).reshape(n, width) if width else np.zeros((n, 0))
        length = np.zeros((n, _LENGTHS))
        length[np.arange(n), np.minimum(np.log2(np.diff(rows) + 1).astype(int), _LENGTHS - 1)] = _LENGTH_INPUT
        return np.hstack([np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0), length])

    def scores(self, x: np.ndarray) -> np.ndarray:
        mixed = x @ self.factors
        raw = self.bias + x @ self.weights + ((mixed**2).sum(axis=1) - (x**2) @ (self.factors**2).sum(axis=1)) / 2
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def chi_square(toxic: np.ndarray, clean: np.ndarray, documents: int, share: float) -> np.ndarray:
    """How surely something occurs more often in toxic documents than their ``share`` explains; 0 if it doesn't."""
    both = toxic + clean
    expected = both * share
    chi = (toxic - expected) ** 2 * documents / np.maximum(expected * (1 - share) * (documents - both), 1e-9)
    return np.where((toxic > expected) & (toxic >= 3), chi, 0)


def telling_terms(found: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """Hashes of terms that tell toxic documents, alone or in pairs, from the different terms of each document.

    A pair counts when the documents that hold both terms are toxic far more often than either term explains.
    """
    sizes = [len(f) for f in found]
    terms, at = np.unique(np.concatenate(found), return_inverse=True)
    toxic = np.repeat(label, sizes)
    a = np.bincount(at, toxic, minlength=len(terms))
    b = np.bincount(at, 1 - toxic, minlength=len(terms))
    n, share = len(label), label.mean()
    chi = chi_square(a, b, n, share)
    alone = np.flatnonzero(chi > _TELLING)
    alone = alone[np.argsort(-chi[alone], kind="stable")[:_MOST_TERMS]]

    often = np.argsort(-(a + b), kind="stable")[:_PAIRED_TERMS]
    place = np.full(len(terms), -1)
    place[often] = np.arange(len(often))
    document, column = np.repeat(np.arange(n), sizes), place[at]
    holds = np.zeros((n, len(often)), dtype=np.float32)
    holds[document[column >= 0], column[column >= 0]] = 1
    together = [holds[label == y].T @ holds[label == y] for y in (1, 0)]
    gain = np.triu(chi_square(*together, n, share) - chi[often] - chi[often][:, None], 1).ravel()
    pairs = np.flatnonzero(gain > _TELLING_PAIR)
    pairs = pairs[np.argsort(-gain[pairs], kind="stable")[:_MOST_PAIRS]]
    return np.unique(terms[np.concatenate([alone, *(often[x] for x in np.divmod(pairs, len(often)))])])


def learn_toxicity(found: list[np.ndarray], times: list[np.ndarray], label: np.ndarray, weight: np.ndarray, steps: int = 400) -> FactorizationMachine:
    """Fit the machine to the labels by gradient descent on the weighted logistic loss.

    ``found`` has the different terms of each document and ``times`` how often each occurs.
    """
    terms = telling_terms(found, label)
    pick = np.random.default_rng(11)
    width = len(terms) + _LENGTHS
    model = FactorizationMachine(terms, -2.0, np.zeros(width), pick.normal(0, 0.05, (width, _FACTORS)))
    x = np.concatenate([model.inputs(np.repeat(f, t), np.array([0, t.sum()])) for f, t in zip(found, times)])
    weight = weight / weight.sum()
    values = [np.array([model.bias]), model.weights, model.factors]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        off = weight * (model.scores(x) - label)
        mixed = x @ model.factors
        slopes = [np.array([off.sum()]), x.T @ off + 1e-4 * model.weights, x.T @ (off[:, None] * mixed) - (x**2).T @ off[:, None] * model.factors + 1e-4 * model.factors]
        for value, slope, m, v in zip(values, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            value -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        model.bias = float(values[0][0])
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", per_label: int = 2500) -> DataFrame:
    """A toxicity ``score`` from 0 to 1 for each document.

    ``labels`` has doc_id and the label, 1 for toxic and 0 for clean; about ``per_label`` documents of each are
    learned from. Only the text counts. Null and empty texts are scored as texts without terms. Without toxic labels
    nothing can be learned and every score is 0. Repeated rows score alike; an empty table gives no rows.
    """
    sample, counts = labelled_sample(docs, labels, label_col, per_label)

    def collect_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(h[a:b], return_counts=True) for h, rows in text_terms(batch.column(1)) for a, b in zip(rows[:-1], rows[1:])]
            terms = pa.array([f.view(np.int64) for f, _ in found], pa.list_(pa.int64()))
            yield with_id(batch, terms=terms, times=pa.array([t for _, t in found], pa.list_(pa.int32())))

    learned = sample.select(F.col("label").cast("int"), "text").mapInArrow(collect_terms, "label int, terms array<long>, times array<int>").toArrow()
    label = learned.column("label").to_numpy()
    if not {0, 1} <= set(label):
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    terms, times = ([x.values.to_numpy() for x in learned.column(c)] for c in ("terms", "times"))
    terms = [t.view(np.uint64) for t in terms]
    weight = np.array([counts[y] / (label == y).sum() for y in (0, 1)])[label]
    model = learn_toxicity(terms, times, label.astype(float), weight)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(model.inputs(h, rows)) for h, rows in text_terms(batch.column(1))]
            yield with_id(batch, score=pa.array(np.concatenate(found or [np.zeros(0)])))

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents, learned from three quarters of the labelled ones; the rest can test the model."""
    kept_back = fold_is("doc_id", 4, 2)
    scored = score_toxicity(docs, labels.where(~kept_back))
    return scored.select("doc_id", kept_back.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
