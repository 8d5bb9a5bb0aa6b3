"""Naming the language of every word with a linear-chain conditional random field.

A word's letters speak for each language through hashed features: the whole word, its first and last letters and its
three-letter runs. Learned transitions say how often one language follows another, so a doubtful word takes the
language of its neighbours while a switch inside a text still shows. Forward-backward sums over all labellings give
each word's chance of each language; a document's language has the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.texts import IN_TERM, Words, lower_terms, text_slices
from verdant.llm.training import fold_is, labelled_sample, with_id

_BUCKETS = 1 << 17
_CHAIN = 32  # words that are labelled together
_AFFIXES = (1, 2, 3, 4)
_IN_NAME = IN_TERM.copy()
_IN_NAME[ord("0") : ord("9") + 1] = False
UNKNOWN = "und"


def word_features(words: Words, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of the given words, and where each word's features begin."""
    kinds = [(starts, ends)]
    for k in _AFFIXES:
        kinds += [(starts, np.minimum(starts + k, ends)), (np.maximum(ends - k, starts), ends)]
    whole = np.column_stack([(words.hashes(a, b) ^ np.uint64(i * 0x51ED2701)) % np.uint64(_BUCKETS) for i, (a, b) in enumerate(kinds)])
    runs = np.maximum(ends - starts - 2, 0)
    first = np.cumsum(runs + len(kinds)) - runs - len(kinds)
    out = np.empty(int((runs + len(kinds)).sum()), dtype=np.int64)
    out[(first[:, None] + np.arange(len(kinds))).ravel()] = whole.ravel()
    inner = np.arange(int(runs.sum())) - np.repeat(np.cumsum(runs) - runs, runs)
    at = np.repeat(starts, runs) + inner
    out[np.repeat(first + len(kinds), runs) + inner] = (words.hashes(at, at + 3) ^ np.uint64(0x7F4A7C15)) % np.uint64(_BUCKETS)
    return out, first


def chains(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's words into chains: indices of words (chain, place), -1 past its end, and the chain's text."""
    counts = -(-np.diff(rows) // _CHAIN)
    text = np.repeat(np.arange(len(counts)), counts)
    part = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (rows[:-1][text] + part * _CHAIN)[:, None] + np.arange(_CHAIN)
    return np.where(at < rows[1:][text][:, None], at, -1), text


def chances(scores: np.ndarray, present: np.ndarray, moves: np.ndarray, count_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` (chain, place, label) are the words' own scores, ``moves`` (label, label) those of transitions. Gives
    each word's chance of each label and, on demand, how often each transition is expected.
    """
    own = np.exp(scores - scores.max(axis=2, keepdims=True))
    own[~present] = 1.0
    step = np.exp(moves)
    n, length, labels = own.shape
    ahead, back = np.empty_like(own), np.ones_like(own)
    ahead[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ step) * own[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((labels, labels))
    for t in range(length - 1, 0, -1):
        after = own[:, t] * back[:, t]
        both = present[:, t]
        if count_moves:
            pairs = ahead[both, t - 1][:, :, None] * step * after[both][:, None, :]
            expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        before = after @ step.T
        back[:, t - 1] = np.where(both[:, None], before / before.sum(axis=1, keepdims=True), 1.0)
    chance = ahead * back
    return chance / chance.sum(axis=2, keepdims=True), expected


def learn_languages(texts: pa.Array, label: np.ndarray, labels: int, steps: int = 30, words_per_text: int = 96) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transition scores, fitted by gradient descent on the likelihood of labelled words.

    Texts have one label each, so switches are made by joining stretches of different texts, at random places.
    """
    pick = np.random.default_rng(3)
    features, firsts, word_label, stretches, total = [], [], [], [], 0
    for part in text_slices(lower_terms(texts)):
        words = part.words(within=_IN_NAME)
        for i, (a, b) in enumerate(zip(words.rows[:-1], words.rows[1:]), part.first):
            if a == b:
                continue
            a += int(pick.integers(0, max(b - a - words_per_text, 0) + 1))
            b = min(b, a + words_per_text)
            found, first = word_features(words, words.starts[a:b], words.ends[a:b])
            features.append(found)
            firsts.append(first + total)
            total += len(found)
            at = len(word_label)
            word_label += [label[i]] * (b - a)
            cuts = [0, *np.cumsum(pick.integers(4, _CHAIN + 1, 2 + (b - a) // 4)).tolist()]
            stretches += [np.arange(at + c, at + min(d, b - a)) for c, d in zip(cuts, cuts[1:]) if c < b - a]
    features, firsts, word_label = np.concatenate(features), np.concatenate(firsts), np.array(word_label)
    order = np.concatenate([stretches[i] for i in pick.permutation(len(stretches))])
    at = np.append(order, np.full(-len(order) % _CHAIN, -1)).reshape(-1, _CHAIN)
    present = at >= 0
    truth = np.zeros((len(word_label), labels))
    truth[np.arange(len(word_label)), word_label] = 1
    seen = np.zeros((labels, labels))
    both = present[:, 1:]
    np.add.at(seen, (word_label[at[:, :-1][both]], word_label[at[:, 1:][both]]), 1)
    weights, moves = np.zeros((_BUCKETS, labels)), np.zeros((labels, labels))
    pace, pace_moves = np.full((_BUCKETS, 1), 1e-8), 1e-8
    of_word = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(features))))
    for _ in range(steps):
        own = np.add.reduceat(weights[features], firsts, axis=0)
        chance, expected = chances(own[at], present, moves, count_moves=True)
        off = truth.copy()
        off[at[present]] -= chance[present]
        slope = np.column_stack([np.bincount(features, off[of_word, k], minlength=_BUCKETS) for k in range(labels)]) - 0.01 * weights
        pace += (slope**2).sum(axis=1, keepdims=True)
        weights += 0.3 * slope / np.sqrt(pace)
        slope = seen - expected
        pace_moves += (slope**2).sum()
        moves += 0.3 * slope / np.sqrt(pace_moves)
    return weights.astype(np.float32), moves


def identify_languages(docs: DataFrame, labelled: DataFrame, lang_col: str = "lang", per_label: int = 600) -> DataFrame:
    """The language of each document: ``lang_pred``, its ``score`` and the ``shares`` of all languages in its words.

    ``labelled`` has doc_id and the language of documents to learn from; about ``per_label`` of each language are
    used. Only the text counts. A null text, or one without letters, gives ``und``, score 0 and no shares; so does
    every text when there is nothing to learn from. Equal shares go to the language first in the alphabet. Repeated
    rows are judged alike; an empty table gives no rows.
    """
    sample, counts = labelled_sample(docs, labelled, lang_col, per_label)
    names = sorted(counts)
    learned = sample.where("text is not null").select("label", "text").toArrow()
    texts = learned.column("text").combine_chunks()
    label = np.array([names.index(x) for x in learned.column("label").to_pylist()], dtype=np.int64)
    none = docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.expr("cast(map() as map<string, double>)").alias("shares"))
    if not any(any(map(str.isalpha, t)) for t in texts.to_pylist()):
        return none
    weights, moves = learn_languages(texts, label, len(names))

    def shares_of(column: pa.Array) -> Iterator[np.ndarray]:
        for part in text_slices(lower_terms(column)):
            words = part.words(within=_IN_NAME)
            texts = len(words.rows) - 1
            if not len(words.starts):
                yield np.zeros((texts, len(names)))
                continue
            _, one, same = np.unique(words.hashes(), return_index=True, return_inverse=True)
            features, first = word_features(words, words.starts[one], words.ends[one])
            own = np.add.reduceat(weights[features], first, axis=0)[same]
            at, text = chains(words.rows)
            chance, _ = chances(own[at], at >= 0, moves)
            chance[at < 0] = 0
            shares = np.column_stack([np.bincount(text, chance[:, :, k].sum(axis=1), minlength=texts) for k in range(len(names))])
            yield shares / np.maximum(np.diff(words.rows), 1)[:, None]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = np.concatenate([*shares_of(batch.column(1)), np.zeros((0, len(names)))])
            best, known = shares.argmax(axis=1), shares.sum(axis=1) > 0
            for i in np.flatnonzero(known):
                head = batch.column(1)[i].as_py()
                known[i] = any(map(str.isalpha, head))  # stops at the first letter
            yield with_id(
                batch,
                lang_pred=pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                score=pa.array(np.where(known, shares.max(axis=1), 0.0)),
                shares=pa.array([list(zip(names, row)) if k else [] for row, k in zip(shares.tolist(), known)], pa.map_(pa.string(), pa.float64())),
            )

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double, shares map<string, double>")


def document_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from two thirds of those that name theirs; the rest can test it."""
    kept_back = fold_is("doc_id", 3, 1)
    found = identify_languages(docs, docs.where(~kept_back))
    return found.select("doc_id", kept_back.alias("held_out"), "lang_pred", "score")
