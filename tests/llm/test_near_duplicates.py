import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from verdant.llm import near_duplicates as module
from verdant.llm.near_duplicates import near_duplicates
from verdant.llm.texts import shingle_sets, text_slices

from .conftest import words_of


def by_comparing_all(texts, width, percent):
    sets = []
    for text in texts:
        w = words_of((text or "").lower())
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def edited(pick, base, share):
    return " ".join(w if pick.random() > share else f"new{pick.randint(0, 10**6)}" for w in base)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_equals_comparing_all_pairs(documents, width, percent):
    pick = random.Random(percent)
    texts = [None, "", " \n ", "one", "One", "two words", "TWO words", "x " * 500]
    for n in (4, 11, 12, 20, 21, 40, 90, 400):
        for _ in range(4):
            base = [f"w{pick.randint(0, 10**6)}" for _ in range(n)]
            texts += [edited(pick, base, share) for share in (0, 0, 0.005, 0.01, 0.02, 0.03, 0.05) for _ in range(2)]
    got = near_duplicates(documents(texts, extra=("n", "first", "component_id")), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_comparing_all(texts, width, percent)


def test_large_groups_are_compared_in_chunks(documents, monkeypatch):
    monkeypatch.setattr(module, "_CHUNK", 8)
    pick = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = [edited(pick, base, pick.choice((0.005, 0.01, 0.03, 0.1))) for _ in range(70)]
    got = near_duplicates(documents(texts), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_comparing_all(texts, 3, 90)


def test_similar_sets_of_any_size_share_a_key():
    pick = np.random.default_rng(5)
    missed = Counter()
    for n in (10, 12, 15, 20, 25, 33, 50, 80, 120, 300):
        for _ in range(300):
            base = np.unique(pick.integers(0, 1 << 63, n, dtype=np.uint64))
            other = base
            while True:  # as many changes as the limit allows
                more = np.unique(np.append(other[1:] if pick.random() < 0.5 else other, pick.integers(0, 1 << 63, 1, dtype=np.uint64)))
                common = len(np.intersect1d(base, more))
                if 100 * common < 90 * (len(base) + len(more) - common):
                    break
                other = more
            missed[n] += not len(np.intersect1d(module.block_keys(base, 90), module.block_keys(other, 90)))
    assert not +missed


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


@pytest.mark.parametrize("width", [3, 5])
def test_slices_with_a_few_words_in_all(width):
    for count in range(1, 8):
        text = " ".join("abcdefg"[:count])
        ((part,),) = ([*text_slices(pa.array([text]))],)
        (found,) = shingle_sets(part.words(), width)
        assert len(found) == max(1, count - width + 1)
