import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.llm import hard_negatives as module

SCHEMA = "vec_id long, embedding array<double>, label string, score string, shard int, anchor string"


@pytest.fixture(scope="module")
def vectors(spark):
    def make(rows):
        return spark.createDataFrame([(*row, "x", 0, None) for row in rows], SCHEMA)

    return make


def mined_by_hand(rows, is_anchor, positives=5, negatives=10):
    """The same rows by scoring everything against every anchor."""
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in good:
        if is_anchor(i):
            scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, w, other in good if j != i and len(w) == len(v))
            for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
                fit = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
                out += [(i, positive, rank, j, -p, -n) for rank, (n, j, _) in enumerate(fit, 1)]
    return sorted(out)


def made_up(count, size=8):
    pick = np.random.default_rng(5)
    rows = [(i, pick.standard_normal(size).tolist(), "abc"[pick.integers(3)]) for i in range(count)]
    # Copies, so that many scores are equal, and coarse vectors, for ties between different ones.
    rows += [(count + i, rows[i % 3][1], "abc"[i % 3]) for i in range(60)]
    return rows + [(2 * count + i, pick.integers(-1, 2, size).astype(float).tolist(), "abc"[i % 3]) for i in range(80)]


def test_equals_scoring_everything(vectors, monkeypatch):
    monkeypatch.setattr(module, "_SHARD_ROWS", 150)
    monkeypatch.setattr(module, "_BLOCK", 7)
    rows = made_up(400)
    found = module.hard_negatives(vectors(rows), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == mined_by_hand(rows, lambda i: i % 20 == 0)


def test_many_blocks_of_anchors_share_one_copy_of_the_vectors(spark, monkeypatch):
    # A copy of the 3,000 vectors and their sorted lists for each of the 750 blocks would take 1.7 GB in one task.
    monkeypatch.setattr(module, "_BLOCK", 4)
    monkeypatch.setattr(module, "_PART_ANCHORS", 2000)
    vectors = spark.range(3000).selectExpr("id as vec_id", "id % 3 as label", "transform(sequence(1, 64), i -> sin(id * i)) as embedding")
    found = module.hard_negatives(vectors, F.lit(True), positives=1, negatives=1)
    assert found.select("anchor_id").distinct().count() > 2900


def test_odd_rows_take_no_part(vectors):
    rows = [(i, v, "a") for i, v in enumerate([[1.0, 1.0], [0.9, 1.0], None, [1.0, None], [float("nan"), 1.0], [0.0, 0.0], [1.0, 1.0, 1.0], []])]
    rows += [(10, [0.5, 0.5], "b"), (11, [0.5, 0.5], None), (12, [float("inf"), 1.0], "b"), (13, [0.4, 0.6], "b"), (14, [-1.0, -1.0], "b")]
    found = module.hard_negatives(vectors(rows), F.col("vec_id") < 12)
    assert sorted(map(tuple, found.collect())) == mined_by_hand(rows, lambda i: i < 12)
    assert module.hard_negatives(vectors([]), F.lit(True)).collect() == []
    assert module.hard_negatives(vectors(rows), F.lit(None).cast("boolean")).collect() == []


def test_large_components_stay_exact(vectors):
    rows = [(i, [1e5 + i, 3e4 * (i % 5), -1e5 * (i % 3)], "ab"[i % 2]) for i in range(60)]
    found = module.hard_negatives(vectors(rows), F.col("vec_id") < 5)
    assert sorted(map(tuple, found.collect())) == mined_by_hand(rows, lambda i: i < 5)


def test_search_stops_before_it_has_read_everything():
    pick = np.random.default_rng(2)
    points = (pick.standard_normal((20_000, 3)) * 256).astype(np.int64)
    lists, target = np.argsort(points, axis=0), np.array([[300, 1, 1]])
    every = points @ target[0]
    # Rows from the middle of all lists lead to an error if they are read.
    lists[9_000:11_000] = 10**9
    ((rows, scores),) = module.best_in_windows(points, lists, target, np.ones((1, 20_000), dtype=bool), [(0, -(10**9), 10**9)], 5)
    assert scores.tolist() == sorted(every.tolist(), reverse=True)[:5]
    assert (every[rows] == scores).all()
