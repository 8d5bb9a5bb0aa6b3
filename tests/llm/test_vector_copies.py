import numpy as np
import pytest

from verdant.llm.vector_copies import near_equal_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, copies string, node string, place string"


@pytest.fixture(scope="module")
def vectors(spark):
    def make(rows):
        return spark.createDataFrame([(i, v, label, "x", "y", None) for i, v, label in rows], SCHEMA)

    return make


def linked_by_hand(rows, least=0.98):
    """Links and the smallest reachable id of every row, from all pairs."""
    good = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    near = {i: set() for i in range(len(rows))}
    for i in good:
        for j in good:
            if i != j and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]):
                a, b = np.array(rows[i][1]), np.array(rows[j][1])
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                    near[i].add(j)
    out = []
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        first = min(rows[j][0] for j in seen)
        out.append((rows[i][0], len(near[i]), first, first == rows[i][0]))
    return sorted(out)


def made_up(count, seed=3, size=16):
    pick = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        v = pick.standard_normal(size) * pick.choice([0.01, 1, 100])
        if rows and i % 3:
            v = np.array(rows[pick.integers(len(rows))][1]) + pick.standard_normal(size) * 0.001
        rows.append((count - i, v.tolist(), int(pick.integers(3))))
    return rows


def test_equals_all_pairs(vectors):
    rows = made_up(300)
    rows += [(1000 + i, rows[i % 5][1], rows[i % 5][2]) for i in range(40)]
    assert sorted(map(tuple, near_equal_vectors(vectors(rows)).collect())) == linked_by_hand(rows)


def test_odd_vectors_are_linked_with_nothing(vectors):
    v = [1.0, 2.0]
    rows = [(1, None, 1), (2, [0.0, 0.0], 1), (3, [1.0, None], 1), (4, [1.0, float("nan")], 1), (5, v, None), (6, v, None), (7, [], 1), (8, [float("inf"), 1.0], 1)]
    rows += [(9, v, 1), (10, [2.0, 4.0], 1), (11, [1.0, 2.0, 0.0], 1), (12, v, 2), (13, [1e200, 2e200], 1)]
    assert sorted(map(tuple, near_equal_vectors(vectors(rows)).collect())) == linked_by_hand(rows[:-1]) [:8] + [(9, 2, 9, True), (10, 2, 9, False), (11, 0, 11, True), (12, 0, 12, True), (13, 2, 9, False)]
    assert near_equal_vectors(vectors([])).collect() == []


def test_short_reach_over_several_blocks_finds_most_pairs_and_no_others(vectors, monkeypatch):
    import verdant.llm.vector_copies as module

    monkeypatch.setattr(module, "_BLOCK", 64)
    pick = np.random.default_rng(8)
    rows = []
    for i in range(600):
        v = pick.standard_normal(16)
        rows += [(2 * i, v.tolist(), 1), (2 * i + 1, (v + 0.01 * pick.standard_normal(16)).tolist(), 1)]
    expected = linked_by_hand(rows)
    found = sorted(map(tuple, module.near_equal_vectors(vectors(rows), reach=8).collect()))
    assert all(f[1] <= e[1] for f, e in zip(found, expected))
    assert sum(f[1] for f in found) >= 0.97 * sum(e[1] for e in expected)
