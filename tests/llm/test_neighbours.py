import numpy as np

from verdant.llm.neighbours import nearest_neighbours


def exact(vectors, k):
    usable = {i: np.array(v, dtype=float) for i, v in vectors if v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = {}
    for i, q in usable.items():
        if i % 20 == 0:
            scores = sorted((-float((v * q).sum()), j) for j, v in usable.items() if j != i)
            out[i] = [(j, -s) for s, j in scores[:k]]
    return out


def test_finds_the_nearest_in_every_shard(spark):
    pick = np.random.default_rng(1)
    vectors = [(i, (pick.normal(size=16) * pick.uniform(0.5, 2)).astype(np.float32).tolist()) for i in range(3000)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20, shard_rows=1000).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = exact(vectors, 20)
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) > 0.95


def test_a_few_very_long_vectors_hide_no_others(spark):
    pick = np.random.default_rng(2)
    vectors = [(i, (pick.normal(size=16) * (10_000 if i % 700 == 3 else 1)).tolist()) for i in range(2000)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    want = exact(vectors, 20)
    assert np.mean([len(got[q] & {i for i, _ in want[q]}) / 20 for q in want]) > 0.95


def test_odd_vectors_and_ties(spark):
    same = [1.0, 2.0]
    vectors = [(0, same), (5, None), (7, [0.0, 0.0]), (8, [float("nan"), 1.0]), (9, [None, 1.0]), (11, [float("inf"), 1.0]), (20, [-1.0, 0.5]), *((i, same) for i in range(40, 70))]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").selectExpr("*", "1 as key", "'a' as id", "2 as shard")
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == exact(vectors, 5)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(table, table).count() == 0
