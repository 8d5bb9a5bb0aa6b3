import random
from collections import Counter

import pytest

from verdant.llm.mixing import fair_schedule, mix_sources


def furthest_from_share(order, weights):
    """By how many blocks any source is ever ahead of or behind its true weight."""
    total, seen, furthest = sum(weights.values()), Counter(), 0
    for slot, source in enumerate(order, 1):
        # A source is furthest behind just before it gets a slot, and furthest ahead just after.
        furthest = max(furthest, (slot - 1) * weights[source] / total - seen[source])
        seen[source] += 1
        furthest = max(furthest, seen[source] - slot * weights[source] / total)
    return max(furthest, *(len(order) * w / total - seen[s] for s, w in weights.items()))


@pytest.mark.parametrize("weights", [{"a": 1, "b": 2}, {"a": 1, "b": 9999}, {"a": 2**0.5, "b": 3**0.5, "c": 0.001}])
def test_true_weights_hold_after_many_blocks(weights):
    order = fair_schedule(weights, dict.fromkeys(weights, 200_000))[:100_000]
    assert furthest_from_share(order, weights) < 1


def test_true_weights_hold_for_many_sources():
    pick = random.Random(4)
    weights = {f"s{i}": pick.random() ** 3 + 1e-4 for i in range(3000)}
    weights["s0"] = sum(weights.values()) / 3
    order = fair_schedule(weights, dict.fromkeys(weights, 20_000))[:20_000]
    assert furthest_from_share(order, weights) < 1


def test_others_share_what_a_finished_source_leaves():
    weights, blocks = {"a": 5, "b": 2, "c": 1, "d": 1}, {"a": 50, "b": 3000, "c": 1500, "d": 0}
    order = fair_schedule(weights, blocks)
    assert Counter(order) == {s: n for s, n in blocks.items() if n}
    rest = order[order.index("a") + 100 :]
    assert furthest_from_share(rest[:3000], {"b": 2, "c": 1}) < 2


def test_mix_holds_all_documents_by_weight(spark):
    rows = [(i, "big" if i % 3 else "small") for i in range(900)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string").selectExpr("*", "'x' as slot", "'y' as shard")
    got = sorted(mix_sources(docs, {"big": 1, "small": 1}, block_rows=5).collect(), key=lambda r: (r.slot, r.place))
    assert sorted(r.doc_id for r in got) == list(range(902))
    assert len({(r.slot, r.place) for r in got}) == 902
    early = Counter(r.source for r in got[:300])
    assert abs(early["big"] - early["small"]) <= 10


def test_blocks_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr("verdant.llm.mixing._MOST_BLOCKS", 10)
    docs = spark.range(1000).selectExpr("id as doc_id", "if(id % 4 = 0, 'a', 'b') as source")
    got = mix_sources(docs).collect()
    assert len({(r.slot, r.place) for r in got}) == 1000 and max(r.slot for r in got) <= 11


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string")).count() == 0
