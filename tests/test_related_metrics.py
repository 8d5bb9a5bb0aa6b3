"""Metrics over two related tables count every row once per group on its own side."""

import random
from statistics import mean

import pytest

from verdant.operators.metrics import orders_metrics, related_metric_query, support_metrics


@pytest.mark.parametrize("dims", [["referrer"], ["referrer", "product"]])
def test_any_order_field_with_ticket_metrics_equals_a_plain_count(spark, dims):
    draw = random.Random(5)
    # Rows of orders by product: an order stands in several groups, and one order has most of the tickets.
    orders = [(i, draw.choice(["a", "b", None]), i * 10) for i in range(1, 40)]
    rows = [(i, r, draw.choice(["x", "y", "z", None]), t) for i, r, t in orders for _ in range(draw.randint(1, 3))]
    tickets = [(n, draw.choice([7, 7, 7, 50, None, draw.randint(1, 39)]), draw.choice([1, 5, None]), draw.randint(1, 4), "other") for n in range(200)]
    left = spark.createDataFrame(rows, "order_id long, referrer string, product string, basket_total long")
    right = spark.createDataFrame(tickets, "request_id long, order_id long, feedback_rating int, user_id long, referrer string")
    own = {k: orders_metrics()[k] for k in ("count_distinct_order_id", "sum_distinct_basket_total")}
    theirs = {k: support_metrics()[k] for k in ("count_of_request_id", "average_of_feedback_rating", "count_distinct_user_id")}
    found = related_metric_query(left, right, "order_id", dims, own, theirs)
    assert found.columns == [*dims, *own, *theirs]

    def group(row):
        return row[1:1 + len(dims)]

    expected = {}
    for g in {group(r) for r in rows}:
        totals = {r[0]: r[3] for r in rows if group(r) == g}
        matched = [t for t in tickets if t[1] in totals]
        stars = [t[2] for t in matched if t[2] is not None]
        counts = (len(matched), mean(stars) if stars else None, len({t[3] for t in matched})) if matched else (None,) * 3
        expected[g] = (len(totals), sum(totals.values()), *counts)
    got = {tuple(r[:len(dims)]): tuple(r[len(dims):]) for r in found.collect()}
    assert got.keys() == expected.keys()
    for g, values in expected.items():
        assert got[g] == pytest.approx(values)
