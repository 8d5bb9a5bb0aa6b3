"""Answers from stored daily sketches stay within their stated error of the exact ones."""

from collections import defaultdict
from itertools import combinations

import datetime as dt

import pytest

from verdant.plans import jobs


@pytest.fixture(scope="module")
def orders(spark, data_root):
    shift = jobs.AS_OF - jobs.ANCHOR
    rows = jobs.mart_orders(spark, str(data_root / "sf0.01")).select("order_date", "partner_name", "basket_total", "user_id").collect()
    return [((r.order_date + shift).date(), r.partner_name, r.basket_total, r.user_id) for r in rows]


def test_percentiles_stay_within_a_hundredth_of_their_rank(spark, data_root, orders):
    values = defaultdict(list)
    for day, partner, value, _ in orders:
        values[day.replace(day=1), partner].append(value)
    rows = jobs.order_value_percentiles(spark, str(data_root / "sf0.01")).collect()
    assert {(r.month, r.partner_name): r.count_of_order_id for r in rows} == {k: len(v) for k, v in values.items()}
    for r in rows:
        own = values[r.month, r.partner_name]
        assert r.median_basket_total <= r.p90_basket_total
        for share, found in ((0.5, r.median_basket_total), (0.9, r.p90_basket_total)):
            assert found in own
            assert sum(v <= found for v in own) >= (share - 0.01) * len(own) - 1
            assert sum(v < found for v in own) <= (share + 0.01) * len(own) + 1


def test_shared_customers_stay_near_the_exact_numbers(spark, data_root, orders):
    customers = defaultdict(lambda: defaultdict(set))
    for day, partner, _, user in orders:
        if partner is not None:
            customers[dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1)][partner].add(user)
    rows = {(r.quarter, r.partner_a, r.partner_b): r for r in jobs.partner_customer_overlap(spark, str(data_root / "sf0.01")).collect()}
    assert set(rows) == {(q, a, b) for q, of in customers.items() for a, b in combinations(sorted(of), 2)}
    for (quarter, a, b), r in rows.items():
        of_a, of_b = customers[quarter][a], customers[quarter][b]
        assert abs(r.customers_a - len(of_a)) <= 0.05 * len(of_a) and abs(r.customers_b - len(of_b)) <= 0.05 * len(of_b)
        assert abs(r.shared_customers - len(of_a & of_b)) <= 0.05 * len(of_a | of_b)
