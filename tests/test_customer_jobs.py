"""Companion products, similar addresses, unique keys and customer reach on small made-up tables."""

import random
from itertools import combinations

from ledgerflow import jobs
from ledgerflow.plans import baskets, unique_keys
from ledgerflow.plans.customer_activity import ACTIVE_CUSTOMERS_EXACT_SQL
from ledgerflow.sources.schemas import ORDER_DETAILS
from tests.compare import duck


def test_large_orders_are_cut_into_blocks(spark):
    rng = random.Random(3)
    orders = {o: {rng.randrange(40) for _ in range(size)} for o, size in enumerate([1, 2, 5, 30, 60, 9, 17])}
    lines = [(o, p, 1) for o, products in orders.items() for p in products] * 2 + [(1, None, 1)]
    pairs = baskets.product_pairs(spark.createDataFrame(lines, ORDER_DETAILS), block=4)
    expected = {(a, b): sum({a, b} <= x for x in orders.values()) for a, b in combinations(range(40), 2)}
    assert {(r.a, r.b): r.n_orders for r in pairs.collect()} == {k: n for k, n in expected.items() if n}


def test_tasks_for_pairs_grow_with_the_orders(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 100)
    lines = spark.createDataFrame([(o, (o * i) % 97, 1) for o in range(1, 97) for i in range(9)], ORDER_DETAILS)
    pairs = baskets.product_pairs(lines)
    held = [len(part) for part in pairs.rdd.glom().collect()]
    assert sum(held) > 2000
    assert max(held) < 200


def all_smallest_keys(columns, rows):
    rows, found = set(rows), []
    for size in range(1, len(columns) + 1):
        for s in combinations(range(len(columns)), size):
            if not any(set(k) <= set(s) for k in found) and len({tuple(r[i] for i in s) for r in rows}) == len(rows):
                found.append(s)
    return {tuple(columns[i] for i in s) for s in found} if rows else set()


def test_unique_keys_equal_trying_all_sets(spark):
    rng = random.Random(5)
    columns = ["a", "b", "c", "d", "e"]
    for n_rows, values in ((0, 2), (1, 2), (12, 3), (40, 4), (60, 9)):
        rows = [tuple(rng.choice([None, *range(values)]) for _ in columns) for _ in range(n_rows)]
        df = spark.createDataFrame(rows + rows[:3], "a INT, b INT, c INT, d INT, e INT")
        assert set(unique_keys.unique_keys(df)) == all_smallest_keys(columns, rows)
        assert set(unique_keys.unique_keys(df, slice_rows=15)) == all_smallest_keys(columns, rows)


def test_active_customers_are_within_limits(spark, sf001):
    exact = {r[:3]: r[3] for r in duck(sf001).execute(ACTIVE_CUSTOMERS_EXACT_SQL).fetchall()}
    found = {tuple(r)[:3]: r[3] for r in jobs.active_customers_by_span(spark, sf001).collect()}
    assert set(found) == set(exact)
    errors = sorted(abs(found[k] - n) / max(n, 1) for k, n in exact.items())
    assert errors[-1] <= 0.15 and errors[int(0.99 * len(errors))] <= 0.05
