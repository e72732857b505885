"""Approximate aggregates stay within their stated error of the exact values."""

import math

import pytest

from ledgerflow import jobs
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_distinct_customers_per_product(spark, root):
    exact = dict(duck(root).execute("""
        SELECT d.productid, count(DISTINCT o.customerid)
        FROM order_details d JOIN purchase_orders o ON d.orderid = o.orderid
        WHERE d.productid IS NOT NULL GROUP BY d.productid""").fetchall())
    got = {r[0]: r[1] for r in jobs.approx_distinct_customers_per_product(spark, root).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[p] - exact[p]) / exact[p] if exact[p] else float(got[p] != 0) for p in exact]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - target) <= slack for p in positions)


def test_quantity_quantiles(spark, root):
    exact = dict(duck(root).execute("""
        SELECT productid, list_sort(list(quantity)) FROM order_details
        WHERE productid IS NOT NULL AND quantity IS NOT NULL GROUP BY productid""").fetchall())
    rows = jobs.approx_quantity_quantiles(spark, root).collect()
    assert {r["productid"] for r in rows} == set(exact)
    for r in rows:
        values = exact[r["productid"]]
        assert r["n_lines"] == len(values)
        assert _rank_ok(values, r["q50"], 0.5) and _rank_ok(values, r["q95"], 0.95)


def test_landing_amount_quantiles(spark, root):
    from ledgerflow.plans import landing
    con = duck(root)
    exact = {r[0]: r[1] for r in con.execute(f"""
        SELECT Sale_Currency, list_sort(list(Sale_Amount))
        FROM ({landing.LANDING_HOLD_ROUTING_SQL}) r WHERE Hold_Reason IS NULL
        GROUP BY Sale_Currency""").fetchall()}
    rows = jobs.approx_landing_amount_quantiles(spark, root).collect()
    assert {r["Sale_Currency"] for r in rows} == set(exact)
    for r in rows:
        values = exact[r["Sale_Currency"]]
        assert r["n_sales"] == len(values)
        for col, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(values, r[col], q), (r, col)
