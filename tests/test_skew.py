"""One key holding a third of all rows, many of them copies: results stay exact and the heavy
operators combine rows before the shuffle."""

import contextlib
import io
import random

from ledgerflow.operators.selection import asc, desc, first_per_group
from ledgerflow.operators.windows import rank_by_counts, window_rank
from ledgerflow.plans import order_changes as oc
from ledgerflow.sources.schemas import ORDER_STATE


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def skewed_rows(n=30000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if i % 3 == 0 else rnd.randint(1, 2000)
        rows.append((key, rnd.choice([None, "x", "y"]), rnd.choice([None] + list(range(50)))))
    rows += [(0, "x", 7)] * 5000          # a large group of exact copies on the hot key
    return rows


def test_first_per_group_hot_key(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "k INT, s STRING, v INT").repartition(16)
    best = first_per_group(df, ["k"], [desc("v", nulls_first=False), asc("s", nulls_first=True)])
    assert "partial_min" in plan(best)
    got = {r["k"]: (r["s"], r["v"]) for r in best.collect()}
    expected = {}
    for k, s, v in rows:
        # first under: v descending with NULL last, then s ascending with NULL first
        order = (v is None, -(v or 0), s is not None, s or "")
        if k not in expected or order < expected[k][0]:
            expected[k] = (order, (s, v))
    expected = {k: pair for k, (_, pair) in expected.items()}
    assert got == expected


def test_rank_by_counts_equals_window_rank(spark):
    rows = skewed_rows(6000)
    df = spark.createDataFrame(rows, "k INT, s STRING, v INT")
    a = rank_by_counts(df, ["k", "s"], "v", "r")
    b = window_rank(df, ["k", "s"], [asc("v", nulls_first=True)], "r")
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert "partial_count" in plan(a)


def test_upsert_hot_key(spark):
    snap = [("000001", "c1", 1, 1.0, None, None)] + [(f"{i:06d}", "c2", 1, 1.0, None, None)
                                                     for i in range(2, 500)]
    upd = [("000001", "c1", q, float(q), None, None) for q in range(10000)]
    merged = oc.upsert_by_key(spark.createDataFrame(snap, ORDER_STATE),
                              spark.createDataFrame(upd, ORDER_STATE))
    got = {(r[0], r[1]): r[2] for r in merged.collect()}
    assert got[("000001", "c1")] == 9999 and len(got) == 499
