"""Operators and functions on small rows built here, including NULLs, repeats and odd text."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import (leading_day, parse_dates, strict_double, strict_int,
                                          strict_timestamp_ntz)
from ledgerflow.functions.text import array_to_text, mask_words
from ledgerflow.operators.aggregates import table_shape
from ledgerflow.operators.quality import ValidationError, check_unique, filter_all_null
from ledgerflow.operators.selection import asc, desc, first_per_group
from ledgerflow.plans import address_history as ah
from ledgerflow.plans import landing
from ledgerflow.plans import order_changes as oc
from ledgerflow.sources.schemas import ADDRESS_HISTORY, ORDER_STATE, SALE_LANDING_RAW


def D(s):
    return None if s is None else dt.date.fromisoformat(s)


# --- order changes: the stored orders and update batch of the original job -------------------

BASE = [("001", "c1", 1, 15.0, D("2020-03-01"), D("2020-03-01")),
        ("002", "c2", 1, 30.0, D("2020-04-01"), D("2020-04-01")),
        ("003", "c3", 2, 50.0, D("2020-04-08"), D("2020-04-01")),
        ("004", "c3", 13, 1000.0, D("2020-04-09"), D("2020-04-01")),
        ("005", "c4", 10, 500.0, D("2020-04-10"), D("2020-04-01")),
        ("006", "c5", 15, 20.0, D("2020-04-11"), D("2020-04-01"))]
UPDATES = [("002", "c2", 1, 20.0, D("2020-04-01"), D("2020-04-02")),
           ("003", "c3", 22, 50.0, D("2020-04-08"), D("2020-04-10")),
           ("004", "c3", 13, 1111.0, D("2020-04-09"), D("2020-04-10")),
           ("005", "c4", 10, 555.0, D("2020-04-10"), D("2020-04-11"))]


@pytest.fixture()
def orders(spark):
    return spark.createDataFrame(BASE, ORDER_STATE), spark.createDataFrame(UPDATES, ORDER_STATE)


def test_changed_rows_report(orders):
    base, upd = orders
    rows = [tuple(r) for r in oc.changed_rows_report(base, upd).collect()]
    assert rows == [("002", 1, 20.0), ("003", 22, 50.0), ("004", 13, 1111.0), ("005", 10, 555.0)]


def test_upsert_and_replay(spark, orders):
    base, upd = orders
    merged = oc.upsert_by_key(base, upd)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == sorted([BASE[0], BASE[5]] + UPDATES)
    again = sorted(tuple(r) for r in oc.upsert_by_key(merged, upd).collect())
    assert again == got


def test_upsert_rules(spark):
    snap = [("010", "c1", 5, 5.0, D("2020-01-01"), D("2020-06-01"))]
    upd = [("010", "c1", 1, 1.0, D("2020-01-01"), D("2020-02-01")),   # stale, still wins
           ("010", "c1", 1, 1.0, D("2020-01-01"), D("2020-02-01")),   # exact repeat
           ("011", "c1", 1, 1.0, None, None), ("011", "c1", 2, None, None, None),
           ("012", "C1 ", 3, 3.0, None, D("2020-01-01")), ("012", "c1", 4, 4.0, None, None)]
    out = {(r[0], r[1]): tuple(r) for r in oc.upsert_by_key(
        spark.createDataFrame(snap, ORDER_STATE), spark.createDataFrame(upd, ORDER_STATE)).collect()}
    assert out[("010", "c1")] == upd[0]
    assert out[("011", "c1")] == upd[3]          # greatest quantity breaks the date tie
    assert ("012", "C1 ") in out and ("012", "c1") in out


def test_classification(spark, orders):
    base, _ = orders
    upd = spark.createDataFrame(
        [BASE[0], ("002", "c2", 1, 30.0, D("2020-04-01"), D("2020-05-01")), UPDATES[1],
         ("099", "c9", None, None, None, None), ("001", "C1", 1, 15.0, D("2020-03-01"), D("2020-03-01"))],
        ORDER_STATE)
    got = {(r["order_no"], r["customer_id"]): r["change_type"]
           for r in oc.order_update_classification(upd, base).collect()}
    assert got == {("001", "c1"): "unchanged", ("002", "c2"): "date_only", ("003", "c3"): "changed",
                   ("099", "c9"): "new", ("001", "C1"): "new"}


# --- per-group selection ---------------------------------------------------------------------

def test_first_per_group_matches_sorting(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 5), rnd.choice([None, 1, 2, 3]), rnd.choice([None, "a", "b", "B", " a"]),
             rnd.choice([None, D("2020-01-01"), D("2021-01-01")]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k INT, n INT, s STRING, d DATE, id INT")
    orders = [[desc("n", nulls_first=False), asc("s", nulls_first=True), asc("id")],
              [asc("d", nulls_first=False), desc("s", nulls_first=False), desc("id")],
              [desc("d", nulls_first=True), asc("n", nulls_first=False), asc("id")]]
    for order in orders:
        got = {r["k"]: tuple(r) for r in first_per_group(df, ["k"], order).collect()}
        for k, group in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
            group = list(group)
            for o in reversed(order):
                i = ["k", "n", "s", "d", "id"].index(o.column)
                nn = [r for r in group if r[i] is not None]
                nl = [r for r in group if r[i] is None]
                nn.sort(key=lambda r: r[i], reverse=o.descending)
                group = nl + nn if o.nulls_go_first else nn + nl
            assert got[k] == group[0], (order, k)


# --- typing and text functions ---------------------------------------------------------------

def test_strict_typing(spark):
    rows = [("5",), ("-7",), ("+3",), (" 5",), ("3.0",), ("1e2",), ("five",), ("",), (None,),
            ("99999999999",)]
    df = spark.createDataFrame(rows, "v STRING")
    assert [r[0] for r in df.select(strict_int(F.col("v"))).collect()] == [
        5, -7, 3, None, None, None, None, None, None, None]
    amounts = spark.createDataFrame([("12.50",), ("1,5",), ("N/A",), ("-3",), ("1e2",), (".5",),
                                     ("5.",), (" 1",)], "v STRING")
    assert [r[0] for r in amounts.select(strict_double(F.col("v"))).collect()] == [
        12.5, None, None, -3.0, 100.0, None, None, None]


def test_strict_timestamp(spark):
    rows = [("2024-05-01 10:20:30",), ("2024-02-30 10:00:00",), ("2024-01-01 24:00:00",),
            ("2024-01-01 23:59:60",), ("2024-05-01T10:20:30",), ("01/05/2024 10:20",),
            ("not a date",), (None,), ("2024-05-01 10:20:30 ",)]
    df = spark.createDataFrame(rows, "v STRING")
    got = [r[0] for r in df.select(strict_timestamp_ntz(F.col("v"))).collect()]
    assert got == [dt.datetime(2024, 5, 1, 10, 20, 30)] + [None] * 8
    assert dict(df.select(strict_timestamp_ntz(F.col("v")).alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_leading_day_and_strict_dates(spark):
    rows = [("2024-05-01 10:00:00",), ("2024-05-01T10:00",), ("2024-05-01",), ("2024-05-01x",),
            ("2024-02-30 10:00:00",), ("01/05/2024 10:00",), (None,)]
    df = spark.createDataFrame(rows, "v STRING")
    got = [r[0] for r in df.select(leading_day(F.col("v"))).collect()]
    assert got == [D("2024-05-01")] * 3 + [None] * 4
    # A made-up landing record with an unreadable sale date.
    raw = spark.createDataFrame([("s1", None, None, None, "bad", None, None, "f", None)],
                                SALE_LANDING_RAW)
    with pytest.raises(Exception, match="unreadable sale date: bad"):
        landing.sale_day_parse(raw, strict=True).collect()
    with pytest.raises(Exception, match="unreadable date: x"):
        spark.createDataFrame([("x",)], "v STRING").select(parse_dates(F.col("v"))).collect()


def test_masking_and_array_text(spark):
    df = spark.createDataFrame([("12 Mill Straße",), ("a_b, c-d",), (None,)], "v STRING")
    assert [r[0] for r in df.select(mask_words(F.col("v"))).collect()] == [". . .ß.", "., .-.", None]
    arr = spark.createDataFrame([([3, 1, 2],), ([],)], "a ARRAY<BIGINT>")
    assert [r[0] for r in arr.select(array_to_text(F.col("a"))).collect()] == ["[1,2,3]", "[]"]


def test_hold_reasons_in_order(spark):
    # Made-up landing records: one breaking every rule, one clean.
    rows = [("s1", "P1", "x", " ", "bad", "N/A", "EUR", "f1", dt.datetime(2024, 1, 1)),
            ("s2", "P1", "3", "V1", "2024-01-01 00:00:00", "1.5", "EUR", "f1", dt.datetime(2024, 1, 1))]
    routed = landing.route_landing(spark.createDataFrame(rows, SALE_LANDING_RAW)).collect()
    assert routed[0]["Hold_Reason"] == "missing_quantity;missing_vendor;missing_date;missing_amount"
    assert routed[1]["Hold_Reason"] is None


# --- data quality ----------------------------------------------------------------------------

def test_all_null_and_shape(spark):
    df = spark.createDataFrame([(1, None, None), (2, "", None), (None, None, None)],
                               "a INT, b STRING, c STRING")
    assert filter_all_null(df).count() == 1
    assert filter_all_null(df, ["b", "c"]).count() == 2
    assert tuple(table_shape(df).first()) == (3, 3)


def test_check_unique_modes(spark):
    dup = spark.createDataFrame([("x", None), ("x", None), ("y", "1")], "a STRING, b STRING")
    with pytest.raises(ValidationError, match="a='x'"):
        check_unique(dup, ["a", "b"])
    ok = spark.createDataFrame([("x", None), ("x", "1")], "a STRING, b STRING")
    assert check_unique(ok, ["a", "b"]) is ok
    assert [tuple(r) for r in check_unique(dup, ["a", "b"], on_fail="report").collect()] == [
        ("x", None, 2)]


def test_overlap_counting_matches_pairs(spark):
    rnd = random.Random(3)
    days = [None] + [D(f"2020-01-{d:02d}") for d in range(1, 15)]
    rows = []
    for c in range(40):
        for _ in range(rnd.randint(1, 6)):
            rows.append((c, rnd.choice(["A", "B", None]), rnd.choice(days), rnd.choice(days),
                         rnd.choice([True, False, None])))
    df = spark.createDataFrame(rows, ADDRESS_HISTORY)
    got = {r["customerId"]: tuple(r)[1:] for r in ah.address_dimension_validation(df).collect()}
    lo, hi = dt.date.min, dt.date.max
    expected = {}
    for c in range(40):
        vs = sorted(set(r for r in rows if r[0] == c), key=repr)
        pairs = sum(1 for a, b in itertools.combinations(vs, 2)
                    if (a[2] or lo) < (b[3] or hi) and (b[2] or lo) < (a[3] or hi))
        opened = sum(r[3] is None for r in vs)
        inverted = sum(r[2] is not None and r[3] is not None and r[3] <= r[2] for r in vs)
        flags = sum(r[4] is None or r[4] != (r[3] is None) for r in vs)
        if opened > 1 or pairs or inverted or flags:
            expected[c] = (opened, pairs, inverted, flags)
    assert got == expected


def test_upsert_in_parts_equals_whole(spark, sf001):
    from ledgerflow.sources.tables import read_table
    snapshot = read_table(spark, sf001, "order_snapshot")
    updates = read_table(spark, sf001, "order_updates")
    first = oc.merge_candidates(snapshot, updates.where("quantity % 2 = 0"))
    rest = updates.where("quantity IS NULL OR quantity % 2 <> 0")
    parts = oc.merge_candidates(first, rest).select(*oc.ORDER_COLUMNS).collect()
    whole = oc.upsert_by_key(snapshot, updates).collect()
    assert sorted(map(tuple, parts), key=repr) == sorted(map(tuple, whole), key=repr)


def test_grouped_operators(spark):
    from ledgerflow.operators.aggregates import group_collect_set, group_count, group_max, rollup_sum
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 3), ("a", None), (None, 2), ("b", None)],
                               "k STRING, v INT")
    sets = {r[0]: r[1] for r in group_collect_set(df, ["k"], "v", "s").collect()}
    assert sets == {"a": [1, 3], None: [2], "b": []}
    counts = {r[0]: r[1] for r in group_count(df, ["k"], "v", "n").collect()}
    assert counts == {"a": 3, None: 1, "b": 0}
    distinct = {r[0]: r[1] for r in group_count(df, ["k"], "v", "n", distinct=True).collect()}
    assert distinct == {"a": 2, None: 1, "b": 0}
    maxima = {r[0]: r[1] for r in group_max(df, ["k"], "v").collect()}
    assert maxima == {"a": 3, None: 2, "b": None}
    rolled = {(r[0], r[2]): r[1] for r in rollup_sum(df, ["k"], "v", "total").collect()}
    # level 0 holds the real NULL key; level 1 is the grand total
    assert rolled == {("a", 0): 7, (None, 0): 2, ("b", 0): None, (None, 1): 9}


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_results_ignore_input_partitioning(spark, sf001, parts):
    from ledgerflow.plans import order_analytics as oa
    from ledgerflow.sources.tables import read_table
    snapshot = read_table(spark, sf001, "order_snapshot")
    updates = read_table(spark, sf001, "order_updates")
    lines = read_table(spark, sf001, "order_details")
    base_upsert = sorted(map(tuple, oc.upsert_by_key(snapshot, updates).collect()), key=repr)
    base_head = [tuple(r) for r in oa.rollup_sorted_head(lines).collect()]
    got_upsert = sorted(map(tuple, oc.upsert_by_key(snapshot.repartition(parts),
                                                     updates.repartition(parts)).collect()), key=repr)
    got_head = [tuple(r) for r in oa.rollup_sorted_head(lines.repartition(parts)).collect()]
    assert got_upsert == base_upsert
    assert got_head == base_head


def test_version_gaps_match_sorted_pairs(spark):
    rnd = random.Random(5)
    days = [None] + [D(f"2020-01-{d:02d}") for d in range(1, 12)]
    rows = [(c, rnd.choice(["A", "B", "C", None]), rnd.choice(days), rnd.choice(days), None)
            for c in range(30) for _ in range(rnd.randint(1, 7))]
    df = spark.createDataFrame(rows, ADDRESS_HISTORY)
    got = sorted(tuple(r) for r in ah.address_version_gaps(df).collect())

    def order(r):
        return (r[2] is not None, r[2] or dt.date.min, r[3] is None, r[3] or dt.date.min,
                r[1] is not None, r[1] or "")

    expected = []
    for c in range(30):
        vs = sorted({r[:4] for r in rows if r[0] == c}, key=order)
        for a, b in zip(vs, vs[1:]):
            if a[3] is not None and b[2] is not None and a[3] < b[2]:
                expected.append((c, a[3], b[2], (b[2] - a[3]).days))
    assert got == sorted(expected)
