"""Row copies, changes between versions, totals kept by batch, and tables stored in parts."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.operators.copies import count_copies, repeat_rows
from ledgerflow.plans import order_changes as oc
from ledgerflow.plans import order_versions as ov
from ledgerflow.sources.schemas import ORDER_STATE

D = dt.date(2024, 3, 5)


def order(no, quantity=1, day=D, customer="c1"):
    return (no, customer, quantity, 2.5, day, D)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_copies_come_back(spark):
    df = spark.createDataFrame([(1, None)] * 25 + [(2, "x")] * 3 + [(3, "y")], "a INT, b STRING")
    counted = count_copies(df, ["a", "b"])
    assert rows(repeat_rows(counted, "copies", per_task=4)) == rows(df)
    assert repeat_rows(counted.withColumn("copies", F.lit(0)), "copies").isEmpty()


def test_changes_turn_one_version_into_the_other(spark):
    old = spark.createDataFrame([order("1"), order("1"), order("2"), order("3", None), order("4"), order("4")], ORDER_STATE)
    new = spark.createDataFrame([order("1"), order("2", 9), order("3", None), order("4"), order("4"), order("5")], ORDER_STATE)
    changes = ov.changed_copies(old, new, oc.ORDER_COLUMNS)
    assert {(r.order_no, r.quantity): (r.copies_before, r.copies_after) for r in changes.collect()} == {
        ("1", 1): (2, 1), ("2", 1): (1, 0), ("2", 9): (0, 1), ("5", 1): (0, 1)}
    assert rows(ov.apply_changes(old, changes, oc.ORDER_COLUMNS)) == rows(new)
    assert ov.changed_copies(old, old, oc.ORDER_COLUMNS).isEmpty()


def test_totals_follow_every_batch(spark, tmp_path):
    snapshot = spark.createDataFrame([order("1"), order("1"), order("2", None), order("3", 4, None)], ORDER_STATE)
    april = dt.date(2024, 4, 1)
    batches = [[order("1", 7, april), order("9", 2, None, None)], [order("2", 3), order("1", 7, april)], [order("3", None, april)]]
    stores = str(tmp_path / "orders"), str(tmp_path / "totals")
    state = oc.upsert_by_key(snapshot, snapshot.limit(0))
    for i, batch in enumerate(batches):
        updates = spark.createDataFrame(batch, ORDER_STATE)
        version = ov.refresh_order_totals(spark, *stores, snapshot, updates, f"b{i}")
        assert ov.refresh_order_totals(spark, *stores, snapshot, updates, f"b{i}") == version
        state = oc.upsert_by_key(state, updates)
        full = state.groupBy("customer_id", F.trunc("order_date", "month")).agg(F.count("*"), F.sum("quantity"))
        got = ov.read_order_totals(spark, stores[1]).where("grouping_level = 0").drop("grouping_level")
        assert rows(got) == rows(full)
