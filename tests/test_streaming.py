"""Streams on small files built here: restarts neither lose nor double rows, and the final
state equals the batch job."""

import datetime as dt

from ledgerflow.plans import order_changes as oc
from ledgerflow.plans import landing
from ledgerflow.sources.schemas import ORDER_STATE, SALE_LANDING_RAW
from ledgerflow.sources.snapshots import SnapshotStore
from ledgerflow.streaming.landing import (read_daily_totals, read_routing_output,
                                          start_daily_totals_stream, start_routing_stream)
from ledgerflow.streaming.latest_sales import read_latest_sales, start_latest_sales_stream
from ledgerflow.streaming.orders import start_order_upsert_stream

D = dt.date.fromisoformat


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_order_stream_restart_equals_batch_upsert(spark, tmp_path):
    snapshot = spark.createDataFrame(
        [("001", "c1", 1, 1.0, D("2020-01-01"), D("2020-01-01")),
         ("002", "c2", 2, 2.0, D("2020-01-01"), D("2020-03-01"))], ORDER_STATE)
    batches = [
        [("001", "c1", 5, 5.0, D("2020-01-01"), D("2020-02-01"))],
        [("002", "c2", 7, 7.0, D("2020-01-01"), D("2020-02-01")),      # stale: still wins
         ("003", "c3", 1, 1.0, None, None)],
        [("001", "c1", 9, 9.0, D("2020-01-01"), D("2020-01-15"))],      # older than batch 1
    ]
    incoming, state, ckpt = (str(tmp_path / n) for n in ("in", "state", "ckpt"))
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, ORDER_STATE).coalesce(1).write.mode("append").parquet(incoming)
        q = start_order_upsert_stream(spark, incoming, state, snapshot, ckpt,
                                      max_files_per_trigger=1)
        q.awaitTermination()                     # stop after each file, restart for the next
    all_updates = spark.createDataFrame([r for b in batches for r in b], ORDER_STATE)
    assert rows(oc.read_order_state(spark, state)) == rows(oc.upsert_by_key(snapshot, all_updates))
    store = SnapshotStore(spark, state)
    assert len(store.committed_versions()) == 1 + len(batches)


def test_landing_streams_match_batch_jobs(spark, tmp_path):
    landed = dt.datetime(2024, 6, 1, 12, 0, 0)
    # Made-up landing records over two files.
    files = [
        [("s1", "P1", "2", "V1", "2024-06-01 10:00:00", "10.5", "EUR", "f1", landed),
         ("s2", "P1", "x", "V1", "2024-06-01 11:00:00", "1.0", "EUR", "f1", landed)],
        [("s3", "P2", "1", " ", "2024-05-20 09:00:00", "3.25", "USD", "f2",
          landed + dt.timedelta(days=1)),
         ("s4", "P2", "4", "V2", "2024-06-01 23:59:59", "1e1", "EUR", "f2",
          landed + dt.timedelta(days=1))],
    ]
    base = tmp_path
    for f in files:
        spark.createDataFrame(f, SALE_LANDING_RAW).coalesce(1).write.mode("append").parquet(
            str(base / "in"))
        start_routing_stream(spark, str(base / "in"), str(base / "acc"), str(base / "hold"),
                             str(base / "ckpt_route"), max_files_per_trigger=1).awaitTermination()
        start_daily_totals_stream(spark, str(base / "in"), str(base / "totals"),
                                  str(base / "ckpt_totals"),
                                  max_files_per_trigger=1).awaitTermination()
    raw = spark.createDataFrame([r for f in files for r in f], SALE_LANDING_RAW)
    routed = read_routing_output(spark, str(base / "acc"), str(base / "hold"))
    assert rows(routed) == rows(landing.route_landing(raw))
    assert rows(read_daily_totals(spark, str(base / "totals"))) == rows(
        landing.landing_daily_currency_totals(raw))


def test_latest_sales_state_is_on_disk_in_a_fixed_number_of_parts(spark, tmp_path):
    landed = dt.datetime(2024, 6, 1, 12, 0, 0)
    # Made-up landing records: s1 is corrected by the second file, s2 is sent again without change.
    files = [
        [("s1", "P1", "2", "V1", "2024-06-01 10:00:00", "10.5", "EUR", "f1", landed),
         ("s2", "P1", "3", "V1", "2024-06-01 11:00:00", "1.0", None, "f1", landed)],
        [("s1", "P1", "4", "V1", "2024-06-01 10:00:00", "21", "EUR", "f2", landed + dt.timedelta(days=90)),
         ("s2", "P1", "3", "V1", "2024-06-01 11:00:00", "1.0", None, "f1", landed)],
    ]
    incoming, sales, ckpt = (str(tmp_path / n) for n in ("in", "sales", "ckpt"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for f in files:
        spark.createDataFrame(f, SALE_LANDING_RAW).coalesce(1).write.mode("append").parquet(incoming)
        start_latest_sales_stream(spark, incoming, sales, ckpt, state_parts=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    parts = [p for p in (tmp_path / "ckpt" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) == 3 and all(list(p.glob("*.changelog")) for p in parts)
    raw = spark.createDataFrame([r for f in files for r in f], SALE_LANDING_RAW)
    assert rows(read_latest_sales(spark, sales)) == rows(landing.landing_sale_latest_version(raw))
