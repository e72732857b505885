"""Rows at the edges of the rules: line feeds in fields, versions that become equal, stale updates
in later batches, second streams on one output.  All rows are made up for the tests."""

import datetime as dt

import pytest

from ledgerflow.operators.selection import desc, first_per_group
from ledgerflow.plans import landing, order_changes, scd2
from ledgerflow.plans.address_history import DIM_COLUMNS
from ledgerflow.sources import files
from ledgerflow.sources.schemas import ORDER_STATE, SALE_LANDING_RAW
from ledgerflow.streaming.landing import read_routing_output, start_routing_stream
from ledgerflow.streaming.orders import start_order_upsert_stream

D = dt.date
DIM = "customerId BIGINT, address STRING, effectiveDate DATE, endDate DATE, is_current BOOLEAN"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def landed(spark, *sales):
    at = dt.datetime(2024, 6, 1)
    return spark.createDataFrame([(*s, "f1", at) for s in sales], SALE_LANDING_RAW)


def test_values_with_a_final_line_feed_do_not_fit(spark):
    raw = landed(spark, ("s1", "P1", "12\n", "V", "2024-05-01 10:00:00\n", "1.5\n", "EUR"))
    typed = landing.type_landing(raw).first()
    assert (typed["Quantity_Sold"], typed["Sale_Date"], typed["Sale_Amount"]) == (None, None, None)
    day = landed(spark, ("s1", "P1", "1", "V", "2024-05-01\n", "1", "EUR"))
    assert landing.sale_day_parse(day).first()["sale_day"] is None


def test_strict_day_fails_whatever_is_selected(spark):
    raw = landed(spark, ("s1", "P1", "1", "V", "not a date", "1", "EUR"))
    with pytest.raises(Exception, match="unreadable sale date"):
        landing.sale_day_parse(raw, strict=True).count()


def test_csv_keeps_every_text(spark, tmp_path):
    texts = ["a\nb", 'say "hi"', "C:\\", "\\N", "\\\\N", "", " x ", None, "a,b", "é"]
    df = spark.createDataFrame(list(enumerate(texts)), "id INT, v STRING")
    files.csv_sink(df, str(tmp_path / "out"))
    assert rows(files.csv_scan_typed(spark, str(tmp_path / "out"), "id INT, v STRING", header=True)) == rows(df)


def test_raw_csv_quotes_and_backslashes(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('"say ""hi""",2,3\n"C:\\",x,y\n')
    assert rows(files.csv_scan_raw(spark, str(tmp_path / "in"), 3)) == [("C:\\", "x", "y"), ('say "hi"', "2", "3")]


@pytest.mark.parametrize("distinct", [True, False])
def test_closing_a_version_does_not_repeat_a_stored_one(spark, distinct):
    dim = spark.createDataFrame([(1, "a", D(2020, 1, 1), D(2021, 1, 1), False), (1, "a", D(2020, 1, 1), None, True),
                                 (2, "z", D(2020, 1, 1), None, True)], DIM)
    updates = spark.createDataFrame([(1, "b", D(2021, 1, 1))], "customerId BIGINT, address STRING, effectiveDate DATE")
    merged = scd2.scd2_merge(dim, updates, dim_distinct=distinct).dimension
    assert rows(merged.select(*DIM_COLUMNS)) == [
        (1, "a", D(2020, 1, 1), D(2021, 1, 1), False), (1, "b", D(2021, 1, 1), None, True), (2, "z", D(2020, 1, 1), None, True)]


def test_stale_update_of_a_second_batch_wins(spark, tmp_path):
    def order(quantity, day):
        return spark.createDataFrame([("1", "c1", quantity, 1.0, D(2024, 1, 1), day)], ORDER_STATE)

    store = str(tmp_path / "orders")
    base, first, stale = order(1, D(2024, 1, 1)), order(2, D(2024, 3, 1)), order(3, D(2024, 2, 1))
    order_changes.run_order_upsert(spark, store, base, first, "one")
    order_changes.run_order_upsert(spark, store, base, stale, "two")
    assert rows(order_changes.read_order_state(spark, store)) == rows(stale)


def test_not_a_number_is_greatest(spark):
    df = spark.createDataFrame([(1, 5.0, "a"), (1, float("nan"), "b")], "k INT, v DOUBLE, t STRING")
    assert first_per_group(df, ["k"], [desc("v")]).first()["t"] == "b"


def test_second_stream_adds_its_rows(spark, tmp_path):
    def order(number):
        return spark.createDataFrame([(number, "c", 1, 1.0, D(2024, 1, 1), D(2024, 1, 1))], ORDER_STATE)

    base = str(tmp_path)
    for n in ("2", "3"):
        order(n).write.parquet(f"{base}/in{n}")
        start_order_upsert_stream(spark, f"{base}/in{n}", f"{base}/state", order("1"), f"{base}/check{n}").awaitTermination()
        landed(spark, (f"s{n}", "P1", "1", "V", "2024-05-01 10:00:00", "1", "EUR")).write.parquet(f"{base}/sales{n}")
        start_routing_stream(spark, f"{base}/sales{n}", f"{base}/ok", f"{base}/hold", f"{base}/route{n}").awaitTermination()
    assert [r[0] for r in rows(order_changes.read_order_state(spark, f"{base}/state"))] == ["1", "2", "3"]
    assert [r[0] for r in rows(read_routing_output(spark, f"{base}/ok", f"{base}/hold"))] == ["s2", "s3"]
