"""Sources and sinks: values survive round trips; the snapshot store keeps versions safe."""

import datetime as dt

import pytest

from ledgerflow.plans import exports
from ledgerflow.sources import files
from ledgerflow.sources.jdbc import RangeSplit
from ledgerflow.sources.schemas import ADDRESS_HISTORY
from ledgerflow.sources.snapshots import SnapshotStore

# Made-up addresses with the characters that break naive CSV handling.
TRICKY = [
    (1, None, None, None, None),
    (2, "", dt.date(2020, 1, 1), None, True),
    (3, "  padded  ", dt.date(2020, 1, 1), dt.date(2021, 1, 1), False),
    (4, 'say "hi", then go', dt.date(2020, 1, 1), None, True),
    (5, "Straße 5, Åre", None, dt.date(2021, 1, 1), None),
    (5, "Straße 5, Åre", None, dt.date(2021, 1, 1), None),
    (6, "0012", dt.date(2020, 1, 1), None, True),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_keeps_values(spark, tmp_path, single_file):
    df = spark.createDataFrame(TRICKY, ADDRESS_HISTORY).repartition(3)
    folder = str(tmp_path / "dim")
    back = exports.dimension_csv_export(spark, df, folder, single_file=single_file)
    assert rows(back) == rows(df)
    header = [p for p in (tmp_path / "dim").iterdir() if p.name.startswith("part-")]
    if single_file:
        assert len(header) == 1
    first = header[0].read_text(encoding="utf-8").splitlines()[0]
    assert first == "customerId,address,effectiveDate,endDate,is_current"


def test_orc_save_modes(spark, tmp_path):
    df = spark.createDataFrame([("007", "c1 ", None, 1.0, None, None)] * 2,
                               "order_no STRING, customer_id STRING, quantity INT, cost DOUBLE, "
                               "order_date DATE, last_updated_date DATE")
    folder = str(tmp_path / "orc")
    assert rows(exports.orc_export(spark, df, folder)) == rows(df)
    with pytest.raises(Exception):
        exports.orc_export(spark, df, folder, mode="errorifexists")
    assert exports.orc_export(spark, df, folder, mode="ignore").count() == 2
    assert exports.orc_export(spark, df, folder, mode="append").count() == 4
    assert exports.orc_export(spark, df, folder, mode="overwrite").count() == 2
    with pytest.raises(ValueError):
        files.orc_sink(df, folder, mode="update")


def test_text_sink_null_token(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), (None, 2), ("", 3)], "name STRING, n BIGINT")
    back = exports.text_export(spark, df, str(tmp_path / "txt"))
    assert sorted(r[0] for r in back.collect()) == [",3", "\\N,2", "a,1"]


def test_csv_scan_raw_positional(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up export lines: quoted comma, empty last field, blank and tab-only lines.
    (folder / "a.csv").write_text('1,"Doe, Jane",Spain\n2,Bo,\n\n  \t\n3\n,,\n', encoding="utf-8")
    got = rows(files.csv_scan_raw(spark, str(folder), n_columns=3))
    assert got == sorted([("1", "Doe, Jane", "Spain"), ("2", "Bo", None), ("3", None, None),
                          (None, None, None)], key=repr)


def test_sequencefile_round_trip(spark, tmp_path):
    folder = tmp_path / "text"
    folder.mkdir()
    (folder / "day1.txt").write_text("100\n\n  \nnon-ASCII: Ærø\n" + "x" * 20000 + "\n",
                                     encoding="utf-8")
    back = exports.sequencefile_roundtrip(spark, str(folder), str(tmp_path / "seq"))
    assert sorted(r[0] for r in back.collect()) == sorted(
        ["100", "", "  ", "non-ASCII: Ærø", "x" * 20000])


def test_snapshot_versions(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    v0 = spark.createDataFrame([(1, "a")], "id INT, v STRING")
    assert store.initialize(v0) == 0
    assert store.write(spark.createDataFrame([(1, "b")], "id INT, v STRING"), batch_id="b1") == 1
    # a batch already committed is not written again
    assert store.write(spark.createDataFrame([(9, "z")], "id INT, v STRING"), batch_id="b1") == 1
    # an existing version is never overwritten
    with pytest.raises(Exception):
        store.write(v0, batch_id="other", version=1)
    assert rows(store.read(1)) == [(1, "b")]
    assert rows(store.read(0)) == [(1, "a")]
    # a stopped write (data files without a commit record) is invisible and never reused
    v0.write.parquet(store._version_path(2))
    fresh = SnapshotStore(spark, str(tmp_path / "store"))
    assert fresh.current_version() == 1
    with pytest.raises(FileNotFoundError):
        fresh.read(2)
    assert fresh.write(v0, batch_id="b2") == 3
    assert fresh.commit_unchanged("b3") == 4
    assert rows(fresh.read(4)) == rows(fresh.read(3))


def test_range_split_is_plain_options():
    split = RangeSplit("customerid", 1, 1000, 8)
    assert (split.column, split.lower, split.upper, split.num_partitions) == ("customerid", 1, 1000, 8)


def test_cancelled_write_leaves_previous_version_current(spark, tmp_path):
    import threading
    import time

    from pyspark.sql import functions as F

    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.initialize(spark.createDataFrame([(1, "a")], "id INT, v STRING"))
    slow = spark.range(0, 200_000_000, numPartitions=64).select(
        F.col("id").cast("int").alias("id"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    sc = spark.sparkContext
    failure = []

    def run():
        sc.setJobGroup("stoppable-write", "write to be stopped", interruptOnCancel=True)
        try:
            store.write(slow, batch_id="big")
        except Exception as e:  # the cancelled job surfaces as an error in this thread
            failure.append(e)

    t = threading.Thread(target=run)
    t.start()
    time.sleep(3)
    sc.cancelJobGroup("stoppable-write")
    t.join()
    assert failure, "the write should have been stopped"
    fresh = SnapshotStore(spark, str(tmp_path / "store"))
    assert fresh.current_version() == 0
    assert rows(fresh.read()) == [(1, "a")]
    small = spark.createDataFrame([(2, "b")], "id INT, v STRING")
    assert fresh.write(small, batch_id="big") == 2      # the stopped folder 1 is never reused
    assert rows(fresh.read()) == [(2, "b")]


def test_attempt_folders_read_once(spark, tmp_path):
    from ledgerflow.sources.files import attempt_folder, read_attempts
    root = str(tmp_path / "out")
    df = spark.createDataFrame([(1, "x"), (2, "y")], "id INT, v STRING")
    for batch in ("batch_id=00000001", "batch_id=00000001", "batch_id=00000002"):
        df.write.parquet(attempt_folder(root, batch))      # batch 1 written twice (a replay)
    # a write that stopped halfway: rows, but no mark of completion
    stopped = attempt_folder(root, "batch_id=00000003")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    back = read_attempts(spark, root)
    assert sorted(tuple(r) for r in back.select("batch_id", "id").collect()) == [
        (1, 1), (1, 2), (2, 1), (2, 2)]


def test_routed_landing_csv_round_trip(spark, tmp_path):
    from ledgerflow.plans import landing
    from ledgerflow.sources.schemas import SALE_LANDING_RAW
    landed = dt.datetime(2024, 6, 1, 12, 0, 0)
    # Made-up landing records: accepted, held for several reasons, text with commas and quotes.
    raw = spark.createDataFrame([
        ("s1", "P1", "2", "V1", "2024-06-01 10:00:00", "10.5", "EUR", "f1", landed),
        ("s2", 'P"2', "x", " ", "bad", "N/A", "eur ", "f1", landed),
        ("s3", "P3, big", "7", "V3", "2024-02-29 23:59:59", "1e-3", None, "f2", landed),
    ], SALE_LANDING_RAW)
    routed = landing.route_landing(raw)
    acc, hold = str(tmp_path / "acc"), str(tmp_path / "hold")
    landing.write_routed(routed, acc, hold, file_format="csv")
    assert rows(landing.read_routed(spark, acc, hold, file_format="csv")) == rows(routed)


def test_compact_output_and_plain_csv_read(spark, tmp_path):
    from ledgerflow.sources import fs
    df = spark.range(0, 1000, numPartitions=8).selectExpr("CAST(id AS STRING) AS a", "'x,y' AS b")
    for n, shuffle in ((None, False), (3, False), (2, True)):
        out = str(tmp_path / f"out_{n}_{shuffle}")
        files.compact_output(df, n, shuffle).write.option("header", False).csv(out)
        count = len(fs.data_files(spark, out))
        assert count == (n or 8)
        back = files.csv_scan_raw(spark, out)
        assert back.columns == ["_c0", "_c1"] and back.count() == 1000
        assert back.where("_c1 = 'x,y'").count() == 1000
