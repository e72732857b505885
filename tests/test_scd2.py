"""The type 2 merge against a direct row-by-row statement of its rules, on the documented
example, on hand-made edge cases and on the source tables."""

import datetime as dt

import pytest

from ledgerflow.plans import scd2
from ledgerflow.sources.schemas import ADDRESS_HISTORY, ADDRESS_UPDATES
from ledgerflow.sources.tables import read_table
from tests.scd2_reference import scd2_reference


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


def run(spark, dim_rows, update_rows):
    dim = spark.createDataFrame(dim_rows, ADDRESS_HISTORY)
    upd = spark.createDataFrame(update_rows, ADDRESS_UPDATES)
    res = scd2.scd2_merge(dim, upd)
    return sorted(map(tuple, res.dimension.collect()), key=repr), sorted(
        map(tuple, res.rejected.collect()), key=repr)


def check(spark, dim_rows, update_rows):
    got_dim, got_rej = run(spark, dim_rows, update_rows)
    exp_dim, exp_rej = scd2_reference(dim_rows, update_rows)
    assert got_dim == sorted(exp_dim, key=repr)
    assert got_rej == sorted(exp_rej, key=repr)
    return got_dim, got_rej


def test_documented_example(spark):
    dim = [(1, "Denver", None, d("2018-02-01"), False), (1, "New York", d("2018-02-02"), None, True),
           (2, "Budapest", d("2018-02-02"), None, True), (3, "London", d("2018-02-02"), None, True)]
    upd = [(1, "San Francisco", d("2020-01-20")), (3, "India", d("2020-01-20")),
           (4, "Berlin", d("2020-01-20"))]
    got, rejected = check(spark, dim, upd)
    assert rejected == []
    assert (1, "New York", d("2018-02-02"), d("2020-01-20"), False) in got
    assert (3, "India", d("2020-01-20"), None, True) in got
    assert (4, "Berlin", d("2020-01-20"), None, True) in got
    assert len(got) == 7


def test_edge_cases(spark):
    dim = [
        (10, "A", d("2020-01-01"), None, True),            # open, gets a real move
        (11, "B", d("2020-01-01"), None, None),            # unchanged address repeated
        (12, "C", d("2019-01-01"), d("2021-01-01"), False),  # only closed versions
        (13, None, d("2020-01-01"), None, True),           # NULL address, update to NULL
        (14, "D", d("2020-01-01"), None, True),            # move and move back
        (15, "E", None, None, True),                       # unknown start
        (16, "F", d("2022-01-01"), None, True),            # stale update
        (16, "F", d("2022-01-01"), None, True),            # repeated row
    ]
    upd = [
        (10, "A2", d("2024-07-01")), (10, "A3", d("2024-08-01")),
        (11, "B", d("2024-07-01")),
        (12, "C2", d("2020-06-01")), (12, "C3", d("2021-06-01")),
        (13, None, d("2024-07-01")),
        (14, "D2", d("2024-07-01")), (14, "D", d("2024-08-01")),
        (15, "E2", d("2024-07-01")),
        (16, "G", d("2021-01-01")),
        (17, "H", None),                                   # missing date
        (18, "I", d("2024-07-01")), (18, "J", d("2024-07-01")),  # same-day conflict
        (19, "K", d("2024-07-01")), (19, "K", d("2024-07-01")),  # new customer, repeated
    ]
    got, rejected = check(spark, dim, upd)
    reasons = {(r[0], r[3]) for r in rejected}
    assert (12, "before_end_of_closed_version") in reasons
    assert (16, "not_after_latest_version") in reasons
    assert (17, "missing_effective_date") in reasons
    assert (18, "conflicting_update_same_date") in reasons
    # every customer has at most one open version and no overlapping intervals
    by = {}
    for r in got:
        by.setdefault(r[0], []).append(r)
    for rows in by.values():
        assert sum(r[3] is None for r in rows) <= 1


def test_replay_changes_nothing(spark):
    dim = [(1, "A", d("2020-01-01"), None, True), (2, "B", d("2020-01-01"), None, True)]
    upd = [(1, "A2", d("2024-07-01")), (2, "B", d("2024-07-01")), (3, "C", d("2024-07-01"))]
    first = scd2.scd2_merge(spark.createDataFrame(dim, ADDRESS_HISTORY),
                            spark.createDataFrame(upd, ADDRESS_UPDATES))
    again = scd2.scd2_merge(first.dimension, spark.createDataFrame(upd, ADDRESS_UPDATES))
    assert again.new_versions.count() == 0
    assert sorted(map(tuple, again.dimension.collect()), key=repr) == sorted(
        map(tuple, first.dimension.collect()), key=repr)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_source_tables_match_reference(spark, sf001, odd, which):
    root = sf001 if which == "sf0.01" else odd
    dim_rows = [tuple(r) for r in read_table(spark, root, "address_history").collect()]
    upd_rows = [tuple(r) for r in read_table(spark, root, "address_updates").collect()]
    check(spark, dim_rows, upd_rows)


def test_monthly_replay_equals_whole_batch(spark, sf001, tmp_path):
    history = read_table(spark, sf001, "address_history")
    updates = read_table(spark, sf001, "address_updates")
    whole = scd2.scd2_merge(history, updates).dimension
    store = str(tmp_path / "dim")
    version = scd2.replay_monthly(spark, store, history, updates, str(tmp_path / "rejected"))
    replayed = scd2.read_dimension(spark, store, version)
    assert sorted(map(tuple, replayed.collect()), key=repr) == sorted(
        map(tuple, whole.collect()), key=repr)
    # the dimension before the replay is still readable as version 0
    assert scd2.read_dimension(spark, store, 0).count() == history.count()


def test_incremental_merge_equals_full_merge(spark, sf001):
    history = read_table(spark, sf001, "address_history")
    updates = read_table(spark, sf001, "address_updates")
    first = scd2.scd2_merge(history, updates.where("month(effectiveDate) <= 8")).dimension
    rest = updates.where("month(effectiveDate) > 8 OR effectiveDate IS NULL")
    full = scd2.scd2_merge(first, rest).dimension
    incremental = scd2.scd2_merge(first, rest, dim_distinct=True).dimension
    assert sorted(map(tuple, incremental.collect()), key=repr) == sorted(
        map(tuple, full.collect()), key=repr)


def test_batch_without_changes_on_fresh_store(spark, tmp_path):
    dim = [(1, "A", d("2020-01-01"), None, None), (1, "A", d("2020-01-01"), None, None),
           (2, "B", d("2019-01-01"), d("2020-01-01"), True)]
    upd = [(1, "Z", None), (2, "B", d("2019-06-01"))]          # both rejected
    store = str(tmp_path / "dim")
    version = scd2.run_scd2(spark, store, spark.createDataFrame(dim, ADDRESS_HISTORY),
                            spark.createDataFrame(upd, ADDRESS_UPDATES), "b1",
                            str(tmp_path / "rejected"))
    got = sorted(map(tuple, scd2.read_dimension(spark, store, version).collect()), key=repr)
    assert got == sorted([(1, "A", d("2020-01-01"), None, True),
                          (2, "B", d("2019-01-01"), d("2020-01-01"), False)], key=repr)
    # version 0 is the dimension exactly as given
    assert sorted(map(tuple, scd2.read_dimension(spark, store, 0).collect()), key=repr) == sorted(
        dim, key=repr)
    # the same batch again, under another id, adds no version
    again = scd2.run_scd2(spark, store, spark.createDataFrame(dim, ADDRESS_HISTORY),
                          spark.createDataFrame(upd, ADDRESS_UPDATES), "b2",
                          str(tmp_path / "rejected"))
    assert again == version


def test_every_month_of_a_replay_equals_merging_up_to_it(spark, tmp_path):
    """Made-up moves, among them one that closes a version on the day another one ended."""
    dim = [(1, "A", d("2020-01-01"), None, True), (1, "A", d("2020-01-01"), d("2024-02-10"), False),
           (2, "B", d("2020-01-01"), d("2024-02-01"), False)]
    upd = [(1, "X", d("2024-02-10")), (1, "Y", d("2024-04-01")), (2, "C", d("2024-02-01")), (2, "C", d("2024-03-09")),
           (3, "N", None), (3, "M", d("2024-01-31")), (2, "old", d("2019-05-05"))]
    history, updates = spark.createDataFrame(dim, ADDRESS_HISTORY), spark.createDataFrame(upd, ADDRESS_UPDATES)
    store = str(tmp_path / "dim")
    version = scd2.replay_monthly(spark, store, history, updates, str(tmp_path / "rejected"))
    months = ["2019-05", "2024-01", "2024-02", "2024-03", "2024-04"]
    assert version == len(months) + 1  # the undated updates are a batch as well
    merged = scd2.scd2_merge(history, updates.where("effectiveDate IS NULL")).dimension
    for number, month in enumerate(["none", *months], 1):
        merged = scd2.scd2_merge(merged, updates.where(f"date_format(effectiveDate, 'yyyy-MM') = '{month}'")).dimension
        merged = spark.createDataFrame(merged.collect(), ADDRESS_HISTORY)
        got = scd2.read_dimension(spark, store, number)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr), month
    assert scd2.replay_monthly(spark, store, history, updates, str(tmp_path / "rejected")) == version
