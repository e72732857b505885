"""Repairing the address dimension and applying late moves, against a day-by-day statement."""

import datetime as dt
import random

from ledgerflow.plans import address_repair, scd2
from ledgerflow.sources.schemas import ADDRESS_HISTORY, ADDRESS_UPDATES

FIRST, DAYS = dt.date(2024, 1, 1), 14


def day(n):
    return None if n is None else FIRST + dt.timedelta(days=n)


def in_force(versions, d):
    """(address,) valid on day ``d``, or None."""
    valid = [v for v in versions if (v[2] is None or v[2] <= d) and (v[3] is None or v[3] > d)
             and not (v[2] and v[3] and v[3] <= v[2])]
    best = max((v[2] or dt.date.min for v in valid), default=None)
    names = [v[1] for v in valid if (v[2] or dt.date.min) == best]
    return (min(names, key=lambda a: (a is not None, a or "")),) if names else None


def moved(versions, updates, d):
    borders = [x for v in versions for x in (v[2] or dt.date.min, v[3]) if x and x <= d]
    dates = [u[2] for u in updates if u[2] and u[2] <= d and len({x[1] for x in updates if x[2] == u[2]}) == 1]
    if dates and (not borders or max(dates) >= max(borders)):
        return (next(u[1] for u in updates if u[2] == max(dates)),)
    return in_force(versions, d)


def made_up(seed):
    """Versions and updates of 40 customers, made up for the test."""
    rng = random.Random(seed)

    def some_day():
        return day(rng.choice([None, *range(DAYS)]))

    def name():
        return rng.choice([None, "A", "B", "C"])

    versions = [(rng.randrange(40), name(), some_day(), some_day(), rng.choice([None, True])) for _ in range(160)]
    return versions + versions[:10], [(rng.randrange(45), name(), some_day()) for _ in range(90)]


def check(rows, expected):
    """``rows`` state exactly ``expected(customer, day)``, in longest runs."""
    for c in range(45):
        own = [r for r in rows if r[0] == c]
        for d in map(day, range(-1, DAYS + 1)):
            covering = [r for r in own if (r[2] is None or r[2] <= d) and (r[3] is None or r[3] > d)]
            assert [(r[1],) for r in covering] == [x for x in [expected(c, d)] if x], (c, d)
        ends = {(r[1], r[3]) for r in own if r[3]}
        assert not any((r[1], r[2]) in ends for r in own), "two runs of one address touch"
        assert all(r[4] == (r[3] is None) for r in own)


def of(rows, customer):
    return [r for r in rows if r[0] == customer]


def test_repair_and_late_moves_day_by_day(spark):
    versions, updates = made_up(5)
    repaired = address_repair.repaired_history(spark.createDataFrame(versions, ADDRESS_HISTORY))
    rows = [tuple(r) for r in repaired.collect()]
    check(rows, lambda c, d: in_force(of(versions, c), d))
    again = address_repair.repaired_history(repaired)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(rows, key=repr)

    applied = address_repair.checked_updates(spark.createDataFrame(updates, ADDRESS_UPDATES)).where("reason IS NULL")
    late = address_repair.with_late_moves(repaired, applied)
    found = [tuple(r) for r in late.collect()]
    check(found, lambda c, d: moved(of(rows, c), of(updates, c), d))
    twice = address_repair.with_late_moves(late, applied)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(found, key=repr)


def test_versions_and_rejected_moves_are_stored(spark, tmp_path):
    versions, updates = made_up(6)
    history, moves = spark.createDataFrame(versions, ADDRESS_HISTORY), spark.createDataFrame(updates, ADDRESS_UPDATES)
    store, rejects = str(tmp_path / "dim"), str(tmp_path / "rejected")
    version = address_repair.run_late_moves(spark, store, history, moves, "moves", rejects)
    assert address_repair.run_late_moves(spark, store, history, moves, "moves", rejects) == version == 2
    assert scd2.read_dimension(spark, store, 0).count() == len(versions)
    reasons = {r["reason"] for r in spark.read.parquet(rejects).select("reason").distinct().collect()}
    assert reasons == {"missing_effective_date", "conflicting_update_same_date"}
