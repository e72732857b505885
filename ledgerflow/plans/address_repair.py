"""A clean address dimension: at most one address of a customer on any day.

Both jobs here describe a customer's history as events, each saying which address is in force from
a day on, and then join equal neighbours to the longest unbroken runs.  Days are numbers; an
unknown start is the earliest day and an open end the latest, so no step needs a NULL case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.selection import asc, desc, first_per_group
from ledgerflow.plans.address_history import DIM_COLUMNS, KEY, UPDATE_COLUMNS
from ledgerflow.plans.scd2 import DISTINCT_VERSION, MISSING_DATE, SAME_DATE_CONFLICT, dimension_version
from ledgerflow.session import stored
from ledgerflow.sources.files import attempt_folder
from ledgerflow.sources.snapshots import SnapshotStore

EARLIEST, LATEST = -(10**9), 10**9
# Recorded with every version these jobs write: no customer has two addresses on one day.
REPAIRED = {**DISTINCT_VERSION, "repaired": True}


def _day(column: str, unknown: int) -> Column:
    return F.coalesce(F.unix_date(column), F.lit(unknown))


def unbroken_runs(events: DataFrame) -> DataFrame:
    """Versions from events ``customerId, day, covered, address`` (one per customer and day): from
    ``day`` on the customer has ``address``, or none if not ``covered``.  A customer's events are at
    most one per calendar day, which bounds the windows."""
    by_day = Window.partitionBy(KEY).orderBy("day")
    state = F.struct("covered", F.when(F.col("covered"), F.col("address")).alias("address"))
    changes = (events.select(KEY, "day", state.alias("state"))
               .withColumn("before", F.lag("state").over(by_day))
               .where(~F.col("state").eqNullSafe(F.col("before"))))
    runs = changes.withColumn("until", F.lead("day").over(by_day)).where("state.covered")
    start = F.when(F.col("day") > EARLIEST, F.date_from_unix_date("day"))
    end = F.date_from_unix_date("until")
    return runs.select(KEY, F.col("state.address").alias("address"), start.alias("effectiveDate"),
                       end.alias("endDate"), F.col("until").isNull().alias("is_current"))


def repaired_history(history: DataFrame) -> DataFrame:
    """The dimension with one address per customer and day, and longest unbroken runs.

    On a day with several valid versions the one that started last holds (ties: the smallest
    address, NULL first).  That can only change on days where some version starts or ends, so each
    such day is joined with the versions valid on it and keeps the best.  Versions that end before
    they start are never valid; the stored ``is_current`` does not matter.
    """
    versions = history.select(KEY, _day("effectiveDate", EARLIEST).alias("start"), _day("endDate", LATEST).alias("end"),
                              "address").where("start < end")
    # of equal spans only the smallest address can ever hold
    versions = first_per_group(versions, [KEY, "start", "end"], [asc("address")])
    borders = versions.select(F.col(KEY).alias("_key"), F.explode(F.array("start", "end")).alias("day"))
    borders = borders.where(F.col("day") < LATEST).distinct()
    valid = (F.col("_key") == F.col(KEY)) & F.col("day").between(F.col("start"), F.col("end") - 1)
    found = borders.join(versions, valid, "left").select(F.col("_key").alias(KEY), "day", "start", "address")
    best = first_per_group(found, [KEY, "day"], [desc("start"), asc("address")])
    return unbroken_runs(best.select(KEY, "day", F.col("start").isNotNull().alias("covered"), "address"))


def checked_updates(updates: DataFrame) -> DataFrame:
    """The distinct updates with the ``reason`` why one cannot apply: it has no date, or the customer
    has another address on that date."""
    u = updates.select(*UPDATE_COLUMNS).distinct()
    addresses = F.count(F.lit(1)).over(Window.partitionBy(KEY, "effectiveDate"))
    reason = F.when(F.col("effectiveDate").isNull(), MISSING_DATE).when(addresses > 1, SAME_DATE_CONFLICT)
    return u.withColumn("reason", reason)


def with_late_moves(repaired: DataFrame, applied: DataFrame) -> DataFrame:
    """A repaired dimension after applying updates of any age.

    An update holds from its date until the next update, or the next day on which a repaired version
    starts or ends.  So whatever happened last decides; on one day an update beats a start, and a
    start beats an end.
    """
    start, end, moved = _day("effectiveDate", EARLIEST), F.unix_date("endDate"), F.unix_date("effectiveDate")

    def events(df: DataFrame, day: Column, weight: int) -> DataFrame:
        return df.select(KEY, day.alias("day"), F.lit(weight).alias("weight"), F.lit(weight > 0).alias("covered"), "address")

    ended = events(repaired.where("endDate IS NOT NULL"), end, 0)
    every = ended.unionByName(events(repaired, start, 1)).unionByName(events(applied, moved, 2))
    return unbroken_runs(first_per_group(every, [KEY, "day"], [desc("weight")]))


def run_repair(spark: SparkSession, store_root: str | SnapshotStore, history: DataFrame, batch_id: str = "repair") -> int:
    """Commit the repaired dimension as a new version, unless the current one is repaired already.
    The store starts from ``history``.  Returns the version holding the result."""
    store = store_root if isinstance(store_root, SnapshotStore) else SnapshotStore(spark, store_root)
    current = store.initialize(history.select(*DIM_COLUMNS))
    if store.properties().get("repaired"):
        return current
    return store.write(repaired_history(dimension_version(store)), batch_id, properties=REPAIRED)


def run_late_moves(spark: SparkSession, store_root: str, history: DataFrame, updates: DataFrame,
                   batch_id: str, rejects_root: str) -> int:
    """Repair the stored dimension, apply ``updates`` of any date and commit the result as a new
    version.  Updates that cannot apply are written with their reason under
    ``rejects_root/batch=<batch_id>``.  A committed batch is not applied again."""
    store = SnapshotStore(spark, store_root)
    done = store.version_of_batch(batch_id)
    if done is not None:
        return done
    run_repair(spark, store, history, f"repair-before-{batch_id}")
    checked = stored(checked_updates(updates), "checked-moves")
    checked.where("reason IS NOT NULL").write.parquet(attempt_folder(rejects_root, f"batch={batch_id}"))
    merged = with_late_moves(dimension_version(store), checked.where("reason IS NULL"))
    return store.write(merged, batch_id, properties=REPAIRED)


_REPAIRED_SQL = """
WITH v AS (
  SELECT DISTINCT customerId, address, coalesce(effectiveDate, DATE '0001-01-01') AS s, coalesce(endDate, DATE '9999-12-31') AS e
  FROM address_history WHERE coalesce(effectiveDate, DATE '0001-01-01') < coalesce(endDate, DATE '9999-12-31')),
b AS (SELECT customerId, s AS d FROM v UNION SELECT customerId, e FROM v WHERE e < DATE '9999-12-31'),
f AS (
  SELECT b.customerId, b.d, v.s IS NOT NULL AS covered, v.address,
    row_number() OVER (PARTITION BY b.customerId, b.d ORDER BY v.s DESC NULLS LAST, v.address NULLS FIRST) AS rn
  FROM b LEFT JOIN v ON v.customerId = b.customerId AND v.s <= b.d AND v.e > b.d),
repaired_events AS (SELECT customerId, d, covered, address FROM f WHERE rn = 1)
"""


def _runs_sql(events: str) -> str:
    return f"""
c AS (
  SELECT *, lag(covered) OVER w AS was, lag(address) OVER w AS old FROM {events} WINDOW w AS (PARTITION BY customerId ORDER BY d)),
r AS (
  SELECT *, lead(d) OVER (PARTITION BY customerId ORDER BY d) AS u FROM c
  WHERE was IS NULL OR was <> covered OR address IS DISTINCT FROM old)
SELECT customerId, address, nullif(d, DATE '0001-01-01') AS effectiveDate, u AS endDate, u IS NULL AS is_current FROM r WHERE covered
"""


ADDRESS_HISTORY_REPAIR_SQL = f"{_REPAIRED_SQL}, {_runs_sql('repaired_events')}"

# An update is looked up day by day: on each day of change, the latest update against the latest border.
ADDRESS_HISTORY_LATE_MOVES_SQL = f"""
WITH repaired AS ({ADDRESS_HISTORY_REPAIR_SQL}),
h AS (SELECT customerId, address, coalesce(effectiveDate, DATE '0001-01-01') AS s, endDate AS e FROM repaired),
once AS (SELECT DISTINCT * FROM address_updates WHERE effectiveDate IS NOT NULL),
m AS (SELECT customerId, effectiveDate AS d, any_value(address) AS address, count(*) AS n,
        bool_or(address IS NULL) AS missing FROM once GROUP BY ALL HAVING count(*) = 1),
days AS (SELECT customerId, s AS d FROM h UNION SELECT customerId, e FROM h WHERE e IS NOT NULL UNION SELECT customerId, d FROM m),
u AS (SELECT days.customerId, days.d, max(m.d) AS moved FROM days LEFT JOIN m ON m.customerId = days.customerId AND m.d <= days.d
      GROUP BY ALL),
b AS (SELECT customerId, s AS x FROM h UNION SELECT customerId, e FROM h WHERE e IS NOT NULL),
k AS (SELECT u.customerId, u.d, u.moved, max(b.x) AS border FROM u LEFT JOIN b ON b.customerId = u.customerId AND b.x <= u.d
      GROUP BY ALL),
ev AS (
  SELECT k.customerId, k.d,
    (k.moved IS NOT NULL AND (k.border IS NULL OR k.moved >= k.border)) OR h.s IS NOT NULL AS covered,
    CASE WHEN k.moved IS NOT NULL AND (k.border IS NULL OR k.moved >= k.border) THEN m.address ELSE h.address END AS address
  FROM k LEFT JOIN m ON m.customerId = k.customerId AND m.d = k.moved
  LEFT JOIN h ON h.customerId = k.customerId AND h.s <= k.d AND (h.e IS NULL OR h.e > k.d)),
{_runs_sql('ev')}
"""
