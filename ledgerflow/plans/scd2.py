"""Type 2 history for the address dimension: apply a batch of address updates.

Rules (versions valid ``[effectiveDate, endDate)``, NULL start earliest, NULL end open):

* Repeated rows count once; ``is_current`` is rewritten as "end date is NULL".
* A customer's latest version has the greatest start (NULL lowest); on a tie an open version
  is preferred, then the smallest address.
* An update is rejected, with a reason, when its date is NULL, when the customer has another
  update on that date with a different address, when its date is not after the latest
  version's start, or when the latest version is closed and the date is before its end.
* The remaining updates of a customer apply in date order.  One whose address equals the
  address then in force (null-safe, exact text) changes nothing; otherwise the open latest
  version (if any) is closed on the update's date and a new open version starts.

Applying a batch twice changes nothing the second time: every update is then either rejected
(not after the latest version) or equal to the address in force.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import null_safe_join, split_by_keys
from ledgerflow.operators.selection import asc, desc, first_per_group
from ledgerflow.plans.address_history import DIM_COLUMNS, KEY, UNION_COLUMNS, UPDATE_COLUMNS
from ledgerflow.session import scratch_path
from ledgerflow.sources.files import attempt_folder
from ledgerflow.sources.snapshots import SnapshotStore

REJECT_COLUMNS = UPDATE_COLUMNS + ["reason"]
# Recorded with every dimension version this job writes: its rows are distinct.
DISTINCT_VERSION = {"distinct": True}
# Batch of the updates without a date, applied before the months.
UNDATED = "undated"

# Rejection reasons, in the order they are checked.
MISSING_DATE = "missing_effective_date"
SAME_DATE_CONFLICT = "conflicting_update_same_date"
NOT_AFTER_LATEST = "not_after_latest_version"
BEFORE_CLOSED_END = "before_end_of_closed_version"


# When a merge opened a version, and when it closed one; NULL where the stored dimension says so.
OPENED, CLOSED = "opened_on", "closed_on"


@dataclass
class Scd2Result:
    """``dated`` is the dimension with the days on which this merge opened and closed its versions."""

    dimension: DataFrame
    rejected: DataFrame
    new_versions: DataFrame
    dated: DataFrame


def with_current_flag(dim: DataFrame) -> DataFrame:
    return dim.select(*UNION_COLUMNS, F.col("endDate").isNull().alias("is_current"))


def scd2_merge(dim: DataFrame, updates: DataFrame, dim_distinct: bool = False,
               keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> Scd2Result:
    """Apply ``updates`` (customerId, address, effectiveDate) to ``dim`` as type 2 history.

    Only customers with updates go through the merge; all other versions are carried over.
    Every resulting version is output once, also where closing a version makes it equal to a
    stored one.  ``dim_distinct`` says that ``dim`` holds no repeated rows (as every version
    this job writes).  ``keep`` may store the checked updates, from which the rejected rows, the
    new versions and the new dimension are all built.
    """
    versions = dim.select(*UNION_COLUMNS)
    versions = versions if dim_distinct else versions.distinct()
    touched, untouched = split_by_keys(versions, updates.select(KEY).distinct(), [KEY])
    part = _merge(touched, updates, keep)
    return Scd2Result(dimension=part.dimension.distinct().unionByName(with_current_flag(untouched)),
                      rejected=part.rejected, new_versions=part.new_versions,
                      dated=part.dated.unionByName(untouched, allowMissingColumns=True))


def _merge(d: DataFrame, updates: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> Scd2Result:
    """The merge over the distinct versions ``d`` of the customers with updates."""
    latest = first_per_group(d, [KEY], [desc("effectiveDate", nulls_first=False),
                                        desc("endDate", nulls_first=True),
                                        asc("address", nulls_first=True)])
    latest = latest.select(KEY, F.col("address").alias("l_address"),
                           F.col("effectiveDate").alias("l_start"), F.col("endDate").alias("l_end"),
                           F.lit(True).alias("l_exists"))

    u = updates.select(*UPDATE_COLUMNS).distinct()
    # Distinct updates sharing a customer and date: more than one means conflicting addresses.
    u = u.withColumn("_n_same_day",
                     F.count(F.lit(1)).over(Window.partitionBy(KEY, "effectiveDate")))
    checked = u.join(latest, KEY, "left")
    reason = (
        F.when(F.col("effectiveDate").isNull(), MISSING_DATE)
        .when(F.col("_n_same_day") > 1, SAME_DATE_CONFLICT)
        .when(F.col("l_start").isNotNull() & (F.col("effectiveDate") <= F.col("l_start")),
              NOT_AFTER_LATEST)
        .when(F.col("l_end").isNotNull() & (F.col("effectiveDate") < F.col("l_end")),
              BEFORE_CLOSED_END)
    )
    checked = keep(checked.withColumn("reason", reason))
    rejected = checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    accepted = checked.where(F.col("reason").isNull())

    # Chain per customer: the open latest version (if any) heads the accepted updates in date
    # order.  An update equal to its predecessor's address changes nothing and drops out; each
    # remaining link ends where the next one starts, so the head's new end is the start of the
    # first new version.
    heads = (accepted.where(F.col("l_exists") & F.col("l_end").isNull())
             .select(KEY, F.col("l_address").alias("address"),
                     F.col("l_start").alias("effectiveDate"), F.lit(1).alias("_head"))
             .dropDuplicates([KEY]))
    chain = accepted.select(*UPDATE_COLUMNS, F.lit(0).alias("_head")).unionByName(heads)
    by_date = Window.partitionBy(KEY).orderBy(F.col("effectiveDate").asc_nulls_first(),
                                              F.col("_head").desc())
    chain = chain.withColumn("_prev", F.lag("address").over(by_date)).withColumn(
        "_has_prev", F.lag("_head").over(by_date).isNotNull())
    kept = chain.where((F.col("_head") == 1)
                       | ~(F.col("_has_prev") & F.col("address").eqNullSafe(F.col("_prev"))))
    kept = kept.withColumn("_next", F.lead("effectiveDate").over(by_date))
    new_versions = kept.where(F.col("_head") == 0).select(
        *UPDATE_COLUMNS, F.col("_next").alias("endDate"))
    closing = kept.where((F.col("_head") == 1) & F.col("_next").isNotNull()).select(
        KEY, "address", "effectiveDate", F.col("_next").alias("_close_on"))

    # Close the open latest version of each such customer; the closing side has one row per
    # customer, so the join adds no rows.
    closed = F.when(F.col("endDate").isNull(), F.col("_close_on"))
    carried = null_safe_join(d, closing, [KEY, "address", "effectiveDate"], "left").select(
        KEY, "address", "effectiveDate", F.coalesce("endDate", closed).alias("endDate"),
        F.lit(None).cast("date").alias(OPENED), closed.alias(CLOSED))
    dated = carried.unionByName(new_versions.withColumns({OPENED: F.col("effectiveDate"), CLOSED: F.col("endDate")}))
    return Scd2Result(dimension=with_current_flag(dated), rejected=rejected, new_versions=new_versions, dated=dated)


def run_scd2(spark: SparkSession, store_root: str | SnapshotStore, dim: DataFrame,
             updates: DataFrame, batch_id: str, rejects_root: str) -> int:
    """Apply an update batch to the stored dimension and commit the result as a new version.

    The store starts from ``dim`` as version 0.  Rejected updates are written with their
    reasons under ``rejects_root/batch=<batch_id>/attempt=<id>``.  Version 0 is the dimension
    as given.  A stopped run leaves the previous version current; rerunning a committed batch
    writes nothing, and neither does a batch that changes nothing (every update rejected or
    equal to the address in force) once the stored dimension is in merged form.  Returns the
    version holding the result.
    """
    store = store_root if isinstance(store_root, SnapshotStore) else SnapshotStore(spark, store_root)
    store.initialize(dim.select(*DIM_COLUMNS))
    done = store.version_of_batch(batch_id)
    if done is not None:
        return done
    distinct = store.properties().get("distinct", False)
    merged = scd2_merge(dimension_version(store), updates, dim_distinct=distinct, keep=store_checked)
    # The side output and the change check are independent jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        side = pool.submit(merged.rejected.write.parquet,
                           attempt_folder(rejects_root, f"batch={_safe(batch_id)}"))
        unchanged = pool.submit(merged.new_versions.isEmpty)
        side.result()
        unchanged = unchanged.result()
    if unchanged and distinct:
        return store.current_version()
    # Changed, or the current version is still the dimension as given (repeated rows, flags
    # not derived from the end date): store the merged dimension, which the batches after it
    # can merge incrementally.
    return store.write(merged.dimension, batch_id=batch_id, properties=DISTINCT_VERSION)


def store_checked(checked: DataFrame) -> DataFrame:
    """Write a batch's checked updates once in the shared folder and read them back."""
    path = scratch_path(checked.sparkSession, "checked-updates")
    checked.write.parquet(path)
    return checked.sparkSession.read.schema(checked.schema).parquet(path)


def _safe(batch_id: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in batch_id)


def replay_monthly(spark: SparkSession, store_root: str, dim: DataFrame, updates: DataFrame,
                   rejects_root: str, batch_prefix: str = "month") -> int:
    """Apply the updates as monthly batches in date order, with one stored version per month.

    Merging month by month gives the same dimension as merging all months at once, so all are merged
    and written once, each row with the days on which it was opened and closed.  The months'
    versions share these files and differ in the month up to which they read them.  Updates without
    a date form one batch applied first.  Rejected updates are written by month.  Reruns skip
    months already committed.  Returns the last version.
    """
    store = SnapshotStore(spark, store_root)
    store.initialize(dim.select(*DIM_COLUMNS))
    month = F.coalesce(F.date_format("effectiveDate", "yyyy-MM"), F.lit(UNDATED))
    labels = [r[0] for r in updates.select(month).distinct().collect()]  # at most one per calendar month
    labels = sorted((m for m in labels if store.version_of_batch(f"{batch_prefix}-{m}") is None), key=_month_number)
    if not labels:
        return store.current_version()
    merged = scd2_merge(dimension_version(store), updates.where(month.isin(labels)),
                        dim_distinct=store.properties().get("distinct", False), keep=store_checked)
    span = f"batch={batch_prefix}-{labels[0]}-to-{labels[-1]}"
    rejected = merged.rejected.withColumn("month", month).hint("rebalance", "month")
    rejected.write.partitionBy("month").parquet(attempt_folder(rejects_root, span))

    def up_to(label: str) -> dict:
        return {**DISTINCT_VERSION, "up_to_month": _month_number(label)}

    store.write(merged.dated, f"{batch_prefix}-{labels[0]}", properties=up_to(labels[0]))
    for label in labels[1:]:
        store.commit_unchanged(f"{batch_prefix}-{label}", properties=up_to(label))
    return store.current_version()


def _month_number(label: str) -> int:
    """Months since year 0; the undated batch comes before them all."""
    return -1 if label == UNDATED else int(label[:-3]) * 12 + int(label[-2:])


def dimension_version(store: SnapshotStore, version: int | None = None) -> DataFrame:
    """The dimension as of a stored version (the current one by default)."""
    rows = store.read(version)
    last = store.properties(version).get("up_to_month")
    if last is None:
        return rows.select(*DIM_COLUMNS)

    def later(day: str) -> F.Column:
        return F.coalesce(F.year(day) * 12 + F.month(day) > last, F.lit(False))

    end = F.when(~later(CLOSED), F.col("endDate")).alias("endDate")
    return with_current_flag(rows.where(~later(OPENED)).select(*UPDATE_COLUMNS, end).distinct())


def read_dimension(spark: SparkSession, store_root: str, version: int | None = None) -> DataFrame:
    return dimension_version(SnapshotStore(spark, store_root), version)
