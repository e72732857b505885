"""Order change detection and upserts: a stored order snapshot and a batch of updates with the
same six columns, keyed by (order_no, customer_id).

The upsert picks each key's winner with an aggregation (see ``operators.selection``): exact
repeats and hot keys are combined map-side, and the rule is associative, so merging a batch in
any split into micro-batches gives the same state as merging it at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.joins import null_safe_join
from ledgerflow.operators.selection import asc, desc, first_per_group, sort_rows
from ledgerflow.operators.setops import except_distinct
from ledgerflow.sources.snapshots import SnapshotStore

ORDER_COLUMNS = ["order_no", "customer_id", "quantity", "cost", "order_date", "last_updated_date"]
ORDER_KEY = ["order_no", "customer_id"]
# Source marker of a candidate row: updates beat stored rows.
FROM_UPDATE = "_from_update"
# Candidate order within a key: newest update date, then greatest quantity, cost, order date
# (NULL lowest each time).
UPSERT_ORDER = [desc(FROM_UPDATE), desc("last_updated_date"), desc("quantity"), desc("cost"),
                desc("order_date")]


def order_update_except(updates: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct update rows that occur in the snapshot with no row equal in all six columns."""
    return except_distinct(updates.select(*ORDER_COLUMNS), snapshot.select(*ORDER_COLUMNS))


def changed_rows_report(snapshot: DataFrame, updates: DataFrame,
                        columns: tuple[str, ...] = ("order_no", "quantity", "cost")) -> DataFrame:
    """New or changed update rows as ``columns``, sorted by order number.

    Rows are compared on all six columns before projecting, so a change in a column that is not
    shown still counts, and rows that become equal after the projection all stay.  Snapshot rows
    missing from the updates (deletes) are not reported.
    """
    changed = order_update_except(updates, snapshot)
    return sort_rows(changed, [asc("order_no")]).select(*columns)


def _flag_join(left: DataFrame, right: DataFrame, cols: list[str], flag: str) -> DataFrame:
    """``left`` plus a boolean ``flag``: whether ``right`` (distinct on ``cols``) holds a row
    equal to it on ``cols``, NULL equal to NULL.  Adds no rows."""
    r = right.select(*cols).distinct().withColumn(flag, F.lit(True))
    joined = null_safe_join(left, r, cols, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def order_update_classification(updates: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each distinct update row labelled against the snapshot rows of its key:
    ``new`` (no such row), ``unchanged`` (one equal in all columns), ``date_only`` (one equal in
    all but last_updated_date) or ``changed``."""
    u = updates.select(*ORDER_COLUMNS).distinct()
    five = ORDER_COLUMNS[:-1]
    flagged = _flag_join(u, snapshot, ORDER_KEY, "_known")
    flagged = _flag_join(flagged, snapshot, five, "_same_but_date")
    flagged = _flag_join(flagged, snapshot, ORDER_COLUMNS, "_same")
    change = (F.when(~F.col("_known"), "new").when(F.col("_same"), "unchanged")
              .when(F.col("_same_but_date"), "date_only").otherwise("changed"))
    return flagged.select(*ORDER_COLUMNS, change.alias("change_type"))


def merge_candidates(state: DataFrame, updates: DataFrame) -> DataFrame:
    """The winner per key among stored rows and update rows (see ``UPSERT_ORDER``), keeping the
    source marker so the result can be merged again with later parts of the same batch."""
    if FROM_UPDATE not in state.columns:
        state = state.select(*ORDER_COLUMNS, F.lit(False).alias(FROM_UPDATE))
    upd = updates.select(*ORDER_COLUMNS, F.lit(True).alias(FROM_UPDATE))
    return first_per_group(state.select(*ORDER_COLUMNS, FROM_UPDATE).unionByName(upd), ORDER_KEY, UPSERT_ORDER)


def upsert_by_key(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """One current row per (order_no, customer_id): a key with updates takes its newest update
    (even one dated before the stored row), others keep their stored row."""
    return merge_candidates(snapshot, updates).select(*ORDER_COLUMNS)


def run_order_upsert(spark: SparkSession, store_root: str, snapshot: DataFrame,
                     updates: DataFrame, batch_id: str) -> int:
    """Merge ``updates`` into the stored order state and commit the result as a new version.

    The store starts from ``snapshot`` as version 0.  The merge reads the current version and
    writes a complete new one; a run that stops midway leaves the previous version current, and
    rerunning a committed ``batch_id`` writes nothing.  Returns the version holding the result.
    """
    store = SnapshotStore(spark, store_root)
    store.initialize(snapshot.select(*ORDER_COLUMNS, F.lit(False).alias(FROM_UPDATE)))
    done = store.version_of_batch(batch_id)
    if done is not None:
        return done
    # what earlier batches changed is stored state now, which any update of this batch beats
    merged = merge_candidates(store.read().select(*ORDER_COLUMNS), updates)
    return store.write(merged, batch_id=batch_id)


def read_order_state(spark: SparkSession, store_root: str, version: int | None = None) -> DataFrame:
    return SnapshotStore(spark, store_root).read(version).select(*ORDER_COLUMNS)


# Reference SQL (DuckDB) for tests.
ORDER_UPDATE_EXCEPT_SQL = """
SELECT * FROM order_updates EXCEPT SELECT * FROM order_snapshot
"""

ORDER_CHANGE_REPORT_SQL = f"""
SELECT order_no, quantity, cost FROM ({ORDER_UPDATE_EXCEPT_SQL}) c ORDER BY order_no
"""

ORDER_UPDATE_CLASSIFICATION_SQL = """
WITH u AS (SELECT DISTINCT * FROM order_updates)
SELECT u.*,
  CASE
    WHEN NOT EXISTS (SELECT 1 FROM order_snapshot s
                     WHERE s.order_no IS NOT DISTINCT FROM u.order_no
                       AND s.customer_id IS NOT DISTINCT FROM u.customer_id) THEN 'new'
    WHEN EXISTS (SELECT 1 FROM order_snapshot s
                 WHERE s.order_no IS NOT DISTINCT FROM u.order_no
                   AND s.customer_id IS NOT DISTINCT FROM u.customer_id
                   AND s.quantity IS NOT DISTINCT FROM u.quantity
                   AND s.cost IS NOT DISTINCT FROM u.cost
                   AND s.order_date IS NOT DISTINCT FROM u.order_date
                   AND s.last_updated_date IS NOT DISTINCT FROM u.last_updated_date) THEN 'unchanged'
    WHEN EXISTS (SELECT 1 FROM order_snapshot s
                 WHERE s.order_no IS NOT DISTINCT FROM u.order_no
                   AND s.customer_id IS NOT DISTINCT FROM u.customer_id
                   AND s.quantity IS NOT DISTINCT FROM u.quantity
                   AND s.cost IS NOT DISTINCT FROM u.cost
                   AND s.order_date IS NOT DISTINCT FROM u.order_date) THEN 'date_only'
    ELSE 'changed'
  END AS change_type
FROM u
"""

ORDER_UPSERT_SQL = """
WITH c AS (
  SELECT *, 1 AS src FROM (SELECT DISTINCT * FROM order_updates)
  UNION ALL
  SELECT *, 0 AS src FROM (SELECT DISTINCT * FROM order_snapshot)
)
SELECT order_no, customer_id, quantity, cost, order_date, last_updated_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_no, customer_id
    ORDER BY src DESC, last_updated_date DESC NULLS LAST, quantity DESC NULLS LAST,
             cost DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
  FROM c) t
WHERE rn = 1
"""
