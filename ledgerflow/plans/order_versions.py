"""What changed between two stored versions of a table, and totals kept up to date from batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.copies import repeat_rows
from ledgerflow.operators.joins import null_safe_join
from ledgerflow.plans.order_changes import (FROM_UPDATE, ORDER_COLUMNS, ORDER_KEY, read_order_state, run_order_upsert,
                                            upsert_by_key)
from ledgerflow.sources.snapshots import SnapshotStore


def changed_copies(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct rows that ``before`` and ``after`` hold in different numbers, with both numbers.

    Rows of both tables are counted in one aggregation, so removed, new and repeated rows need no
    join; rows that both hold equally often drop out of it.
    """
    def rows(df: DataFrame, old: int) -> DataFrame:
        return df.select(*columns, F.lit(old).alias("_old"), F.lit(1 - old).alias("_new"))

    counts = rows(before, 1).unionByName(rows(after, 0)).groupBy(*columns).agg(
        F.sum("_old").alias("copies_before"), F.sum("_new").alias("copies_after"))
    return counts.where("copies_before <> copies_after")


def apply_changes(before: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """``before`` with each row listed in ``changes`` held ``copies_after`` times; gives the newer
    version when ``changes`` come from ``changed_copies``."""
    unlisted = null_safe_join(before.select(*columns), changes.select(*columns), columns, "left_anti")
    return unlisted.unionByName(repeat_rows(changes.select(*columns, "copies_after"), "copies_after"))


def order_version_changes(spark: SparkSession, store_root: str, older: int, newer: int) -> DataFrame:
    """Changes between two stored versions of the order state."""
    return changed_copies(read_order_state(spark, store_root, older), read_order_state(spark, store_root, newer), ORDER_COLUMNS)


# --- totals ----------------------------------------------------------------------------------

TOTALS_KEY = ["customer_id", "month"]
_SUMS = ["n_orders", "with_quantity", "quantity"]


def order_totals(orders: DataFrame, sign: int = 1) -> DataFrame:
    """Number and summed quantity of orders per customer and month, times ``sign``."""
    return orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        (sign * F.count(F.lit(1))).alias("n_orders"), (sign * F.count("quantity")).alias("with_quantity"),
        (sign * F.coalesce(F.sum("quantity"), F.lit(0))).alias("quantity"))


def refresh_order_totals(spark: SparkSession, orders_root: str, totals_root: str, snapshot: DataFrame,
                         updates: DataFrame, batch_id: str) -> int:
    """Apply an update batch to the stored orders and bring the stored totals up to date.

    Only the batch's orders count: what the stored state held for them is taken off the totals, and
    their new state is added.  The first call stores the orders and totals of ``snapshot``.  Both
    stores name the batch, so a replay changes nothing, and a run that stopped between them goes on
    where it was.  Returns the version of the totals.
    """
    orders, totals = SnapshotStore(spark, orders_root), SnapshotStore(spark, totals_root)
    current = upsert_by_key(snapshot, snapshot.limit(0))
    first = orders.initialize(current.select("*", F.lit(False).alias(FROM_UPDATE)))
    if totals.current_version() is None:
        totals.initialize(order_totals(read_order_state(spark, orders_root, first)))
    done = totals.version_of_batch(batch_id)
    if done is not None:
        return done
    version = run_order_upsert(spark, orders_root, snapshot, updates, batch_id)
    before = read_order_state(spark, orders_root, SnapshotStore(spark, orders_root).manifests()[version]["parent"])
    # an order with updates takes its state from them alone
    new = upsert_by_key(snapshot.limit(0), updates)
    old = null_safe_join(before, new.select(*ORDER_KEY), ORDER_KEY, "left_semi")
    parts = totals.read().unionByName(order_totals(old, -1)).unionByName(order_totals(new))
    merged = parts.groupBy(*TOTALS_KEY).agg(*(F.sum(c).alias(c) for c in _SUMS)).where("n_orders > 0")
    return totals.write(merged, batch_id)


def read_order_totals(spark: SparkSession, totals_root: str, version: int | None = None) -> DataFrame:
    """Totals per customer and month, per customer (level 1) and overall (level 3)."""
    stored = SnapshotStore(spark, totals_root).read(version)
    quantity = F.when(F.sum("with_quantity") > 0, F.sum("quantity"))
    return stored.rollup(*TOTALS_KEY).agg(
        F.sum("n_orders").alias("n_orders"), quantity.alias("qtty"), F.grouping_id().alias("grouping_level"))


# Reference SQL (DuckDB) for tests.
_UPSERTED = """
upserted AS (
  SELECT order_no, customer_id, quantity, cost, order_date, last_updated_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, customer_id ORDER BY src DESC, last_updated_date DESC NULLS LAST,
        quantity DESC NULLS LAST, cost DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM (SELECT *, 1 AS src FROM order_updates UNION ALL SELECT *, 0 FROM order_snapshot) c) t
  WHERE rn = 1)
"""

ORDER_VERSION_CHANGES_SQL = f"""
WITH {_UPSERTED}
SELECT order_no, customer_id, quantity, cost, order_date, last_updated_date,
  count(*) FILTER (WHERE v = 0) AS copies_before, count(*) FILTER (WHERE v = 1) AS copies_after
FROM (SELECT *, 0 AS v FROM order_snapshot UNION ALL SELECT *, 1 FROM upserted) b
GROUP BY order_no, customer_id, quantity, cost, order_date, last_updated_date
HAVING copies_before <> copies_after
"""

ORDER_TOTALS_SQL = f"""
WITH {_UPSERTED}, o AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, quantity FROM upserted)
SELECT customer_id, month, count(*) AS n_orders, CAST(sum(quantity) AS BIGINT) AS qtty, grouping(customer_id, month) AS grouping_level
FROM o GROUP BY ROLLUP (customer_id, month)
"""
