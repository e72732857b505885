"""Order analytics: enrich order lines with their order and customer, and summarise per contact.

Scale notes.  ``order_details`` is the largest table, so every per-contact summary first
reduces it to one row per order (line count and quantity, combined map-side; the lines arrive
sorted by order id, so this partial aggregation is nearly free) and only then joins orders and
customers.  That gives the same counts and order sets as joining every line, with the shuffles
sized by orders instead of lines.  One customer may place a large share of all orders; the join
on customer id is a sort-merge join whose skewed partitions adaptive execution splits, and the
final per-contact aggregation combines map-side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import array_to_text
from ledgerflow.operators.aggregates import group_collect_set, rollup_sum, table_shape
from ledgerflow.operators.joins import join_inner_using, join_self_aggregate
from ledgerflow.operators.quality import filter_all_null
from ledgerflow.operators.selection import asc, desc, top_n
from ledgerflow.sources.tables import read_table

ENRICHED_COLUMNS = ["customerid", "contactname", "orderid", "quantity", "orderdate", "country"]


def order_line_order_join(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order line with its order header: orderid, productid, quantity, customerid,
    orderdate.  Lines of unknown orders drop out; repeated lines stay."""
    return join_inner_using(lines, orders, "orderid").select(
        "orderid", "productid", "quantity", "customerid", "orderdate"
    )


def enrich_order_lines(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per matched order line with the order date and the customer's name and country.

    Inner joins of lines to orders on orderid and of orders to customers on customerid.  The
    orders are joined to their customers first and the lines last, so the largest table is
    shuffled once (by orderid) and a customer with a large share of the orders skews an
    order-sized join rather than a line-sized one.
    """
    order_customers = join_inner_using(
        orders.select("orderid", "customerid", "orderdate"),
        customers.select("customerid", "contactname", "country"), "customerid")
    enriched = join_inner_using(lines.select("orderid", "quantity"), order_customers, "orderid")
    return enriched.select(*ENRICHED_COLUMNS)


def lines_per_order(lines: DataFrame) -> DataFrame:
    """Per order id of the lines: ``n_lines`` (repeats counted) and ``quantity`` (sum of
    non-NULL quantities, NULL if none)."""
    return lines.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("quantity")
    )


def enriched_orders(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                    customer_columns: list[str]) -> DataFrame:
    """One row per order that has lines and a known customer: the order, its line count and
    quantity, and the requested customer columns.  Summing ``n_lines`` over these rows gives
    the same totals as counting enriched lines."""
    per_order = join_inner_using(
        lines_per_order(lines), orders.select("orderid", "customerid", "orderdate"), "orderid"
    )
    cust = customers.select("customerid", *customer_columns)
    return join_inner_using(per_order, cust, "customerid")


def contact_summary(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per contact name (namesakes merge, NULL is one group): ``ord_ct``, the number of
    enriched lines, and ``list_orders``, the sorted distinct order ids -- in one aggregation."""
    per_order = enriched_orders(lines, orders, customers, ["contactname"])
    return per_order.groupBy("contactname").agg(
        F.sum("n_lines").alias("ord_ct"),
        F.array_sort(F.collect_set("orderid")).alias("list_orders"),
    )


def contact_line_counts(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    per_order = enriched_orders(lines, orders, customers, ["contactname"])
    return per_order.groupBy("contactname").agg(F.sum("n_lines").alias("ord_ct"))


def contact_order_sets(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    per_order = enriched_orders(lines, orders, customers, ["contactname"])
    return group_collect_set(per_order, ["contactname"], "orderid", "list_orders")


def contact_order_sets_text(lines: DataFrame, orders: DataFrame,
                            customers: DataFrame) -> DataFrame:
    sets = contact_order_sets(lines, orders, customers)
    return sets.select("contactname", array_to_text(F.col("list_orders")).alias("list_orders"))


def contact_count_self_join(lines: DataFrame, orders: DataFrame,
                            customers: DataFrame) -> DataFrame:
    counts = contact_line_counts(lines, orders, customers)
    return join_self_aggregate(counts, "contactname")


def top_contacts_by_lines(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                          n: int = 5) -> DataFrame:
    counts = contact_line_counts(lines, orders, customers)
    return top_n(counts, n, [desc("ord_ct"), asc("contactname", nulls_first=True)])


def enriched_shape(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows and columns of the enriched lines, counted from the per-order reduction."""
    per_order = enriched_orders(lines, orders, customers, [])
    return per_order.agg(F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_rows")
                         ).select("n_rows", F.lit(len(ENRICHED_COLUMNS)).alias("n_cols"))


def order_product_rollup(lines: DataFrame) -> DataFrame:
    """Quantity per (order, product), per order and overall; ``grouping_level`` 0, 1 and 3."""
    return rollup_sum(lines, ["orderid", "productid"], "quantity", "qtty")


def rollup_sorted_head(lines: DataFrame, n: int = 20) -> DataFrame:
    """First rollup rows by order ascending (NULL first) and product descending (NULL last):
    the grand total leads and each order's subtotal follows its products."""
    return top_n(order_product_rollup(lines), n,
                 [asc("orderid", nulls_first=True), desc("productid", nulls_first=False),
                  asc("grouping_level")])


def order_analytics_report(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per contact name: ``ord_ct`` (enriched lines) and ``list_orders`` as ``[id,id,...]``."""
    summary = contact_summary(lines, orders, customers)
    return summary.select("contactname", "ord_ct",
                          array_to_text(F.col("list_orders")).alias("list_orders"))


@dataclass
class OrderAnalyticsRun:
    accounts_rows: int
    accounts_cols: int
    enriched_rows: int
    enriched_cols: int
    enriched_all_null_rows: int
    rollup_path: str
    report_path: str
    report: DataFrame


def run_order_analytics(spark: SparkSession, source_root: str, output_root: str) -> OrderAnalyticsRun:
    """The order analytics job end to end.

    Reads accounts, orders and lines under their declared schemas; reports the shape of the
    accounts and of the enriched lines (summed over the finished report) and the number of
    enriched rows whose every column is NULL; writes the order/product quantity rollup; and
    writes the per-contact report (order lists as text, so any table format takes them).
    Returns the figures and the report as read back from ``output_root``.
    """
    customers = read_table(spark, source_root, "customer_accounts")
    orders = read_table(spark, source_root, "purchase_orders")
    lines = read_table(spark, source_root, "order_details")

    enriched = enrich_order_lines(lines, orders, customers)
    rollup_path = f"{output_root}/order_product_rollup"
    report_path = f"{output_root}/contact_report"
    # The steps are independent Spark jobs; submitting them together lets the scheduler
    # fill the cluster while any one of them is in a narrow stage.
    with ThreadPoolExecutor(max_workers=4) as pool:
        acc = pool.submit(lambda: table_shape(customers).first())
        # The all-NULL predicate reaches the scans (the join keys cannot be NULL in a match),
        # so this count filters rows away before any join work.
        all_null_rows = pool.submit(lambda: filter_all_null(enriched).count())
        writes = [
            pool.submit(order_product_rollup(lines).write.mode("errorifexists").parquet,
                        rollup_path),
            pool.submit(order_analytics_report(lines, orders, customers).write
                        .mode("errorifexists").parquet, report_path),
        ]
        acc, all_null_rows = acc.result(), all_null_rows.result()
        for w in writes:
            w.result()
    report = spark.read.parquet(report_path)
    return OrderAnalyticsRun(
        accounts_rows=acc["n_rows"], accounts_cols=acc["n_cols"],
        enriched_rows=report.agg(F.coalesce(F.sum("ord_ct"), F.lit(0))).first()[0],
        enriched_cols=len(enriched.columns),
        enriched_all_null_rows=all_null_rows,
        rollup_path=rollup_path, report_path=report_path,
        report=report,
    )


def order_analytics_figures(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row with the job's figures: rows and columns of the accounts and of the enriched
    lines, and the enriched rows whose every column is NULL."""
    accounts = table_shape(customers).select(F.col("n_rows").alias("account_rows"), F.col("n_cols").alias("account_cols"))
    enriched = enriched_shape(lines, orders, customers).select(
        F.col("n_rows").alias("enriched_rows"), F.col("n_cols").alias("enriched_cols"))
    empty = filter_all_null(enrich_order_lines(lines, orders, customers)).agg(
        F.count(F.lit(1)).alias("all_null_rows"))
    parts = accounts.unionByName(enriched, allowMissingColumns=True).unionByName(empty, allowMissingColumns=True)
    kinds = {"account_rows": "long", "account_cols": "int", "enriched_rows": "long", "enriched_cols": "int",
             "all_null_rows": "long"}
    return parts.agg(*[F.max(c).cast(kind).alias(c) for c, kind in kinds.items()])


# Reference SQL (DuckDB, source tables as views under their names) for tests.
ENRICHED_ORDER_LINES_SQL = """
SELECT o.customerid, c.contactname, d.orderid, d.quantity, o.orderdate, c.country
FROM order_details d
JOIN purchase_orders o ON d.orderid = o.orderid
JOIN customer_accounts c ON o.customerid = c.customerid
"""

ORDER_LINE_ORDER_JOIN_SQL = """
SELECT d.orderid, d.productid, d.quantity, o.customerid, o.orderdate
FROM order_details d JOIN purchase_orders o ON d.orderid = o.orderid
"""

ENRICHED_SHAPE_SQL = f"""
SELECT count(*) AS n_rows, CAST(6 AS INTEGER) AS n_cols FROM ({ENRICHED_ORDER_LINES_SQL}) e
"""

ORDER_PRODUCT_ROLLUP_SQL = """
SELECT orderid, productid, CAST(sum(quantity) AS BIGINT) AS qtty,
       CAST(grouping(orderid, productid) AS BIGINT) AS grouping_level
FROM order_details GROUP BY ROLLUP (orderid, productid)
"""

ROLLUP_SORTED_HEAD_SQL = f"""
SELECT * FROM ({ORDER_PRODUCT_ROLLUP_SQL}) r
ORDER BY orderid ASC NULLS FIRST, productid DESC NULLS LAST, grouping_level ASC
LIMIT 20
"""

CONTACT_LINE_COUNTS_SQL = f"""
SELECT contactname, count(orderid) AS ord_ct FROM ({ENRICHED_ORDER_LINES_SQL}) e
GROUP BY contactname
"""

CONTACT_ORDER_SETS_SQL = f"""
SELECT contactname, list_sort(list(DISTINCT orderid)) AS list_orders
FROM ({ENRICHED_ORDER_LINES_SQL}) e GROUP BY contactname
"""

CONTACT_ORDER_SETS_TEXT_SQL = f"""
SELECT contactname,
       '[' || array_to_string(list_sort(list(DISTINCT orderid)), ',') || ']' AS list_orders
FROM ({ENRICHED_ORDER_LINES_SQL}) e GROUP BY contactname
"""

CONTACT_COUNT_SELF_JOIN_SQL = f"""
WITH c AS ({CONTACT_LINE_COUNTS_SQL})
SELECT a.contactname, a.ord_ct, b.ord_ct AS ord_ct_right
FROM c a JOIN c b ON a.contactname = b.contactname
"""

TOP_CONTACTS_BY_LINES_SQL = f"""
SELECT * FROM ({CONTACT_LINE_COUNTS_SQL}) c
ORDER BY ord_ct DESC, contactname ASC NULLS FIRST LIMIT 5
"""

ORDER_ANALYTICS_REPORT_SQL = f"""
SELECT contactname, count(orderid) AS ord_ct,
       '[' || array_to_string(list_sort(list(DISTINCT orderid)), ',') || ']' AS list_orders
FROM ({ENRICHED_ORDER_LINES_SQL}) e GROUP BY contactname
"""

ORDER_ANALYTICS_FIGURES_SQL = f"""
SELECT (SELECT count(*) FROM customer_accounts) AS account_rows, 6 AS account_cols,
  count(*) AS enriched_rows, 6 AS enriched_cols,
  count(*) FILTER (WHERE coalesce(customerid::VARCHAR, contactname, orderid::VARCHAR, quantity::VARCHAR,
                                  orderdate::VARCHAR, country) IS NULL) AS all_null_rows
FROM ({ENRICHED_ORDER_LINES_SQL}) e
"""
