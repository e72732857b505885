"""Summaries of orders and order lines: per country, product, month and customer, orphan
checks between lines and headers, and approximate distinct counts and quantiles.

As in ``order_analytics``, order lines are reduced to one row per order (map-side combined)
before they meet any other table, and approximate aggregates keep a bounded sketch per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.selection import asc, desc, top_n
from ledgerflow.plans.order_analytics import enriched_orders, lines_per_order

# Relative standard deviation of the distinct-customer estimate: about 1.2% in practice,
# so nearly every estimate is within a few percent of the exact count.
DISTINCT_RSD = 0.015
QUANTILE_ACCURACY = 10000


def country_quantity_summary(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer country (exact text, NULL one group) over the enriched lines: lines,
    distinct orders, distinct customers and summed quantity."""
    per_order = enriched_orders(lines, orders, customers, ["country"])
    # One row per order here, so counting rows counts distinct orders.
    return per_order.groupBy("country").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("customerid").alias("n_customers"),
        F.sum("quantity").alias("total_quantity"),
    )


def product_quantity_ranking(lines: DataFrame, catalog: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the largest ordered quantity (NULL last, then product id), with
    their catalog code and name.  The catalog joins only the ``n`` winners."""
    per_product = lines.where(F.col("productid").isNotNull()).groupBy("productid").agg(
        F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("n_lines"))
    top = top_n(per_product, n, [desc("total_quantity", nulls_first=False), asc("productid")])
    # the catalog is cut to the winners first, so neither join shuffles it
    names = catalog.select("productid", "product_code", "product_name").join(
        F.broadcast(top.select("productid")), "productid", "left_semi")
    ranked = top.join(F.broadcast(names), "productid", "left")
    return top_n(ranked, n, [desc("total_quantity", nulls_first=False), asc("productid")]).select(
        "productid", "product_code", "product_name", "total_quantity", "n_lines")


def monthly_order_volume(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of order date (NULL date one row): orders, their lines and quantity.  Orders
    without lines count as orders; lines of unknown orders are not counted."""
    per_order = lines_per_order(lines)
    o = orders.select("orderid", F.trunc("orderdate", "month").alias("month"))
    joined = o.join(per_order, "orderid", "left")
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.sum("quantity").alias("total_quantity"),
    )


def customer_order_span(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per ordering customer: orders, first and last order date, and contact name (NULL when
    the customer is unknown).  Orders are aggregated before the customer join."""
    per_customer = orders.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(
        F.count(F.lit(1)).alias("n_orders"), F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"))
    names = customers.select("customerid", "contactname")
    return per_customer.join(names, "customerid", "left").select(
        "customerid", "contactname", "n_orders", "first_order", "last_order")


def orphan_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order ids of lines that have no order header, with their line count and quantity."""
    per_order = lines.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("total_quantity"))
    return per_order.join(orders.select("orderid"), "orderid", "left_anti")


def orders_without_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order headers with no order line.  The lines are reduced to distinct order ids first."""
    ids = lines.select("orderid").distinct()
    return orders.select("orderid", "customerid", "orderdate").join(ids, "orderid", "left_anti")


def approx_distinct_customers_per_product(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimated distinct customers per product (HyperLogLog++ sketch per product)."""
    joined = lines.select("orderid", "productid").where(F.col("productid").isNotNull()).join(
        orders.select("orderid", "customerid"), "orderid")
    return joined.groupBy("productid").agg(
        F.approx_count_distinct("customerid", DISTINCT_RSD).alias("approx_customers"))


def approx_quantity_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product with quantities: exact count and approximate median and 95th percentile."""
    q = F.percentile_approx("quantity", [0.5, 0.95], accuracy)
    out = (lines.where(F.col("productid").isNotNull() & F.col("quantity").isNotNull())
           .groupBy("productid").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q")))
    return out.select("productid", "n_lines", F.col("q")[0].alias("q50"),
                      F.col("q")[1].alias("q95"))


def order_line_issues(lines: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Order lines that the analytics would drop or miscount, each with every issue that
    applies, joined by ';' in this order: missing_product, unknown_product (no catalog row),
    missing_quantity, negative_quantity, unknown_order (no order header).  Repeated lines are
    listed each time.  Product and order ids are reduced to distinct values before the joins."""
    known_products = catalog.select(F.col("productid").alias("_known_product")).distinct()
    known_orders = orders.select(F.col("orderid").alias("_known_order")).distinct()
    flagged = (lines.select("orderid", "productid", "quantity")
               .join(known_products, F.col("productid") == F.col("_known_product"), "left")
               .join(known_orders, F.col("orderid") == F.col("_known_order"), "left"))
    rules = [
        ("missing_product", F.col("productid").isNull()),
        ("unknown_product", F.col("productid").isNotNull() & F.col("_known_product").isNull()),
        ("missing_quantity", F.col("quantity").isNull()),
        ("negative_quantity", F.col("quantity") < 0),
        ("unknown_order", F.col("_known_order").isNull()),
    ]
    issues = F.concat_ws(";", *[F.when(cond, F.lit(name)) for name, cond in rules])
    return (flagged.select("orderid", "productid", "quantity", issues.alias("issues"))
            .where(F.col("issues") != ""))


def orders_entered_late(orders: DataFrame, block_size: int = 1000,
                        days_before: int = 60) -> DataFrame:
    """Orders dated more than ``days_before`` days before the median date of their block of
    order ids (ids ``k * block_size`` to ``(k + 1) * block_size - 1``): orders keyed in long
    after they were placed, which shift monthly figures.  The medians come from one
    aggregation over the blocks, so no ordering over all orders is needed."""
    o = orders.where(F.col("orderdate").isNotNull()).select(
        "orderid", "customerid", "orderdate",
        F.floor(F.col("orderid") / block_size).alias("block"),
        F.unix_date("orderdate").alias("day"))
    medians = o.groupBy("block").agg(
        F.percentile_approx("day", 0.5, QUANTILE_ACCURACY).alias("median_day"))
    flagged = o.join(medians, "block").where(F.col("day") < F.col("median_day") - days_before)
    return flagged.select(
        "orderid", "customerid", "orderdate",
        F.date_from_unix_date("median_day").alias("block_median_date"),
        (F.col("median_day") - F.col("day")).alias("days_before"))


def category_revenue_report(lines: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines, quantity and revenue per order month and product category, over lines whose order
    exists.  Lines are first summed per order and product, then per month and product, so the
    catalog meets one row per product and month.  Unknown products have no category."""
    per_order = lines.groupBy("orderid", "productid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.count("quantity").alias("with_q"))
    months = orders.select("orderid", F.trunc("orderdate", "month").alias("month"))
    sums = [F.sum(c).alias(c) for c in ("n", "q", "with_q")]
    per_product = per_order.join(months, "orderid").groupBy("month", "productid").agg(*sums)
    priced = per_product.join(catalog.select("productid", "category", "unit_price"), "productid", "left")
    with_price = F.when(F.col("unit_price").isNotNull(), F.col("with_q")).otherwise(0)
    return priced.groupBy("month", "category").agg(
        F.sum("n").alias("n_lines"), F.sum("q").alias("total_quantity"),
        F.sum(F.col("q") * F.col("unit_price")).alias("revenue"),
        F.sum(F.col("n") - with_price).alias("unpriced_lines"))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per starting month and months since: how many customers ordered, and the cohort's size.
    Orders are first reduced to one row per customer and month."""
    known = orders.where(F.col("customerid").isNotNull() & F.col("orderdate").isNotNull())
    active = known.groupBy("customerid", F.trunc("orderdate", "month").alias("month")).agg(F.lit(1).alias("_n"))
    first = active.groupBy("customerid").agg(F.min("month").alias("first_month"))
    after = F.months_between("month", "first_month").cast("int").alias("months_after")
    counts = active.join(first, "customerid").groupBy("first_month", after).agg(F.count(F.lit(1)).alias("n_customers"))
    sizes = first.groupBy("first_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "first_month")


# Reference SQL (DuckDB) for tests.
ORDERS_ENTERED_LATE_SQL = """
WITH o AS (
  SELECT orderid, customerid, orderdate, floor(orderid / 1000) AS block,
         CAST(orderdate - DATE '1970-01-01' AS INTEGER) AS day
  FROM purchase_orders WHERE orderdate IS NOT NULL),
m AS (SELECT block, quantile_disc(day, 0.5) AS median_day FROM o GROUP BY block)
SELECT o.orderid, o.customerid, o.orderdate,
       CAST(DATE '1970-01-01' + m.median_day AS DATE) AS block_median_date,
       m.median_day - o.day AS days_before
FROM o JOIN m USING (block) WHERE o.day < m.median_day - 60
"""

ORDER_LINE_ISSUES_SQL = """
SELECT * FROM (
  SELECT d.orderid, d.productid, d.quantity,
    concat_ws(';',
      CASE WHEN d.productid IS NULL THEN 'missing_product' END,
      CASE WHEN d.productid IS NOT NULL AND NOT EXISTS
             (SELECT 1 FROM product_catalog p WHERE p.productid = d.productid)
           THEN 'unknown_product' END,
      CASE WHEN d.quantity IS NULL THEN 'missing_quantity' END,
      CASE WHEN d.quantity < 0 THEN 'negative_quantity' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.orderid = d.orderid)
           THEN 'unknown_order' END) AS issues
  FROM order_details d) t
WHERE issues <> ''
"""

_ENRICHED = """
SELECT o.customerid, c.contactname, d.orderid, d.quantity, o.orderdate, c.country
FROM order_details d JOIN purchase_orders o ON d.orderid = o.orderid
JOIN customer_accounts c ON o.customerid = c.customerid
"""

COUNTRY_QUANTITY_SUMMARY_SQL = f"""
SELECT country, count(*) AS n_lines, count(DISTINCT orderid) AS n_orders,
       count(DISTINCT customerid) AS n_customers, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM ({_ENRICHED}) e GROUP BY country
"""

PRODUCT_QUANTITY_RANKING_SQL = """
WITH p AS (
  SELECT productid, CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS n_lines
  FROM order_details WHERE productid IS NOT NULL GROUP BY productid
  ORDER BY total_quantity DESC NULLS LAST, productid LIMIT 20)
SELECT p.productid, c.product_code, c.product_name, p.total_quantity, p.n_lines
FROM p LEFT JOIN product_catalog c ON p.productid = c.productid
ORDER BY p.total_quantity DESC NULLS LAST, p.productid
"""

MONTHLY_ORDER_VOLUME_SQL = """
WITH l AS (SELECT orderid, count(*) AS n, sum(quantity) AS q FROM order_details GROUP BY orderid)
SELECT CAST(date_trunc('month', o.orderdate) AS DATE) AS month, count(*) AS n_orders,
       CAST(coalesce(sum(l.n), 0) AS BIGINT) AS n_lines, CAST(sum(l.q) AS BIGINT) AS total_quantity
FROM purchase_orders o LEFT JOIN l ON o.orderid = l.orderid
GROUP BY 1
"""

CUSTOMER_ORDER_SPAN_SQL = """
SELECT o.customerid, c.contactname, o.n_orders, o.first_order, o.last_order FROM (
  SELECT customerid, count(*) AS n_orders, min(orderdate) AS first_order,
         max(orderdate) AS last_order
  FROM purchase_orders WHERE customerid IS NOT NULL GROUP BY customerid) o
LEFT JOIN customer_accounts c ON o.customerid = c.customerid
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT orderid, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM order_details d
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.orderid = d.orderid)
GROUP BY orderid
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT orderid, customerid, orderdate FROM purchase_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.orderid = o.orderid)
"""

CATEGORY_REVENUE_REPORT_SQL = """
SELECT date_trunc('month', o.orderdate)::DATE AS month, c.category, count(*) AS n_lines,
  sum(l.quantity)::BIGINT AS total_quantity, sum(l.quantity * c.unit_price) AS revenue,
  count(*) FILTER (WHERE l.quantity IS NULL OR c.unit_price IS NULL) AS unpriced_lines
FROM order_details l JOIN purchase_orders o USING (orderid) LEFT JOIN product_catalog c USING (productid)
GROUP BY 1, 2
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customerid, date_trunc('month', orderdate)::DATE AS m FROM purchase_orders
           WHERE customerid IS NOT NULL AND orderdate IS NOT NULL),
f AS (SELECT customerid, min(m) AS first_month FROM a GROUP BY 1),
s AS (SELECT first_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT first_month, date_diff('month', first_month, m)::INT AS months_after, count(*) AS n_customers,
  any_value(cohort_size) AS cohort_size
FROM a JOIN f USING (customerid) JOIN s USING (first_month) GROUP BY 1, 2
"""
