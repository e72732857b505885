"""How many customers a category reaches, and how active each customer is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored

#: Sketches have 2**PRECISION registers, for a standard error of about 0.8 %.
PRECISION = 14


def customer_sketches(lines: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product category and month, a small mergeable summary of the customers who bought.

    Lines are reduced to one per order and product before they meet their order's date.
    """
    bought = lines.groupBy("orderid", "productid").agg(F.lit(1).alias("_"))
    dated = orders.where("orderdate IS NOT NULL").select("orderid", "customerid", F.trunc("orderdate", "month").alias("month"))
    joined = bought.join(dated, "orderid").join(catalog.select("productid", "category"), "productid", "left")
    return joined.groupBy("category", "month").agg(F.hll_sketch_agg("customerid", PRECISION).alias("sketch"))


def active_customers(sketches: DataFrame, spans: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Estimated distinct customers per category over the last months, for each month with sales.

    Only the stored summaries are read: each month's counts towards the spans that end in it or
    later, and a customer who bought in several months of a span counts once.
    """
    ends = sketches.select(F.col("category").alias("_category"), F.col("month").alias("_end"))
    n_months = F.explode(F.array(*map(F.lit, spans))).alias("n_months")
    spread = sketches.select("category", "month", "sketch", n_months)
    later = F.explode(F.sequence(F.lit(0), F.col("n_months") - 1)).alias("later")
    spread = spread.select("category", "month", "sketch", "n_months", later)
    spread = spread.withColumn("month", F.add_months("month", F.col("later")))
    known = F.col("category").eqNullSafe(F.col("_category")) & (F.col("month") == F.col("_end"))
    merged = spread.join(ends, known, "left_semi").groupBy("category", "month", "n_months").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("category", "month", "n_months", F.hll_sketch_estimate("sketch").alias("approx_customers"))


def active_customers_by_span(spark: SparkSession, lines: DataFrame, orders: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Store the monthly summaries in ``folder`` and answer all spans from them."""
    customer_sketches(lines, orders, catalog).write.parquet(folder)
    return active_customers(spark.read.parquet(folder))


MEASURES = {"last_order": "recency_score", "n_orders": "frequency_score", "units": "volume_score"}


def customer_order_scores(lines: DataFrame, orders: DataFrame, steps: int = 5) -> DataFrame:
    """Each ordering customer's last order, number of orders and units, each scored from 1 to
    ``steps`` by the share of customers with a lower value."""
    placed = orders.where("customerid IS NOT NULL AND orderdate IS NOT NULL")
    per_order = lines.groupBy("orderid").agg(F.sum("quantity").alias("units"))
    customers = placed.join(per_order, "orderid", "left").groupBy("customerid").agg(
        F.max("orderdate").alias("last_order"), F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("units"), F.lit(0).cast("long")).alias("units"))
    customers = stored(customers, "customer-activity")

    # Customers are counted per value first.  There are as many values as days, or about the square
    # root of all orders or units, so one window over them is small.
    numbers = [F.struct(F.lit(m).alias("measure"), (F.unix_date(m) if m == "last_order" else F.col(m)).cast("long").alias("value"))
               for m in MEASURES]
    counts = customers.select(F.explode(F.array(*numbers)).alias("x")).groupBy("x.measure", "x.value").agg(F.count(F.lit(1)).alias("n"))
    by_value = Window.partitionBy("measure").orderBy("value")
    lower = F.sum("n").over(by_value) - F.col("n")
    step = F.floor(lower * steps / F.sum("n").over(Window.partitionBy("measure")))
    cuts = counts.select("measure", "value", step.alias("step")).groupBy("measure", "step").agg(F.min("value").alias("least"))
    found = [tuple(r) for r in cuts.where("step > 0").collect()]  # at most steps - 1 for each measure

    def score(measure: str) -> F.Column:
        value = F.unix_date(measure) if measure == "last_order" else F.col(measure)
        reached = [F.when(value >= least, step).otherwise(0) for name, step, least in found if name == measure]
        return (1 + F.greatest(F.lit(0), F.lit(0), *reached)).cast("int").alias(MEASURES[measure])

    return customers.select("customerid", *MEASURES, *map(score, MEASURES))


CUSTOMER_ORDER_SCORES_SQL = """
WITH u AS (SELECT orderid, sum(quantity) AS units FROM order_details GROUP BY orderid),
c AS (SELECT customerid, max(orderdate) AS last_order, count(*) AS n_orders, CAST(coalesce(sum(units), 0) AS BIGINT) AS units
      FROM purchase_orders LEFT JOIN u USING (orderid) WHERE customerid IS NOT NULL AND orderdate IS NOT NULL GROUP BY customerid),
r AS (SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last_order) - 1 AS a, rank() OVER (ORDER BY n_orders) - 1 AS b,
        rank() OVER (ORDER BY units) - 1 AS d FROM c)
SELECT customerid, last_order, n_orders, units, CAST(1 + 5 * a // n AS INTEGER) AS recency_score,
  CAST(1 + 5 * b // n AS INTEGER) AS frequency_score, CAST(1 + 5 * d // n AS INTEGER) AS volume_score
FROM r
"""

# Exact counts, against which the estimates are judged.
ACTIVE_CUSTOMERS_EXACT_SQL = """
WITH s AS (
  SELECT DISTINCT p.category, CAST(date_trunc('month', o.orderdate) AS DATE) AS month, o.customerid
  FROM order_details l JOIN purchase_orders o USING (orderid) LEFT JOIN product_catalog p ON p.productid = l.productid
  WHERE o.orderdate IS NOT NULL),
m AS (SELECT DISTINCT category, month, unnest([1, 3, 12]) AS n_months FROM s)
SELECT m.category, m.month, m.n_months, count(DISTINCT s.customerid) AS n_customers
FROM m JOIN s ON s.category IS NOT DISTINCT FROM m.category AND s.month <= m.month
  AND s.month > m.month - to_months(CAST(m.n_months AS INTEGER))
GROUP BY ALL
"""
