"""Products bought together: which other products occur in a product's orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored

#: Products of an order whose pairs are made at once; larger orders are cut into blocks of this size.
BLOCK = 128
#: Order lines, and pairs, that a task handles; the number of tasks follows from it, so that the
#: memory of a task does not grow with the tables.
LINES_PER_TASK = 500_000
PAIRS_PER_TASK = 2_000_000


def _tasks(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))


def order_baskets(lines: DataFrame) -> DataFrame:
    """``orderid, p``: each order's different products, in order.  They are at most the catalog, so they
    fit in one row."""
    tasks = _tasks(lines.sparkSession, lines.count(), LINES_PER_TASK)
    known = lines.where("productid IS NOT NULL").select("orderid", "productid").repartition(tasks, "orderid")
    return known.groupBy("orderid").agg(F.array_sort(F.collect_set("productid")).alias("p"))


def pair_tasks(baskets: DataFrame) -> int:
    """Tasks over which to deal the pairs of ``baskets``."""
    size = F.size("p").cast("long")
    pairs = baskets.agg(F.sum(size * (size - 1)).alias("n")).first()["n"] or 0
    return _tasks(baskets.sparkSession, pairs // 2, PAIRS_PER_TASK)


def basket_pairs(baskets: DataFrame, tasks: int, block: int = BLOCK) -> DataFrame:
    """``a, b, n_orders``: for products a < b, the number of ``baskets`` that hold both.

    Baskets of more than ``block`` products are cut into blocks; each pair of blocks is a row of its
    own, dealt out over the tasks, so no task makes all pairs of a large order.
    """
    last = F.floor((F.size("p") - 1) / block).cast("int")
    blocks = baskets.where(F.size("p") > 1).withColumn("i", F.explode(F.sequence(F.lit(0), last)))
    blocks = blocks.withColumn("j", F.explode(F.sequence(F.col("i"), last)))

    def cut(number: str) -> Column:
        return F.slice("p", F.col(number) * block + 1, F.lit(block)).alias(f"p{number}")

    blocks = blocks.select("orderid", "i", "j", cut("i"), cut("j")).repartition(tasks, "orderid", "i", "j")
    pairs = blocks.select(F.explode("pi").alias("a"), "pj").select("a", F.explode("pj").alias("b")).where("a < b")
    return pairs.repartition(tasks, "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_orders"))


def product_pairs(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """``a, b, n_orders``: for products a < b, the number of orders that hold both."""
    baskets = stored(order_baskets(lines), "baskets")
    return basket_pairs(baskets, pair_tasks(baskets), block)


def product_companions(lines: DataFrame, most: int = 5, block: int = BLOCK) -> DataFrame:
    """Each product's ``most`` closest companions by share of common orders.

    The share is the number of orders with both products over those with at least one of them, so a
    bestseller is not everyone's first companion.  Ties go to the smaller id.
    """
    baskets = stored(order_baskets(lines), "baskets")
    tasks = pair_tasks(baskets)
    sizes = baskets.select(F.explode("p").alias("productid")).groupBy("productid").agg(F.count(F.lit(1)).alias("n"))
    sizes = stored(sizes, "product-orders")  # of known size, so that the pairs stay in place if it is small
    sized = basket_pairs(baskets, tasks, block)
    for side in "ab":
        sized = sized.join(sizes.select(F.col("productid").alias(side), F.col("n").alias(f"n_{side}")), side)
    either = (F.col("n_a") + F.col("n_b") - F.col("n_orders")).alias("n_either")
    sides = F.explode(F.array(F.struct(F.col("a").alias("productid"), F.col("b").alias("companion_id")),
                              F.struct(F.col("b").alias("productid"), F.col("a").alias("companion_id")))).alias("side")
    both = sized.select(sides, "n_orders", either).select("side.*", "n_orders", "n_either").repartition(tasks, "productid")
    both = both.withColumn("share", F.col("n_orders") / F.col("n_either"))
    best_first = Window.partitionBy("productid").orderBy(F.desc("share"), "companion_id")
    ranked = both.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= most)
    return ranked.select("productid", "position", "companion_id", "n_orders", "share")


PRODUCT_COMPANIONS_SQL = """
WITH l AS (SELECT DISTINCT orderid, productid FROM order_details WHERE productid IS NOT NULL),
n AS (SELECT productid, count(*) AS n FROM l GROUP BY productid),
p AS (SELECT x.productid, y.productid AS companion_id, count(*) AS n_orders
      FROM l x JOIN l y ON x.orderid = y.orderid AND x.productid <> y.productid GROUP BY 1, 2),
s AS (SELECT p.*, p.n_orders / (a.n + b.n - p.n_orders) AS share
      FROM p JOIN n a ON a.productid = p.productid JOIN n b ON b.productid = p.companion_id),
r AS (SELECT *, row_number() OVER (PARTITION BY productid ORDER BY share DESC, companion_id) AS position FROM s)
SELECT productid, CAST(position AS INTEGER) AS position, companion_id, n_orders, share FROM r WHERE position <= 5
"""
