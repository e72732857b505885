"""Window functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import null_safe_join
from ledgerflow.operators.selection import Order, order_columns


def window_rank(df: DataFrame, keys: list[str], order: list[Order], out: str) -> DataFrame:
    """Adds ``out`` = rank within the group: 1 + rows ordered strictly before; ties share a
    rank and leave gaps."""
    w = Window.partitionBy(*keys).orderBy(*order_columns(order))
    return df.withColumn(out, F.rank().over(w))


def rank_by_counts(df: DataFrame, keys: list[str], order_col: str, out: str) -> DataFrame:
    """Same as ``window_rank`` with one ascending, NULL-first order column, but safe for groups
    that hold a large share of the rows (including many exact copies).

    Rows are first counted per (group, value), which combines copies map-side; the rank of a
    value is 1 plus the rows of its group with a smaller value (NULL smallest), a running sum
    over the group's distinct values only; the ranks are joined back null-safely.  The joined
    side has one row per (group, value), so the join adds no rows, and a hot group on the
    other side is split by adaptive skew handling.
    """
    counts = df.groupBy(*keys, order_col).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*keys).orderBy(F.col(order_col).asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(*keys, order_col,
                          (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(out))
    return null_safe_join(df, ranks, [*keys, order_col], "inner")
