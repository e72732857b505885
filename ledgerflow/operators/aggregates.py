"""Aggregations: shapes, rollups, grouped counts, sets and maxima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (BIGINT, repeats counted) and ``n_cols`` (INT)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")
    )


def rollup_sum(df: DataFrame, keys: list[str], value: str, out: str,
               level: str = "grouping_level") -> DataFrame:
    """Sums of ``value`` per every prefix of ``keys`` down to the grand total.

    ``level`` is Spark's grouping id: 0 for the full key, then one bit per rolled-up key
    (for two keys: 1 for the first key alone, 3 for the grand total), so a subtotal's NULL is
    never mistaken for a NULL key.  Rows are combined map-side before the single shuffle.
    """
    return df.rollup(*keys).agg(
        F.sum(value).cast("bigint").alias(out), F.grouping_id().cast("bigint").alias(level)
    )


def group_collect_set(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Distinct non-NULL ``value``s per group, sorted ascending."""
    return df.groupBy(*keys).agg(F.array_sort(F.collect_set(value)).alias(out))


def group_count(df: DataFrame, keys: list[str], value: str, out: str,
                distinct: bool = False) -> DataFrame:
    """Non-NULL ``value``s per group (distinct ones with ``distinct``)."""
    agg = F.count_distinct(value) if distinct else F.count(value)
    return df.groupBy(*keys).agg(agg.alias(out))


def group_max(df: DataFrame, keys: list[str], value: str, out: str | None = None) -> DataFrame:
    """Greatest non-NULL ``value`` per group; NULL when all are NULL."""
    return df.groupBy(*keys).agg(F.max(value).alias(out or value))
