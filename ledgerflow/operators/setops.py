"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_all(a: DataFrame, b: DataFrame, by_name: bool = True) -> DataFrame:
    """Concatenate, keeping duplicates; by column name unless ``by_name`` is False."""
    return a.unionByName(b) if by_name else a.union(b)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that occur nowhere in ``b``, all columns compared, NULL equal to
    NULL.  Spark runs it as a null-safe anti join after a map-side-combined distinct."""
    return a.subtract(b)
