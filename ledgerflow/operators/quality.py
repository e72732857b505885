"""Data-quality checks: all-NULL rows, key uniqueness and column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ValidationError(Exception):
    """A data-quality check failed; the message names offending keys."""


def all_null(cols: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])


def filter_all_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Keep the rows in which every one of ``cols`` (default: all columns) is NULL.  Empty or
    blank text is not NULL."""
    return df.where(all_null(cols or df.columns))


def duplicate_keys(df: DataFrame, keys: list[str], out: str = "n_rows") -> DataFrame:
    """Key combinations held by more than one row, with their row count.  NULLs in the keys
    count as equal to each other.  An empty result means the keys are unique."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def check_unique(df: DataFrame, keys: list[str], on_fail: str = "raise",
                 sample: int = 5) -> DataFrame:
    """Check that ``keys`` are unique together.

    ``on_fail="raise"``: return ``df`` unchanged when unique, otherwise raise
    ``ValidationError`` naming up to ``sample`` offending combinations (one aggregation; only
    the sample reaches the driver).  ``on_fail="report"``: return the offending combinations.
    """
    dups = duplicate_keys(df, keys)
    if on_fail == "report":
        return dups
    if on_fail != "raise":
        raise ValueError("on_fail must be 'raise' or 'report'")
    offending = dups.limit(sample).collect()
    if offending:
        shown = "; ".join(
            ", ".join(f"{k}={r[k]!r}" for k in keys) + f" ({r['n_rows']} rows)" for r in offending
        )
        raise ValidationError(f"duplicates found on {', '.join(keys)}: {shown}")
    return df


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, n_rows, n_null, n_distinct``.

    All columns are profiled in a single aggregation over the table.  ``n_distinct`` counts
    distinct non-NULL values exactly, compared by value (text exactly).
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"nn{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"nd{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"nn{i}").alias("nn"),
                 F.col(f"nd{i}").alias("nd"))
        for i, c in enumerate(df.columns)
    ]
    long = wide.select("n_rows", F.explode(F.array(*entries)).alias("e"))
    return long.select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("n_rows"),
        (F.col("n_rows") - F.col("e.nn")).alias("n_null"),
        F.col("e.nd").alias("n_distinct"),
    )
