"""Tables that hold a row several times, kept as one row and its number of copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies that one task writes out at a time; rows with more are dealt out over tasks.
COPIES_PER_TASK = 100_000


def count_copies(df: DataFrame, columns: list[str], name: str = "copies") -> DataFrame:
    """The distinct rows of ``df`` over ``columns`` (NULL equals NULL) and how often each occurs."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def repeat_rows(df: DataFrame, copies: str, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Each row of ``df`` as many times as its column ``copies`` says (none for 0), without that column.

    A row with very many copies is first cut into shares, which go to different tasks.
    """
    columns = [c for c in df.columns if c != copies]
    few = df.where(F.col(copies).between(1, per_task)).select(*columns, F.col(copies).cast("long").alias("_n"))
    many = df.where(F.col(copies) > per_task)
    shares = many.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(copies) - 1) / per_task))))
    size = F.least(F.lit(per_task).cast("long"), F.col(copies) - F.col("_share") * per_task)
    dealt = shares.repartition("_share").select(*columns, size.cast("long").alias("_n"))
    one_each = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))).alias("_copy")
    return few.unionByName(dealt).select(*columns, one_each).select(*columns)
