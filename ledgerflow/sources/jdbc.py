"""Relational databases through Spark's JDBC source and sink."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RangeSplit:
    """Read a table as ``num_partitions`` parallel ranges of a numeric column.

    The bounds only decide where the ranges are cut: the first and last range are open, so
    rows outside ``[lower, upper]`` are still read, and every row lands in exactly one range.
    """

    column: str
    lower: int
    upper: int
    num_partitions: int


def jdbc_scan(spark: SparkSession, url: str, table: str, options: dict[str, str] | None = None,
              split: RangeSplit | None = None) -> DataFrame:
    """Read a whole database table.  Filters and column selections on the result are pushed
    into the database query by Spark.  Connection settings (driver, user, password, fetch size)
    come in ``options``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if split is not None:
        reader = (reader.option("partitionColumn", split.column)
                  .option("lowerBound", str(split.lower))
                  .option("upperBound", str(split.upper))
                  .option("numPartitions", str(split.num_partitions)))
    return reader.load()


def split_for_column(spark: SparkSession, url: str, table: str, column: str,
                     num_partitions: int, options: dict[str, str] | None = None) -> RangeSplit:
    """Range split over the column's actual minimum and maximum (one small query)."""
    bounds = jdbc_scan(
        spark, url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", options
    ).first()
    lo = 0 if bounds is None or bounds[0] is None else int(bounds[0])
    hi = lo if bounds is None or bounds[1] is None else int(bounds[1])
    return RangeSplit(column, lo, hi, num_partitions)


def jdbc_append(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
                num_partitions: int | None = None) -> None:
    """Append rows to a database table, creating it if absent.  Nothing is deduplicated, so a
    rerun appends every row again.  ``num_partitions`` caps concurrent connections."""
    writer_df = df.coalesce(num_partitions) if num_partitions else df
    writer = writer_df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
