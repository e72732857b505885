"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerflow.session import scratch_path


#: Texts take about a third less room than with Spark's default.
COMPRESSION = "zstd"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that computed it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by_key(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Write ``df`` once, dealt into buckets by ``key``, and read it back.

    Joins on ``key`` then read the buckets where they are; only the other side is shuffled.
    """
    spark, name = df.sparkSession, f"t{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
    writer.option("compression", COMPRESSION).option("path", scratch_path(spark, purpose)).saveAsTable(name)
    return spark.table(name)
