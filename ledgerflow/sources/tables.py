"""Read the source tables, from a folder of Parquet files or from a catalog database.

``root`` is either a folder holding ``<table>.parquet`` files, or ``catalog:<database>`` for
tables stored in the session catalog -- for instance by ``write_bucketed_tables``, which
buckets the order tables on ``orderid`` and the address tables on ``customerId`` so the joins
and aggregations on those keys read co-located buckets instead of shuffling the tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources import schemas

CATALOG_PREFIX = "catalog:"

# Bucketing column of each table in the bucketed layout (tables not listed are not bucketed).
BUCKET_KEYS = {
    "order_details": "orderid",
    "purchase_orders": "orderid",
    "address_history": "customerId",
    "address_updates": "customerId",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table under its declared schema (columns and types)."""
    if root.startswith(CATALOG_PREFIX):
        database = root[len(CATALOG_PREFIX):]
        table = spark.table(f"{database}.{name}")
        return table.select(*schemas.column_names(schemas.TABLES[name]))
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def write_bucketed_tables(spark: SparkSession, source_root: str, database: str,
                          buckets: int, location: str | None = None,
                          names: Iterable[str] = tuple(schemas.TABLES)) -> str:
    """Store the source tables ``names`` of ``source_root`` as tables of ``database``; the tables in
    ``BUCKET_KEYS`` are bucketed (and sorted within buckets) on their key into ``buckets``
    buckets.  Returns the ``root`` to pass to the jobs.  Writing happens once; afterwards every
    join of lines to orders, and every aggregation per order or per customer, skips its shuffle.
    """
    create = f"CREATE DATABASE IF NOT EXISTS {database}"
    if location:
        create += f" LOCATION '{location}'"
    spark.sql(create)
    for name in names:
        df = read_table(spark, source_root, name)
        writer = df.write.mode("errorifexists").format("parquet")
        key = BUCKET_KEYS.get(name)
        if key:
            writer = writer.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(f"{database}.{name}")
    return CATALOG_PREFIX + database
