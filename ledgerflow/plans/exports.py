"""Moving tables between storage formats: write, then read back what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources import files, fs
from ledgerflow.sources.schemas import ADDRESS_HISTORY


def dimension_csv_export(spark: SparkSession, dim: DataFrame, folder: str,
                         single_file: bool = False, mode: str = "errorifexists") -> DataFrame:
    """Write the address dimension as CSV with a header (save ``mode``; ``overwrite`` replaces
    the folder) and read it back under the declared types.  NULL and empty text, blanks,
    quotes, commas and non-ASCII text survive; ``single_file`` writes exactly one data file."""
    files.csv_sink(dim, folder, header=True, mode=mode, single_file=single_file)
    return files.csv_scan_typed(spark, folder, ADDRESS_HISTORY, header=True)


def orc_export(spark: SparkSession, df: DataFrame, folder: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as ORC in save mode ``mode`` and read the folder back."""
    files.orc_sink(df, folder, mode)
    return files.orc_scan(spark, folder)


def single_file_export(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as one CSV file with a header, read it back, and report ``n_rows`` read
    and ``n_files`` in the folder."""
    files.csv_sink(df, folder, header=True, mode="errorifexists", single_file=True)
    back = spark.read.option("header", True).csv(folder)
    n_files = len(fs.data_files(spark, folder))
    return back.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(n_files).cast("bigint").alias("n_files"))


def text_export(spark: SparkSession, df: DataFrame, folder: str, sep: str = ",",
                null_token: str = "\\N", mode: str = "errorifexists") -> DataFrame:
    """Write each row as one text line (NULL as ``null_token``) in save ``mode`` and read the
    lines back."""
    files.text_sink(df, folder, sep=sep, null_token=null_token, mode=mode)
    return files.text_scan(spark, folder)


def sequencefile_roundtrip(spark: SparkSession, text_folder: str, seq_folder: str) -> DataFrame:
    """Store every line of the text files in ``text_folder`` as a NULL-key SequenceFile record
    under ``seq_folder``, then read the stored values back as rows of ``value``."""
    lines = files.text_scan(spark, text_folder)
    files.sequencefile_sink(lines, "value", seq_folder)
    return files.sequencefile_scan(spark, seq_folder)


# Reference SQL (DuckDB) for tests: a round trip gives back exactly its input.
ORDER_SNAPSHOT_ROUND_TRIP_SQL = "SELECT * FROM order_snapshot"
ADDRESS_HISTORY_ROUND_TRIP_SQL = "SELECT * FROM address_history"
SINGLE_FILE_EXPORT_SQL = """
SELECT count(*) AS n_rows, CAST(1 AS BIGINT) AS n_files FROM purchase_orders
"""
CONTACT_COUNTS_TEXT_EXPORT_SQL = """
SELECT coalesce(contactname, '\\N') || ',' || CAST(count(d.orderid) AS VARCHAR) AS value
FROM order_details d JOIN purchase_orders o ON d.orderid = o.orderid
JOIN customer_accounts c ON o.customerid = c.customerid
GROUP BY contactname
"""
