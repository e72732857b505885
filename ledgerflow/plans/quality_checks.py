"""Data-quality jobs over the customer accounts and all source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import mask_words
from ledgerflow.operators.quality import check_unique, column_profile, filter_all_null
from ledgerflow.operators.selection import asc, first_per_group
from ledgerflow.sources.schemas import TABLES
from ledgerflow.sources.tables import read_table

CUSTOMER_FIELDS = ["contactname", "country", "address", "postalcode", "city"]
ADDRESS_KEY = ["address", "postalcode", "city"]


def all_null_customer_fields(customers: DataFrame) -> DataFrame:
    """Accounts whose five descriptive columns are all NULL (blank text is not NULL)."""
    return filter_all_null(customers.select("customerid", *CUSTOMER_FIELDS), CUSTOMER_FIELDS)


def address_uniqueness_check(customers: DataFrame, raise_on_duplicates: bool = False) -> DataFrame:
    """Address, postal code and city combinations shared by more than one account, with their
    row count (NULLs equal).  Empty means the check passes.  With ``raise_on_duplicates`` the
    job fails instead, naming some offending combinations, and returns ``customers``
    unchanged when there are none."""
    if raise_on_duplicates:
        return check_unique(customers, ADDRESS_KEY, on_fail="raise")
    return check_unique(customers, ADDRESS_KEY, on_fail="report")


def one_customer_per_country(customers: DataFrame) -> DataFrame:
    """Per country (exact text, NULL one group) the account with the smallest id."""
    return first_per_group(customers.select("customerid", "contactname", "country"),
                           ["country"], [asc("customerid")])


def address_word_masking(customers: DataFrame) -> DataFrame:
    return customers.select("customerid", "address", mask_words(F.col("address")).alias("newcol"))


def customer_namesakes(customers: DataFrame) -> DataFrame:
    """Contact names (exact text) held by more than one customer account, with the number of
    accounts.  The per-contact order report merges these accounts into one row."""
    return (customers.where(F.col("contactname").isNotNull()).groupBy("contactname")
            .agg(F.count_distinct("customerid").alias("n_customers"))
            .where(F.col("n_customers") > 1))


def column_null_profile(spark: SparkSession, root: str,
                        tables: list[str] | None = None) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of every source table, as one
    DataFrame (one aggregation per table)."""
    names = tables or list(TABLES)
    profiles = [column_profile(read_table(spark, root, t), t) for t in names]
    return reduce(DataFrame.unionByName, profiles)


# Reference SQL (DuckDB) for tests.
ALL_NULL_CUSTOMER_FIELDS_SQL = """
SELECT customerid, contactname, country, address, postalcode, city FROM customer_accounts
WHERE contactname IS NULL AND country IS NULL AND address IS NULL AND postalcode IS NULL
  AND city IS NULL
"""

ADDRESS_UNIQUENESS_CHECK_SQL = """
SELECT address, postalcode, city, count(*) AS n_rows FROM customer_accounts
GROUP BY address, postalcode, city HAVING count(*) > 1
"""

ONE_CUSTOMER_PER_COUNTRY_SQL = """
SELECT customerid, contactname, country FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY customerid) AS rn
  FROM customer_accounts) t
WHERE rn = 1
"""

CUSTOMER_NAMESAKES_SQL = """
SELECT contactname, count(DISTINCT customerid) AS n_customers FROM customer_accounts
WHERE contactname IS NOT NULL GROUP BY contactname HAVING count(DISTINCT customerid) > 1
"""

ADDRESS_WORD_MASKING_SQL = """
SELECT customerid, address, regexp_replace(address, '[A-Za-z0-9_]+', '.', 'g') AS newcol
FROM customer_accounts
"""


def column_null_profile_sql(tables: dict[str, list[str]]) -> str:
    """Reference SQL for ``column_null_profile`` given each table's column names."""
    parts = []
    for t, cols in tables.items():
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                f"count(*) - count(\"{c}\") AS n_null, count(DISTINCT \"{c}\") AS n_distinct "
                f"FROM {t}")
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = column_null_profile_sql(
    {t: [part.strip().split(" ", 1)[0] for part in ddl.split(",")] for t, ddl in TABLES.items()})
