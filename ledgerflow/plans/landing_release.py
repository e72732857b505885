"""Held landing rows read again: release those whose values are merely written differently.

Also builds the sales table from accepted and released rows, one landing file or many at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import DECIMAL_TEXT, strict_double, strict_int, strict_timestamp_ntz
from ledgerflow.operators.copies import count_copies, repeat_rows
from ledgerflow.operators.selection import asc, desc, first_per_group
from ledgerflow.plans.landing import (HOLD_COLUMNS, LANDING_COLUMNS, LATEST_SALE_FIRST, accepted, hold_reason,
                                      route_landing)
from ledgerflow.session import stored
from ledgerflow.sources import fs
from ledgerflow.sources.files import attempt_folder
from ledgerflow.sources.parts import PartStore
from ledgerflow.sources.schemas import SALE_LANDING_RAW, column_names

RAW_COLUMNS = column_names(SALE_LANDING_RAW)
ISO_TIMESTAMP = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T"
DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"


def whole_number(text: Column) -> Column:
    """A decimal number as an integer if its value is whole and in 32-bit range, else NULL.

    Worked out on the digits, so no value is rounded to a whole one: 3.0 is 3 and 1e2 is 100.
    """
    fraction = F.regexp_extract(text, DECIMAL_TEXT, 1)
    digits = F.ltrim(F.concat(F.regexp_extract(text, r"^[+-]?([0-9]+)", 1), F.substring(fraction, 2, 1 << 30)), F.lit("0"))
    core = F.rtrim(digits, F.lit("0"))
    power = F.regexp_replace(F.regexp_extract(text, DECIMAL_TEXT, 2), "^[eE]", "")
    power = F.when(power == "", 0).otherwise(power.try_cast("long"))
    zeros = F.length(digits) - F.length(core) - F.greatest(F.length(fraction) - 1, F.lit(0)) + power
    sign = F.when(text.startswith("-"), "-").otherwise("")
    number = F.concat(sign, core, F.repeat(F.lit("0"), zeros.cast("int"))).try_cast("int")
    fits = zeros.between(0, 10) & (F.length(core) <= 10)
    return F.when(text.rlike(DECIMAL_TEXT), F.when(core == "", 0).when(fits, number))


def reread_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, the same with ``T`` for the blank, or ``dd/MM/yyyy HH:mm``."""
    text = F.regexp_replace(text, ISO_TIMESTAMP, "$1 ")
    return strict_timestamp_ntz(F.regexp_replace(text, DAY_FIRST, "$3-$2-$1 $4:00"))


def reread_landing(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landing rows typed leniently, with ``Hold_Reason`` as it is after that.

    A value that the landing layout can type stays as typed; others are read again without the
    spaces around them.  ``keep`` names raw columns to carry along.
    """
    def typed(name: str, strict, lenient) -> Column:
        return F.coalesce(strict(F.col(name)), lenient(F.trim(name))).alias(name)

    rows = raw.select(
        "Sale_ID", "Product_ID", typed("Quantity_Sold", strict_int, whole_number), "Vendor_ID",
        typed("Sale_Date", strict_timestamp_ntz, reread_timestamp),
        typed("Sale_Amount", strict_double, lambda text: strict_double(F.translate(text, ",", "."))),
        "Sale_Currency", *keep)
    return rows.select(*LANDING_COLUMNS, hold_reason().alias("Hold_Reason"), *keep)


def held_raw(raw: DataFrame) -> DataFrame:
    """The raw landing rows that routing puts on hold."""
    names = {c: f"_raw_{c}" for c in RAW_COLUMNS}
    routed = route_landing(raw.select("*", *(F.col(c).alias(n) for c, n in names.items())), keep=tuple(names.values()))
    return routed.where("Hold_Reason IS NOT NULL").select(*(F.col(n).alias(c) for c, n in names.items()))


def release_held(spark: SparkSession, raw: DataFrame, root: str) -> None:
    """Work off the rows of ``raw`` that are on hold: write those now complete to
    ``root/released`` (landing layout) and the others to ``root/held`` (hold layout).

    Each run also records which raw rows it released and how many copies of each.  A later run over
    the same or more landing rows releases only the copies beyond those.  A run counts once its
    record in ``root/_runs`` exists, so a stopped one releases nothing.
    """
    counted = count_copies(held_raw(raw), RAW_COLUMNS).withColumn("row_key", F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256))
    rows = reread_landing(counted, keep=("copies", "row_key"))
    complete = F.col("Hold_Reason").isNull()
    runs = finished_runs(spark, root)
    if runs:
        before = spark.read.parquet(*(f"{root}/record/run={r}" for r in runs))
        before = before.groupBy("row_key").agg(F.sum("copies").alias("_before"))
        left = F.greatest(F.col("copies") - F.coalesce("_before", F.lit(0)), F.lit(0))
        rows = rows.join(before, "row_key", "left").withColumn("copies", F.when(complete, left).otherwise(F.col("copies")))
    rows = stored(rows.where("copies > 0"), "reread-held-rows")
    run = f"a{uuid.uuid4().hex}"
    repeat_rows(rows.where(complete).select(*LANDING_COLUMNS, "copies"), "copies").write.parquet(f"{root}/released/run={run}")
    repeat_rows(rows.where(~complete).select(*HOLD_COLUMNS, "copies"), "copies").write.parquet(f"{root}/held/run={run}")
    rows.where(complete).select("row_key", "copies").write.parquet(f"{root}/record/run={run}")
    fs.write_text_atomically(spark, f"{root}/_runs/{len(runs):08d}", run)


def finished_runs(spark: SparkSession, root: str) -> list[str]:
    """The runs of ``release_held`` that came to their end, oldest first."""
    names = [n for n in fs.list_names(spark, f"{root}/_runs") if not n.startswith(".")]
    return [fs.read_text(spark, f"{root}/_runs/{n}") for n in names]


def read_worked_off(spark: SparkSession, root: str) -> DataFrame:
    """Every row released so far (no reason) and those the last run left on hold."""
    runs = finished_runs(spark, root)
    released = spark.read.parquet(*(f"{root}/released/run={r}" for r in runs))
    held = spark.read.parquet(f"{root}/held/run={runs[-1]}")
    released = released.select(*LANDING_COLUMNS, F.lit(None).cast("string").alias("Hold_Reason"))
    return released.unionByName(held.select(*HOLD_COLUMNS))


# --- the sales table -------------------------------------------------------------------------

SALES_COLUMNS = ["Sale_ID", "Product_ID", "productid", "category", "Quantity_Sold", "Vendor_ID", "Sale_Date",
                 "Sale_Amount", "Sale_Currency", "landed_at"]
#: Text as it landed, kept with each sale because it decides between versions that landed together.
LANDED_TEXT = {"Product_ID": "landed_product", "Sale_Currency": "landed_currency"}


def clean_code(name: str) -> Column:
    """The text without spaces around it and with capital ASCII letters; NULL if nothing is left."""
    text = F.translate(F.trim(name), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.when(text != "", text)


def latest_sales(rows: DataFrame) -> DataFrame:
    """One row per sale: the one that landed last (see ``landing.LATEST_SALE_FIRST``)."""
    return first_per_group(rows, ["Sale_ID"], LATEST_SALE_FIRST)


def load_sales(spark: SparkSession, table_root: str, held_root: str, raw: DataFrame, catalog: DataFrame,
               batch_id: str) -> None:
    """Merge landing rows into the sales table, which is stored by sale day.

    Complete rows, as landed or read again, replace a sale's stored version if they landed later.
    Only the days that gain or lose a sale are written anew.  Rows still on hold go to
    ``held_root/batch=<batch_id>``.  Files can be loaded in any order, together or one by one, and
    more than once: the table ends up the same.
    """
    table = PartStore(spark, table_root, "sale_day")
    read = reread_landing(raw, keep=("landed_at",))
    read.where("Hold_Reason IS NOT NULL").select(*HOLD_COLUMNS).write.parquet(attempt_folder(held_root, f"batch={batch_id}"))
    new = stored(latest_sales(accepted(read).drop("Hold_Reason")), "new-sales")
    if table.is_new():
        table.replace(with_products(new, catalog), F.to_date("Sale_Date"), parts=[])
        return
    known = table.read()
    as_landed = known.withColumns({c: F.col(n) for c, n in LANDED_TEXT.items()}).select(*new.columns, "sale_day")
    earlier = as_landed.join(new.select("Sale_ID"), "Sale_ID", "left_semi")
    both = new.withColumn("sale_day", F.lit(None).cast("string")).unionByName(earlier)
    # a version equal to the stored one is the stored one
    winners = first_per_group(both, ["Sale_ID"], [*LATEST_SALE_FIRST, desc("sale_day")])
    fresh = stored(winners.where("sale_day IS NULL").drop("sale_day"), "fresh-sales")
    left = earlier.join(fresh.select("Sale_ID"), "Sale_ID", "left_semi").select("sale_day")
    days = left.union(fresh.select(F.to_date("Sale_Date").cast("string"))).distinct()  # at most the calendar
    days = [r[0] for r in days.collect()]
    if not days:
        return
    others = table.read(days).drop("sale_day").join(fresh.select("Sale_ID"), "Sale_ID", "left_anti")
    table.replace(with_products(fresh, catalog).unionByName(others), F.to_date("Sale_Date"), parts=days)


def with_products(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales with clean codes, matched to the catalog product of exactly that code (the smallest id
    if there are several); an unknown product leaves NULLs."""
    products = first_per_group(catalog.select("product_code", "productid", "category"), ["product_code"], [asc("productid")])
    sales = sales.withColumns({n: F.col(c) for c, n in LANDED_TEXT.items()})
    sales = sales.withColumns({c: clean_code(c) for c in LANDED_TEXT})
    joined = sales.join(products, F.col("Product_ID") == F.col("product_code"), "left")
    return joined.select(*SALES_COLUMNS, *LANDED_TEXT.values())


def read_sales(spark: SparkSession, table_root: str) -> DataFrame:
    return PartStore(spark, table_root, "sale_day").read().select(*SALES_COLUMNS)


# Reference SQL (DuckDB) for tests.
_REREAD_SQL = r"""
SELECT *, nullif(concat_ws(';',
    CASE WHEN q IS NULL THEN 'missing_quantity' END,
    CASE WHEN Vendor_ID IS NULL OR trim(Vendor_ID, ' ') = '' THEN 'missing_vendor' END,
    CASE WHEN d IS NULL THEN 'missing_date' END,
    CASE WHEN a IS NULL THEN 'missing_amount' END), '') AS Hold_Reason
FROM (
  SELECT s.*,
    CASE WHEN regexp_full_match(trim(Quantity_Sold, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
      AND TRY_CAST(trim(Quantity_Sold, ' ') AS DOUBLE) = floor(TRY_CAST(trim(Quantity_Sold, ' ') AS DOUBLE))
      THEN TRY_CAST(TRY_CAST(trim(Quantity_Sold, ' ') AS DOUBLE) AS INTEGER) END AS q,
    CASE WHEN regexp_full_match(trim(Sale_Date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9]')
      THEN TRY_STRPTIME(replace(trim(Sale_Date, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(Sale_Date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
      THEN TRY_STRPTIME(trim(Sale_Date, ' '), '%d/%m/%Y %H:%M') END AS d,
    CASE WHEN regexp_full_match(trim(Sale_Amount, ' '), '[+-]?[0-9]+([.,][0-9]+)?([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(replace(trim(Sale_Amount, ' '), ',', '.') AS DOUBLE) END AS a
  FROM sale_landing s) t
"""

LANDING_HOLD_RELEASE_SQL = rf"""
SELECT Sale_ID, Product_ID, q AS Quantity_Sold, Vendor_ID, d AS Sale_Date, a AS Sale_Amount, Sale_Currency, Hold_Reason
FROM ({_REREAD_SQL}) r
WHERE NOT coalesce(regexp_full_match(Quantity_Sold, '[+-]?[0-9]+') AND TRY_CAST(Quantity_Sold AS INTEGER) IS NOT NULL, FALSE)
  OR coalesce(trim(Vendor_ID, ' '), '') = ''
  OR NOT coalesce(regexp_full_match(Sale_Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]')
       AND TRY_STRPTIME(Sale_Date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, FALSE)
  OR NOT coalesce(regexp_full_match(Sale_Amount, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), FALSE)
"""

SALES_TABLE_SQL = f"""
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY Sale_ID ORDER BY landed_at DESC, q DESC, a DESC, d DESC,
      Product_ID DESC NULLS LAST, Vendor_ID DESC NULLS LAST, Sale_Currency DESC NULLS LAST) AS rn
  FROM ({_REREAD_SQL}) r WHERE Hold_Reason IS NULL),
c AS (SELECT *, nullif(upper(trim(Product_ID, ' ')), '') AS code FROM s WHERE rn = 1),
p AS (SELECT product_code, min(productid) AS productid, arg_min(category, productid) AS category FROM product_catalog GROUP BY 1)
SELECT Sale_ID, code AS Product_ID, p.productid, p.category, q AS Quantity_Sold, Vendor_ID, d AS Sale_Date, a AS Sale_Amount,
  nullif(upper(trim(Sale_Currency, ' ')), '') AS Sale_Currency, landed_at
FROM c LEFT JOIN p ON p.product_code = c.code
"""
