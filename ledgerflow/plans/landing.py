"""Sales landing records: type raw text fields, route rows to accepted or hold outputs with
reasons, and summarise what landed.

Raw rows keep every field as text.  Typing follows the declared landing layout (see
``sources.schemas.LANDING_SCHEMA``); a value that does not have the expected layout becomes
NULL, and the hold rules then name every missing field of a row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import leading_day, strict_double, strict_int, strict_timestamp_ntz
from ledgerflow.operators.selection import desc, first_per_group
from ledgerflow.sources import files
from ledgerflow.sources.schemas import HOLD_SCHEMA, LANDING_SCHEMA, column_names

LANDING_COLUMNS = column_names(LANDING_SCHEMA)
HOLD_COLUMNS = column_names(HOLD_SCHEMA)
# Which of a sale's versions counts: the last landed, then the greatest values (NULL lowest).
LATEST_SALE_FIRST = [desc(c, nulls_first=False) for c in (
    "landed_at", "Quantity_Sold", "Sale_Amount", "Sale_Date", "Product_ID", "Vendor_ID", "Sale_Currency")]


def hold_rules():
    """Hold reasons and their conditions on typed rows, in the order reasons are listed."""
    return [
        ("missing_quantity", F.col("Quantity_Sold").isNull()),
        ("missing_vendor", F.col("Vendor_ID").isNull() | (F.trim(F.col("Vendor_ID")) == "")),
        ("missing_date", F.col("Sale_Date").isNull()),
        ("missing_amount", F.col("Sale_Amount").isNull()),
    ]


def type_landing(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw landing rows under the landing layout, plus the raw columns named in ``keep``."""
    return raw.select(
        "Sale_ID", "Product_ID",
        strict_int(F.col("Quantity_Sold")).alias("Quantity_Sold"),
        "Vendor_ID",
        strict_timestamp_ntz(F.col("Sale_Date")).alias("Sale_Date"),
        strict_double(F.col("Sale_Amount")).alias("Sale_Amount"),
        "Sale_Currency",
        *keep,
    )


def hold_reason(rules=None):
    """Every applying reason joined by ';', NULL when none applies (the row is accepted)."""
    rules = rules if rules is not None else hold_rules()
    joined = F.concat_ws(";", *[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.when(joined != "", joined)


def route_landing(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows with ``Hold_Reason`` (NULL = accepted), one per input row."""
    typed = type_landing(raw, keep)
    return typed.select(*LANDING_COLUMNS, hold_reason().alias("Hold_Reason"), *keep)


def accepted(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("Hold_Reason").isNull())


def write_routed(routed: DataFrame, accepted_path: str, hold_path: str,
                 mode: str = "errorifexists", file_format: str = "parquet") -> None:
    """Accepted rows to ``accepted_path`` with the seven landing columns, held rows to
    ``hold_path`` with the eight hold columns.  Every row lands in exactly one output.  The two
    writes are independent jobs and run side by side.  ``file_format`` is ``parquet`` or
    ``csv`` (with a header, read back under the declared layouts by ``read_routed``)."""
    acc = accepted(routed).select(*LANDING_COLUMNS)
    hold = routed.where(F.col("Hold_Reason").isNotNull()).select(*HOLD_COLUMNS)

    def write(df: DataFrame, path: str) -> None:
        if file_format == "csv":
            files.csv_sink(df, path, header=True, mode=mode)
        else:
            df.write.mode(mode).parquet(path)

    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [pool.submit(write, acc, accepted_path), pool.submit(write, hold, hold_path)]
        for d in done:
            d.result()


def read_routed(spark, accepted_path: str, hold_path: str,
                file_format: str = "parquet") -> DataFrame:
    """Both outputs as one table in the hold layout (accepted rows have no reason)."""
    if file_format == "csv":
        acc = files.csv_scan_typed(spark, accepted_path, LANDING_SCHEMA, header=True)
        hold = files.csv_scan_typed(spark, hold_path, HOLD_SCHEMA, header=True)
    else:
        acc, hold = spark.read.parquet(accepted_path), spark.read.parquet(hold_path)
    acc = acc.select(*LANDING_COLUMNS, F.lit(None).cast("string").alias("Hold_Reason"))
    return acc.unionByName(hold.select(*HOLD_COLUMNS))


def hold_reason_summary(raw: DataFrame) -> DataFrame:
    """Rows per landing file and hold reason (NULL reason = accepted)."""
    routed = route_landing(raw, keep=("source_file",))
    return routed.groupBy("source_file", "Hold_Reason").agg(F.count(F.lit(1)).alias("n_rows"))


def landing_sale_latest_version(raw: DataFrame) -> DataFrame:
    """Per sale id, the accepted row that landed last (ties: greatest quantity, amount, date,
    then product, vendor and currency text; NULL lowest).  Sales whose rows are all held do not
    appear."""
    acc = accepted(route_landing(raw, keep=("landed_at",))).drop("Hold_Reason")
    best = first_per_group(acc, ["Sale_ID"], LATEST_SALE_FIRST)
    return best.select(*LANDING_COLUMNS, "landed_at")


def landing_daily_currency_totals(raw: DataFrame) -> DataFrame:
    """Accepted sales per sale day and currency (as given): count and summed amount."""
    acc = accepted(route_landing(raw))
    return daily_currency_totals(acc)


def daily_currency_totals(acc: DataFrame) -> DataFrame:
    return acc.groupBy(F.to_date("Sale_Date").alias("sale_day"), "Sale_Currency").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("Sale_Amount").alias("total_amount"))


def landing_unknown_products(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product codes of landing rows that match no catalog code exactly, with their row count
    and first landing time.  Rows are reduced to one per code before the catalog check."""
    per_code = raw.where(F.col("Product_ID").isNotNull()).groupBy("Product_ID").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("landed_at").alias("first_landed"))
    codes = catalog.select(F.col("product_code").alias("Product_ID")).distinct()
    return per_code.join(codes, "Product_ID", "left_anti")


def landing_duplicate_sales(raw: DataFrame) -> DataFrame:
    """Sale ids with more than one landing row: rows, distinct versions (the seven landing
    fields, NULL equal to NULL), first and last landing time.  Two aggregations, both combined
    map-side: per version, then per sale id."""
    versions = raw.groupBy(*LANDING_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi"))
    per_sale = versions.groupBy("Sale_ID").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("lo").alias("first_landed"), F.max("hi").alias("last_landed"))
    return per_sale.where(F.col("n_rows") > 1)


def landing_late_rows(raw: DataFrame, late_after_seconds: int = 24 * 3600) -> DataFrame:
    """Rows that landed more than a day after the sale (``late``) or are dated after their
    file landed (``future``), with the lag in whole seconds (floor; negative for future)."""
    sale_ts = strict_timestamp_ntz(F.col("Sale_Date"))
    t = raw.select("Sale_ID", "source_file", sale_ts.alias("sale_ts"), "landed_at")
    lag_us = F.timestamp_diff("MICROSECOND", F.col("sale_ts"), F.col("landed_at"))
    t = t.where(F.col("sale_ts").isNotNull()).withColumn("_lag_us", lag_us)
    kind = (F.when(F.col("_lag_us") > late_after_seconds * 1_000_000, "late")
            .when(F.col("_lag_us") < 0, "future"))
    seconds = ((F.col("_lag_us") - F.pmod(F.col("_lag_us"), F.lit(1_000_000)))
               / F.lit(1_000_000)).cast("bigint")
    return (t.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("Sale_ID", "source_file", "sale_ts", "landed_at", "kind",
                    seconds.alias("lag_seconds")))


def landing_file_summary(raw: DataFrame) -> DataFrame:
    """Per landing file: when it landed, rows, accepted and held rows, distinct sales, the
    range of readable sale times, and rows dated more than a day before landing or after it."""
    routed = route_landing(raw, keep=("source_file", "landed_at"))
    lag_us = F.timestamp_diff("MICROSECOND", F.col("Sale_Date"), F.col("landed_at"))
    return routed.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("Hold_Reason").isNull()).alias("n_accepted"),
        F.count_if(F.col("Hold_Reason").isNotNull()).alias("n_held"),
        F.count_distinct("Sale_ID").alias("n_sales"),
        F.min("Sale_Date").alias("first_sale"),
        F.max("Sale_Date").alias("last_sale"),
        F.count_if(lag_us > 86_400_000_000).alias("n_late"),
        F.count_if(lag_us < 0).alias("n_future"),
    )


def sale_day_parse(raw: DataFrame, strict: bool = False) -> DataFrame:
    """The day written at the start of each Sale_Date as a date (NULL when unreadable).  In
    strict mode the job fails on the first non-NULL Sale_Date without a readable day, naming
    it, instead of returning NULL."""
    day = leading_day(F.col("Sale_Date"))
    if strict:
        # a filter runs whichever columns the caller goes on to use
        failure = F.raise_error(F.concat(F.lit("unreadable sale date: "), F.col("Sale_Date")))
        raw = raw.where(F.when(F.col("Sale_Date").isNotNull() & day.isNull(), failure.cast("boolean"))
                        .otherwise(F.lit(True)))
    return raw.select("Sale_ID", "Sale_Date", day.alias("sale_day"))


def approx_amount_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per currency (as given) over accepted sales: exact count and approximate quartiles of
    the amount.  ``percentile_approx`` keeps a bounded-size sketch per group, merged across
    tasks, so no group is ever gathered in one place; the returned values occur in the data
    and their ranks are within 1/accuracy of n of the exact ranks."""
    acc = accepted(route_landing(raw))
    q = F.percentile_approx("Sale_Amount", [0.25, 0.5, 0.75], accuracy)
    out = acc.groupBy("Sale_Currency").agg(F.count(F.lit(1)).alias("n_sales"), q.alias("q"))
    return out.select("Sale_Currency", "n_sales", F.col("q")[0].alias("q25"),
                      F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


# Reference SQL (DuckDB) for tests.  The typing rules in SQL form.
_TYPED_LANDING_SQL = r"""
SELECT Sale_ID, Product_ID,
  CASE WHEN regexp_full_match(Quantity_Sold, '[+-]?[0-9]+')
       THEN TRY_CAST(Quantity_Sold AS INTEGER) END AS Quantity_Sold,
  Vendor_ID,
  CASE WHEN regexp_full_match(Sale_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
       THEN TRY_STRPTIME(Sale_Date, '%Y-%m-%d %H:%M:%S') END AS Sale_Date,
  CASE WHEN regexp_full_match(Sale_Amount, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(Sale_Amount AS DOUBLE) END AS Sale_Amount,
  Sale_Currency, source_file, landed_at
FROM sale_landing
"""

_ROUTED_LANDING_SQL = f"""
SELECT *, nullif(concat_ws(';',
    CASE WHEN Quantity_Sold IS NULL THEN 'missing_quantity' END,
    CASE WHEN Vendor_ID IS NULL OR trim(Vendor_ID, ' ') = '' THEN 'missing_vendor' END,
    CASE WHEN Sale_Date IS NULL THEN 'missing_date' END,
    CASE WHEN Sale_Amount IS NULL THEN 'missing_amount' END), '') AS Hold_Reason
FROM ({_TYPED_LANDING_SQL}) t
"""

LANDING_TYPED_SCAN_SQL = f"""
SELECT Sale_ID, Product_ID, Quantity_Sold, Vendor_ID, Sale_Date, Sale_Amount, Sale_Currency
FROM ({_TYPED_LANDING_SQL}) t
"""

LANDING_HOLD_ROUTING_SQL = f"""
SELECT Sale_ID, Product_ID, Quantity_Sold, Vendor_ID, Sale_Date, Sale_Amount, Sale_Currency,
       Hold_Reason
FROM ({_ROUTED_LANDING_SQL}) r
"""

HOLD_REASON_SUMMARY_SQL = f"""
SELECT source_file, Hold_Reason, count(*) AS n_rows FROM ({_ROUTED_LANDING_SQL}) r
GROUP BY source_file, Hold_Reason
"""

LANDING_SALE_LATEST_VERSION_SQL = f"""
SELECT Sale_ID, Product_ID, Quantity_Sold, Vendor_ID, Sale_Date, Sale_Amount, Sale_Currency,
       landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY Sale_ID ORDER BY landed_at DESC NULLS LAST,
      Quantity_Sold DESC NULLS LAST, Sale_Amount DESC NULLS LAST, Sale_Date DESC NULLS LAST,
      Product_ID DESC NULLS LAST, Vendor_ID DESC NULLS LAST, Sale_Currency DESC NULLS LAST) AS rn
  FROM ({_ROUTED_LANDING_SQL}) r WHERE Hold_Reason IS NULL) t
WHERE rn = 1
"""

LANDING_DAILY_CURRENCY_TOTALS_SQL = f"""
SELECT CAST(Sale_Date AS DATE) AS sale_day, Sale_Currency, count(*) AS n_sales,
       sum(Sale_Amount) AS total_amount
FROM ({_ROUTED_LANDING_SQL}) r WHERE Hold_Reason IS NULL
GROUP BY 1, 2
"""

LANDING_UNKNOWN_PRODUCTS_SQL = """
SELECT Product_ID, count(*) AS n_rows, min(landed_at) AS first_landed
FROM sale_landing s
WHERE Product_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_code = s.Product_ID)
GROUP BY Product_ID
"""

LANDING_DUPLICATE_SALES_SQL = """
SELECT Sale_ID, count(*) AS n_rows,
       count(DISTINCT (Sale_ID, Product_ID, Quantity_Sold, Vendor_ID, Sale_Date, Sale_Amount,
                       Sale_Currency)) AS n_versions,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM sale_landing GROUP BY Sale_ID HAVING count(*) > 1
"""

LANDING_LATE_ROWS_SQL = f"""
WITH t AS (
  SELECT Sale_ID, source_file, Sale_Date AS sale_ts, landed_at,
         epoch_us(landed_at) - epoch_us(Sale_Date) AS lag_us
  FROM ({_TYPED_LANDING_SQL}) x WHERE Sale_Date IS NOT NULL)
SELECT Sale_ID, source_file, sale_ts, landed_at,
       CASE WHEN lag_us > 86400000000 THEN 'late' ELSE 'future' END AS kind,
       CAST(floor(lag_us / 1000000.0) AS BIGINT) AS lag_seconds
FROM t WHERE lag_us > 86400000000 OR lag_us < 0
"""

LANDING_FILE_SUMMARY_SQL = f"""
SELECT source_file, min(landed_at) AS landed_at, count(*) AS n_rows,
       count(*) FILTER (WHERE Hold_Reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE Hold_Reason IS NOT NULL) AS n_held,
       count(DISTINCT Sale_ID) AS n_sales, min(Sale_Date) AS first_sale, max(Sale_Date) AS last_sale,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(Sale_Date) > 86400000000) AS n_late,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(Sale_Date) < 0) AS n_future
FROM ({_ROUTED_LANDING_SQL}) r GROUP BY source_file
"""

SALE_DAY_PARSE_SQL = """
SELECT Sale_ID, Sale_Date,
  CASE WHEN regexp_matches(Sale_Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}($| |T)')
       THEN TRY_CAST(TRY_STRPTIME(substr(Sale_Date, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_day
FROM sale_landing
"""
