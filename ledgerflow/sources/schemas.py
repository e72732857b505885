"""Declared schemas of the source tables, as Spark DDL.

Reading with a declared schema keeps column types stable whatever the files infer, and lets the
Parquet reader skip footer-based schema merging.
"""

CUSTOMER_ACCOUNTS = (
    "customerid BIGINT, contactname STRING, country STRING, address STRING, "
    "postalcode STRING, city STRING"
)
PRODUCT_CATALOG = (
    "productid BIGINT, product_code STRING, product_name STRING, category STRING, "
    "unit_price DOUBLE, discontinued BOOLEAN"
)
PURCHASE_ORDERS = "orderid BIGINT, customerid BIGINT, orderdate DATE"
ORDER_DETAILS = "orderid BIGINT, productid BIGINT, quantity INT"
ORDER_STATE = (
    "order_no STRING, customer_id STRING, quantity INT, cost DOUBLE, order_date DATE, "
    "last_updated_date DATE"
)
ADDRESS_HISTORY = (
    "customerId BIGINT, address STRING, effectiveDate DATE, endDate DATE, is_current BOOLEAN"
)
ADDRESS_UPDATES = "customerId BIGINT, address STRING, effectiveDate DATE"
SALE_LANDING_RAW = (
    "Sale_ID STRING, Product_ID STRING, Quantity_Sold STRING, Vendor_ID STRING, "
    "Sale_Date STRING, Sale_Amount STRING, Sale_Currency STRING, source_file STRING, "
    "landed_at TIMESTAMP_NTZ"
)
TEXT_LINES = "file_name STRING, line_no INT, value STRING"

# The landing and hold record layouts of the sales files (the hold layout adds the reason).
# Sale_Date is a timestamp without time zone, so the session time zone never shifts it.
LANDING_SCHEMA = (
    "Sale_ID STRING, Product_ID STRING, Quantity_Sold INT, Vendor_ID STRING, "
    "Sale_Date TIMESTAMP_NTZ, Sale_Amount DOUBLE, Sale_Currency STRING"
)
HOLD_SCHEMA = LANDING_SCHEMA + ", Hold_Reason STRING"

TABLES = {
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "product_catalog": PRODUCT_CATALOG,
    "purchase_orders": PURCHASE_ORDERS,
    "order_details": ORDER_DETAILS,
    "order_snapshot": ORDER_STATE,
    "order_updates": ORDER_STATE,
    "address_history": ADDRESS_HISTORY,
    "address_updates": ADDRESS_UPDATES,
    "sale_landing": SALE_LANDING_RAW,
    "text_lines": TEXT_LINES,
}


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL string, in order."""
    return [part.strip().split(" ", 1)[0] for part in ddl.split(",")]
