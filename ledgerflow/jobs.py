"""Runnable jobs: each takes a Spark session and the folder holding the source tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame.

Jobs that write files put them in a fresh folder under the session's checkpoint root
(``spark.checkpoint.dir``), so reruns never collide and nothing outside that folder is touched.
"""

from __future__ import annotations

import datetime
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans import address_history as ah
from ledgerflow.plans import address_repair, baskets, customer_activity, exports, landing
from ledgerflow.plans import landing_release as release
from ledgerflow.plans import near_addresses
from ledgerflow.plans import order_analytics as oa
from ledgerflow.plans import order_changes as oc
from ledgerflow.plans import order_facts as of
from ledgerflow.plans import order_reports as orp
from ledgerflow.plans import order_versions as ov
from ledgerflow.plans import quality_checks as qc
from ledgerflow.plans import scd2, unique_keys
from ledgerflow.session import scratch_path
from ledgerflow.sources.tables import read_table, write_bucketed_tables

log = logging.getLogger(__name__)


def _order_tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "order_details"), read_table(spark, root, "purchase_orders"),
            read_table(spark, root, "customer_accounts"))


def _address_tables(spark: SparkSession, root: str):
    return read_table(spark, root, "address_history"), read_table(spark, root, "address_updates")


def _order_state_tables(spark: SparkSession, root: str):
    return read_table(spark, root, "order_snapshot"), read_table(spark, root, "order_updates")


# --- order analytics -------------------------------------------------------------------------

def enriched_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every matched order line with its order date and customer name and country."""
    return oa.enrich_order_lines(*_order_tables(spark, root))


def enriched_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column count of the enriched order lines."""
    return oa.enriched_shape(*_order_tables(spark, root))


def order_line_order_join(spark: SparkSession, root: str) -> DataFrame:
    """Order lines joined to their order headers on order id."""
    lines, orders, _ = _order_tables(spark, root)
    return oa.order_line_order_join(lines, orders)


def order_product_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Quantity per order and product, per order and overall, with the grouping level."""
    return oa.order_product_rollup(read_table(spark, root, "order_details"))


def rollup_sorted_head(spark: SparkSession, root: str) -> DataFrame:
    """First twenty rollup rows: grand total first, each subtotal after its products."""
    return oa.rollup_sorted_head(read_table(spark, root, "order_details"))


def contact_order_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each contact name's distinct order ids, sorted."""
    return oa.contact_order_sets(*_order_tables(spark, root))


def contact_order_sets_text(spark: SparkSession, root: str) -> DataFrame:
    """Each contact name's distinct order ids as '[id,id,...]' text."""
    return oa.contact_order_sets_text(*_order_tables(spark, root))


def contact_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each contact name's number of order lines."""
    return oa.contact_line_counts(*_order_tables(spark, root))


def contact_count_self_join(spark: SparkSession, root: str) -> DataFrame:
    """Per-contact line counts joined to themselves on contact name."""
    return oa.contact_count_self_join(*_order_tables(spark, root))


def top_contacts_by_lines(spark: SparkSession, root: str) -> DataFrame:
    """The five contact names with the most order lines."""
    return oa.top_contacts_by_lines(*_order_tables(spark, root))


def order_analytics_report(spark: SparkSession, root: str) -> DataFrame:
    """The full order analytics job; returns the per-contact report as written."""
    run = oa.run_order_analytics(spark, root, scratch_path(spark, "order_analytics"))
    log.info("accounts: %d rows, %d columns; enriched lines: %d rows, %d columns; "
             "all-NULL enriched rows: %d", run.accounts_rows, run.accounts_cols,
             run.enriched_rows, run.enriched_cols, run.enriched_all_null_rows)
    return run.report


def order_analytics_figures(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the accounts and the enriched lines, and the count of all-NULL lines."""
    return oa.order_analytics_figures(*_order_tables(spark, root))


def bucketed_layout_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """The enriched order lines from tables stored bucketed by order, joined without a shuffle."""
    names = ("order_details", "purchase_orders", "customer_accounts")
    stored = write_bucketed_tables(spark, root, f"orders_{uuid.uuid4().hex}", buckets=64,
                                   location=scratch_path(spark, "bucketed"), names=names)
    return enriched_order_lines(spark, stored)


def contact_counts_text_export(spark: SparkSession, root: str) -> DataFrame:
    """Per-contact line counts written as text lines and read back."""
    counts = oa.contact_line_counts(*_order_tables(spark, root))
    return exports.text_export(spark, counts, scratch_path(spark, "contact_counts_text"),
                               mode="overwrite")


# --- order reports ---------------------------------------------------------------------------

def country_quantity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines, orders, customers and quantity per customer country."""
    return orp.country_quantity_summary(*_order_tables(spark, root))


def product_quantity_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The twenty products with the largest ordered quantity, with catalog code and name."""
    return orp.product_quantity_ranking(read_table(spark, root, "order_details"),
                                        read_table(spark, root, "product_catalog"))


def order_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """The order line fact table, stored by order month; its latest month is loaded a second time,
    as after a correction."""
    lines, orders, accounts = _order_tables(spark, root)
    catalog, history = read_table(spark, root, "product_catalog"), read_table(spark, root, "address_history")
    out = f"{scratch_path(spark, 'order_facts')}/facts"
    of.store_facts(of.order_facts(lines, orders, accounts, catalog, history), out)
    latest = orders.agg(F.trunc(F.max("orderdate"), "month")).first()[0]
    month = of.orders_of_month(orders, latest)
    again = of.order_facts(of.lines_of_orders(lines, month), month, accounts, catalog, history)
    of.store_facts(again, out, months=[latest])
    return of.read_facts(spark, out)


def category_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lines, quantity and revenue per product category."""
    lines, orders, _ = _order_tables(spark, root)
    return orp.category_revenue_report(lines, orders, read_table(spark, root, "product_catalog"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each starting month order again in later months."""
    return orp.customer_cohort_retention(read_table(spark, root, "purchase_orders"))


def monthly_order_volume(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines and quantity per month of order date."""
    lines, orders, _ = _order_tables(spark, root)
    return orp.monthly_order_volume(lines, orders)


def customer_order_span(spark: SparkSession, root: str) -> DataFrame:
    """Per ordering customer: orders, first and last order date, contact name."""
    return orp.customer_order_span(read_table(spark, root, "purchase_orders"),
                                   read_table(spark, root, "customer_accounts"))


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order ids of lines without an order header, with line count and quantity."""
    lines, orders, _ = _order_tables(spark, root)
    return orp.orphan_order_lines(lines, orders)


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order headers that have no order line."""
    lines, orders, _ = _order_tables(spark, root)
    return orp.orders_without_lines(lines, orders)


def orders_entered_late(spark: SparkSession, root: str) -> DataFrame:
    """Orders dated long before the other orders of their id block."""
    return orp.orders_entered_late(read_table(spark, root, "purchase_orders"))


def order_line_issues(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with missing or unknown products, bad quantities or no order header."""
    lines, orders, _ = _order_tables(spark, root)
    return orp.order_line_issues(lines, orders, read_table(spark, root, "product_catalog"))


def approx_distinct_customers_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per product."""
    lines, orders, _ = _order_tables(spark, root)
    return orp.approx_distinct_customers_per_product(lines, orders)


def approx_quantity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per product: exact line count, approximate median and 95th percentile quantity."""
    return orp.approx_quantity_quantiles(read_table(spark, root, "order_details"))


def product_companions(spark: SparkSession, root: str) -> DataFrame:
    """Each product's five closest companions in the same orders."""
    return baskets.product_companions(read_table(spark, root, "order_details"))


def active_customers_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per category over the last 1, 3 and 12 months."""
    lines, orders, _ = _order_tables(spark, root)
    return customer_activity.active_customers_by_span(spark, lines, orders, read_table(spark, root, "product_catalog"),
                                                      scratch_path(spark, "customer_sketches"))


def customer_order_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every ordering customer scored by how recently, how often and how much they order."""
    lines, orders, _ = _order_tables(spark, root)
    return customer_activity.customer_order_scores(lines, orders)


# --- order changes ---------------------------------------------------------------------------

def order_update_except(spark: SparkSession, root: str) -> DataFrame:
    """Distinct update rows equal to no stored order row."""
    snapshot, updates = _order_state_tables(spark, root)
    return oc.order_update_except(updates, snapshot)


def order_update_classification(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct update row labelled new, unchanged, date_only or changed."""
    snapshot, updates = _order_state_tables(spark, root)
    return oc.order_update_classification(updates, snapshot)


def order_change_report(spark: SparkSession, root: str) -> DataFrame:
    """New or changed update rows as order number, quantity and cost, sorted."""
    snapshot, updates = _order_state_tables(spark, root)
    return oc.changed_rows_report(snapshot, updates)


def order_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the update batch into a snapshot store seeded with the stored orders and return
    the committed new version."""
    snapshot, updates = _order_state_tables(spark, root)
    store = scratch_path(spark, "order_state")
    version = oc.run_order_upsert(spark, store, snapshot, updates, batch_id="order_updates")
    return oc.read_order_state(spark, store, version)


def order_snapshot_versions(spark: SparkSession, root: str) -> DataFrame:
    """Version 0 is the stored orders, version 1 the merged state; returns version 1."""
    snapshot, updates = _order_state_tables(spark, root)
    store = scratch_path(spark, "order_versions")
    version = oc.run_order_upsert(spark, store, snapshot, updates, batch_id="order_updates")
    return oc.read_order_state(spark, store, version)


def order_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the stored orders and their merged new version hold in different numbers."""
    snapshot, updates = _order_state_tables(spark, root)
    store = scratch_path(spark, "order_versions")
    version = oc.run_order_upsert(spark, store, snapshot, updates, batch_id="order_updates")
    return ov.order_version_changes(spark, store, 0, version)


def order_totals_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stored order totals per customer and month, brought up to date from the update batch."""
    snapshot, updates = _order_state_tables(spark, root)
    out = scratch_path(spark, "order_totals")
    version = ov.refresh_order_totals(spark, f"{out}/orders", f"{out}/totals", snapshot, updates, batch_id="order_updates")
    return ov.read_order_totals(spark, f"{out}/totals", version)


def order_snapshot_orc_export(spark: SparkSession, root: str) -> DataFrame:
    """The stored orders written as ORC and read back."""
    snapshot = read_table(spark, root, "order_snapshot")
    return exports.orc_export(spark, snapshot, scratch_path(spark, "order_snapshot_orc"),
                              mode="errorifexists")


def single_file_export(spark: SparkSession, root: str) -> DataFrame:
    """The order headers written as one CSV file; rows and files read back."""
    orders = read_table(spark, root, "purchase_orders")
    return exports.single_file_export(spark, orders, scratch_path(spark, "single_file"))


# --- address history -------------------------------------------------------------------------

def address_union(spark: SparkSession, root: str) -> DataFrame:
    """Address dimension rows followed by update rows with a NULL end date."""
    return ah.address_union(*_address_tables(spark, root))


def address_latest_effective(spark: SparkSession, root: str) -> DataFrame:
    """Latest effective date per customer and address over dimension and updates."""
    return ah.address_latest_effective(*_address_tables(spark, root))


def address_outer_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """One customer/address/date triple per address, newest date first."""
    return ah.address_outer_reconcile(*_address_tables(spark, root))


def address_version_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every combined row with its rank by date within customer and address."""
    return ah.address_version_rank(*_address_tables(spark, root))


def address_update_matches(spark: SparkSession, root: str) -> DataFrame:
    """Updates that repeat a stored version exactly, with that version's end and flag."""
    history, updates = _address_tables(spark, root)
    return ah.address_update_matches(updates, history)


def changed_current_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Updates whose address differs from a current stored address of the customer."""
    history, updates = _address_tables(spark, root)
    return ah.changed_current_addresses(updates, history)


def scd2_staged_changes(spark: SparkSession, root: str) -> DataFrame:
    """The staged change set of a type 2 merge (changed updates unkeyed, all updates keyed)."""
    history, updates = _address_tables(spark, root)
    return ah.scd2_staged_changes(updates, history)


def address_history_sorted(spark: SparkSession, root: str) -> DataFrame:
    """The address dimension sorted by customer, then date with unknown starts first."""
    return ah.address_history_sorted(read_table(spark, root, "address_history"))


def current_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's current address from the open versions."""
    return ah.current_addresses(read_table(spark, root, "address_history"))


def point_in_time_order_address(spark: SparkSession, root: str) -> DataFrame:
    """Every order with the customer address valid on its order date."""
    return ah.point_in_time_order_address(read_table(spark, root, "purchase_orders"),
                                          read_table(spark, root, "address_history"))


def address_dimension_validation(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose versions break the dimension's rules, with counts per rule."""
    return ah.address_dimension_validation(read_table(spark, root, "address_history"))


def address_dimension_as_of_year_end(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's address valid on 31 December 2023 (a year-end reporting snapshot)."""
    return ah.address_dimension_as_of(read_table(spark, root, "address_history"),
                                      datetime.date(2023, 12, 31))


def address_version_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days without a valid address between consecutive versions of a customer."""
    return ah.address_version_gaps(read_table(spark, root, "address_history"))


def address_outer_join(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join of address updates and history, with the unmatched rows of both."""
    history, updates = _address_tables(spark, root)
    return ah.address_outer_join(updates, history)


def address_history_review(spark: SparkSession, root: str) -> DataFrame:
    """Store the dimension as CSV, write the combined history in date order, reconcile updates
    with history (three independent jobs, run side by side), and return the newest rows of
    every customer and address."""
    history, updates = _address_tables(spark, root)
    out = scratch_path(spark, "address_review")
    with ThreadPoolExecutor(max_workers=3) as pool:
        csv = pool.submit(exports.dimension_csv_export, spark, history, f"{out}/dimension_csv",
                          mode="overwrite")
        combined = pool.submit(ah.combined_history(history, updates).write.parquet, f"{out}/combined")
        reconciled = pool.submit(ah.address_outer_reconcile(history, updates).write.parquet,
                                 f"{out}/reconciled")
        for step in (csv, combined, reconciled):
            step.result()
    return ah.address_history_latest_rows(history, updates)


def address_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """The dimension after applying the update batch as type 2 history."""
    history, updates = _address_tables(spark, root)
    out = scratch_path(spark, "address_scd2")
    version = scd2.run_scd2(spark, f"{out}/dimension", history, updates,
                            batch_id="address_updates", rejects_root=f"{out}/rejected")
    return scd2.read_dimension(spark, f"{out}/dimension", version)


def address_history_repair(spark: SparkSession, root: str) -> DataFrame:
    """The dimension with one address per customer and day, stored as a new version."""
    store = scratch_path(spark, "address_repair")
    version = address_repair.run_repair(spark, store, read_table(spark, root, "address_history"))
    return scd2.read_dimension(spark, store, version)


def address_history_late_moves(spark: SparkSession, root: str) -> DataFrame:
    """The repaired dimension after applying address changes of any date."""
    history, updates = _address_tables(spark, root)
    out = scratch_path(spark, "address_late_moves")
    version = address_repair.run_late_moves(spark, f"{out}/dimension", history, updates, "address_updates", f"{out}/rejected")
    return scd2.read_dimension(spark, f"{out}/dimension", version)


def address_monthly_replay(spark: SparkSession, root: str) -> DataFrame:
    """The dimension after applying the updates month by month, one version per month."""
    history, updates = _address_tables(spark, root)
    out = scratch_path(spark, "address_monthly")
    version = scd2.replay_monthly(spark, f"{out}/dimension", history, updates,
                                  rejects_root=f"{out}/rejected")
    return scd2.read_dimension(spark, f"{out}/dimension", version)


def dimension_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The address dimension written as CSV with a header and read back."""
    history = read_table(spark, root, "address_history")
    return exports.dimension_csv_export(spark, history, scratch_path(spark, "dimension_csv"),
                                        mode="overwrite")


# --- data quality ----------------------------------------------------------------------------

def all_null_customer_fields(spark: SparkSession, root: str) -> DataFrame:
    """Customer accounts whose descriptive columns are all NULL."""
    return qc.all_null_customer_fields(read_table(spark, root, "customer_accounts"))


def address_uniqueness_check(spark: SparkSession, root: str) -> DataFrame:
    """Address, postal code and city combinations shared by several accounts."""
    return qc.address_uniqueness_check(read_table(spark, root, "customer_accounts"))


def near_equal_account_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of account addresses that share at least 80 % of their words."""
    return near_addresses.near_equal_addresses(read_table(spark, root, "customer_accounts"))


def table_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every smallest set of columns that identifies a row, for each source table."""
    return unique_keys.table_unique_keys(spark, root)


def one_customer_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the account with the smallest id."""
    return qc.one_customer_per_country(read_table(spark, root, "customer_accounts"))


def address_word_masking(spark: SparkSession, root: str) -> DataFrame:
    """Customer addresses with every run of word characters masked by a dot."""
    return qc.address_word_masking(read_table(spark, root, "customer_accounts"))


def customer_namesakes(spark: SparkSession, root: str) -> DataFrame:
    """Contact names held by more than one customer account."""
    return qc.customer_namesakes(read_table(spark, root, "customer_accounts"))


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of every source table."""
    return qc.column_null_profile(spark, root)


# --- landing ---------------------------------------------------------------------------------

def landing_typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows typed under the landing layout; unreadable values NULL."""
    return landing.type_landing(read_table(spark, root, "sale_landing"))


def landing_hold_routing(spark: SparkSession, root: str) -> DataFrame:
    """Route the landing rows, write accepted and held rows to their outputs, and return both
    outputs read back as one table."""
    routed = landing.route_landing(read_table(spark, root, "sale_landing"))
    out = scratch_path(spark, "landing_routing")
    landing.write_routed(routed, f"{out}/accepted", f"{out}/hold")
    return landing.read_routed(spark, f"{out}/accepted", f"{out}/hold")


def landing_hold_release(spark: SparkSession, root: str) -> DataFrame:
    """Held landing rows read again: those now complete are released, the others stay on hold."""
    out = scratch_path(spark, "hold_release")
    release.release_held(spark, read_table(spark, root, "sale_landing"), out)
    return release.read_worked_off(spark, out)


def sales_table_load(spark: SparkSession, root: str) -> DataFrame:
    """The sales table: every complete sale once, with its product.  The newest landing file is
    merged into the table that the files before it made."""
    raw, catalog = read_table(spark, root, "sale_landing"), read_table(spark, root, "product_catalog")
    out = scratch_path(spark, "sales_table")
    newest = F.col("landed_at") == F.lit(raw.agg(F.max("landed_at")).first()[0]).cast("timestamp_ntz")
    release.load_sales(spark, f"{out}/sales", f"{out}/held", raw.where(~newest), catalog, "earlier_files")
    release.load_sales(spark, f"{out}/sales", f"{out}/held", raw.where(newest), catalog, "newest_file")
    return release.read_sales(spark, f"{out}/sales")


def landing_routing_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and held landing rows written as CSV and read back under their layouts."""
    out = scratch_path(spark, "landing_csv")
    landing.write_routed(landing.route_landing(read_table(spark, root, "sale_landing")),
                         f"{out}/accepted", f"{out}/hold", file_format="csv")
    return landing.read_routed(spark, f"{out}/accepted", f"{out}/hold", file_format="csv")


def hold_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Routed landing rows per landing file and hold reason."""
    return landing.hold_reason_summary(read_table(spark, root, "sale_landing"))


def landing_sale_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The most recently landed accepted version of every sale."""
    return landing.landing_sale_latest_version(read_table(spark, root, "sale_landing"))


def landing_daily_currency_totals(spark: SparkSession, root: str) -> DataFrame:
    """Accepted sales count and amount per sale day and currency."""
    return landing.landing_daily_currency_totals(read_table(spark, root, "sale_landing"))


def landing_unknown_products(spark: SparkSession, root: str) -> DataFrame:
    """Landing product codes that match no catalog code."""
    return landing.landing_unknown_products(read_table(spark, root, "sale_landing"),
                                            read_table(spark, root, "product_catalog"))


def landing_duplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sale ids landed more than once, with versions and landing times."""
    return landing.landing_duplicate_sales(read_table(spark, root, "sale_landing"))


def landing_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows that arrived over a day late or are dated after landing."""
    return landing.landing_late_rows(read_table(spark, root, "sale_landing"))


def landing_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: rows, accepted and held rows, sales, times, late rows."""
    return landing.landing_file_summary(read_table(spark, root, "sale_landing"))


def sale_day_parse(spark: SparkSession, root: str) -> DataFrame:
    """The day at the start of each sale date as a date, NULL when unreadable."""
    return landing.sale_day_parse(read_table(spark, root, "sale_landing"))


def approx_landing_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per currency: accepted sales count and approximate amount quartiles."""
    return landing.approx_amount_quantiles(read_table(spark, root, "sale_landing"))
