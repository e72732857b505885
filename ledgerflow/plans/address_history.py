"""Effective-dated customer addresses: the dimension, an update batch, and views over both.

A version of a customer's address is valid from ``effectiveDate`` up to, not including,
``endDate``; a NULL ``endDate`` marks an open (current) version and a NULL ``effectiveDate`` an
unknown start (earliest).  Addresses are compared as exact text; a NULL address is one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.aggregates import group_max
from ledgerflow.operators.joins import join_changed_current, join_composite_key, join_full_outer, null_safe_join
from ledgerflow.operators.selection import asc, desc, first_per_group, sort_rows
from ledgerflow.operators.setops import union_all
from ledgerflow.operators.windows import rank_by_counts

KEY = "customerId"
DIM_COLUMNS = ["customerId", "address", "effectiveDate", "endDate", "is_current"]
UNION_COLUMNS = ["customerId", "address", "effectiveDate", "endDate"]
UPDATE_COLUMNS = ["customerId", "address", "effectiveDate"]
# NULL dates as far-away day numbers, so interval arithmetic needs no NULL cases.
_MINUS_INFINITY = -(10**9)
_PLUS_INFINITY = 10**9


def pad_updates(updates: DataFrame) -> DataFrame:
    """Updates in the dimension's four-column layout, with a NULL (date-typed) end date."""
    return updates.select(*UPDATE_COLUMNS, F.lit(None).cast("date").alias("endDate"))


def address_union(history: DataFrame, updates: DataFrame) -> DataFrame:
    """All dimension rows followed by all update rows (end date NULL); repeats stay."""
    return union_all(history.select(*UNION_COLUMNS), pad_updates(updates))


def address_latest_effective(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Greatest effective date per (customer, address) over dimension and updates."""
    return group_max(address_union(history, updates), [KEY, "address"], "effectiveDate")


def address_history_latest_rows(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows of the union whose effective date is their (customer, address) group's greatest,
    ties and repeats included; a group whose dates are all NULL keeps all its rows.

    The maximum comes from an aggregation and is joined back on the group key; the
    aggregated side has one row per key, so the join adds no rows.
    """
    union = address_union(history, updates)
    latest = group_max(union, [KEY, "address"], "effectiveDate")
    return null_safe_join(union, latest, [KEY, "address", "effectiveDate"], "left_semi")


def address_outer_reconcile(history: DataFrame, updates: DataFrame) -> DataFrame:
    """One (customer, address, date) triple per address, from the full outer join of updates
    and dimension on those three columns: the newest date (NULL last), then the smallest
    customer.  ``max_effective_date`` repeats the date.

    The key triples of a full outer join on all three columns are exactly the triples of the
    two tables together, so they are taken from a union; the choice per address is an
    aggregation, which is safe for an address shared by very many rows.
    """
    triples = union_all(history.select(*UPDATE_COLUMNS), updates.select(*UPDATE_COLUMNS))
    best = first_per_group(triples, ["address"],
                           [desc("effectiveDate", nulls_first=False), asc(KEY)])
    return best.select(KEY, "address", "effectiveDate",
                       F.col("effectiveDate").alias("max_effective_date"))


def address_version_rank(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Every union row with ``rank_by_name``: its rank by effective date (NULL first) within
    its (customer, address) group; ties share a rank and leave gaps.  Ranked over the distinct
    dates of each group, so repeated rows and very large groups stay cheap."""
    return rank_by_counts(address_union(history, updates), [KEY, "address"], "effectiveDate",
                          "rank_by_name")


def address_outer_join(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Updates and stored versions matched on customer, address and effective date, with the
    unmatched rows of both sides; ``found_in`` says which side a row comes from."""
    left = updates.select(*UPDATE_COLUMNS, F.lit(True).alias("_updated"))
    right = history.select(*DIM_COLUMNS, F.lit(True).alias("_stored"))
    joined = join_full_outer(left, right, UPDATE_COLUMNS)
    found = F.when(F.col("_stored").isNull(), "updates").when(F.col("_updated").isNull(), "history").otherwise("both")
    return joined.select(*DIM_COLUMNS, found.alias("found_in"))


def combined_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored versions and updates together, by customer, then date (NULL first)."""
    return sort_rows(address_union(history, updates), [asc(KEY), asc("effectiveDate", nulls_first=True)])


def address_update_matches(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Updates that repeat a stored version exactly on customer, address and effective date,
    once per matching pair, with the stored row's end date and current flag."""
    return join_composite_key(updates.select(*UPDATE_COLUMNS),
                              history.select(*DIM_COLUMNS), UPDATE_COLUMNS)


def changed_current_addresses(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Updates whose address differs (null-safely) from a current stored row of the customer,
    once per such current row."""
    return join_changed_current(updates.select(*UPDATE_COLUMNS), history, KEY, "address")


def scd2_staged_changes(updates: DataFrame, history: DataFrame) -> DataFrame:
    """The staged change set of a type 2 merge: changed updates with a NULL ``mergeKey``
    (rows to insert) and every update keyed by its customer (rows that close or insert)."""
    changed = changed_current_addresses(updates, history).select(
        F.lit(None).cast("bigint").alias("mergeKey"), *UPDATE_COLUMNS)
    keyed = updates.select(F.col(KEY).alias("mergeKey"), *UPDATE_COLUMNS)
    return union_all(changed, keyed)


def address_history_sorted(history: DataFrame) -> DataFrame:
    return sort_rows(history.select(*DIM_COLUMNS),
                     [asc(KEY), asc("effectiveDate", nulls_first=True)])


def current_addresses(history: DataFrame) -> DataFrame:
    """Per customer with an open version: the open version with the greatest effective date
    (NULL lowest), then the smallest address (NULL lowest).  The current flag is not used."""
    open_rows = history.where(F.col("endDate").isNull()).select(*UPDATE_COLUMNS)
    return first_per_group(open_rows, [KEY], [desc("effectiveDate", nulls_first=False),
                                              asc("address", nulls_first=True)])


def point_in_time_order_address(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every order with the customer address valid on its order date.

    A version is valid on day d when it starts on or before d (or has no start) and ends
    after d (or is open).  Several valid versions: the latest start wins, then the smallest
    address.  No valid version, or no customer or date on the order: NULL.
    """
    o = orders.select("orderid", "customerid", "orderdate")
    h = history.select(F.col(KEY).alias("h_customer"), F.col("address"),
                       F.col("effectiveDate").alias("h_start"), F.col("endDate").alias("h_end"))
    valid = ((F.col("customerid") == F.col("h_customer"))
             & F.col("orderdate").isNotNull()
             & (F.col("h_start").isNull() | (F.col("h_start") <= F.col("orderdate")))
             & (F.col("h_end").isNull() | (F.col("h_end") > F.col("orderdate"))))
    candidates = o.join(h, valid, "left").select(
        "orderid", "customerid", "orderdate", "address", "h_start")
    best = first_per_group(candidates, ["orderid"],
                           [desc("h_start", nulls_first=False), asc("address", nulls_first=True)])
    return best.select("orderid", "customerid", "orderdate", "address")


def address_dimension_as_of(history: DataFrame, day) -> DataFrame:
    """Each customer's address valid on ``day`` (a date): among the versions that start on or
    before it (or have no start) and end after it (or are open), the latest start wins (NULL
    lowest), then the smallest address (NULL lowest).  Customers without a valid version on
    that day do not appear."""
    d = F.lit(day).cast("date")
    valid = history.where((F.col("effectiveDate").isNull() | (F.col("effectiveDate") <= d))
                          & (F.col("endDate").isNull() | (F.col("endDate") > d)))
    best = first_per_group(valid.select(*UPDATE_COLUMNS), [KEY],
                           [desc("effectiveDate", nulls_first=False),
                            asc("address", nulls_first=True)])
    return best.select(KEY, "address", F.col("effectiveDate").alias("valid_from"))


def _day(col: str, null_as: int) -> F.Column:
    return F.coalesce(F.unix_date(F.col(col)), F.lit(null_as))


def address_dimension_validation(history: DataFrame) -> DataFrame:
    """Customers whose versions break the dimension's rules, with the count of each breach:
    ``open_versions`` (more than one is a breach), ``overlapping_pairs``, ``inverted_versions``
    and ``flag_mismatches`` (current flag NULL or not equal to "end date is NULL").

    Repeated rows count once.  Two versions overlap when each starts before the other ends.
    Pairs are counted without being listed: among proper versions (start before end) of a
    customer, all n(n-1)/2 pairs overlap except the ordered pairs (j, i) where j ends no later
    than i starts, and those are counted by one sorted sweep over the start and end days.  An
    inverted version can only overlap a proper version that spans it, found by a range join
    between the distinct intervals of the (rare) inverted versions and of the proper ones.
    The sweep window holds at most two rows per distinct day of a customer, so its size is
    bounded by the calendar, not by the data.
    """
    d = history.select(*DIM_COLUMNS).distinct()
    d = d.withColumn("_s", _day("effectiveDate", _MINUS_INFINITY)).withColumn(
        "_e", _day("endDate", _PLUS_INFINITY))
    proper = d.where(F.col("_s") < F.col("_e"))
    inverted = d.where(F.col("_s") >= F.col("_e"))

    counts = d.groupBy(KEY).agg(
        F.count_if(F.col("endDate").isNull()).alias("open_versions"),
        F.count_if(F.col("effectiveDate").isNotNull() & F.col("endDate").isNotNull()
                   & (F.col("endDate") <= F.col("effectiveDate"))).alias("inverted_versions"),
        F.count_if(F.col("is_current").isNull()
                   | (F.col("is_current") != F.col("endDate").isNull())).alias("flag_mismatches"),
        F.count_if(F.col("_s") < F.col("_e")).alias("_n_proper"),
    )

    # Sweep: for each proper start, the number of proper ends at or before it.  Ends sort
    # before starts on the same day because an interval ending on day d does not overlap one
    # starting on day d.  Events are counted per (customer, day, kind) first, so the window
    # covers at most two rows per distinct day of a customer, however many versions it has.
    events = proper.select(KEY, F.col("_e").alias("_day"), F.lit(0).alias("_kind")).unionByName(
        proper.select(KEY, F.col("_s").alias("_day"), F.lit(1).alias("_kind")))
    per_day = events.groupBy(KEY, "_day", "_kind").agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(KEY).orderBy("_day", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = F.when(F.col("_kind") == 0, F.col("_n")).otherwise(F.lit(0))
    swept = per_day.withColumn("_ends_before", F.sum(ends).over(w))
    disjoint = swept.where(F.col("_kind") == 1).groupBy(KEY).agg(
        F.sum(F.col("_n") * F.col("_ends_before")).alias("_disjoint"))

    # Inverted versions against the proper versions that span them: both sides are reduced to
    # distinct (start, end) intervals with their multiplicity before the range join.
    i = inverted.groupBy(KEY, F.col("_s").alias("_is"), F.col("_e").alias("_ie")).agg(
        F.count(F.lit(1)).alias("_ni"))
    p = proper.groupBy(F.col(KEY).alias("_pk"), F.col("_s").alias("_ps"),
                       F.col("_e").alias("_pe")).agg(F.count(F.lit(1)).alias("_np"))
    spanning = i.join(p, (F.col(KEY) == F.col("_pk")) & (F.col("_ps") < F.col("_ie"))
                      & (F.col("_is") < F.col("_pe")), "inner")
    inverted_pairs = spanning.groupBy(KEY).agg(F.sum(F.col("_ni") * F.col("_np")).alias("_inv_pairs"))

    n = F.col("_n_proper")
    result = (counts.join(disjoint, KEY, "left").join(inverted_pairs, KEY, "left")
              .select(KEY, "open_versions",
                      (n * (n - 1) / 2 - F.coalesce(F.col("_disjoint"), F.lit(0))
                       + F.coalesce(F.col("_inv_pairs"), F.lit(0))).cast("bigint")
                      .alias("overlapping_pairs"),
                      "inverted_versions", "flag_mismatches"))
    return result.where((F.col("open_versions") > 1) | (F.col("overlapping_pairs") > 0)
                        | (F.col("inverted_versions") > 0) | (F.col("flag_mismatches") > 0))


def address_version_gaps(history: DataFrame) -> DataFrame:
    """Days without a valid address between a customer's consecutive versions: a closed
    version whose end is before the next version's start.  Versions are the distinct rows
    ordered by start (NULL first), then end (NULL last), then address (NULL first).

    The successor of a version is either the next version with the same start, or -- for the
    last version of a start day -- the first version of the next start day.  So the window
    runs over a customer's distinct start days only (bounded by the calendar), and the versions
    sharing a start day meet their group's last version through a one-row-per-group join.
    """
    d = history.select(*UNION_COLUMNS).distinct()
    # Per start day: the last version's end (NULL if any version of the day is open, since
    # NULL ends sort last) and its address (the greatest among versions with that end).
    last = (d.groupBy(KEY, "effectiveDate")
            .agg(F.max(F.struct(F.col("endDate").isNull().alias("open"),
                                F.col("endDate").alias("end"),
                                F.col("address").isNotNull().alias("has_address"),
                                F.col("address").alias("address"))).alias("_last")))
    days = Window.partitionBy(KEY).orderBy(F.col("effectiveDate").asc_nulls_first())
    last = last.select(KEY, "effectiveDate", F.col("_last.end").alias("_last_end"),
                       F.col("_last.address").alias("_last_address"),
                       F.lead("effectiveDate").over(days).alias("_next_day"))
    # The last version of each day is followed by the next day's first version.
    after_day = last.where(F.col("_last_end") < F.col("_next_day")).select(
        KEY, F.col("_last_end").alias("gap_start"), F.col("_next_day").alias("gap_end"))
    # Any other version is followed by one with the same start.
    within_day = (null_safe_join(d.where(F.col("endDate") < F.col("effectiveDate")), last,
                                 [KEY, "effectiveDate"], "inner")
                  .where(~(F.col("endDate").eqNullSafe(F.col("_last_end"))
                           & F.col("address").eqNullSafe(F.col("_last_address"))))
                  .select(KEY, F.col("endDate").alias("gap_start"),
                          F.col("effectiveDate").alias("gap_end")))
    gaps = after_day.unionByName(within_day)
    return gaps.withColumn("gap_days", F.datediff("gap_end", "gap_start"))


# Reference SQL (DuckDB) for tests.
ADDRESS_VERSION_GAPS_SQL = """
WITH d AS (SELECT DISTINCT customerId, address, effectiveDate, endDate FROM address_history),
n AS (
  SELECT *, lead(effectiveDate) OVER (PARTITION BY customerId
      ORDER BY effectiveDate ASC NULLS FIRST, endDate ASC NULLS LAST, address ASC NULLS FIRST)
      AS next_start
  FROM d)
SELECT customerId, endDate AS gap_start, next_start AS gap_end,
       CAST(datediff('day', endDate, next_start) AS INTEGER) AS gap_days
FROM n WHERE endDate IS NOT NULL AND endDate < next_start
"""

ADDRESS_DIMENSION_AS_OF_2023_12_31_SQL = """
SELECT customerId, address, effectiveDate AS valid_from FROM (
  SELECT customerId, address, effectiveDate,
         row_number() OVER (PARTITION BY customerId
                            ORDER BY effectiveDate DESC NULLS LAST, address ASC NULLS FIRST) AS rn
  FROM address_history
  WHERE (effectiveDate IS NULL OR effectiveDate <= DATE '2023-12-31')
    AND (endDate IS NULL OR endDate > DATE '2023-12-31')) t
WHERE rn = 1
"""

ADDRESS_UNION_SQL = """
SELECT customerId, address, effectiveDate, endDate FROM address_history
UNION ALL
SELECT customerId, address, effectiveDate, CAST(NULL AS DATE) AS endDate FROM address_updates
"""

ADDRESS_LATEST_EFFECTIVE_SQL = f"""
SELECT customerId, address, max(effectiveDate) AS effectiveDate
FROM ({ADDRESS_UNION_SQL}) u GROUP BY customerId, address
"""

ADDRESS_HISTORY_LATEST_ROWS_SQL = f"""
WITH u AS ({ADDRESS_UNION_SQL}),
m AS (SELECT customerId, address, max(effectiveDate) AS mx FROM u GROUP BY customerId, address)
SELECT u.* FROM u JOIN m ON u.customerId = m.customerId
  AND u.address IS NOT DISTINCT FROM m.address
  AND u.effectiveDate IS NOT DISTINCT FROM m.mx
"""

ADDRESS_OUTER_RECONCILE_SQL = """
WITH j AS (
  SELECT * FROM address_updates u
  FULL OUTER JOIN (SELECT customerId, address, effectiveDate FROM address_history) h
  USING (customerId, address, effectiveDate)
)
SELECT customerId, address, effectiveDate, effectiveDate AS max_effective_date FROM (
  SELECT *, row_number() OVER (PARTITION BY address
                               ORDER BY effectiveDate DESC NULLS LAST, customerId) AS rn
  FROM j) t
WHERE rn = 1
"""

ADDRESS_VERSION_RANK_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY customerId, address
                            ORDER BY effectiveDate ASC NULLS FIRST) AS INTEGER) AS rank_by_name
FROM ({ADDRESS_UNION_SQL}) u
"""

ADDRESS_UPDATE_MATCHES_SQL = """
SELECT u.customerId, u.address, u.effectiveDate, h.endDate, h.is_current
FROM address_updates u JOIN address_history h
  ON u.customerId = h.customerId AND u.address = h.address AND u.effectiveDate = h.effectiveDate
"""

CHANGED_CURRENT_ADDRESSES_SQL = """
SELECT u.customerId, u.address, u.effectiveDate
FROM address_updates u JOIN address_history h
  ON u.customerId = h.customerId AND h.is_current = true
 AND u.address IS DISTINCT FROM h.address
"""

SCD2_STAGED_CHANGES_SQL = f"""
SELECT CAST(NULL AS BIGINT) AS mergeKey, * FROM ({CHANGED_CURRENT_ADDRESSES_SQL}) c
UNION ALL
SELECT customerId AS mergeKey, customerId, address, effectiveDate FROM address_updates
"""

ADDRESS_HISTORY_SORTED_SQL = """
SELECT customerId, address, effectiveDate, endDate, is_current FROM address_history
ORDER BY customerId, effectiveDate ASC NULLS FIRST
"""

CURRENT_ADDRESSES_SQL = """
SELECT customerId, address, effectiveDate FROM (
  SELECT customerId, address, effectiveDate,
         row_number() OVER (PARTITION BY customerId
                            ORDER BY effectiveDate DESC NULLS LAST, address ASC NULLS FIRST) AS rn
  FROM address_history WHERE endDate IS NULL) t
WHERE rn = 1
"""

POINT_IN_TIME_ORDER_ADDRESS_SQL = """
WITH c AS (
  SELECT o.orderid, o.customerid, o.orderdate, h.address, h.effectiveDate
  FROM purchase_orders o LEFT JOIN address_history h
    ON o.customerid = h.customerId AND o.orderdate IS NOT NULL
   AND (h.effectiveDate IS NULL OR h.effectiveDate <= o.orderdate)
   AND (h.endDate IS NULL OR h.endDate > o.orderdate)
)
SELECT orderid, customerid, orderdate, address FROM (
  SELECT *, row_number() OVER (PARTITION BY orderid
                               ORDER BY effectiveDate DESC NULLS LAST, address ASC NULLS FIRST) AS rn
  FROM c) t
WHERE rn = 1
"""

ADDRESS_DIMENSION_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM address_history),
b AS (
  SELECT *, coalesce(effectiveDate, DATE '0001-01-01') AS s,
            coalesce(endDate, DATE '9999-12-31') AS e,
            row_number() OVER () AS rid
  FROM d),
pairs AS (
  SELECT a.customerId, count(*) AS n FROM b a JOIN b c
    ON a.customerId = c.customerId AND a.rid < c.rid AND a.s < c.e AND c.s < a.e
  GROUP BY a.customerId),
per AS (
  SELECT customerId,
         count(*) FILTER (WHERE endDate IS NULL) AS open_versions,
         count(*) FILTER (WHERE effectiveDate IS NOT NULL AND endDate IS NOT NULL
                            AND endDate <= effectiveDate) AS inverted_versions,
         count(*) FILTER (WHERE is_current IS NULL
                            OR is_current <> (endDate IS NULL)) AS flag_mismatches
  FROM d GROUP BY customerId)
SELECT per.customerId, per.open_versions, coalesce(pairs.n, 0) AS overlapping_pairs,
       per.inverted_versions, per.flag_mismatches
FROM per LEFT JOIN pairs USING (customerId)
WHERE per.open_versions > 1 OR coalesce(pairs.n, 0) > 0 OR per.inverted_versions > 0
   OR per.flag_mismatches > 0
"""

ADDRESS_OUTER_JOIN_SQL = """
SELECT coalesce(u.customerId, h.customerId) AS customerId, coalesce(u.address, h.address) AS address,
  coalesce(u.effectiveDate, h.effectiveDate) AS effectiveDate, h.endDate, h.is_current,
  CASE WHEN h.customerId IS NULL THEN 'updates' WHEN u.customerId IS NULL THEN 'history' ELSE 'both' END AS found_in
FROM address_updates u FULL JOIN address_history h
  ON u.customerId = h.customerId AND u.address = h.address AND u.effectiveDate = h.effectiveDate
"""
