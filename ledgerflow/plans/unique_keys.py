"""Which column sets identify a row: every smallest unique key of a table.

Any two different rows that agree in some columns prove that no subset of those columns is a key.
So a key must hold, for every pair of rows, a column in which they differ.  The search keeps the
agreements seen so far, derives from them the smallest sets that could still be keys, and tests just
those against the table.  Sets above a known key or below a known agreement are never tested.

A test exchanges hashes only, not the table's values.  A large table is searched in a slice first:
what two of its rows disprove is disproved for the table, so few sets are left to test on all rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored
from ledgerflow.sources.schemas import TABLES
from ledgerflow.sources.tables import read_table

#: Pairs of rows that one pass reports for each tested set, at most.  Fewer only mean more passes.
PAIRS_PER_SET = 200
#: Column sets tested in one pass.
SETS_PER_PASS = 12
#: Rows, about, of the slice in which a larger table is searched first.
SLICE_ROWS = 200_000


def _hash(columns: list[str], seed: int) -> Column:
    """A 64-bit hash of the values of ``columns``, in which NULL is a value of its own."""
    return F.xxhash64(F.lit(seed), *(part for c in columns for part in (F.col(c), F.col(c).isNull())))


def agreements(df: DataFrame, sets: list[frozenset[str]], seed: int = 0) -> tuple[set[frozenset[str]], set[frozenset[str]]]:
    """Those of ``sets`` that are keys, and columns in which two different rows agree.

    Rows with equal hashes over a set are compared by their values, so equal hashes of different
    values disprove nothing; such a set is in neither result and needs a pass with another ``seed``.
    Repeated rows count as one.
    """
    columns, spark = df.columns, df.sparkSession
    row = _hash(columns, 0)
    values = [F.struct(F.lit(i).alias("tested"), _hash([c for c in columns if c in s], seed).alias("value")) for i, s in enumerate(sets)]
    groups = df.select(row.alias("row"), F.explode(F.array(*values)).alias("v")).groupBy("v.tested", "v.value")
    shared = groups.agg(F.min("row").alias("one"), F.max("row").alias("other")).where("one <> other")
    number = F.row_number().over(Window.partitionBy("tested").orderBy("value"))
    pairs = shared.withColumn("n", number).where(F.col("n") <= PAIRS_PER_SET).select("tested", "one", "other").collect()
    keys = set(sets) - {sets[p["tested"]] for p in pairs}
    if not pairs:
        return keys, set()

    found = spark.createDataFrame([(p["one"], p["other"]) for p in pairs], "one LONG, other LONG").distinct()
    wanted = found.select(F.explode(F.array("one", "other")).alias("row")).distinct()
    rows = df.select(row.alias("row"), F.struct(*columns).alias("r")).join(F.broadcast(wanted), "row")
    rows = rows.groupBy("row").agg(F.first("r").alias("r"))
    both = found.join(rows.select(F.col("row").alias("one"), F.col("r").alias("a")), "one")
    both = both.join(rows.select(F.col("row").alias("other"), F.col("r").alias("b")), "other")
    same = F.array_compact(F.array(*(F.when(F.col("a")[c].eqNullSafe(F.col("b")[c]), F.lit(c)) for c in columns)))
    return keys, {frozenset(r["same"]) for r in both.select(same.alias("same")).distinct().collect()}


def smallest_hitting(columns: list[str], agreed: set[frozenset[str]]) -> list[frozenset[str]]:
    """The smallest sets that are in none of the agreements, built up agreement by agreement."""
    found = {frozenset([c]) for c in columns}
    for same in agreed:
        missing = {s for s in found if s <= same}
        grown = {s | {c} for s in missing for c in columns if c not in same}
        found -= missing
        found |= {s for s in grown if not any(other <= s for other in found)}
        found = {s for s in found if not any(other < s for other in found)}
    return sorted(found, key=lambda s: (len(s), sorted(map(columns.index, s))))


def _search(df: DataFrame, agreed: set[frozenset[str]]) -> list[frozenset[str]]:
    """The smallest keys of ``df``, which has rows; adds the agreements found on the way to ``agreed``."""
    keys = {frozenset(df.columns)}  # different rows differ somewhere
    seed = 0
    while True:
        candidates = smallest_hitting(df.columns, agreed)
        open_sets = [s for s in candidates if s not in keys][:SETS_PER_PASS]
        if not open_sets:
            return candidates
        seed += 1
        proven, seen = agreements(df, open_sets, seed)
        agreed |= seen
        keys |= proven


def unique_keys(df: DataFrame, slice_rows: int = SLICE_ROWS) -> list[tuple[str, ...]]:
    """Every smallest key of the distinct rows of ``df``; none for a table without rows."""
    rows = df.count()
    if not rows:
        return []
    agreed: set[frozenset[str]] = set()
    slices = rows // slice_rows
    if slices > 1:
        # rows with the same first value stay together: versions of one thing agree in most columns
        part = stored(df.where(F.pmod(_hash(df.columns[:1], 0), F.lit(slices)) == 0), "key-search")
        if not part.isEmpty():
            _search(part, agreed)
    return [tuple(c for c in df.columns if c in s) for s in _search(df, agreed)]


def table_unique_keys(spark: SparkSession, root: str, tables: tuple[str, ...] = tuple(TABLES)) -> DataFrame:
    """The smallest keys of each source table; the tables are searched side by side."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        found = list(pool.map(lambda t: unique_keys(read_table(spark, root, t)), tables))
    rows = [(table, ",".join(key), len(key)) for table, keys in zip(tables, found, strict=True) for key in keys]
    return spark.createDataFrame(rows, "table_name STRING, key_columns STRING, n_columns INT")
