"""Choosing rows: one best row per group, deduplication, sorts and top-k.

``first_per_group`` is the workhorse.  It finds each group's best row with an aggregation, not
a window: the order columns are folded into a sort key whose ascending order is the wanted
order, and ``min`` of ``struct(sort key, payload)`` is taken per group.  Aggregations combine
rows map-side before they shuffle, so a group holding a third of all rows costs one row per
task in the exchange rather than a third of the data in a single window partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH_NTZ = "1970-01-01 00:00:00"


@dataclass(frozen=True)
class Order:
    """One order column: ``descending`` and where NULLs go."""

    column: str
    descending: bool = False
    nulls_first: bool | None = None

    @property
    def nulls_go_first(self) -> bool:
        # Spark's defaults: NULLs first ascending, last descending.
        return (not self.descending) if self.nulls_first is None else self.nulls_first


def asc(column: str, nulls_first: bool = True) -> Order:
    return Order(column, False, nulls_first)


def desc(column: str, nulls_first: bool = False) -> Order:
    return Order(column, True, nulls_first)


def _reversed(col: Column, dtype: T.DataType) -> Column | None:
    """An expression whose ascending order is the descending order of ``col``, or None."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.bitwise_not(col)  # ~x = -x - 1: order-reversing, never overflows
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.struct(~F.isnan(col), -col)  # NaN is the greatest value, and so is -NaN
    if isinstance(dtype, T.DecimalType):
        return -col
    if isinstance(dtype, T.BooleanType):
        return ~col
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, T.TimestampNTZType):
        return -F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), col)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(col)
    return None


def _sort_key(df: DataFrame, order: list[Order], maximise: bool) -> tuple[list[Column], dict[str, str]] | None:
    """Fields whose struct order (ascending if not ``maximise``) is the wanted row order, and the
    names of the fields that hold a column as it is."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    fields, unchanged = [], {}
    for i, o in enumerate(order):
        c = F.col(o.column)
        # Struct comparison puts NULLs lowest.  Where that is not wanted, or the value is a
        # changed one, a marker decides, and NULLs are only compared with NULLs.
        nulls_win = o.nulls_go_first
        marker = (c.isNull() if nulls_win else c.isNotNull()) if maximise else (
            c.isNotNull() if nulls_win else c.isNull())
        value = c if o.descending == maximise else _reversed(c, types[o.column])
        if value is None:
            return None
        if o.descending != maximise or nulls_win == maximise:
            fields.append(marker.alias(f"_n{i}"))
        else:
            unchanged[o.column] = f"_v{i}"
        fields.append(value.alias(f"_v{i}"))
    return fields, unchanged


def first_per_group(df: DataFrame, keys: list[str], order: list[Order]) -> DataFrame:
    """Each group's first row under ``order`` (all columns of ``df``, in their order).

    Rows that tie on every order column are broken by the remaining columns, so the result is
    deterministic.  The row is picked by ``min`` (or, when only that works for the column
    types, ``max``) of a struct; a ``row_number`` window is the fallback when neither works
    (text ordered both ways).  A column that the sort key holds as it is is not carried twice.
    """
    for maximise in (False, True):
        found = _sort_key(df, order, maximise)
        if found is not None:
            break
    else:
        return _first_per_group_window(df, keys, order)
    sort_key, unchanged = found
    payload = [F.col(c) for c in df.columns if c not in keys and c not in unchanged]
    pick = F.max if maximise else F.min
    best = pick(F.struct(F.struct(*sort_key).alias("k"),
                         *([F.struct(*payload).alias("p")] if payload else []))).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    place = {c: f"_best.k.{unchanged[c]}" if c in unchanged else f"_best.p.{c}" for c in df.columns}
    return picked.select(*[F.col(c) if c in keys else F.col(place[c]).alias(c) for c in df.columns])


def order_columns(order: list[Order]) -> list[Column]:
    out = []
    for o in order:
        c = F.col(o.column)
        if o.descending:
            out.append(c.desc_nulls_first() if o.nulls_go_first else c.desc_nulls_last())
        else:
            out.append(c.asc_nulls_first() if o.nulls_go_first else c.asc_nulls_last())
    return out


def _first_per_group_window(df: DataFrame, keys: list[str], order: list[Order]) -> DataFrame:
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order_columns(order), *rest)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dedup_by_columns(df: DataFrame, keys: list[str], order: list[Order] | None = None) -> DataFrame:
    """One row per key (NULL keys equal).  Without ``order`` the survivor is any row of the
    group; with it, the first row under ``order``."""
    if order is None:
        return df.dropDuplicates(keys)
    return first_per_group(df, keys, order)


def sort_rows(df: DataFrame, order: list[Order]) -> DataFrame:
    """Total sort with explicit NULL placement (range-partitioned, so it scales out)."""
    return df.orderBy(*order_columns(order))


def top_n(df: DataFrame, n: int, order: list[Order] | None = None) -> DataFrame:
    """First ``n`` rows under ``order``: each task keeps its own best ``n`` and only those are
    merged, so no full sort or shuffle of the input happens."""
    if order is None:
        return df.limit(n)
    return df.orderBy(*order_columns(order)).limit(n)
