"""Equi-joins on shared column names.

Join keys appear once, first, in the output; NULL keys never match (except in
``join_changed_current``'s null-safe residual).  Spark chooses the physical join: a broadcast
hash join when its size estimate (or, with adaptive execution, the measured shuffle size) of one
side is under the broadcast threshold, otherwise a sort-merge join whose skewed partitions
adaptive execution splits.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_join_tags = itertools.count()


def split_by_keys(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``keys`` occur in ``keys_df`` (null-safe), and the other rows."""
    tag = f"_k{next(_join_tags)}_"
    k = keys_df.select(*[F.col(c).alias(tag + c) for c in keys])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(tag + c)) for c in keys])
    return df.join(k, cond, "left_semi"), df.join(k, cond, "left_anti")


def join_inner_using(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return left.join(right, keys, "inner")


def join_composite_key(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return left.join(right, list(keys), "inner")


def join_full_outer(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join: unmatched rows of both sides stay, keys are coalesced."""
    return left.join(right, list(keys), "full")


def join_self_aggregate(agg: DataFrame, key: str, suffix: str = "_right") -> DataFrame:
    """Join an aggregate to itself on ``key``; the right copy's columns get ``suffix``.

    The aggregate is already partitioned on ``key``, so the join reuses that shuffle and the
    aggregate is computed once.  A NULL key drops out.
    """
    renamed = agg.withColumnsRenamed({c: c + suffix for c in agg.columns if c != key})
    return agg.join(renamed, [key], "inner")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL.

    The right side's columns get a tag unique to this call while joining, so the condition
    never depends on DataFrame aliases (which become ambiguous when a plan contains the same
    alias twice).  The result has the left columns followed by the right side's non-key
    columns under their own names (semi and anti joins: the left columns only).
    """
    tag = f"_j{next(_join_tags)}_"
    r = right.select(*[F.col(c).alias(tag + c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(tag + k)) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    return joined.select(*[F.col(c) for c in left.columns],
                         *[F.col(tag + c).alias(c) for c in right.columns if c not in keys])



def join_changed_current(updates: DataFrame, dim: DataFrame, key: str, tracked: str,
                         current_flag: str = "is_current") -> DataFrame:
    """Updates paired with each current dimension row of the same key whose ``tracked`` value
    differs, compared null-safely.  Returns the update's columns, once per such pair."""
    current = dim.where(F.col(current_flag) == F.lit(True)).select(
        F.col(key).alias("_current_key"), F.col(tracked).alias("_current_value"))
    cond = (F.col(key) == F.col("_current_key")) & ~F.col(tracked).eqNullSafe(
        F.col("_current_value"))
    return updates.join(current, cond, "inner").select(*updates.columns)
