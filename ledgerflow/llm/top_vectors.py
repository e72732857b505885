"""Exact highest inner products by reading sorted lists without random access.

For every dimension the vectors form a list sorted by their component.  A query reads each list
from the end where its own component gains most.  What is read so far, plus the best and the
worst that unread entries can still be, bounds every vector's score from both sides.  Vectors
whose upper bound is below the k-th lower bound drop out; the scores of the rest are completed.

Queries and vectors are cut into blocks; every pair of blocks is one small task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTOR_BLOCK = 4096
QUERY_BLOCK = 512
#: Shares of the lists that are read before the bounds are looked at again.
DEPTHS = (0.25, 0.5)


def best_scores(rows: np.ndarray, row_ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query position, row position and score of each query's ``k`` best rows, ties to smaller ids.

    A row with the query's own id does not count.  Values are whole numbers.
    """
    peak = np.abs(rows).max(initial=0) * np.abs(queries).max(initial=0) * rows.shape[1]
    exact = np.float32 if peak < 1 << 24 else np.float64
    rows, queries = rows.astype(exact), queries.astype(exact)
    size, gain, loss = len(rows), np.maximum(queries, 0), np.minimum(queries, 0)
    lists = np.sort(rows, axis=0)
    place = np.empty(rows.shape, np.int32)
    np.put_along_axis(place, np.argsort(rows, axis=0, kind="stable"), np.arange(size, dtype=np.int32)[:, None], axis=0)
    own = row_ids[:, None] == query_ids[None, :]
    left = np.arange(size)
    for share in DEPTHS:
        depth = max(1, int(size * share))
        if len(left) <= k + 1:
            break
        from_top, from_low = place[left] >= size - depth, place[left] < depth
        have = np.where(from_top, rows[left], 0) @ gain.T + np.where(from_low, rows[left], 0) @ loss.T
        rest_top, rest_low = (~from_top).astype(exact), (~from_low).astype(exact)
        upper = have + rest_top @ (gain * lists[size - depth]).T + rest_low @ (loss * lists[depth - 1]).T
        lower = have + rest_top @ (gain * lists[0]).T + rest_low @ (loss * lists[-1]).T
        lower[own[left]], upper[own[left]] = -np.inf, -np.inf
        bar = np.partition(lower, len(left) - k, axis=0)[len(left) - k]
        left = left[(upper >= bar).any(axis=1)]
    scores = rows[left] @ queries.T
    scores[own[left]] = -np.inf
    most = min(k, len(left))
    bar = np.partition(scores, len(left) - most, axis=0)[len(left) - most]
    at, query = np.nonzero((scores >= bar) & (scores > -np.inf))
    found = scores[at, query]
    order = np.lexsort((row_ids[left[at]], -found, query))
    at, query, found = at[order], query[order], found[order]
    starts = np.searchsorted(query, np.arange(len(queries)))
    first = np.arange(len(query)) - starts[query] < k
    return query[first], left[at[first]], found[first].astype(np.int64)


def quantized(vector: str, scale: int) -> F.Column:
    """Components times ``scale``, rounded down; null unless all components are finite numbers."""
    values = F.transform(vector, lambda x: x.cast("double") * scale)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(values, lambda x: F.floor(x)))


def top_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_column: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` rows of highest inner product.

    Both tables have an id and a vector.  Unusable vectors (null, empty, or with a null or
    non-finite component) take no part, and only vectors of one length are compared.  A query
    gets fewer rows if there are fewer.
    """

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_column).cast("long").alias("id"), quantized(column, scale).alias("vector"))
        return rows.where("id IS NOT NULL AND vector IS NOT NULL").withColumn("width", F.size("vector"))

    rows, asked = prepared(vectors), prepared(queries)
    row_blocks = max(1, math.ceil(rows.count() / VECTOR_BLOCK))
    query_blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))

    def every(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    rows = rows.withColumn("r", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int")).withColumn("q", every(query_blocks))
    asked = asked.withColumn("q", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn("r", every(row_blocks))

    def search(some_rows: pa.Table, some_queries: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> np.ndarray:
            return table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)

        if len(some_rows) and len(some_queries):
            row_ids, query_ids = some_rows.column("id").to_numpy(), some_queries.column("id").to_numpy()
            query, row, score = best_scores(matrix(some_rows), row_ids, matrix(some_queries), query_ids, k)
            found = [query_ids[query], row_ids[row], score]
        else:
            found = [np.zeros(0, np.int64)] * 3
        return pa.table(found, names=["query_id", "vec_id", "score"])

    keys = ("width", "r", "q")
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
