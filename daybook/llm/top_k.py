"""Exact top-k search by inner product, reading sorted lists without random access.

Each dimension of a block of candidates is a sorted list. For a query the lists are read from the
end that adds most to the score, all to the same depth. What was read, the values at that
depth and the lists' far ends give an upper and a lower bound of every score. Reading stops
when few enough candidates have an upper bound that reaches the k-th best lower bound; only theirs are
resolved. The bounds of a block of queries are products of small matrices, so many
queries read the same lists together.

Queries and candidates meet in blocks of bounded size, one pair of blocks to a group, and the
best of all blocks are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES, QUERIES = 16_384, 4_096  # rows of a block
TOGETHER = 256  # queries that read the lists together
SCALE = 64
_EXACT_SINGLE = 1 << 23


def whole_components(vector: Column) -> Column:
    """floor(64 * x) of each component; null for vectors that are null or hold null, NaN or infinite components."""
    values = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * SCALE)))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _survivors(weights: np.ndarray, rows: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query, the rows whose upper bound reaches its k-th best lower bound. own marks rows that take no part."""
    n = len(rows)
    lists = np.sort(rows, axis=0)
    up, down = np.maximum(weights, 0), np.minimum(weights, 0)
    found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(weights)
    reading = np.arange(len(weights))
    for depth in (n // 4, n // 2, n):
        if depth <= k and depth < n:
            continue
        high, low = lists[n - depth], lists[depth - 1]
        best = np.concatenate([np.maximum(rows, high), np.minimum(rows, low)], 1).T
        worst = np.concatenate([np.where(rows >= high, rows, lists[0]), np.where(rows <= low, rows, lists[-1])], 1).T
        both = np.concatenate([up[reading], down[reading]], 1)
        upper, lower = both @ best, both @ worst
        upper[own[reading]] = lower[own[reading]] = -np.inf
        bar = np.partition(lower, max(0, n - k), axis=1)[:, max(0, n - k)] if n > k else np.full(len(reading), -np.inf)
        open_rows = (upper >= bar[:, None]) & (upper > -np.inf)
        done = (open_rows.sum(1) <= max(4 * k, n // 16)) | (depth == n)
        for i in np.flatnonzero(done):
            found[reading[i]] = np.flatnonzero(open_rows[i])
        reading = reading[~done]
        if not len(reading):
            break
    return found


def search_block(query_ids: np.ndarray, weights: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's k best rows; ties go to the smaller vec_id."""
    bound = np.abs(weights).max(initial=0) * np.abs(rows).max(initial=0) * max(1, rows.shape[1])
    kind = np.float32 if bound < _EXACT_SINGLE else np.float64
    best = []
    for at in range(0, len(query_ids), TOGETHER):
        ids, some = query_ids[at : at + TOGETHER], weights[at : at + TOGETHER]
        own = ids[:, None] == row_ids[None, :]
        for query_id, weight, left in zip(ids, some, _survivors(some.astype(kind), rows.astype(kind), own, k), strict=True):
            scores = rows[left] @ weight
            first = np.lexsort((row_ids[left], -scores))[:k]
            best.extend(zip([int(query_id)] * len(first), row_ids[left][first].tolist(), scores[first].astype(np.int64).tolist(), strict=True))
    return best


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of highest inner product for each row that is_query marks.

    Components are taken as floor(64 * x). A query's own row takes no part; ties go to the smaller vec_id, and all
    rows are returned where there are fewer than k. Rows without id, and vectors that are null or hold null or
    non-finite components, take no part. A shorter vector counts as filled up with zeros. Where an id
    repeats, its first vector in sort order is used.
    """
    usable = (vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), whole_components(F.col(vector_column)).alias("vector"),
                             F.coalesce(is_query, F.lit(False)).alias("asks"))
              .where("vec_id IS NOT NULL AND vector IS NOT NULL")
              .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    sizes = usable.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = (max(1, -(-n // size)) for n, size in zip(sizes, (CANDIDATES, QUERIES), strict=True))

    def blocks(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = usable.select("vec_id", "vector", F.lit(False).alias("asks"), blocks("vec_id", row_blocks).alias("row_block"),
                         every(query_blocks).alias("query_block"))
    queries = usable.where("asks").select("vec_id", "vector", "asks", every(row_blocks).alias("row_block"),
                                          blocks("vec_id", query_blocks).alias("query_block"))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, listed = table["vec_id"].to_numpy(), table["vector"].combine_chunks()
        matrix = _matrix(listed, int(listed.value_lengths().to_numpy(zero_copy_only=False).max(initial=0)))
        found = search_block(ids[asks], matrix[asks], ids[~asks], matrix[~asks], k) if asks.any() and not asks.all() else []
        columns = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    found = rows.unionByName(queries).groupBy("row_block", "query_block").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
