"""Nearest neighbours of stated queries by a block matrix join.

Candidates and queries are dealt to blocks, and each task gets one block of either.
Vectors are rounded to 8-bit integers with a scale of their own.  One matrix
product of the rounded blocks gives all distances up to the known rounding errors of
the two vectors.  Only pairs whose smallest possible distance reaches the k-th
smallest of the largest possible ones are computed from the original values.  The
blocks' best are merged per query.  The result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 32_768
QUERIES_PER_BLOCK = 2_048


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, not all zero, all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values (as floats, whose products are exact), scales, and lengths of the rounding errors."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None])
    return codes.astype(np.int8), scale, np.sqrt(((x - codes * scale[:, None]) ** 2).sum(axis=1))


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """(query id, row id, distance) of each query's ``k`` nearest rows, without rows of its own id."""
    (q, q_scale, q_error), (r, r_scale, r_error) = _rounded(queries), _rounded(rows)
    exact = np.float32 if rows.shape[1] < 1000 else np.float64  # sums of products stay whole numbers
    r, r_square = r.astype(exact), (r.astype(np.float64) ** 2).sum(axis=1) * r_scale**2
    for low in range(0, len(queries), 64):
        part = slice(low, low + 64)
        q_square = (q[part].astype(np.float64) ** 2).sum(axis=1) * q_scale[part] ** 2
        products = (q[part].astype(exact) @ r.T) * q_scale[part, None] * r_scale
        about = np.sqrt(np.maximum(q_square[:, None] + r_square - 2 * products, 0))
        slack = (q_error[part, None] + r_error) + 1e-6 * (1 + about)
        about[query_ids[part, None] == row_ids] = np.inf
        most = about + slack
        bound = np.partition(most, k - 1, axis=1)[:, k - 1] if k <= len(rows) else np.full(len(most), np.inf)
        for j, limit in enumerate(bound):
            near = np.flatnonzero((about[j] - slack[j] <= limit) & np.isfinite(about[j]))
            distance = np.sqrt(((rows[near] - queries[low + j]) ** 2).sum(axis=1))
            best = np.lexsort((row_ids[near], distance))[:k]
            yield query_ids[low + j], row_ids[near[best]], distance[best]


def nearest_neighbours(queries: DataFrame, rows: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, key, score)``: each query's ``k`` nearest rows by Euclidean distance.

    Ties go to the smaller key.  A row is no neighbour of a query with its own
    key.  Vectors that are not :func:`usable` and null keys take no part, and
    vectors of different lengths are never compared.
    """
    def tidy(table: DataFrame) -> DataFrame:
        return table.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
            F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("width"))

    queries, rows = tidy(queries), tidy(rows)
    row_blocks, query_blocks = -(-rows.count() // CANDIDATES_PER_BLOCK), -(-queries.count() // QUERIES_PER_BLOCK)

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Every row once for each block of the other side."""
        return table.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))), other: F.explode(F.sequence(F.lit(0), F.lit(max(1, others) - 1)).cast("array<long>"))})

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = list(nearest_in_block(_matrix(left), left["id"].to_numpy(), _matrix(right), right["id"].to_numpy(), k))
        parts = [np.concatenate([np.full(len(f[1]), f[0]) if c == 0 else f[c] for f in found]) if found else np.zeros(0) for c in range(3)]
        return pa.table([pa.array(parts[0].astype(np.int64)), pa.array(parts[1].astype(np.int64)), pa.array(parts[2].astype(np.float64))], ["query_id", key, "score"])

    by = ["row_block", "query_block", "width"]
    left = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(by)
    right = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(by)
    best = left.cogroup(right).applyInArrow(compare, f"query_id long, `{key}` long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", key))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
