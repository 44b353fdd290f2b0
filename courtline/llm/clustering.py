"""Exact k-means of whole-number vectors, with most distances never computed.

Vectors are rotated to the principal axes of their covariance.  Each keeps its first
rotated coordinates and the length of the rest.  For a centroid, the squared distance
of the first coordinates plus the squared difference of the two rest lengths is
never more than the true squared distance, so centroids whose bound lies above a
distance already known are left out, and the others are compared in whole numbers.
The rotation only saves work: assignments, sums and centroids are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import materialize

#: Rotated coordinates that are kept.
LEADING = 16
#: Largest component; squared distances of up to 1024 components then fit 64 bits.
LARGEST = 1 << 25


def _numbers(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _principal_axes(points: DataFrame, width: int, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and first axes of the covariance, from sums over all points."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            x = np.hstack([_numbers(batch.column(0), "<i4", width), np.ones((batch.num_rows, 1))])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    total = np.zeros((width + 1) ** 2)
    for cell, value in points.select("point").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    total = total.reshape(width + 1, -1)
    mean = total[-1, :-1] / max(1, total[-1, -1])
    _, axes = np.linalg.eigh(total[:-1, :-1] / max(1, total[-1, -1]) - np.outer(mean, mean))
    return mean, axes[:, ::-1][:, :leading]


def _project(x: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates on the axes, and the length of what they leave out."""
    centred = x - mean
    lead = centred @ axes
    return lead, np.sqrt(np.maximum((centred**2).sum(axis=1) - (lead**2).sum(axis=1), 0))


def nearest_centroids(x: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, mean: np.ndarray,
                      axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; the smaller number wins ties."""
    c_lead, c_rest = _project(centroids, mean, axes)
    bounds = (rest[:, None] - c_rest) ** 2
    for k, own in enumerate(c_lead):
        bounds[:, k] += ((lead - own) ** 2).sum(axis=1)
    # Room for what the floating-point numbers lose.
    size = (lead**2).sum(axis=1)[:, None] + rest[:, None] ** 2 + (c_lead**2).sum(axis=1) + c_rest**2 + (mean**2).sum() + 1
    bounds -= 1e-9 * size
    best = bounds.argmin(axis=1)
    distance = ((x - centroids[best]) ** 2).sum(axis=1)
    for k in range(len(centroids)):
        rows = np.flatnonzero((bounds[:, k] <= distance) & (best != k))
        own = ((x[rows] - centroids[k]) ** 2).sum(axis=1)
        better = (own < distance[rows]) | (own == distance[rows]) & (k < best[rows])
        best[rows[better]], distance[rows[better]] = k, own[better]
    return best, distance


def cluster(vectors: DataFrame, clusters: int, rounds: int, start: str, key: str = "vec_id", vector: str = "vector", leading: int = LEADING) -> DataFrame:
    """``(key, cluster, distance, cluster_inertia, inertia, centroid)`` after ``rounds`` rounds of k-means.

    ``vector`` is an array of whole numbers of one width, none null and none beyond
    :data:`LARGEST`; otherwise the job stops with an error.  The ``clusters`` rows with the
    smallest ``start`` (a column; then by key and vector) are the first centroids, or all
    rows if there are fewer.  Each round assigns all rows to their nearest centroid and
    moves each centroid to the rounded-down mean of its rows; one without rows stays.
    Distances are squared.  Rows with a repeated key are clustered each by itself.  An
    empty table gives an empty one.
    """
    first = vectors.where(F.col(start).isNotNull()).orderBy(start, key, vector).limit(clusters).select(vector).collect()
    width = len(first[0][0]) if first else 1
    centroids = np.array([row[0] for row in first], np.int64).reshape(-1, width)
    kind = vectors.schema[key].dataType.simpleString()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            x = column.flatten().to_numpy(zero_copy_only=False)
            if column.null_count or len(x) != width * len(column) or len(x) and not np.abs(x).max() <= LARGEST:
                raise ValueError(f"vectors need {width} whole numbers up to {LARGEST}")
            data = x.astype("<i4").tobytes()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([data[i:i + 4 * width] for i in range(0, len(data), 4 * width)], pa.binary())], ["key", "point"])

    points = vectors.select(F.col(key).alias("key"), F.col(vector)).mapInArrow(check, f"key {kind}, point binary")
    mean, axes = _principal_axes(points, width, leading)
    leading = axes.shape[1]

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = _project(_numbers(batch.column(1), "<i4", width), mean, axes)
            data = np.hstack([lead, rest[:, None]]).tobytes()
            size = 8 * (leading + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([data[i:i + size] for i in range(0, len(data), size)], pa.binary())], ["key", "point", "rotated"])

    stored = materialize(points.mapInArrow(rotate, f"key {kind}, point binary, rotated binary"))

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            x, rotated = _numbers(batch.column(1), "<i4", width).astype(np.int64), _numbers(batch.column(2), "<f8", leading + 1)
            yield batch, x, *nearest_centroids(x, rotated[:, :-1], rotated[:, -1], centroids, mean, axes)

    def sums(centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
        """Count and sums of each cluster's points; tasks send one row for each cluster."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), width + 1), np.int64)
            for _, x, best, _ in assigned(batches, centroids):
                for k in range(len(centroids)):
                    own = x[best == k]
                    total[k, 0] += len(own)
                    total[k, 1:] += own.sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

        # Sums over all tasks may pass 64 bits.
        wide = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width + 1)]
        return {row[0]: (int(row[1]), [int(v) for v in row[2:]]) for row in stored.mapInArrow(add, "cluster long, sums array<long>").groupBy("cluster").agg(*wide).collect()}

    for _ in range(rounds if len(centroids) else 0):
        for k, (count, total) in sums(centroids).items():
            if count:
                centroids[k] = [v // count for v in total]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, best, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best.astype(np.int32)), pa.array(distance)], [key, "cluster", "distance"])

    rows = stored.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long")
    spread = {row[0]: row[1] or Decimal(0) for row in rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    total = sum(spread.values())
    about = rows.sparkSession.createDataFrame(
        [(k, int(spread.get(k, 0)), int(total), own.tolist()) for k, own in enumerate(centroids)], "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return rows.join(F.broadcast(about), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")  # one row a cluster
