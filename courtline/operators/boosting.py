"""Gradient-boosted regression trees, grown for several models in the same passes over the rows.

Spark keeps the rows in compact blocks of binned features.  One pass adds up, for every model,
the residuals by tree node, feature and bin.  Only these sums, whose size does not depend on the
number of rows, are merged and used to choose the splits of all models' trees at that depth.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import work_root

BINS = 256
BLOCK_ROWS = 1 << 16
# A task gets at least and at most about so many rows.
TASK_ROWS = 30_000, 4_000_000
# Trees between two checkpoints of the models' running predictions.
CHECKPOINT_TREES = 25
# Up to this many tasks, their sums are merged in one step.
DIRECT_MERGE = 32

# A tree while it grows: by depth, the feature and the last bin on the left of each node.
Levels = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Member:
    """One model to train: its feature columns and the parts of the rows it learns from."""

    features: tuple[str, ...]
    parts: frozenset[int]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model; node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``."""

    columns: tuple[str, ...]
    features: np.ndarray  # (tree, inner node): position in ``columns``
    thresholds: np.ndarray  # (tree, inner node): values up to it go left
    leaves: np.ndarray  # (tree, leaf)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Predictions for ``values`` with one row per column of the model."""
        rows = np.arange(values.shape[1])
        flat, total = values.ravel(), np.zeros(len(rows))
        inner = self.features.shape[1]
        depth = inner.bit_length()
        for feature, threshold, leaf in zip(self.features * len(rows), self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (flat.take(feature.take(node) + rows) > threshold.take(node))
            total += leaf.take(node - inner)
        return total

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """``df`` with the predictions in column ``output``."""
        model = self

        @F.pandas_udf("double")
        def score(*columns: pd.Series) -> pd.Series:
            return pd.Series(model.score(np.stack([c.to_numpy(np.float64) for c in columns])))

        return df.withColumn(output, score(*[F.col(c).cast("double") for c in self.columns]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder, one row per tree."""
        rows = [(i, list(self.columns), f.tolist(), t.tolist(), v.tolist())
                for i, (f, t, v) in enumerate(zip(self.features, self.thresholds, self.leaves))]
        spark.createDataFrame(rows, "tree int, columns array<string>, features array<int>, thresholds array<double>, leaves array<double>") \
            .coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        rows = spark.read.parquet(path).orderBy("tree").collect()
        return cls(tuple(rows[0]["columns"]), *[np.array([r[c] for r in rows]) for c in ("features", "thresholds", "leaves")])


def _blocks(batches: Iterable[pa.RecordBatch], borders: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows of one part: a byte per feature for its bin, then the labels.

    The columns of a batch are the features, the label and the part.
    """
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def block(part: int) -> pa.RecordBatch:
        bins, labels = zip(*waiting.pop(part))
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bins": [np.hstack(bins).tobytes()],
                                           "labels": [np.hstack(labels).tobytes()]})

    for batch in batches:
        *features, labels, parts = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        bins = np.stack([np.searchsorted(b, x).astype(np.uint8) for b, x in zip(borders, features)])
        for part in np.unique(parts).tolist():
            own = parts == part
            waiting.setdefault(part, []).append((bins[:, own], labels[own].astype(np.float32)))
            if sum(len(x) for _, x in waiting[part]) >= BLOCK_ROWS:
                yield block(part)
    for part in list(waiting):
        yield block(part)


def _unpacked(row, models: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """``(part, bins, labels, predictions by model)`` of a block."""
    labels = np.frombuffer(row["labels"], np.float32)
    return row["part"], np.frombuffer(row["bins"], np.uint8).reshape(-1, len(labels)), labels, np.zeros((models, len(labels)), np.float32)


def _paths(levels: Levels) -> dict[int, np.ndarray]:
    """For each feature that splits, the nodes below ``levels`` that each of its bins can lead to, as bits."""
    depth, bins = len(levels), np.arange(BINS)
    bits: dict[int, np.ndarray] = {}
    for level, (features, borders) in enumerate(levels):
        width = 1 << depth - level - 1
        for node, (feature, border) in enumerate(zip(features.tolist(), borders.tolist())):
            left = (1 << width) - 1 << 2 * width * node
            own = bits.setdefault(feature, np.full(BINS, (1 << (1 << depth)) - 1))
            own &= ~np.where(bins > border, left, left << width)
    return {feature: own.astype(np.int32) for feature, own in bits.items()}


def _nodes(levels: Levels, bins: np.ndarray) -> np.ndarray:
    """The node that each row reaches below ``levels``, counted from the left."""
    # Up to five levels, a row's node is the one bit that all of its bins leave over.
    paths = list(_paths(levels[:5]).items())
    left = paths[0][1].take(bins[paths[0][0]])
    for feature, bits in paths[1:]:
        left &= bits.take(bins[feature])
    # The exponent of a power of two is the place of its bit.
    node = (left.astype(np.float32).view(np.int32) >> 23 & 255) - 127
    for feature, border in levels[5:]:
        node = 2 * node + (bins[feature.take(node), np.arange(len(node))] > border.take(node))
    return node


def _sums(blocks: Iterable[tuple], members: list[tuple[list[int], frozenset[int]]], trees: list[Levels], right: np.ndarray, first: bool) -> Iterator[np.ndarray]:
    """Row counts and residual sums by model, feature, node and bin.

    Below the root one child of each node is added up, the right one where ``right`` says so;
    its sibling has what is left of the parent.
    """
    nodes = right.shape[1]
    out = np.zeros((len(members), max(len(f) for f, _ in members), 2, nodes * BINS))
    # Where the sums of each child begin; -1 if they are not added up.
    begin = np.where(np.stack([~right, right], 2), np.arange(0, nodes * BINS, BINS)[:, None], -1).reshape(len(members), -1)
    for part, packed, labels, predictions in blocks:
        bins = packed.astype(np.intp)
        for m, (features, parts) in enumerate(members):
            if part not in parts:
                continue
            # The negative gradient of the squared error; the first tree fits the labels themselves.
            residuals = labels if first else 2 * (labels - predictions[m])
            cells = [bins[f] for f in features]
            if trees[m]:
                start = begin[m].take(_nodes(trees[m], bins))
                rows = np.flatnonzero(start >= 0)
                start, residuals = start.take(rows), residuals.take(rows)
                cells = [start + c.take(rows) for c in cells]
            residuals = residuals.astype(np.float64)
            for j, cell in enumerate(cells):
                out[m, j, 0] += np.bincount(cell, minlength=nodes * BINS)
                out[m, j, 1] += np.bincount(cell, residuals, nodes * BINS)
    yield out


def _with_siblings(sums: np.ndarray, parents: np.ndarray | None, right: np.ndarray) -> np.ndarray:
    """The sums of all nodes of a level from those of one child of each node and of the level above."""
    if parents is None:
        return sums
    sums, parents = (x.reshape(*x.shape[:3], -1, BINS) for x in (sums, parents))
    right = right[:, None, None, :, None]
    rest = parents - sums
    return np.stack([np.where(right, rest, sums), np.where(right, sums, rest)], axis=4).reshape(*sums.shape[:3], -1)


def _grown(block: tuple, members: list[tuple[list[int], frozenset[int]]], trees: list[Levels], leaves: np.ndarray) -> tuple:
    """``block`` with the finished trees added to the predictions of the models that learn from it."""
    part, packed, labels, predictions = block
    predictions, bins = predictions.copy(), packed.astype(np.intp)
    for m, (_, parts) in enumerate(members):
        if part in parts:
            predictions[m] += leaves[m].take(_nodes(trees[m], bins))
    return part, packed, labels, predictions


def _best_splits(sums: np.ndarray, features: list[int], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature and border of each node's best split, the mean residual of both children, and whether the right one has fewer rows.

    ``sums`` is by feature, (count, residual), node and bin.  A node without a split sends
    all its rows left.
    """
    left = sums[:len(features)].reshape(len(features), 2, -1, BINS).cumsum(axis=-1)
    count, total = left[:, 0], left[:, 1]
    rest, others = count[..., -1:] - count, total[..., -1:] - total
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = total**2 / count + others**2 / rest - total[..., -1:]**2 / count[..., -1:]
    gain = np.where((count >= least) & (rest >= least), gain, 0).transpose(1, 0, 2).reshape(count.shape[1], -1)
    best = gain.argmax(axis=1)
    node = np.arange(len(best))
    feature, border = np.divmod(np.where(gain[node, best] > 0, best, BINS - 1), BINS)
    at = feature, node, border
    children = np.stack([total[at], others[at]], 1) / np.maximum(np.stack([count[at], rest[at]], 1), 1)
    return np.array(features)[feature], border, children.ravel(), rest[at] < count[at]


def fit_all(rows: DataFrame, members: Sequence[Member], label: str, part: str, params: dict) -> list[BoostedTrees]:
    """Fit all ``members`` on ``rows``, whose integer column ``part`` says which of them learn from a row.

    ``params``: maxIter trees of maxDepth levels, stepSize (the first tree counts in full),
    minInstancesPerNode, and maxBins bins a feature, bordered by quantiles.
    """
    spark = rows.sparkSession
    work_root(spark)  # registers the checkpoint folder
    # Few rows need few tasks; many are cut into more than one round of them.
    count = rows.count()
    tasks = max(1, min(spark.sparkContext.defaultParallelism, count // TASK_ROWS[0]), count // TASK_ROWS[1])
    names = list(dict.fromkeys(f for m in members for f in m.features))
    bins = min(params["maxBins"], BINS - 1)
    quantiles = rows.approxQuantile(names, [i / bins for i in range(1, bins + 1)], 0.25 / bins)
    # No row is above the largest value, so it borders nothing and a constant feature has one bin.
    borders = [np.unique(np.array(q, np.float64))[:-1] for q in quantiles]
    plan = [([i for i in map(names.index, m.features) if len(borders[i])] or [0], m.parts) for m in members]

    packed = (rows.select(*[F.col(f).cast("double") for f in names], F.col(label).cast("double"), F.col(part).cast("int"))
              .repartition(tasks).mapInArrow(partial(_blocks, borders=borders), "part int, bins binary, labels binary"))
    blocks: RDD = packed.rdd.map(partial(_unpacked, models=len(members))).persist(StorageLevel.MEMORY_AND_DISK)
    before: RDD | None = None
    fitted: list[list[tuple[Levels, np.ndarray]]] = [[] for _ in members]
    for i in range(params["maxIter"]):
        trees: list[Levels] = [[] for _ in members]
        sums, right = None, np.zeros((len(members), 1), bool)
        for _ in range(params["maxDepth"]):
            added = blocks.mapPartitions(partial(_sums, members=plan, trees=trees, right=right, first=i == 0)) \
                .treeReduce(add, depth=1 if tasks <= DIRECT_MERGE else 2)
            sums = _with_siblings(added, sums, right)
            if i == 0 and not sums[:, 0, 0].sum(axis=-1).all():
                raise ValueError("a model has no rows to learn from")
            if before is not None:
                before.unpersist()
                before = None
            splits = [_best_splits(s, features, params["minInstancesPerNode"]) for s, (features, _) in zip(sums, plan)]
            trees = [[*tree, (feature, border)] for tree, (feature, border, _, _) in zip(trees, splits)]
            right = np.stack([fewer for *_, fewer in splits])
        leaves = np.stack([means for _, _, means, _ in splits]) * (params["stepSize"] if i else 1.0)
        for model, tree, leaf in zip(fitted, trees, leaves):
            model.append((tree, leaf))
        before, blocks = blocks, blocks.map(partial(_grown, members=plan, trees=trees, leaves=leaves)).persist(StorageLevel.MEMORY_AND_DISK)
        if (i + 1) % CHECKPOINT_TREES == 0:
            blocks.checkpoint()
    for rdd in (before, blocks):
        if rdd is not None:
            rdd.unpersist()
    return [_finished(member, names, borders, model) for member, model in zip(members, fitted)]


def _finished(member: Member, names: list[str], borders: list[np.ndarray], trees: list[tuple[Levels, np.ndarray]]) -> BoostedTrees:
    """The model with thresholds in place of bins."""
    own = np.array([member.features.index(n) if n in member.features else -1 for n in names])
    # Bins from the last border on have no upper end.
    ends = np.stack([np.pad(b, (0, BINS - len(b)), constant_values=np.inf) for b in borders])
    feature = np.stack([np.concatenate([f for f, _ in levels]) for levels, _ in trees])
    border = np.stack([np.concatenate([b for _, b in levels]) for levels, _ in trees])
    return BoostedTrees(member.features, own[feature], ends[feature, border], np.stack([leaf for _, leaf in trees]))
