"""Text quality from supervised subword embeddings.

Words, pairs of neighbouring words and character n-grams are hashed into a
fixed number of buckets.  Each bucket has a learned vector; a document is the
average of its features' vectors, and a softmax layer turns that average into
class probabilities.  Vectors and layer are trained together by stochastic
gradient descent in numpy on a bounded sample of labelled documents.

Averaging and the layer are both linear, so a trained model boils down to one
number per bucket.  Scoring sums those numbers over a document, which keeps it
a scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.words import Chunk, scramble, sums_by_document, text_chunks

BUCKETS = 1 << 18
CHARACTER_GRAMS = (3, 5)
SAMPLE_PER_CLASS = 2000


def feature_buckets(chunk: Chunk, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature the bucket of every occurrence and the documents' bounds in it."""
    starts, ends, at = chunk.words()
    mask = np.uint64(buckets - 1)
    words = chunk.spans(starts, ends)
    yield (words & mask).astype(np.int32), at
    if len(words) > 1:
        pair = scramble(words[:-1] * np.uint64(5) + words[1:])
        pair[words[:-1] == words[1:]] = 1  # a repeated word is one feature, whatever the word
        inner = np.ones(len(pair), bool)
        inner[at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(words))] - 1] = False
        place = np.flatnonzero(inner)
        yield (pair[place] & mask).astype(np.int32), np.searchsorted(place, at)
    blanks = np.concatenate([[0], np.cumsum(chunk.is_space)])
    for n in CHARACTER_GRAMS:
        first = np.arange(max(0, len(chunk.data) - n + 1))
        solid = blanks[n:] == blanks[:-n] if len(first) else np.zeros(0, bool)
        for edge in range(1, n):  # no gram reaches into the next document
            cut = chunk.offsets[1:-1] - edge
            solid[cut[(cut >= 0) & (cut < len(solid))]] = False
        first = first[solid]
        grams = chunk.spans(first, first + n) + np.uint64(n)
        yield (grams & mask).astype(np.int32), np.searchsorted(first, chunk.offsets)


@dataclass(frozen=True)
class QualityModel:
    """One number per bucket, the offset and how much the average is worth."""

    bucket_scores: np.ndarray
    offset: float

    def score(self, chunk: Chunk) -> np.ndarray:
        """Probability of the higher class for each document of the chunk."""
        total, count = 0.0, 0
        for ids, bounds in feature_buckets(chunk, len(self.bucket_scores)):
            total = total + sums_by_document(self.bucket_scores[ids], bounds)
            count = count + np.diff(bounds)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.offset, -30, 30)))


def train(samples: list[tuple[int, np.ndarray, np.ndarray]], share: float, buckets: int = BUCKETS, size: int = 8,
          steps: int = 16000, rate: float = 0.3, seed: int = 7) -> QualityModel:
    """Fit vectors and softmax layer to (class, buckets, counts) samples.

    ``share`` is the share of class 1 among all labelled rows: the sample has
    both classes in similar numbers, and the offset restores the true odds.
    Both small and large samples get about ``steps`` updates.  With one class only, every document gets ``share``.
    """
    kinds = {label for label, _, _ in samples}
    prior = float(np.log(min(max(share, 1e-4), 1 - 1e-4) / (1 - min(max(share, 1e-4), 1 - 1e-4))))
    if len(kinds) < 2:
        return QualityModel(np.zeros(buckets), prior)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (buckets, size)) / size
    vectors = vectors.astype(np.float32)
    layer, offset = rng.normal(0, 0.5, (size, 2)), np.zeros(2)
    seen, seen_layer = np.full(buckets, 1e-8), 1e-8
    for _ in range(-(-steps // len(samples))):
        for k in rng.permutation(len(samples)):
            label, ids, counts = samples[k]
            if not len(ids):
                continue
            weight = counts / counts.sum()
            mean = weight @ vectors[ids]
            z = mean @ layer + offset
            p = np.exp(z - z.max())
            error = p / p.sum()  # of the softmax's log loss
            error[label] -= 1
            pull = layer @ error
            seen[ids] += weight**2 * (pull @ pull)
            seen_layer += np.outer(mean, error).ravel() @ np.outer(mean, error).ravel()
            step = rate * weight / np.sqrt(seen[ids])
            layer -= rate * np.outer(mean, error) / np.sqrt(seen_layer)
            offset -= 0.02 * error
            vectors[ids] -= (step[:, None] * pull).astype(np.float32)
    ones = sum(label for label, _, _ in samples) / len(samples)
    return QualityModel(vectors.astype(float) @ (layer[:, 1] - layer[:, 0]), float(offset[1] - offset[0] + prior - np.log(ones / (1 - ones))))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        kinds = list(feature_buckets(chunk))
        ids, counts = [], []
        for d in range(chunk.batch.num_rows):
            own = np.concatenate([x[b[d]:b[d + 1]] for x, b in kinds])
            i, c = np.unique(own, return_counts=True)
            ids.append(i.astype(np.int32))
            counts.append(c.astype(np.int32))
        yield pa.RecordBatch.from_arrays([chunk.column("label").cast(pa.int32()), pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))], ["label", "ids", "counts"])


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Train on at most ``per_class`` labelled documents of each class (0 and 1).

    The sample takes the keys with the smallest hashes, so it is the same in
    every run; rows whose label is null or another number are left out.  Only
    the sampled documents' bucket counts reach the driver.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not totals:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    parts = [known.where(F.col("label") == c).orderBy(F.xxhash64("_key"), "_key").limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))  # at most 2 * per_class rows
    sample = documents.select(F.col(key).alias("_key"), "text").join(chosen, "_key").select("_key", "label", "text")
    rows = sample.mapInArrow(_counted, "label int, ids array<int>, counts array<int>").toArrow()
    samples = [(y, i.values.to_numpy(), c.values.to_numpy()) for y, i, c in zip(rows["label"].to_pylist(), rows["ids"], rows["counts"])]
    samples.sort(key=lambda s: (s[0], len(s[1]), s[1].tobytes()))  # whatever order the tasks ended in
    return train(samples, totals.get(1, 0) / sum(totals.values()))


def score_quality(documents: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add the probability of good quality to every document; null and empty texts get the labels' share.

    All columns stay; a column already called ``name`` is replaced.
    """
    kept = documents.drop(name)
    schema = kept.withColumn(name, F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            columns = [*chunk.batch.columns, pa.array(model.score(chunk), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*chunk.batch.schema.names, name])

    return kept.mapInArrow(score, schema)
