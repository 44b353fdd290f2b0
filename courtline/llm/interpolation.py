"""Scores of texts under an interpolated n-gram language model.

The model mixes three estimates of each word: how often it follows the word before it,
how often it occurs at all, and the same for every word.  How much each counts depends
on how frequent the context is.  The weights of each such class come from
expectation maximisation on deleted occurrences: each is scored with the counts that the
rest of the training texts would give.

Words and word pairs are counted over all training documents by :func:`tally`.  The counts
that each document's words and pairs have are stored once, and both the weights and the
scores are made from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.tally import distinct_keys, document_blocks, expand_counts, squeeze_counts, tally, use_counts
from courtline.llm.words import Chunk, scramble, sums_by_document
from courtline.session import materialize

CLASSES = 64
_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_TOP = np.uint64(1 << 63)


def _tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each document's words and its end, of the pairs that they close, and the documents' bounds."""
    starts, ends, at = chunk.words()
    words = np.insert(chunk.spans(starts, ends), at[1:], _END)
    bounds = at + np.arange(len(at))
    before = np.concatenate([[_START], words[:-1]]).astype(np.uint64)
    before[bounds[:-1]] = _START
    # Words have the lower half of the keys, pairs the upper one.
    return words >> np.uint64(1), scramble(before * np.uint64(3) + words) >> np.uint64(1) | _TOP, bounds


def _keys(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    words, pairs, bounds = _tokens(chunk)
    trained = np.repeat(chunk.column("_train").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(bounds))
    return tuple(np.concatenate(x) for x in zip(distinct_keys(words, trained), distinct_keys(pairs, trained)))


class Counts:
    """How often each token of some documents, its pair and its context occur in training."""

    def __init__(self, word: np.ndarray, pair: np.ndarray, bounds: np.ndarray):
        self.word, self.pair, self.bounds = word, pair, bounds
        self.context = np.concatenate([[0], word[:-1]])
        self.context[bounds[:-1]] = word[bounds[1:] - 1]  # texts start as often as they end

    @property
    def kind(self) -> np.ndarray:
        """The class of each context's frequency: its number of binary digits."""
        return np.ceil(np.log2(self.context + 1.0)).astype(np.int64)


def _look_up(chunk: Chunk, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counts of each token and of its pair, and where each document's tokens begin."""
    words, pairs, bounds = _tokens(chunk)
    low = np.unique(words >> np.uint64(16))
    high = np.unique(pairs >> np.uint64(16))
    return counts[np.searchsorted(low, words >> np.uint64(16))], counts[len(low) + np.searchsorted(high, pairs >> np.uint64(16))], bounds


def learn_weights(kind: np.ndarray, estimates: np.ndarray, times: np.ndarray, rounds: int = 60) -> np.ndarray:
    """For each class the weights of the estimates (columns) that make the rows likeliest.

    Classes without rows take the weights of all rows together.
    """
    def fit(rows: np.ndarray) -> np.ndarray:
        weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
        for _ in range(rounds):
            parts = estimates[rows] * weights
            parts *= (times[rows] / parts.sum(axis=1))[:, None]
            weights = (parts.sum(axis=0) + 0.01) / (times[rows].sum() + 0.01 * len(weights))  # none becomes zero
        return weights

    common = fit(np.arange(len(kind)))
    return np.array([fit(rows) if len(rows := np.flatnonzero(kind == k)) else common for k in range(CLASSES)])


def score_texts(documents: DataFrame, training: Column, key: str = "doc_id") -> DataFrame:
    """``(key, n_tokens, n_known, train_tokens, base_score, score)`` per document.

    ``training`` marks the documents to learn from (null counts as no).  ``score`` is
    the model's log10 probability of the text and its end, ``base_score`` that of single
    words with one added to each count; ``n_known`` counts tokens seen in training.
    Null and empty texts are an end alone.
    """
    marked = documents.select(key, "text", F.coalesce(training, F.lit(False)).alias("_train"))
    blocks = document_blocks(marked, key, "_train")
    counts = materialize(tally(blocks, _keys))
    sums = counts.where("slice < 512").groupBy("slice").agg(F.first("distinct").alias("distinct"), F.first("total").alias("total"))
    all_words = sums.agg(F.sum("total"), F.sum("distinct")).first()
    total, different = (int(x or 0) for x in all_words)

    def estimates(word: np.ndarray, pair: np.ndarray, context: np.ndarray, total: int) -> tuple[np.ndarray, ...]:
        return pair / np.maximum(context, 1), word / max(total, 1), np.full(len(word), 1 / (different + 1))

    def found(chunk: Chunk, counts: np.ndarray) -> pa.Table:
        word, pair, bounds = _look_up(chunk, counts)
        one = [pa.array([0, len(bounds) - 1], pa.int32())]
        return pa.table({"key": pa.ListArray.from_arrays(*one, chunk.column(key)), "trained": pa.ListArray.from_arrays(*one, chunk.column("_train")),
                         "tokens": pa.ListArray.from_arrays(*one, pa.array(np.diff(bounds).astype(np.int64))), "word": [squeeze_counts(word)], "pair": [squeeze_counts(pair)]})

    kind = documents.schema[key].dataType.simpleString()
    stored = materialize(use_counts(blocks, [counts], found, f"key array<{kind}>, trained array<boolean>, tokens array<long>, word binary, pair binary"))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, Counts]]:
        for batch in batches:
            for k in range(batch.num_rows):
                keys, trained, tokens = (batch.column(c)[k].values for c in range(3))
                word, pair = (expand_counts([batch.column(c)[k].as_py()]).astype(np.int64) for c in (3, 4))
                yield keys, trained.to_numpy(zero_copy_only=False), Counts(word, pair, np.concatenate([[0], np.cumsum(tokens.to_numpy())]))

    def deleted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, trained, own in opened(batches):
            pair, word, _ = estimates(own.word - 1, own.pair - 1, own.context - 1, total - 1)
            # Estimates within a fifth of each other count as one; -999 stands for zero.
            steps = [np.where(x > 0, np.rint(4 * np.log2(np.where(x > 0, x, 1))), -999).astype(np.int64) + 1000 for x in (pair, word)]
            cells, times = np.unique(((own.kind << 24) + (steps[0] << 12) + steps[1])[np.repeat(trained, np.diff(own.bounds))], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(times.astype(np.int64))], ["cell", "times"])

    # At most a few thousand cells a class, however many documents there are.
    cells = stored.mapInArrow(deleted, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toPandas()
    cell, times = cells["cell"].to_numpy(np.int64), cells["times"].to_numpy(float)
    pair, word = (np.where(steps > -999, 2.0 ** (steps / 4), 0.0) for steps in ((cell >> 12) % 4096 - 1000, cell % 4096 - 1000))
    flat = np.full(len(cell), 1 / (different + 1))
    weights = learn_weights(cell >> 24, np.stack([pair, word, flat], 1), times) if len(cell) else np.tile([0, 0, 1.0], (CLASSES, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, own in opened(batches):
            mixed = sum(weights[own.kind, k] * x for k, x in enumerate(estimates(own.word, own.pair, own.context, total)))
            yield pa.RecordBatch.from_arrays([
                keys, pa.array(np.diff(own.bounds)), pa.array(sums_by_document((own.word > 0).astype(np.int64), own.bounds)),
                pa.array(np.full(len(keys), total)), pa.array(sums_by_document(np.log10((own.word + 1) / (total + different + 1)), own.bounds)),
                pa.array(sums_by_document(np.log10(mixed), own.bounds))], [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return stored.mapInArrow(score, f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
