"""Document fingerprints from a text's least probable byte windows.

The entropy of every 64-byte window tells how common windows of its kind are:
those far from a text's usual entropy are rare.  A window that is the rarest of
its surroundings again and again becomes a feature.  Features go into Bloom filters
of 2048 bits, 160 features each, chained for longer texts.  The bits that two
filters share beyond chance tell how much their texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.words import Chunk, text_chunks

WINDOW = 64
#: Bytes of text taken at a time; every byte needs some 80 bytes of numbers meanwhile.
RUN_BYTES = 1 << 19
#: Bits of entropy that most windows of written text have, and the least that says anything about a text.
USUAL_ENTROPY, LEAST_ENTROPY = 4.1, 1.5
#: Of the 64 runs of neighbouring windows around a window, in how many it must be the rarest.
WINS = 16
FILTER_BITS, FEATURES_PER_FILTER, BITS_PER_FEATURE = 2048, 160, 5
_UNIT = 1 << 16
_COUNTS = np.arange(WINDOW + 3, dtype=float)
#: n * log2(n) in whole units, so that sums do not depend on their order.
_TERMS = np.rint(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * _UNIT).astype(np.int64)
_STEPS = np.diff(_TERMS)


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Bits of entropy of the window that starts at each byte (those that end in the data)."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW + 1):
        same = data[k:] == data[:-k]
        before[k:] += same
        after[:-k] += same
    came = np.cumsum(_STEPS[before])
    went = np.concatenate([[0], np.cumsum(_STEPS[after])])
    # A byte leaves after the one that follows its window has come.
    return np.log2(WINDOW) - (came[WINDOW - 1:] - went[:len(data) - WINDOW + 1]) / (WINDOW * _UNIT)


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the chosen windows of all texts, and where each text's begin."""
    data, bounds = chunk.data, chunk.offsets
    if len(data) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    entropy = window_entropies(data)
    rare = np.rint(100 * (8 - np.abs(entropy - USUAL_ENTROPY))).astype(np.int64)
    never = np.int64(1 << 62)
    order = np.full(len(data) + 2 * WINDOW, never)
    inside = np.ones(len(entropy), bool)
    inside[entropy < LEAST_ENTROPY] = False
    for k in range(1, WINDOW):  # no window reaches into the next text
        cut = bounds[1:-1] - k
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    at = np.flatnonzero(inside)
    order[at + WINDOW] = (rare[at] << 40) + at  # the first of equally rare windows wins
    span = 1
    while span < WINDOW:
        order = np.minimum(order[:-span], order[span:])
        span *= 2
    winners, wins = np.unique(order[order < never] & ((1 << 40) - 1), return_counts=True)
    chosen = winners[wins >= WINS]
    return chunk.spans(chosen, chosen + WINDOW), np.searchsorted(chosen, bounds)


def fingerprints(chunk: Chunk) -> list[bytes]:
    """The chained filters of each text; a text without features is one itself, an empty text has no filter."""
    hashes, bounds = features(chunk)
    count = np.diff(bounds)
    plain = np.flatnonzero((count == 0) & (np.diff(chunk.offsets) > 0))
    hashes = np.insert(hashes, bounds[plain], chunk.spans(chunk.offsets[plain], chunk.offsets[plain + 1]))
    count[plain] = 1
    filters = -(-count // FEATURES_PER_FILTER)
    first = np.cumsum(filters) - filters
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(count) - count, count)
    row = np.repeat(first, count) + place // FEATURES_PER_FILTER
    bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
    for k in range(BITS_PER_FEATURE):
        bits[row, (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    packed, size = np.packbits(bits, axis=1).tobytes(), FILTER_BITS // 8
    return [packed[size * a:size * (a + n)] for a, n in zip(first.tolist(), filters.tolist())]


def likeness(one: bytes, other: bytes) -> float:
    """Share of common features of two fingerprints, from 0 to 1; equal fingerprints have 1."""
    if one == other:
        return 1.0
    size = FILTER_BITS // 8
    short, long = sorted(([int.from_bytes(x[i:i + size]) for i in range(0, len(x), size)] for x in (one, other)), key=len)
    return sum(max(map(_common, [a] * len(long), long)) for a in short) / len(short) if short else 0.0


def _common(a: int, b: int) -> float:
    ones, others = a.bit_count(), b.bit_count()
    chance = ones * others / FILTER_BITS
    return max(0.0, ((a & b).bit_count() - chance) / (min(ones, others) - chance)) if min(ones, others) > chance else 1.0


def add_fingerprints(documents: DataFrame, name: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint in hexadecimal; null and empty texts get an empty one.

    All columns stay; a column already called ``name`` is replaced.
    """
    kept = documents.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=RUN_BYTES, fold_case=False):
            prints = pa.array([x.hex() for x in fingerprints(chunk)], pa.string())
            yield pa.RecordBatch.from_arrays([*chunk.batch.columns, prints], [*chunk.batch.schema.names, name])

    return kept.mapInArrow(add, kept.withColumn(name, F.lit("")).schema)
