"""Vectorised word and n-gram hashes over Arrow text columns.

Tasks see a partition as Arrow record batches.  ``text_chunks`` cuts them into
runs of whole documents of a few megabytes, whatever the batch size, and a
:class:`Chunk` gives the words and the hash of any byte span of such a run
without a Python loop over words.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\v\f\r"
_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next chunk."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2)), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 4 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


class Chunk:
    """A run of whole documents: their record batch, bytes and offsets."""

    def __init__(self, batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, fold_case: bool = True):
        self.batch, self.data, self.offsets = batch, data, offsets
        self._fold_case = fold_case
        self._sums: np.ndarray | None = None
        self._words: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def column(self, name: str) -> pa.Array:
        return self.batch.column(self.batch.schema.get_field_index(name))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span (equal bytes, equal hash)."""
        if self._sums is None:
            terms = _CODES[self._fold_case][self.data] * _powers_of(_ODD, len(self.data))
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        back = _powers_of(_ODD_INVERSE, len(self.data) + 1)
        return scramble((self._sums[ends] - self._sums[starts]) * back[starts])

    @property
    def is_space(self) -> np.ndarray:
        return _IS_SPACE[self.data]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and where each document's words begin (and the last ends)."""
        if self._words is None:
            solid = ~self.is_space
            first, last = solid.copy(), solid.copy()
            first[1:] &= ~solid[:-1]
            last[:-1] &= ~solid[1:]
            full = self.offsets[:-1][np.diff(self.offsets) > 0]
            first[full] = solid[full]
            last[full[1:] - 1] = solid[full[1:] - 1]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
            self._words = starts, ends, np.searchsorted(starts, self.offsets)
        return self._words

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and where each document's runs begin.

        A document of fewer words (but at least one) has its whole sequence as its only run.
        """
        starts, ends, at = self.words()
        words = self.spans(starts, ends)
        count = np.diff(at)
        if not len(words):
            return np.zeros(0, np.uint64), np.zeros(len(count) + 1, np.int64)
        runs = np.where(count >= size, count - size + 1, (count > 0).astype(np.int64))
        bounds = np.concatenate([[0], np.cumsum(runs)])
        first = np.repeat(at[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
        stop = np.repeat(at[1:], runs)
        out = np.zeros(len(first), np.uint64)
        for k in range(size):
            inside = first + k < stop
            word = words[np.minimum(first + k, len(words) - 1)]
            out = np.where(inside, scramble(out * np.uint64(3) + word), out)
        return out, bounds


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES,
                fold_case: bool = True) -> Iterator[Chunk]:
    """Whole documents in runs of about ``limit`` bytes; a longer document is a run by itself."""
    for batch in batches:
        text = batch.column(batch.schema.get_field_index(column))
        text = pc.fill_null(text.cast(pa.large_string()), "")
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        lo = 0
        while lo < len(text):
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
            hi = min(hi, len(text))
            yield Chunk(batch.slice(lo, hi - lo), data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], fold_case)
            lo = hi


def sums_by_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each document's values; the same for a document wherever it stands in a chunk."""
    out = np.zeros(len(bounds) - 1, values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[:-1][full])
    return out
