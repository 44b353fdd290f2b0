"""Counts of hashed keys over all documents, without a row for each occurrence.

Documents are kept in compressed blocks of a few megabytes.  Every block sends its
distinct keys once, cut into slices of the hash range, and each slice gives back the
keys' total weights in the order in which they came.  A key that every
document holds therefore weighs no more than one entry per block, so frequent keys
make no task larger than another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.words import Chunk, text_chunks
from courtline.session import materialize

BLOCK_BYTES = 4 << 20
#: Parts of the hash range.  One holds about eight million keys for each ten billion distinct ones.
SLICES = 1024
#: Keys travel with the upper 48 bits of their hash.
KEY_BYTES = 6
_EDGES = np.arange(SLICES, dtype=np.uint64) << np.uint64(8 * KEY_BYTES - 10)
_QUICK, _SMALL = pa.Codec("zstd", 1), pa.Codec("zstd", 7)
#: Bytes of a key's distance from the one before it in its slice, and of its weight.
_STEP_BYTES, _WEIGHT_BYTES = 5, 4

Keys = Callable[[Chunk], tuple[np.ndarray, np.ndarray]]


def squeeze(data: bytes, small: bool = False) -> bytes:
    """Compressed bytes, led by the length that they had; ``small`` takes more time for fewer bytes."""
    return len(data).to_bytes(8, "little") + (_SMALL if small else _QUICK).compress(data, asbytes=True)


def expand(data: bytes) -> bytes:
    return _QUICK.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def squeeze_counts(counts: np.ndarray) -> bytes:
    """Compressed 64-bit counts; each byte of all counts stands together, which leaves little of the upper ones."""
    return squeeze(np.ascontiguousarray(counts.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes())


def expand_counts(parts: list[bytes]) -> np.ndarray:
    """The counts of several parts in a row."""
    planes = np.concatenate([np.zeros((8, 0), np.uint8), *(np.frombuffer(expand(p), np.uint8).reshape(8, -1) for p in parts)], axis=1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def document_blocks(documents: DataFrame, *columns: str) -> DataFrame:
    """``(block, documents)``: the text and the given columns of runs of documents, written to the shared folder."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.batch.schema) as out:
                # Rows are copied so that a slice does not carry its whole batch.
                out.write_batch(pa.concat_batches([chunk.batch]).take(pa.array(np.arange(chunk.batch.num_rows))))
            yield pa.RecordBatch.from_arrays([pa.array([squeeze(sink.getvalue().to_pybytes(), small=True)], pa.binary())], ["documents"])

    return materialize(documents.select("text", *columns).mapInArrow(pack, "documents binary")
                       .select(F.monotonically_increasing_id().alias("block"), "documents"))


def open_block(data: bytes, fold_case: bool = True) -> Chunk:
    """The chunk of documents that a block holds."""
    batch = pa.ipc.open_stream(expand(data)).read_all().combine_chunks().to_batches()[0]
    return next(text_chunks([batch], limit=1 << 62, fold_case=fold_case))


def distinct_keys(hashes: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of hashes and the sum of their weights (1 each if not given)."""
    keys = hashes >> np.uint64(64 - 8 * KEY_BYTES)
    if weights is None:
        keys, counts = np.unique(keys, return_counts=True)
        return keys, counts
    order = np.argsort(keys)
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(weights, first) if len(keys) else weights


def tally(blocks: DataFrame, keys: Keys, fold_case: bool = True) -> DataFrame:
    """``(block, slice, counts, distinct, total)``: the total weights of each block's keys.

    ``keys`` gives a chunk's sorted distinct keys and their weights, see
    :func:`distinct_keys`.  ``distinct`` and ``total`` are over all keys of the slice
    with a weight.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                own, weights = keys(open_block(data.as_py(), fold_case))
                cuts = np.append(np.searchsorted(own, _EDGES), len(own)).tolist()
                steps = np.diff(own, prepend=own[:1])
                opens = np.flatnonzero(np.diff(own >> np.uint64(8 * KEY_BYTES - 10), prepend=np.uint64(SLICES)))
                steps[opens] = own[opens] & (_EDGES[1] - np.uint64(1))
                # Each byte of all numbers stands together, which leaves little of the upper ones when compressed.
                planes = np.concatenate([steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_STEP_BYTES], weights.astype("<u4").view(np.uint8).reshape(-1, 4)], axis=1).T
                filled = [s for s in range(SLICES) if cuts[s] < cuts[s + 1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block] * len(filled), pa.int64()), pa.array(filled, pa.int32()),
                    pa.array([squeeze(planes[:, cuts[s]:cuts[s + 1]].tobytes()) for s in filled], pa.binary())], ["block", "slice", "keys"])

    def add(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(expand(p), np.uint8).reshape(_STEP_BYTES + _WEIGHT_BYTES, -1) for p in table["keys"].to_pylist()]
        planes = np.concatenate(parts, axis=1)
        wide = np.zeros((planes.shape[1], 8), np.uint8)
        wide[:, :_STEP_BYTES] = planes[:_STEP_BYTES].T
        stops = np.cumsum([0] + [p.shape[1] for p in parts])
        sums = np.cumsum(wide.view("<u8").ravel())
        keys = sums - np.repeat(np.append(np.uint64(0), sums[stops[1:-1] - 1]), np.diff(stops))
        coded = pa.array(keys).dictionary_encode()
        which = coded.indices.to_numpy()
        weights = np.ascontiguousarray(planes[_STEP_BYTES:].T).view("<u4").ravel()
        sums = np.bincount(which, weights, len(coded.dictionary))
        counts = sums.astype(np.uint64)[which]
        stops = stops.tolist()
        return pa.table({
            "block": table["block"], "slice": table["slice"], "counts": pa.array([squeeze_counts(counts[a:b]) for a, b in zip(stops, stops[1:])], pa.binary()),
            "distinct": pa.array([int((sums > 0).sum())] * len(parts), pa.int64()), "total": pa.array([int(sums.sum())] * len(parts), pa.int64())})

    sent = blocks.mapInArrow(send, "block long, slice int, keys binary")
    return sent.groupBy("slice").applyInArrow(add, "block long, slice int, counts binary, distinct long, total long")


def use_counts(blocks: DataFrame, tallies: list[DataFrame], use: Callable[..., pa.Table], schema: str, fold_case: bool = True,
               number: bool = False) -> DataFrame:
    """``use(chunk, *counts)`` for each block, with one array of counts for each tally, in the order of its keys.

    With ``number``, the block's number comes before the counts.
    """
    replies = [t.select("block", F.lit(k).alias("tally"), "slice", "counts") for k, t in enumerate(tallies)]
    united, kinds = replies[0], len(tallies)
    for reply in replies[1:]:
        united = united.union(reply)

    def apply(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[list] = [[] for _ in range(kinds)]
        for k, part, counts in sorted(zip(right["tally"].to_pylist(), right["slice"].to_pylist(), right["counts"].to_pylist()), key=lambda r: r[:2]):
            found[k].append(counts)
        own = [left["block"][0].as_py()] if number else []
        return use(open_block(left["documents"][0].as_py(), fold_case), *own, *map(expand_counts, found))

    return blocks.groupBy("block").cogroup(united.groupBy("block")).applyInArrow(apply, schema)
