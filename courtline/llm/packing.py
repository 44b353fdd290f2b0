"""Packing of tokenized documents into sequences of a fixed length.

A document longer than a sequence is cut into full pieces, with a shorter piece
first.  All other pieces are packed by best-two-fit: a sequence is filled greedily
with the longest pieces that fit; if a gap is left, its smallest piece gives way to two
waiting ones that fill the wider gap better.

Pieces are dealt to tasks by their document, and each task packs up to
``PIECES_AT_ONCE`` at a time, so that only the last sequence of such a run stays
partly empty.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm.splitting import PieceCache
from courtline.llm.words import text_chunks

SEQUENCE_LENGTH = 1024
PIECES_AT_ONCE = 500_000
#: Pieces of text whose ids a worker remembers between its tasks.
KNOWN_PIECES = 250_000


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer file's content, about a megabyte, which tasks get with their code."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0]).decode()
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> np.ndarray:
    """The code of the visible character that stands for each byte in byte-level vocabularies.

    Bytes that are visible in Latin-1 stand for themselves, the others for the
    characters from 256 on, in order.
    """
    codes = np.arange(256, dtype="<u2")
    hidden = (codes <= 0x20) | ((codes >= 0x7F) & (codes <= 0xA0)) | (codes == 0xAD)
    codes[hidden] = 256 + np.arange(hidden.sum())
    return codes


_caches: dict[int, PieceCache] = {}


def _piece_cache(tokenizer: str) -> PieceCache:
    """This worker's encoder, kept for its next tasks."""
    if hash(tokenizer) not in _caches:
        # A piece is a word of the model already, so the tokenizer's own split is not needed.
        model, letters = Tokenizer.from_str(tokenizer).model, _byte_letters()

        def encode(pieces: list[bytes]) -> Iterator[bytes]:
            text = letters[np.frombuffer(b"".join(pieces), np.uint8)].tobytes().decode("utf-16-le")
            stops = [0, *accumulate(map(len, pieces))]
            for a, b in zip(stops, stops[1:]):
                yield array("I", [t.id for t in model.tokenize(text[a:b])]).tobytes()

        _caches.clear()
        _caches[hash(tokenizer)] = PieceCache(encode, KNOWN_PIECES)
    return _caches[hash(tokenizer)]


def cut_documents(documents: DataFrame, tokenizer: str, end: int = 2, length: int = SEQUENCE_LENGTH, key: str = "doc_id") -> DataFrame:
    """Pieces of at most ``length`` tokens: ``(key, piece, start, length, ids, ids_crc32)``.

    Each document is its text's ids and ``end``; a null or empty text is ``end``
    alone.  The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, fold_case=False):
            ids, bounds = _piece_cache(tokenizer).ids(chunk)
            ids = np.insert(ids, bounds[1:], end)
            bounds = bounds + np.arange(len(bounds))
            size = np.diff(bounds)
            pieces = -(-size // length)
            which = np.repeat(np.arange(len(size)), pieces)
            number = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = size - (pieces - 1) * length
            start = np.where(number > 0, first[which] + (number - 1) * length, 0)
            sizes = np.where(number > 0, length, first[which])
            data = ids.astype("<u4").tobytes()
            stops = np.append(bounds[which] + start, len(ids))
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(stops[:-1].tolist(), stops[1:].tolist())]
            yield pa.RecordBatch.from_arrays([
                chunk.column("_key").take(pa.array(which)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(sizes),
                pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(ids.astype(np.int32))), pa.array(sums, pa.int64()),
            ], [key, "piece", "start", "length", "ids", "ids_crc32"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key).alias("_key"), "text").mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids array<int>, ids_crc32 long")


def fill_sequences(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of each piece, and the number of sequences."""
    waiting: list[list[int]] = [[] for _ in range(room + 1)]
    for k, size in enumerate(lengths.tolist()):
        waiting[size].append(k)
    sizes = sum(1 << size for size, own in enumerate(waiting) if own)  # bit n: a piece of n tokens waits
    number, offset, count = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def longest(limit: int) -> int:
        return (sizes & ((2 << limit) - 1)).bit_length() - 1

    while sizes:
        chosen, gap = [], room
        while gap and (size := longest(gap)) > 0:
            chosen.append((size, waiting[size].pop()))
            gap -= size
            if not waiting[size]:
                sizes ^= 1 << size
        if gap and sizes:
            smallest, space = chosen[-1][0], gap + chosen[-1][0]
            best, first = (smallest, 0, 0), longest(space - 1)
            while 2 * first > best[0]:
                second = longest(min(first, space - first))
                if second == first and len(waiting[first]) < 2:
                    second = longest(first - 1)
                if second > 0:
                    best = max(best, (first + second, first, second))
                if best[0] == space:
                    break
                first = longest(first - 1)
            if best[1]:
                size, k = chosen.pop()
                waiting[size].append(k)
                sizes |= 1 << size
                for size in best[1:]:
                    chosen.append((size, waiting[size].pop()))
                    if not waiting[size]:
                        sizes ^= 1 << size
        at = 0
        for size, k in chosen:
            number[k], offset[k] = count, at
            at += size
        count += 1
    return number, offset, count


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``length`` tokens; offsets leave no gaps.

    All other columns stay.  An empty table gives an empty one.
    """
    kept = pieces.drop("sequence_id", "offset")
    schema = kept.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, used, held = TaskContext.get().partitionId(), 0, []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal used
            rows = pa.Table.from_batches(held)
            number, offset, count = fill_sequences(rows["length"].to_numpy(), length)
            rows = rows.append_column("sequence_id", pa.array((task << 40) + used + number)).append_column("offset", pa.array(offset))
            used += count
            held.clear()
            yield from rows.to_batches()

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= PIECES_AT_ONCE:
                yield from packed()
        if held:
            yield from packed()

    return kept.repartition(key).sortWithinPartitions(key, "piece", "ids_crc32").mapInArrow(pack, schema)
