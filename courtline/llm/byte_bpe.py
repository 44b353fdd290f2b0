"""Byte-level BPE encoding and decoding as relational queries.

Each task keeps the merge table in an in-process DuckDB.  A recursive query takes
the distinct pieces of the task's texts as (piece, position, token) rows.  Every
step joins neighbouring rows to the merge table and contracts the leftmost pair of
lowest rank in each piece, until no piece has a pair left.  Decoding joins ids
to the vocabulary and puts the bytes together by ordered aggregation.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.splitting import PieceCache
from courtline.llm.words import Chunk, text_chunks

#: Distinct pieces that one recursive query takes, which bounds its rows.
PIECES_PER_QUERY = 20_000
#: Bytes of text taken at a time, and pieces that a worker remembers.
RUN_BYTES, KNOWN_PIECES = 1 << 20, 400_000

CONTRACT_PAIRS = """
WITH RECURSIVE parts(step, piece, pos, size, token) AS (
  SELECT 0, piece, pos, 1, token FROM characters
  UNION ALL
  (WITH pairs AS (
     SELECT a.piece, a.pos, b.pos AS gone, a.size + b.size AS size, m.id
     FROM parts a JOIN parts b ON b.piece = a.piece AND b.pos = a.pos + a.size
     JOIN {merges} m ON m.first = a.token AND m.second = b.token),
   best AS (SELECT piece, min(id::BIGINT * 4294967296 + pos) AS pair FROM pairs GROUP BY piece),
   chosen AS (SELECT p.* FROM pairs p JOIN best b ON p.piece = b.piece AND p.id::BIGINT * 4294967296 + p.pos = b.pair)
   SELECT p.step + 1, p.piece, p.pos, CASE WHEN p.pos = c.pos THEN c.size ELSE p.size END,
          CASE WHEN p.pos = c.pos THEN c.id ELSE p.token END
   FROM parts p JOIN chosen c ON p.piece = c.piece WHERE p.pos <> c.gone))
SELECT piece, pos, token FROM parts JOIN (SELECT piece, max(step) AS step FROM parts GROUP BY piece) USING (piece, step)
ORDER BY piece, pos
"""

JOIN_PIECES = """
SELECT text, string_agg(bytes, '' ORDER BY pos) AS bytes FROM ids JOIN {vocabulary} USING (token) GROUP BY text ORDER BY text
"""


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's content, read once; about a megabyte, which tasks get with their code."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0]) if "://" in path else open(path, "rb").read()


class ByteBpe:
    """Encoder and decoder of one vocabulary; ``ranks`` is the content of its rank file."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self._single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self.cache = PieceCache(self._encode, KNOWN_PIECES)

    # A worker mostly encodes or decodes, so each of these tables is made when it is first needed.
    @cached_property
    def _merges(self) -> str:
        merges = [(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        first, second, ids = (pa.array(c, pa.int32()) for c in zip(*merges)) if merges else [pa.array([], pa.int32())] * 3
        return self._table("merges", first=first, second=second, id=ids)

    @cached_property
    def _vocabulary(self) -> str:
        # One character stands for each byte, so that any bytes can be joined as text.
        return self._table("vocabulary", token=pa.array(self.ranks.values(), pa.int32()), bytes=pa.array([t.decode("latin-1") for t in self.ranks]))

    def _table(self, name: str, **columns: pa.Array) -> str:
        self._db.register("new_rows", pa.table(columns))
        self._db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM new_rows")
        self._db.unregister("new_rows")
        return name

    def _encode(self, pieces: list[bytes]) -> Iterator[bytes]:
        known = list(map(self.ranks.get, pieces))  # a piece that is a token needs no merging
        rest = [p for p, rank in zip(pieces, known) if rank is None]
        merged = (ids for at in range(0, len(rest), PIECES_PER_QUERY) for ids in self._merge(rest[at:at + PIECES_PER_QUERY]))
        return (next(merged) if rank is None else rank.to_bytes(4, "little") for rank in known)

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        self._table("characters", piece=pa.array(np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)), token=pa.array(self._single[data]),
                    pos=pa.array((np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)))
        rows = self._db.sql(CONTRACT_PAIRS.format(merges=self._merges)).fetchnumpy()
        stops = np.searchsorted(rows["piece"], np.arange(len(pieces) + 1)) * 4
        ids = np.asarray(rows["token"], "<u4").tobytes()
        return [ids[a:b] for a, b in zip(stops[:-1], stops[1:])]

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a chunk's texts in a row, and where each text's ids begin."""
        return self.cache.ids(chunk)

    def decode(self, tokens: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of each run of ids between two bounds; an id outside the vocabulary stands for none."""
        out = [b""] * (len(bounds) - 1)
        if len(tokens):
            self._table("ids", text=pa.array(np.repeat(np.arange(len(out), dtype=np.int32), np.diff(bounds))),
                        pos=pa.array(np.arange(len(tokens), dtype=np.int32)), token=pa.array(tokens.astype(np.int32)))
            for text, joined in self._db.sql(JOIN_PIECES.format(vocabulary=self._vocabulary)).fetchall():
                out[text] = joined.encode("latin-1")
        return out


_coders: dict[int, ByteBpe] = {}


def _coder(ranks: bytes) -> ByteBpe:
    """This worker's coder, kept for its next tasks."""
    if hash(ranks) not in _coders:
        _coders.clear()
        _coders[hash(ranks)] = ByteBpe(ranks)
    return _coders[hash(ranks)]


def encode_texts(documents: DataFrame, ranks: bytes, name: str = "ids", packed: str | None = None) -> DataFrame:
    """Add each document's token ids as an array; null and empty texts get an empty one.

    With ``packed``, a column of that name has them as little-endian unsigned 32-bit integers, too.
    All columns stay; those already called ``name`` or ``packed`` are replaced.
    """
    kept = documents.drop(*filter(None, (name, packed)))
    schema = kept.withColumn(name, F.array().cast("array<int>"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=RUN_BYTES, fold_case=False):
            ids, bounds = _coder(ranks).encode(chunk)
            column = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            columns, names = [*chunk.batch.columns, column], [*chunk.batch.schema.names, name]
            if packed:
                data, stops = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
                columns.append(pa.array([data[a:b] for a, b in zip(stops, stops[1:])], pa.binary()))
                names.append(packed)
            yield pa.RecordBatch.from_arrays(columns, names)
            pa.default_memory_pool().release_unused()  # or it keeps what the largest run took

    return kept.mapInArrow(encode, (schema.withColumn(packed, F.lit(b"")) if packed else schema).schema)


def decode_ids(rows: DataFrame, ranks: bytes, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for; a null array stands for none."""
    kept = rows.drop(name)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                lists = pc.fill_null(part.column(part.schema.get_field_index(ids)), [])
                bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
                decoded = _coder(ranks).decode(pc.fill_null(lists.flatten(), -1).to_numpy(), bounds)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], [*part.schema.names, name])
            pa.default_memory_pool().release_unused()

    return kept.mapInArrow(decode, kept.withColumn(name, F.lit(b"")).schema)
