"""Encoding and decoding with SentencePiece models of the merge type (BPE with byte fallback).

A text's ids are those that merging neighbours by score would give, but nothing is
merged.  An Aho-Corasick automaton finds the longest piece at every letter, and
each word is read from left to right with the longest piece that fits: a piece
fits the one before it if merging both would not have joined letters across their
border first.  Where no piece fits, the last one gives way to a shorter one, and a
field of bits remembers the places from which no way leads on.  As the ways to a
place differ in no other respect, a word of any length takes linear time.
"""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.words import text_chunks

SPACE = "▁"  # stands for a blank in pieces
#: Bytes of text taken at a time, letters searched at a time, and words and borders that a worker remembers.
RUN_BYTES, RUN_LETTERS, KNOWN_WORDS, KNOWN_BORDERS = 1 << 20, 1 << 18, 150_000, 1 << 18
# Kinds of pieces in a model file.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
# Words end where letters meet marks and digits, or at least before a blank; else a text is one word.
_MARKS = r"\x00-@\[-`{-\xbf\u2000-\u206f"
_CUTS = (f"{SPACE}*(?:[^{SPACE}{_MARKS}]+|[{_MARKS}]+)|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")

codecs.register_error("mark_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol buffer message's fields."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at:at + size]
            at += size


class PieceBpe:
    """Encoder and decoder of one model; ``model`` is the content of its file.

    Models that change texts before splitting them (other than by a blank in front),
    without byte fallback or with pieces defined by users are refused.
    """

    def __init__(self, model: bytes):
        parts = list(_fields(model))
        pieces = [dict(_fields(value)) for field, value in parts if field == 1]
        trainer, normalizer = (dict(chain.from_iterable(_fields(v) for f, v in parts if f == kind)) for kind in (2, 3))
        names, kinds = [p[1].decode() for p in pieces], [p.get(3, _NORMAL) for p in pieces]
        if trainer.get(3) != 2 or not trainer.get(35) or normalizer.get(2) or normalizer.get(4, 1) or set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError("only plain BPE models with byte fallback are supported")
        self._prefix = SPACE if normalizer.get(3, 1) else ""
        own = {name: k for k, (name, kind) in enumerate(zip(names, kinds)) if kind == _NORMAL}
        self._bytes = [names.index(f"<0x{b:02X}>") for b in range(256)]
        surface = {_NORMAL: lambda name: name.replace(SPACE, " ").encode(), _BYTE: lambda name: bytes([int(name[3:5], 16)]),
                   _CONTROL: lambda name: b"", _UNKNOWN: lambda name: trainer.get(44, " ⁇ ".encode())}
        self._surface = [surface[kind](name) for name, kind in zip(names, kinds)]
        self._blank_first = [kind == _NORMAL and name.startswith(SPACE) for name, kind in zip(names, kinds)]

        scores = {k: struct.unpack("<f", pieces[k].get(2, bytes(4)))[0] for k in own.values()}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self._joined = {(own[n[:i]], own[n[i:]]): (order[scores[k]], k) for n, k in own.items() for i in range(1, len(n)) if n[:i] in own and n[i:] in own}
        # The last merge that makes each piece, and when it comes; letters come first.
        self._halves: list[tuple[int, int] | None] = [None] * (len(names) + 1)
        self._rank = [-1] * (len(names) + 1)
        self._sizes, self._shorter = [len(n) for n in names] + [1], [-1] * (len(names) + 1)
        self._letter = len(names)  # a letter that is no piece
        self._lengths = np.array(self._sizes)
        made = {}
        for name in sorted(own, key=len):
            if len(name) == 1 or (halves := self._last_merge([own.get(c, self._letter) for c in name])):
                k = made[name] = own[name]
                if len(name) > 1:
                    self._halves[k], self._rank[k] = halves, order[scores[k]]
                self._shorter[k] = next((made[name[:i]] for i in range(len(name) - 1, 0, -1) if name[:i] in made), -1)
        if {c for name in own for c in name} - made.keys():
            raise ValueError("a letter of a piece is no piece itself")
        self._found = ahocorasick.Automaton()
        for name, k in made.items():
            self._found.add_word(name, k)
        self._found.make_automaton()
        self._between = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in made)
        self._cut = next(cut for cut in map(re.compile, _CUTS) if all(map(cut.fullmatch, own)))
        self._fits = lru_cache(KNOWN_BORDERS)(self._compare)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _last_merge(self, parts: list[int]) -> tuple[int, int] | None:
        """The two parts that are merged last, or None if merging does not end in one piece."""
        halves = None
        while len(parts) > 1:
            (_, joined), at = min(((self._joined[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self._joined),
                                  key=lambda m: (m[0][0], m[1]), default=((0, -1), 0))
            if joined < 0:
                return None
            halves = parts[at], parts[at + 1]
            parts[at:at + 2] = [joined]
        return halves

    def _compare(self, left: int, right: int) -> bool:
        """True if merging the letters of both pieces keeps their border.

        The merges of both are undone, latest first.  Two neighbours at the border must
        not have a merge that comes before those that they take part in; of equal
        merges the leftmost comes first.
        """
        left_next = right_next = len(self._joined)
        while True:
            merge = self._joined.get((left, right))
            if merge and merge[0] < left_next and merge[0] <= right_next:
                return False
            if self._rank[left] > self._rank[right]:
                left_next, left = self._rank[left], self._halves[left][1]
            elif self._halves[right]:
                right_next, right = self._rank[right], self._halves[right][0]
            else:
                return True

    def _longest(self, text: str) -> memoryview:
        """The longest piece that starts at each letter."""
        longest, sizes = np.full(len(text), self._letter, np.int32), self._lengths
        found = self._found.iter(text)
        while len(some := np.fromiter(chain.from_iterable(islice(found, RUN_LETTERS)), np.int64).reshape(-1, 2)):
            longest[some[:, 0] - sizes[some[:, 1]] + 1] = some[:, 1]  # later ends overwrite earlier ones
        return longest.data

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word as 32-bit integers."""
        text = self._between.join(words)
        longest, failed = self._longest(text), bytearray(len(text) // 8 + 1)
        sizes, shorter, fits, at = self._sizes, self._shorter, self._fits, 0
        for word in words:
            first, end, ids = at, at + len(word), []
            token = longest[at]
            while at < end:
                stop = at + sizes[token]
                if not failed[stop >> 3] >> (stop & 7) & 1 and (not ids or fits(ids[-1], token)):
                    ids.append(token)
                    at = stop
                    token = longest[at] if at < end else -1
                else:
                    token = shorter[token]
                    while token < 0:
                        failed[at >> 3] |= 1 << (at & 7)
                        token = ids.pop()
                        at -= sizes[token]
                        token = shorter[token]
            at = end + 1
            if self._letter in ids:
                places = np.cumsum([0] + [sizes[t] for t in ids])
                ids = [i for t, p in zip(ids, places) for i in ([self._bytes[b] for b in text[first + p].encode()] if t == self._letter else [t])]
            yield struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        words = self._cut.findall(self._prefix + text.replace(" ", SPACE)) if text else []
        known, older = self._known, self._older
        new = [w for w in dict.fromkeys(words) if w not in known]
        known.update((w, older[w]) for w in new if w in older)
        new = [w for w in new if w not in older]
        known.update(zip(new, self._encode(new)))
        if len(known) > KNOWN_WORDS:
            self._known, self._older = {}, known if len(known) < 2 * KNOWN_WORDS else {}
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that are no UTF-8 become U+FFFD each."""
        data = b"".join(map(self._surface.__getitem__, ids))
        first = next((i for i in ids if self._surface[i]), None)
        return data[bool(self._prefix) and first is not None and self._blank_first[first]:].decode("utf-8", "mark_each_byte")


@lru_cache(1)
def _coder(model: bytes) -> PieceBpe:
    """This worker's coder, kept for its next tasks."""
    return PieceBpe(model)


def encode_texts(documents: DataFrame, model: bytes, name: str = "ids") -> DataFrame:
    """Add each document's piece ids as an array; null and empty texts get an empty one.

    All columns stay; a column already called ``name`` is replaced.  Documents are
    encoded where they are, without a shuffle.
    """
    kept = documents.drop(name)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=RUN_BYTES):
            ids = [_coder(model).encode(text or "") for text in chunk.column("text").to_pylist()]
            stops = np.cumsum([0] + list(map(len, ids))) // 4
            column = pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([*chunk.batch.columns, column], [*chunk.batch.schema.names, name])

    return kept.mapInArrow(encode, kept.withColumn(name, F.array().cast("array<int>")).schema)


def decode_ids(rows: DataFrame, model: bytes, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text that an array of piece ids stands for; a null array stands for an empty text."""
    kept = rows.drop(name)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                lists = pc.fill_null(part.column(part.schema.get_field_index(ids)), [])
                texts = [_coder(model).decode(own.values.to_numpy().tolist()) for own in lists]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, name])

    return kept.mapInArrow(decode, kept.withColumn(name, F.lit("")).schema)
