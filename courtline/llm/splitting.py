"""The split of texts into the pieces that byte-level BPE encodes one by one.

The rules are those of the public split pattern of the 50k byte-level vocabularies:
English contractions, runs of letters, of numbers or of other characters with one
blank before them, and white space.  They are applied to whole runs of documents at
once, on arrays of character classes.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable
from functools import cache

import numpy as np
import pyarrow as pa

from courtline.llm.words import Chunk

WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _OTHER, _WHITE = range(4)


@cache
def _classes() -> np.ndarray:
    """The class of every character, by its code."""
    kinds = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    # Categories have two letters each; the first one decides.
    first = np.frombuffer(kinds.encode(), np.uint8)[::2]
    out = np.full(len(first), _OTHER, np.uint8)
    out[first == ord("L")], out[first == ord("N")] = _LETTER, _NUMBER
    out[WHITE] = _WHITE
    return out


def piece_starts(chunk: Chunk) -> np.ndarray:
    """Byte positions in the chunk at which pieces begin."""
    lead = (chunk.data & 0xC0) != 0x80
    place = np.flatnonzero(lead)  # byte position of each character
    codes = np.frombuffer(chunk.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    if not len(codes):
        return place
    kind = _classes()[codes]
    begins = np.zeros(len(codes) + 1, bool)  # of documents
    begins[np.searchsorted(place, chunk.offsets)] = True
    white = kind == _WHITE
    change = np.ones(len(codes), bool)
    change[1:] = kind[1:] != kind[:-1]
    before = np.zeros(len(codes), np.uint32)
    before[1:] = codes[:-1]
    before[begins[:-1]] = 0
    solid_next = np.zeros(len(codes), bool)
    solid_next[:-1] = ~white[1:]
    solid_next &= ~begins[1:]
    # The last blank before a word opens a piece; the word then only goes on with it.
    start = np.where(white, change | solid_next, change & (before != 0x20))
    start |= begins[:-1]
    quotes = np.flatnonzero((codes == ord("'")) & start)
    for ending in CONTRACTIONS:
        at = quotes[quotes + len(ending) < len(codes)]
        for k, letter in enumerate(ending, 1):
            at = at[(codes[at + k] == ord(letter)) & ~begins[at + k]]
        start[at + 1] = False
        after = at + 1 + len(ending)
        start[after[after < len(codes)]] = True
    return place[start]


class PieceCache:
    """Encodes texts piece by piece and remembers the ids of pieces.

    ``encode`` takes distinct pieces and returns the ids of each as little-endian
    unsigned 32-bit integers.  The cache starts anew when it holds ``limit`` pieces.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]], limit: int = 1_000_000):
        self._encode, self._limit, self._known = encode, limit, {}

    def ids(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (and the last end).

        The chunk must keep its texts' case.
        """
        starts = piece_starts(chunk)
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(len(chunk.offsets), np.int64)
        ends = np.append(starts[1:], len(chunk.data))
        coded = pa.array(chunk.spans(starts, ends)).dictionary_encode()
        keys, which = coded.dictionary.to_numpy().tolist(), coded.indices.to_numpy()
        first = np.zeros(len(keys), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        if len(self._known) + len(keys) > self._limit:
            self._known.clear()
        new = [k for k, key in enumerate(keys) if key not in self._known]
        if new:
            data, at = chunk.data.tobytes(), first[new]
            pieces = [data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            self._known.update(zip([keys[k] for k in new], self._encode(pieces)))
        found = list(map(self._known.__getitem__, keys))
        flat = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) >> 2
        source, size = (np.cumsum(sizes) - sizes)[which], sizes[which]
        stops = np.concatenate([[0], np.cumsum(size)])
        ids = flat[np.repeat(source - stops[:-1], size) + np.arange(stops[-1])]
        return ids, stops[np.searchsorted(starts, chunk.offsets)]
