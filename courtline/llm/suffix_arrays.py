"""Suffix arrays of many short texts at once, by induced sorting.

The texts stand side by side as the columns of one array, and each step of the
sequential algorithm is taken for all of them together.  Suffixes are classified as
smaller or larger than their successor; the leftmost smaller ones are sorted
by their substrings, recursively where these repeat; one pass over the sorted array
in each direction then puts every other suffix in its place.

A suffix is named by its cell, ``position * texts + text``.  Letters are small
integers: 0 ends every text and occurs nowhere else, 1 fills texts up before it.
"""

from __future__ import annotations

import numpy as np

from courtline.llm.words import scramble

_ODD = np.uint64(0x9E3779B97F4A7C15)


def suffix_arrays(letters: np.ndarray, size: int | None = None) -> np.ndarray:
    """The sorted suffixes of each column, as cells; ``size`` is the number of different letters."""
    length, texts = letters.shape
    size = size or int(letters.max()) + 1
    flat, cells = letters.ravel(), length * texts
    # Smaller than its successor: decided by the next letter that differs.
    rise = np.sign(np.diff(letters, axis=0, append=1)).astype(np.int8)
    place = np.where(rise != 0, np.arange(length)[:, None], length)
    place = np.minimum.accumulate(place[::-1])[::-1]
    smaller = np.take_along_axis(rise, np.minimum(place, length - 1), 0) > 0
    leftmost = smaller.copy()
    leftmost[1:] &= ~smaller[:-1]
    leftmost[0] = False
    # Whether a cell's predecessor is larger or smaller; the cell past the last one stands for an empty place.
    before = np.zeros((2, cells + 1), bool)
    before[0, texts:-1], before[1, texts:-1] = ~smaller[:-1].ravel(), smaller[:-1].ravel()

    bucket = (letters.astype(np.int32) * np.int32(texts) + np.arange(texts, dtype=np.int32)).ravel()
    stops = np.cumsum(np.bincount(bucket, minlength=size * texts).reshape(size, texts), axis=0, dtype=np.int32).ravel() * np.int32(texts)
    heads = np.concatenate([np.zeros(texts, np.int32), stops[:-texts]])

    def induce(ordered: np.ndarray) -> np.ndarray:
        """All suffixes, from leftmost ones that are grouped by bucket and in order there."""
        out = np.full(cells, cells, np.int32)
        own = bucket[ordered]
        last = np.flatnonzero(np.append(own[1:] != own[:-1], True))
        back = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(own))
        out[stops[own] - (back + 1) * texts + ordered % texts] = ordered
        table = out.reshape(length, texts)
        for kind, steps, free, move in ((0, range(length), heads.copy(), np.int32(texts)), (1, range(length - 1, -1, -1), stops - np.int32(texts), np.int32(-texts))):
            follows = before[kind]
            for row in steps:
                line = table[row]
                column = np.flatnonzero(follows[line])
                if len(column):
                    suffix = line[column] - np.int32(texts)
                    to = bucket[suffix]
                    at = free[to]
                    out[at + column] = suffix
                    free[to] = at + move
        return table

    chosen = np.flatnonzero(leftmost.ravel())
    first = induce(chosen[np.argsort(bucket[chosen], kind="stable")])
    # Name the substrings between leftmost smaller suffixes in their order.
    by_text = first.T.ravel()
    ordered = by_text[leftmost.ravel()[by_text]]
    in_place = chosen[np.argsort(chosen % texts, kind="stable")]
    per_text = np.bincount(chosen % texts, minlength=texts)
    until = np.append(in_place[1:], 0)
    ends = np.cumsum(per_text) - 1
    until[ends] = in_place[ends]
    power = np.full(length + 1, _ODD)
    power[0] = 1
    power = np.multiply.accumulate(power)
    sums = np.zeros((length + 1, texts), np.uint64)
    np.cumsum(scramble(letters.astype(np.uint64) + np.uint64(1)) * power[:length, None], axis=0, out=sums[1:])
    sums = sums.ravel()
    # Shifted to the end of the text, so that equal substrings have equal sums wherever they stand.
    marks = np.zeros(cells, np.uint64)
    marks[in_place] = scramble((sums[until + texts] - sums[in_place]) * power[length - in_place // texts]) + (until - in_place).astype(np.uint64)
    new = np.append(True, marks[ordered[1:]] != marks[ordered[:-1]])
    starts = np.cumsum(per_text) - per_text
    new[starts] = True
    if not new.all():
        number = np.cumsum(new)
        names = np.zeros(cells, np.int64)
        names[ordered] = number - np.repeat(number[starts], per_text) + 1  # the end mark has the first name
        longest = int(per_text.max())
        shorter = np.ones((longest, texts), np.int64)
        index = np.arange(len(in_place)) - np.repeat(starts, per_text)
        column = in_place % texts
        shorter[index, column] = names[in_place]
        shorter[per_text - 1, np.arange(texts)] = 1
        shorter[-1] = 0
        order = suffix_arrays(shorter, int(names.max()) + 1).T
        rank, text = order // texts, np.arange(texts)[:, None]
        real = rank < per_text[:, None] - 1
        real[:, 0] = True
        ordered = in_place[(starts[:, None] + np.minimum(rank, per_text[:, None] - 1))[real]]
    return induce(ordered)


def common_prefixes(letters: np.ndarray, arrays: np.ndarray) -> np.ndarray:
    """For each cell how many letters its suffix shares with the one before it in its suffix array.

    Where the letters before both suffixes are equal, the value is one less than
    that of the suffix one to the left; only the others are compared.
    """
    length, texts = letters.shape
    flat = letters.ravel()
    previous = np.full(length * texts, -1, np.int64)
    previous[arrays[1:].ravel()] = arrays[:-1].ravel()
    cells = np.arange(length * texts)
    alone = (previous < texts) | (cells < texts)
    alone[~alone] = flat[cells[~alone] - texts] != flat[previous[~alone] - texts]
    shared = np.zeros(length * texts, np.int64)
    open_ = np.flatnonzero(alone & (previous >= 0))
    other, step = previous[open_], 0
    while len(open_):
        same = flat[open_ + step] == flat[other + step]
        open_, other, step = open_[same], other[same], step + texts
        shared[open_] += 1
    rows = np.arange(length)[:, None]
    source = np.maximum.accumulate(np.where(alone.reshape(length, texts), rows, 0))
    return np.take_along_axis(shared.reshape(length, texts), source, 0) - (rows - source)
