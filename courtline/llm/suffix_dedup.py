"""Removal of passages that an earlier document has, by sharded suffix arrays.

Every run of ``length`` bytes is known by its anchor, the smallest hash of the short
byte grams in it.  Equal runs have equal anchors, and neighbouring runs mostly have
the same one, so a text falls into segments of one anchor each.  Segments whose anchor
occurs only once in all documents cannot repeat and stay where they are.  The others
go to the shard of their anchor, where suffix arrays with their common prefixes
tell the smallest document of each repeated run.

A block of documents sends equal segments once.  An anchor that occurs very often
(a common line with ever different surroundings) is taken apart into single runs,
so no shard has to hold what surrounds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.llm.suffix_arrays import common_prefixes, suffix_arrays
from courtline.llm.tally import distinct_keys, document_blocks, expand, expand_counts, open_block, squeeze, tally
from courtline.llm.words import Chunk
from courtline.session import materialize

LENGTH = 50
GRAM = 24
#: Runs in one segment at most, and different segments from which an anchor's runs go their own ways.
RUNS_PER_SEGMENT, FREQUENT = 64, 2000
#: Letters in one column of suffix arrays that are built side by side.
HEIGHT = 2000
#: Bytes of segments that a task sorts at once.
BYTES_AT_ONCE = 6 << 20
_NONE = np.int64((1 << 63) - 1)


class Segments:
    """The segments of a chunk: anchor, first byte, number of runs and document of each."""

    def __init__(self, chunk: Chunk, length: int):
        self.chunk, self.length = chunk, length
        size, bounds = len(chunk.data), chunk.offsets
        if size < length:
            self.runs = self.start = self.owner = np.zeros(0, np.int64)
            self.anchor = self.text = np.zeros(0, np.uint64)
            return
        least = chunk.spans(np.arange(size - GRAM + 1), np.arange(GRAM, size + 1))
        span, width = 1, length - GRAM + 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        runs = size - length + 1
        least = np.minimum(least[:runs], least[width - span:][:runs])
        first = np.empty(runs + 1, bool)
        first[0] = first[runs] = True
        np.not_equal(least[1:], least[:-1], out=first[1:runs])
        for edge in (bounds, bounds[1:] - length + 1):  # runs of the next text; runs that would reach into it
            first[edge[(edge >= 0) & (edge < runs)]] = True
        start = np.flatnonzero(first)
        count = np.diff(start)
        parts = -(-count // RUNS_PER_SEGMENT)
        step = RUNS_PER_SEGMENT * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        self.start = np.repeat(start[:-1], parts) + step
        self.runs = np.minimum(np.repeat(count, parts) - step, RUNS_PER_SEGMENT)
        self.owner = np.searchsorted(bounds, self.start, "right") - 1
        self.anchor = least[self.start]
        self.text = self._texts()
        self._keep(self.start + length <= bounds[self.owner + 1])

    def _texts(self) -> np.ndarray:
        return self.chunk.spans(self.start, self.start + self.runs + self.length - 1) + self.runs.astype(np.uint64)

    def _keep(self, which: np.ndarray) -> None:
        for name in ("start", "runs", "owner", "anchor", "text"):
            setattr(self, name, getattr(self, name)[which])

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The anchors and how many different segments each has."""
        return distinct_keys(self.anchor[np.unique(self.text, return_index=True)[1]])

    def chosen(self, counts: np.ndarray) -> None:
        """Keep segments that can repeat, and take those of very frequent anchors apart."""
        own = np.unique(self.anchor >> np.uint64(16))
        often = counts[np.searchsorted(own, self.anchor >> np.uint64(16))]
        _, which, times = np.unique(self.text, return_inverse=True, return_counts=True)
        shared = (often > 1) | (times[which] > 1)
        self._keep(shared)
        often = often[shared] > FREQUENT
        if often.any():
            parts = np.where(often, self.runs, 1)
            alone = np.repeat(often, parts)
            self._keep(np.repeat(np.arange(len(parts)), parts))
            self.start = self.start + np.arange(len(alone)) - np.repeat(np.cumsum(parts) - parts, parts)
            self.runs = np.where(alone, 1, self.runs)
            self.text = self._texts()
            self.anchor = np.where(alone, self.text, self.anchor)

    def distinct(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One segment of each text, the smallest document rank that has it, and each segment's number among these."""
        texts, first, which = np.unique(self.text, return_index=True, return_inverse=True)
        least = np.full(len(texts), _NONE)
        np.minimum.at(least, which, rank[self.owner])
        return first, least, which


def _ranks(chunk: Chunk) -> np.ndarray:
    return chunk.column("_rank").to_numpy()


def _smallest(texts: list[bytes], keys: np.ndarray, ranks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest rank of every run of the given distinct segments, and where each segment's runs begin.

    Segments of one key stand next to each other; runs repeat only within a key.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    runs = np.concatenate([[0], np.cumsum(sizes - length + 1)])
    least = np.repeat(ranks, np.diff(runs))
    edge = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    members = np.diff(edge, append=len(keys))
    weight = np.add.reduceat(sizes + 1, edge)
    # A key of very many segments would make every column as long; its runs are compared by their hashes.
    for which, settle in (((members > 1) & (weight < HEIGHT), _sort_together), ((members > 1) & (weight >= HEIGHT), _match_hashes)):
        if which.any():
            settle(texts, np.flatnonzero(np.repeat(which, members)), members[which], ranks, runs, length, least)
    return least, runs


def _sort_together(texts: list[bytes], many: np.ndarray, members: np.ndarray, ranks: np.ndarray, runs: np.ndarray, length: int, least: np.ndarray) -> None:
    """Put the smallest ranks of the runs of segments ``many`` into ``least``."""
    sizes = np.fromiter((len(texts[k]) for k in many), np.int64, len(many))
    weight = np.add.reduceat(sizes + 1, np.cumsum(members) - members)
    # Whole keys go one above the other into columns of one height.
    height = min(HEIGHT, max(int(weight.max()), int(weight.sum()) // 1000)) + 1
    columns, used, column = 0, 0, []
    for w in weight.tolist():
        if used + w >= height:
            columns, used = columns + 1, 0
        column.append(columns)
        used += w
    columns += 1
    column = np.repeat(column, members)
    top = np.cumsum(sizes + 1) - sizes - 1
    head = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
    top -= np.repeat(top[head], np.diff(head, append=len(column)))
    letters = np.ones((height, columns), np.int32)
    letters[-1] = 0
    data = np.frombuffer(b"".join([texts[k] for k in many]), np.uint8)
    inner = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row, col = np.repeat(top, sizes) + inner, np.repeat(column, sizes)
    letters[row, col] = data.astype(np.int32) + 2
    owner = np.full((height, columns), _NONE)
    owner[row, col] = np.repeat(ranks[many], sizes)
    arrays = suffix_arrays(letters)
    order = arrays.T.ravel()
    new = common_prefixes(letters, arrays).ravel()[order] < length
    new[::height] = True
    group = np.flatnonzero(new)
    found = np.empty(height * columns, np.int64)
    found[order] = np.repeat(np.minimum.reduceat(owner.ravel()[order], group), np.diff(group, append=len(order)))
    whole = inner <= np.repeat(sizes - length, sizes)  # a run starts here
    target = np.repeat(runs[:-1][many], sizes) + inner
    least[target[whole]] = found[(row * columns + col)[whole]]


def _match_hashes(texts: list[bytes], many: np.ndarray, members: np.ndarray, ranks: np.ndarray, runs: np.ndarray, length: int, least: np.ndarray) -> None:
    """As :func:`_sort_together`, for keys with more segments than fit a column."""
    sizes = np.fromiter((len(texts[k]) for k in many), np.int64, len(many))
    top = np.cumsum(sizes) - sizes
    count = sizes - length + 1
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(top, count) + step
    data = np.frombuffer(b"".join([texts[k] for k in many]), np.uint8)
    _, which = np.unique(Chunk(None, data, None, fold_case=False).spans(start, start + length), return_inverse=True)
    best = np.full(int(which.max()) + 1, _NONE)
    np.minimum.at(best, which, np.repeat(ranks[many], count))
    least[np.repeat(runs[:-1][many], count) + step] = best[which]


def _shard(length: int):
    def answers(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        keys, ranks = rows["anchor"].to_numpy(), rows["rank"].to_numpy()
        coded = rows["text"].combine_chunks().dictionary_encode()  # equal texts have equal anchors
        which = coded.indices.to_numpy()
        best = np.full(len(coded.dictionary), _NONE)
        np.minimum.at(best, which, ranks)
        first = np.zeros(len(best), np.int64)
        first[which] = np.arange(len(which))
        order = np.argsort(keys[first], kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        texts = coded.dictionary.to_pylist()
        least, runs = _smallest([texts[k] for k in order], keys[first][order], best[order], length)
        # A block hears of the runs that have a smaller document than it knows itself.
        at = place[which]
        count = runs[at + 1] - runs[at]
        start = np.cumsum(count) - count
        step = np.arange(count.sum()) - np.repeat(start, count)
        value = least[np.repeat(runs[at], count) + step]
        row = np.repeat(np.arange(len(at)), count)
        news = value < ranks[row]
        row, step, value = row[news], step[news], value[news]
        block = rows["block"].to_numpy()[row]
        order = np.argsort(block, kind="stable")
        triples = np.stack([rows["segment"].to_numpy()[row], step, value], 1)[order].astype("<i8")
        edge = np.flatnonzero(np.append(True, block[order][1:] != block[order][:-1])) if len(order) else order
        yield pa.RecordBatch.from_arrays([pa.array(block[order][edge]), pa.array([squeeze(np.ascontiguousarray(part.T).tobytes()) for part in np.split(triples, edge[1:])] if len(edge) else [], pa.binary())], ["block", "news"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:  # in the order of anchors
            if batch.num_rows and held and sum(b.nbytes for b in held) > BYTES_AT_ONCE:
                anchors = batch.column(0).to_numpy()
                cut = int(np.searchsorted(anchors, held[-1].column(0)[-1].as_py(), "right"))
                held.append(batch.slice(0, cut))
                if cut < len(anchors):
                    yield from answers(held)
                    held = [batch.slice(cut)]
            elif batch.num_rows:
                held.append(batch)
        if held:
            yield from answers(held)

    return run


def remove_repeats(documents: DataFrame, length: int = LENGTH, key: str = "doc_id") -> DataFrame:
    """Every document without what an earlier one has.

    A byte goes if a run of ``length`` bytes over it also starts in a document with a
    smaller key.  Runs are judged on the texts as they came, never cross documents,
    and may overlap.  Instead of ``text`` there is ``kept``, the bytes that are left,
    with the numbers ``n_bytes``, ``n_removed`` and ``n_spans`` (removed stretches);
    all other columns stay, but for those already called so.  Null texts are empty; a
    null key comes after all others, and rows with equal keys keep what they share.
    """
    others = [c for c in documents.columns if c not in ("text", "kept", "n_bytes", "n_removed", "n_spans", "_rank")]
    blocks = document_blocks(documents.withColumn("_rank", F.coalesce(F.col(key).cast("long"), F.lit(int(_NONE)))), *others, "_rank")
    schema = documents.select(*others).schema.add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")

    def anchors(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        return Segments(chunk, length).anchors()

    def send(chunk: Chunk, counts: np.ndarray) -> pa.Table:
        own = Segments(chunk, length)
        own.chosen(counts)
        first, least, _ = own.distinct(_ranks(chunk))
        data, a = chunk.data.tobytes(), own.start[first]
        texts = [data[i:j] for i, j in zip(a.tolist(), (a + own.runs[first] + length - 1).tolist())]
        return pa.table({"anchor": own.anchor[first].view(np.int64), "segment": np.arange(len(first), dtype=np.int64), "rank": least, "text": pa.array(texts, pa.binary())})

    def cut(chunk: Chunk, counts: np.ndarray, news: list[bytes]) -> pa.Table:
        own, ranks = Segments(chunk, length), _ranks(chunk)
        own.chosen(counts)
        first, least, which = own.distinct(ranks)
        runs = own.runs[first]
        base = np.cumsum(runs) - runs
        smallest = np.repeat(least, runs)
        for part in news:
            segment, step, value = np.frombuffer(expand(part), "<i8").reshape(3, -1)
            smallest[base[segment] + step] = value
        step = np.arange(own.runs.sum()) - np.repeat(np.cumsum(own.runs) - own.runs, own.runs)
        earlier = smallest[np.repeat(base[which], own.runs) + step] < np.repeat(ranks[own.owner], own.runs)
        start = (np.repeat(own.start, own.runs) + step)[earlier]
        size = len(chunk.data)
        change = np.bincount(start, minlength=size + 1)[:size + 1] - np.bincount(start + length, minlength=size + 1)[:size + 1]
        gone = np.cumsum(change)[:size] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        bounds = chunk.offsets
        full = bounds[:-1][np.diff(bounds) > 0]
        opens[full] = gone[full]
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]) for x in (gone, opens))
        left, stops = chunk.data[~gone].tobytes(), np.cumsum(np.append(0, np.diff(bounds) - removed)).tolist()
        return pa.table({**{c: chunk.column(c) for c in others}, "kept": pa.array([left[a:b] for a, b in zip(stops, stops[1:])], pa.binary()),
                         "n_bytes": np.diff(bounds), "n_removed": removed.astype(np.int64), "n_spans": spans.astype(np.int64)})

    return _exchange(blocks, tally(blocks, anchors, fold_case=False), send, cut, length, schema)


def _exchange(blocks: DataFrame, counts: DataFrame, send, cut, length: int, schema: StructType) -> DataFrame:
    """Send segments to their shards and give each block its shards' news."""
    counts = materialize(counts.select("block", "slice", "counts"))

    def sent(left: pa.Table, right: pa.Table) -> pa.Table:
        found = send(open_block(left["documents"][0].as_py(), False), _joined(right))
        return found.append_column("block", pa.array([left["block"][0].as_py()] * len(found), pa.int64()))

    segments = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(sent, "anchor long, segment long, rank long, text binary, block long")
    news = segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_shard(length), "block long, news binary")
    both = counts.withColumn("news", F.lit(None).cast("binary")).unionByName(news, allowMissingColumns=True)

    def finished(left: pa.Table, right: pa.Table) -> pa.Table:
        own = right.filter(pc.is_null(right["news"]))
        return cut(open_block(left["documents"][0].as_py(), False), _joined(own), right["news"].drop_null().to_pylist())

    return blocks.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(finished, schema)


def _joined(replies: pa.Table) -> np.ndarray:
    """The counts of a block's keys, put together from its slices."""
    parts = sorted(zip(replies["slice"].to_pylist(), replies["counts"].to_pylist()))
    return expand_counts([c for _, c in parts])
