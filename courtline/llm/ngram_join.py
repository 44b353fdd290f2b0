"""Similarity join of documents by their word n-grams.

Documents and n-grams form a sparse 0/1 matrix, and the product with its transpose
holds the sizes of all overlaps.  Three bounds keep nearly all of it from being
computed:

* a document links only if enough of its n-grams occur elsewhere at all;
* two linked documents share one of their few rarest n-grams, and their sizes differ
  little, so only columns of rare n-grams, split by size, bring documents together;
* the first document of such a column is compared with all others.  Others are
  compared with each other only if they are still in different groups and their
  overlaps with the first document allow a link.

The result has every document's group; copies and groups of near copies cost one
comparison each, not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.tally import distinct_keys, document_blocks, tally, use_counts
from courtline.llm.words import Chunk, scramble, sums_by_document
from courtline.session import materialize


def _sets(chunk: Chunk, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct n-gram hashes in rising order, and where each document's begin."""
    grams, bounds = chunk.shingles(words)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one, other = ([np.frombuffer(x, np.uint64) for x in batch.column(k).to_pylist()] for k in (2, 3))
        common = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(one, other)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(common, pa.int64()), pa.array([len(a) + len(b) - c for a, b, c in zip(one, other, common)], pa.int64())], ["a", "b", "common", "all"])


def join_similar(documents: DataFrame, words: int = 4, percent: int = 85, key: str = "doc_id") -> DataFrame:
    """``(key, n_grams, component)`` per document.

    Documents link when their sets of ``words``-grams have at least ``percent`` % of
    their union in common; ``component`` is the smallest key reachable by links.
    A shorter text is one n-gram as a whole; null, empty and blank texts have none and
    link with nothing.
    """
    blocks = document_blocks(documents, key)

    def keys(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        return distinct_keys(_sets(chunk, words)[0])

    def candidates(chunk: Chunk, counts: np.ndarray) -> pa.Table:
        grams, bounds = _sets(chunk, words)
        size = np.diff(bounds)
        own, _ = distinct_keys(grams)
        spread = counts[np.searchsorted(own, grams >> np.uint64(16))].astype(np.int64)
        marks = sums_by_document(scramble(grams), bounds) + size.astype(np.uint64)
        likely = (size > 0) & (100 * sums_by_document((spread > 1).astype(np.int64), bounds) >= percent * size)
        sets, rare, seen = [None] * len(size), [None] * len(size), set()
        for d in np.flatnonzero(likely).tolist():
            if marks[d] in seen:
                continue  # an earlier copy in this block stands for it
            seen.add(marks[d])
            mine, often = grams[bounds[d]:bounds[d + 1]], spread[bounds[d]:bounds[d + 1]]
            first = np.lexsort((mine, often))[:len(mine) - -(-percent * len(mine) // 100) + 1]
            sets[d], rare[d] = mine.tobytes(), mine[first[often[first] > 1]].view(np.int64)
        return pa.table({
            key: chunk.column(key), "n_grams": pa.array(size.astype(np.int64)), "mark": pa.array(marks.view(np.int64), mask=~likely),
            "grams": pa.array(sets, pa.binary()), "rare": pa.array(rare, pa.list_(pa.int64()))})

    kind = documents.schema[key].dataType.simpleString()
    rows = materialize(use_counts(blocks, [tally(blocks, keys)], candidates, f"`{key}` {kind}, n_grams long, mark long, grams binary, rare array<long>"))
    # One row for each different set from here on.
    classes = materialize(rows.where("grams IS NOT NULL").groupBy("mark").agg(F.first("n_grams").alias("size"), F.first("grams").alias("grams"), F.first("rare").alias("rare")))
    groups = connected_components(_links(classes, percent))
    firsts = rows.where("mark IS NOT NULL").groupBy("mark").agg(F.min(key).alias("first"))
    firsts = firsts.join(groups.withColumnRenamed("node", "mark"), "mark", "left").withColumn("component", F.coalesce("component", "mark"))
    smallest = firsts.groupBy("component").agg(F.min("first").alias("smallest"))
    found = firsts.join(smallest, "component").select("mark", "smallest")
    return rows.select(key, "n_grams", "mark").join(found, "mark", "left").select(key, "n_grams", F.coalesce("smallest", key).alias("component"))


def _links(classes: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between sets that connect all linked ones."""
    # Sizes of linked sets differ by less than one band, so they meet in a band or its neighbour.
    band = F.floor(F.log("size") / math.log(100 / percent))
    columns = materialize(classes.select("mark", "size", F.explode("rare").alias("gram"), band.alias("band"))
                          .select("mark", "size", "gram", F.explode(F.array("band", F.col("band") + 1)).alias("band")))
    sets = classes.select("mark", "grams")
    enough = 100 * F.col("common") >= percent * F.col("all")

    def compared(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "other"), "b").select("a", "b", "one", "other")
        return materialize(both.mapInArrow(_similarities, "a long, b long, common long, all long"))

    heads = columns.groupBy("gram", "band").agg(F.min("mark").alias("head"), F.max("mark").alias("last")).where("head < last").drop("last")
    columns = materialize(columns.join(heads, ["gram", "band"]))
    first = compared(columns.where("head <> mark").select(F.col("head").alias("a"), F.col("mark").alias("b")).distinct())
    links = first.where(enough).select("a", "b")
    groups = connected_components(links)
    # What is left: sets that met the same head, in different groups, with distances to it as alike as a link needs.
    near = first.select(F.col("a").alias("head"), F.col("b").alias("mark"), (F.col("common") / F.col("all")).alias("near"))
    labelled = (columns.join(groups.withColumnRenamed("node", "mark"), "mark", "left").join(near, ["head", "mark"], "left")
                .select("head", "mark", "size", F.coalesce("component", "mark").alias("component"), F.coalesce("near", F.lit(1.0)).alias("near")).distinct())
    mixed = labelled.groupBy("head").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("head")
    labelled = materialize(labelled.join(mixed, "head").where("near < 1"))
    a, b = labelled.alias("a"), labelled.alias("b")
    rest = a.join(b, (F.col("a.head") == F.col("b.head")) & (F.col("a.mark") < F.col("b.mark"))
                  & (F.col("a.component") != F.col("b.component")) & (100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
                  & (100 * F.abs(F.col("a.near") - F.col("b.near")) <= 100 - percent + 1e-6))
    second = compared(rest.select(F.col("a.mark").alias("a"), F.col("b.mark").alias("b")).distinct())
    return links.union(second.where(enough).select("a", "b"))
