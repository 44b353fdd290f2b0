"""Fingerprints compared between documents, their edited texts and their neighbours.

This measures how well fingerprints hold up: each document is compared with its own
text after the last third was overwritten by the start of the next document, and
with that next document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.fingerprints import RUN_BYTES, fingerprints, likeness
from courtline.llm.words import text_chunks

_LAST = -(1 << 63)


def in_order(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(_part, _guest, key, text)`` by descending key, each part followed by the row that comes after it.

    Tasks hold whole parts in order.  The extra row at a part's end (``_guest``) is the
    first of the next part, or of all rows after the last, so every row's successor
    stands right behind it.  Null keys come last; rows of equal keys go by their text.
    """
    rows = documents.select(key, F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col(key), F.lit(_LAST)).alias("_key"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.agg(F.percentile_approx("_key", [k / parts for k in range(1, parts)] or [0.5], 1000)).first()[0]
    bounds = np.unique(np.array(bounds or [], np.int64))
    part = F.pandas_udf(lambda k: pd.Series(len(bounds) - np.searchsorted(bounds, k.to_numpy())), "long")
    rows = rows.withColumn("_part", part("_key"))
    firsts = {r["_part"]: r["first"] for r in rows.groupBy("_part").agg(F.max("_key").alias("first")).collect()}  # one row a part
    order = sorted(firsts)
    if not order:
        return rows.select("_part", F.lit(False).alias("_guest"), key, "text")
    heads = documents.sparkSession.createDataFrame([(order[i - 1], p, firsts[p]) for i, p in enumerate(order)], "_before long, _part long, _key long")
    guests = rows.join(F.broadcast(heads), ["_part", "_key"]).groupBy("_before").agg(F.max(F.struct("text", key)).alias("row"))
    both = rows.select("_part", F.lit(False).alias("_guest"), key, "text", "_key").union(
        guests.select(F.col("_before").alias("_part"), F.lit(True), f"row.{key}", "row.text", F.lit(_LAST)))
    return both.repartition("_part").sortWithinPartitions("_part", "_guest", F.desc("_key"), F.desc("text")).drop("_key")


def compare_with_edits(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document its length, fingerprint and likeness to its edited text and to the next document.

    The edited text has its last third (rounded down, in code points) replaced by as
    many code points from the start of the next document, by descending key; the last
    document is followed by the first.  Null texts count as empty.
    """
    schema = documents.select(key).schema.add("n_chars", "long").add("edited_sha256", "string").add("fingerprint", "string")
    schema = schema.add("edited_fingerprint", "string").add("near_edited", "double").add("near_next", "double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for chunk in text_chunks(batches, limit=RUN_BYTES, fold_case=False):
            rows = list(zip(*(chunk.column(c).to_pylist() for c in ("_guest", key, "text")), fingerprints(chunk)))
            rows = [last, *rows] if last else rows
            last = rows[-1]
            pairs = [(one, following) for one, following in zip(rows, rows[1:]) if not one[0]]
            edited = [one[2][:len(one[2]) - len(one[2]) // 3] + following[2][:len(one[2]) // 3] for one, following in pairs]
            changed = (x for part in text_chunks([pa.record_batch({"text": pa.array(edited, pa.string())})], limit=RUN_BYTES, fold_case=False) for x in fingerprints(part))
            out = [(one[1], len(one[2]), hashlib.sha256(text.encode()).hexdigest(), one[3].hex(), new.hex(), likeness(one[3], new), likeness(one[3], following[3]))
                   for (one, following), text, new in zip(pairs, edited, changed)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), (
                    chunk.batch.schema.field(key).type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()))], schema.names)

    return in_order(documents, key).mapInArrow(compare, schema)
