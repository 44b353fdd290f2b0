"""Pipeline stages with odd columns, and language-model counts against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from courtline.llm import jobs
from courtline.llm.tally import expand_counts, squeeze_counts

PICK = random.Random(11)
WORDS = [f"word{k}" for k in range(300)]
CLASHING = "doc_id long, text string, _rank long, n_bytes string, kept int, toxic string, good string, others int, _toxic double, n_chars int"


def _prose(n: int) -> str:
    return " ".join(PICK.choices(WORDS, weights=range(300, 0, -1), k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    shared = _prose(70)
    texts = [_prose(80) + (" grobian lumpenkerl grobian" if k % 3 == 0 else "") if k % 4 else "buy spam " * 40 for k in range(240)]
    texts += [f"{_prose(60)} {shared} {_prose(60)}", f"{_prose(60)} {shared} {_prose(60)}", None, "", "x", " \t"]
    rows = [(k, t, 1, "b", 2, "t", "g", 3, 0.5, len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, CLASHING).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k % 4 != 0), int(k % 3 == 0 and k % 4 != 0)) for k in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r["doc_id"]: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        for row in left.collect():
            old = before[row["doc_id"]]
            assert tuple(row)[2:9] == tuple(old)[2:9] and row["n_chars"] == len(row["text"] or "")
            assert name == "repeated passages" or row["text"] == old["text"]
    cut = {r["doc_id"]: r["text"] for r in left.collect()}
    assert len(cut) == len(before) and len(cut[241]) < len(before[241]["text"]) - 300 and cut[240] == before[240]["text"]


@pytest.mark.parametrize("number", range(5))
def test_stages_take_empty_tables(spark, folder, number):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    name, stage = corpus_pipeline.STAGES[number]
    if name in ("toxicity", "quality"):
        pytest.skip("a classifier needs labelled texts")
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_base_scores_match_brute_force(spark, folder):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokens = {k: re.findall(r"[^\x20\x09-\x0D]+", t.lower()) + [None] for k, t in texts.items()}
    counts = Counter(w for k, own in tokens.items() if crc32(str(k).encode()) % 7 != 2 for w in own)
    total = sum(counts.values())
    rows = jobs.text_probability(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 7 == 2)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert math.isfinite(row["score"]) and row["score"] <= 0


def test_counts_beyond_32_bits():
    parts = [np.array([1, 7], np.uint64), np.array([1 << 40, 2], np.uint64), np.zeros(0, np.uint64)]
    assert expand_counts([squeeze_counts(p) for p in parts]).tolist() == [1, 7, 1 << 40, 2]
