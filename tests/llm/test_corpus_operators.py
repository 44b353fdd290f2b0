"""Corpus operators against brute force and round trips, on rows made up for the tests."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from courtline.llm import (byte_bpe, edits, fingerprints, interpolation, neighbours, ngram_join, packing, quality,
                           suffix_dedup, toxicity)
from courtline.llm.suffix_arrays import common_prefixes, suffix_arrays
from courtline.llm.words import text_chunks

RNG = np.random.default_rng(5)
WORDS = [f"wort{k}é" if k % 7 == 0 else f"word{k}" for k in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


PASSAGE, LONG = prose(60), prose(3000)
# Made-up rows: copies, near copies, a shared passage, short, blank, empty and null texts, a repeated row.
TEXTS = [prose(120), LONG, LONG, LONG.replace("word5 ", "changed ", 1), f"{prose(80)} {PASSAGE} {prose(70)}", f"{prose(30)} {PASSAGE}", "It's  two\n\n words'll ", "x", "", None, " \t ", "aaaaaaaa" * 30]
ROWS = [(k, text, "lang", 1.5) for k, text in enumerate(TEXTS)] + [(7, "x", "lang", 1.5), (None, "no key", None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    # Columns with names that operators use themselves.
    return spark.createDataFrame(ROWS, "doc_id long, text string, score string, counts double").repartition(3)


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_bpe_ids_and_round_trip(spark, documents, ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_bpe.ByteBpe(ranks).ranks, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(documents, ranks), ranks).collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        assert row["ids"] == own.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()


def test_bpe_coder_holds_only_what_it_uses(ranks):
    def tables(coder):
        return {name for name, in coder._db.sql("SELECT table_name FROM duckdb_tables()").fetchall()}

    encoder, decoder = byte_bpe.ByteBpe(ranks), byte_bpe.ByteBpe(ranks)
    chunk = next(text_chunks([pa.RecordBatch.from_pydict({"text": ["unbelievably odd wörter"]})], fold_case=False))
    ids, bounds = encoder.encode(chunk)
    assert decoder.decode(ids, bounds) == ["unbelievably odd wörter".encode()]
    assert "vocabulary" not in tables(encoder) and "merges" not in tables(decoder)


def test_packing_is_whole_and_tight(spark, documents):
    tokenizer = packing.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_pieces(packing.cut_documents(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), tokenizer)).toPandas()
    assert set(rows.doc_id) == set(range(len(TEXTS))) and rows.length.between(1, 1024).all()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == list(own.length.cumsum() - own.length) and own.length.sum() <= 1024
    for _, own in rows.sort_values("piece").groupby("doc_id"):
        assert list(own.start) == list(own.length.cumsum() - own.length)
    lengths = RNG.integers(1, 700, 500)
    number, _, count = packing.fill_sequences(lengths, 1024)
    assert np.bincount(number, lengths).max() <= 1024 and count <= lengths.sum() / 1024 * 1.03 + 1


def test_similar_documents_match_brute_force(documents):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets, group = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for a in range(len(TEXTS)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    for row in ngram_join.join_similar(documents).where("doc_id IS NOT NULL").collect():
        assert (row["n_grams"], row["component"]) == (len(sets[row["doc_id"]]), group[row["doc_id"]])


def test_corpus_keeps_one_of_texts_four_fifths_alike(spark):
    # Made-up pair that differs in six words: 90 of 110 five-word runs are shared, 92 of 110 four-word runs.
    words = [f"w{k}" for k in range(104)]
    other = words[:49] + [f"x{k}" for k in range(6)] + words[55:]
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_one_of_similar(spark, table, "").collect()] == [1]


def test_repeated_bytes_match_brute_force(documents):
    data, first = [(t or "").encode() for t in TEXTS], {}
    for k, text in enumerate(data):
        for i in range(len(text) - 49):
            first.setdefault(text[i:i + 50], k)
    for row in suffix_dedup.remove_repeats(documents).where("doc_id IS NOT NULL").collect():
        text = data[row["doc_id"]]
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < row["doc_id"]:
                gone[i:i + 50] = b"\1" * 50
        assert bytes(row["kept"]) == bytes(b for b, g in zip(text, gone) if not g)
        assert row["n_removed"] == sum(gone) and row["score"] == "lang"


def test_suffix_arrays_match_sorting():
    for _ in range(30):
        letters = RNG.integers(2, 4, (int(RNG.integers(2, 40)), 3))
        letters[-1] = 0
        arrays = suffix_arrays(letters)
        shared = common_prefixes(letters, arrays)
        for c in range(3):
            text, order = letters[:, c].tolist(), (arrays[:, c] // 3).tolist()
            assert order == sorted(range(len(text)), key=lambda i: text[i:])
            assert all(text[a:a + n] == text[b:b + n] and text[a + n] != text[b + n] for a, b in zip(order, order[1:]) for n in [shared[b, c]])


def test_neighbours_match_brute_force(spark):
    vectors = np.round(RNG.normal(size=(300, 8)), 1).astype(np.float32)
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [1.0, None] + [1.0] * 6)]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(rows.where("vec_id % 50 = 0"), rows, 5).orderBy("query_id", "rank").collect()
    exact = vectors.astype(float)
    for q in range(0, 300, 50):
        near = sorted((float(np.sqrt(((exact[q] - v) ** 2).sum())), k) for k, v in enumerate(exact) if k != q)[:5]
        assert [r["vec_id"] for r in found if r["query_id"] == q] == [k for _, k in near]


def test_fingerprints_tell_copies_from_others(documents):
    prints = {r["doc_id"]: bytes.fromhex(r["fingerprint"]) for r in fingerprints.add_fingerprints(documents).collect()}
    assert prints[1] == prints[2] and fingerprints.likeness(prints[1], prints[3]) > 0.9 > 0.3 > fingerprints.likeness(prints[0], prints[1])
    rows = edits.compare_with_edits(documents).collect()
    assert len(rows) == len(ROWS) and all(0 <= r["near_edited"] <= 1 for r in rows)


def test_language_model_prefers_seen_pairs(documents):
    rows = {r["doc_id"]: r for r in interpolation.score_texts(documents, F.col("doc_id") != 2).collect()}
    assert rows[9]["n_tokens"] == rows[8]["n_tokens"] == 1
    assert rows[2]["n_known"] == rows[2]["n_tokens"] and 0 > rows[2]["score"] > rows[2]["base_score"]


def test_classifiers_on_held_out_texts(spark):
    # Made-up classes: rude words, some disguised, and texts of one repeated word.
    rude, rows = ["grobian", "gr0bian", "Lumpenkerl"], []
    for k in range(400):
        toxic, good = k % 4 == 0, k % 3 != 0
        words = prose(60).split() if good else ["spam", "buy"] * 30
        rows.append((k, " ".join(words + ([rude[k % 3]] * 3 if toxic else [])), int(good), int(toxic)))
    table = spark.createDataFrame(rows + [(1000, None, None, None), (1001, "", None, None)], "doc_id long, text string, quality int, toxic int")
    labels = table.where("doc_id % 5 <> 0")
    scores = toxicity.score_toxicity(quality.score_quality(table, quality.fit_quality(table, labels), "good"), toxicity.fit_toxicity(table, labels), "rude").collect()
    for row in scores:
        assert 0 <= row["good"] <= 1 and 0 <= row["rude"] <= 1
        if row["doc_id"] < 1000 and row["doc_id"] % 5 == 0:
            assert (row["good"] > 0.5, row["rude"] > 0.5) == (row["quality"] == 1, row["toxic"] == 1)
