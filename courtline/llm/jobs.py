"""Corpus jobs over a data folder: ``job(spark, data_dir)`` applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import (byte_bpe, clustering, edits, interpolation, neighbours, ngram_join, packing, passages, piece_bpe, quality,
                           suffix_dedup, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A stable part number of each key, from the checksum of its decimal form."""
    return F.crc32(F.col(key).cast("string")) % folds


def near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has in nearly the same words."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes decoded from them."""
    ranks = byte_bpe.read_ranks(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks, packed="packed")
    decoded = byte_bpe.decode_ids(encoded.select("doc_id", "ids", F.sha2("packed", 256).alias("ids_sha256")), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside fold 2 of 4."""
    documents, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    model = quality.fit_quality(documents, labels.where(_fold("doc_id", 4) != 2))
    return _scored(quality.score_quality(documents, model), _fold("doc_id", 4) == 2)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to at least 85 %."""
    found = ngram_join.join_similar(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from those outside fold 2 of 7."""
    held_out = _fold("doc_id", 7) == 2
    scores = interpolation.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def earlier_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without runs of 50 bytes that an earlier one has."""
    kept = suffix_dedup.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of its edited text and of the next document."""
    return edits.compare_with_edits(_table(spark, data_dir, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document stands in training sequences of 1024 tokens."""
    tokenizer = packing.read_tokenizer(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return packing.pack_pieces(packing.cut_documents(_table(spark, data_dir, "documents"), tokenizer).drop("ids"))


def text_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 1 of 3."""
    documents, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(_fold("doc_id", 3) != 1))
    return _scored(toxicity.score_toxicity(documents, model), _fold("doc_id", 3) == 1)


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = byte_bpe.read_ranks(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    rows = piece_bpe.decode_ids(piece_bpe.encode_texts(documents, model).select("doc_id", "ids"), model)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all vectors of 64 finite components, in steps of 1/1024, after ten rounds."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = _table(spark, data_dir, "embeddings").where((F.size("embedding") == 64) & finite).select(
        "vec_id", whole.alias("vector"), F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256).alias("start"))
    found = clustering.cluster(vectors, 8, 10, "start")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
