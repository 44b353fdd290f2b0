"""Prepare a text corpus for training: stages that run one after another over the documents.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")

The folder holds ``documents.parquet`` and ``labels.parquet``.  Each stage takes the documents that the
one before it left and writes its own to the shared folder; the last one returns where
each piece of every document stands in the training sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import ngram_join, packing, quality, suffix_dedup, toxicity
from courtline.session import shared_dir

#: Documents at least this likely to be toxic go, and those less likely than this to be of good quality.
TOXIC, GOOD = 0.7, 0.5


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _slim(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all else in one column, so that no name can clash with an operator's own."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))


def _restored(slim: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    return slim.select(*[changed.get(c, F.col("text") if c == "text" else F.col("others").getField(c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave documents that are less likely to be toxic than :data:`TOXIC`; null and empty texts stay."""
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), _labels(spark, data_dir))
    return _restored(toxicity.score_toxicity(_slim(docs), model, "toxic").where(F.col("toxic") < TOXIC), docs)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave documents that are at least :data:`GOOD` likely to be of good quality.

    Null and empty texts are judged like any other, by what the model learned of texts without words.
    """
    model = quality.fit_quality(docs.select("doc_id", "text"), _labels(spark, data_dir))
    return _restored(quality.score_quality(_slim(docs), model, "good").where(F.col("good") >= GOOD), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave the document with the smallest id of each group of similar ones; repeated rows count once."""
    groups = ngram_join.join_similar(docs.select("doc_id", "text"), words=5, percent=80)
    others = groups.where("component < doc_id").select("doc_id").distinct()
    repeated = groups.where("n_grams > 0").groupBy("doc_id").count().where("count > 1").select("doc_id")
    left = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    once = left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut what an earlier document has; characters of which only a part is left go with it.

    No document goes; a null text comes back empty.  ``n_chars``, if there is such a column, follows the text.
    """
    kept = suffix_dedup.remove_repeats(_slim(docs))
    whole = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") > 0, F.regexp_replace(F.make_valid_utf8(whole), "\N{REPLACEMENT CHARACTER}", "")).otherwise(whole)
    left = kept.withColumn("text", text)
    return _restored(left, docs, **({"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in sequences of 1024 tokens; null and empty texts are an end token alone."""
    tokenizer = packing.read_tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return packing.pack_pieces(packing.cut_documents(docs.select("doc_id", "text"), tokenizer).drop("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to what the one before it wrote."""
    folder = shared_dir(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
