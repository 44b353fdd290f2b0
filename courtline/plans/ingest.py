"""Box-score ingest: validate, collapse repeats, write a month-partitioned clean table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.validation import split_valid
from courtline.session import dataset_dir
from courtline.sources import store
from courtline.sources.tables import BOX_SCORE_COLUMNS, read_table


def _fingerprint(spark: SparkSession, path: str) -> int:
    """A version number made of the newest file's time and a hash of all files' names, sizes and times.

    The same input gives the same version, so a rerun (or a restart after a
    stop) finds the committed version and leaves it as it is.  Newer input
    gives a higher one.
    """
    fs, p = store.file_system(spark, path)
    items = sorted((s.getPath().toString(), s.getLen(), s.getModificationTime())
                   for s in fs.listStatus(p))
    return max(i[2] for i in items) * 1000 + int(hashlib.sha1(repr(items).encode()).hexdigest()[:8], 16) % 1000


def ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[str, str]:
    """Write clean and quarantine tables for the box scores; returns their paths."""
    out_dir = out_dir or dataset_dir(spark, data_dir, "ingest")
    source = f"{data_dir.rstrip('/')}/box_scores.parquet"
    version = _fingerprint(spark, source)
    clean_dir, bad_dir = f"{out_dir}/box_scores_clean", f"{out_dir}/box_scores_quarantine"
    clean_path = store.committed_path(spark, clean_dir, version)
    bad_path = store.committed_path(spark, bad_dir, version)
    if not (clean_path and bad_path):
        valid, invalid = split_valid(read_table(spark, data_dir, "box_scores"))
        bad_path = store.commit_version(invalid, bad_dir, version)
        clean_path = store.commit_version(valid, clean_dir, version, partition_by=["game_month"], gathered=True)
    return clean_path, bad_path


def box_score_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean, de-duplicated box scores with ``game_month``, as written."""
    clean_path, _ = ingest(spark, data_dir, out_dir)
    df = spark.read.parquet(clean_path)
    return df.select(*BOX_SCORE_COLUMNS, F.col("game_month").cast("date"))


def box_score_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows failing validation with the first rule they break, as written."""
    _, bad_path = ingest(spark, data_dir, out_dir)
    return spark.read.parquet(bad_path).select(*BOX_SCORE_COLUMNS, "reason")
