"""Stored results follow their inputs and parameters; streams read tables of many files."""

from __future__ import annotations

from pyspark.sql import functions as F

from cases import copy_tables
from courtline.operators.matchups import opponent_strength_from_rows
from courtline.plans import features
from courtline.plans.profiles import fantasy_points
from courtline.operators.sketches import approx_distinct_by


def _copy(spark, small_dir: str, scratch: str, change=None) -> str:
    """The small tables in a folder of their own, with box scores written as many files."""
    target = copy_tables(small_dir, scratch, "box_scores")
    box = spark.read.parquet(f"{small_dir}/box_scores.parquet")
    (change(box) if change else box).repartition(5).write.parquet(f"{target}/box_scores.parquet")
    return target


def test_strength_of_rows_without_values_is_zero(spark):
    # Made-up rows.
    rows = spark.createDataFrame([("A", "G", None), ("B", "G", 4.0)], "opponentteamName string, position string, points double")
    assert {r["opponentteamName"]: r["avg_fp_allowed"] for r in opponent_strength_from_rows(rows).collect()} == {"A": 0.0, "B": 4.0}


def test_distinct_sketch_holds_for_many_small_groups(spark):
    rows = spark.range(500 * 20).select((F.col("id") % 500).alias("team"), F.xxhash64("id").alias("player"))
    assert all(abs(r["n"] - 20) <= 1 for r in approx_distinct_by(rows, "team", "player", "n").collect())
