"""Predictions set against what happened, and with the injury report of their day."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cases import copy_tables
from courtline.plans import features, model
from courtline.plans.inputs import Inputs
from courtline.plans.profiles import refreshed_profiles


def _played_day(spark, data_dir) -> dt.date:
    return Inputs(spark, data_dir).box.agg(F.max(F.to_date("gameDate"))).first()[0]


@pytest.fixture(scope="module")
def middle_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def test_review_uses_earlier_games_only(spark, small_dir, scratch):
    day = _played_day(spark, small_dir)
    rows = {(r["firstName"], r["lastName"]): r for r in model.slate_prediction_review(spark, small_dir, day).collect()}
    assert rows
    # Made up: that day's games are played again with other points, and more games follow.
    data_dir = copy_tables(small_dir, scratch, "box_scores")
    box = spark.read.parquet(f"{small_dir}/box_scores.parquet")
    later = F.col("gameDate") >= F.lit(dt.datetime.combine(day, dt.time()))
    box = box.withColumn("points", F.when(later, F.col("points") + 10).otherwise(F.col("points")))
    more = box.where(later).withColumn("gameDate", F.col("gameDate") + F.expr("INTERVAL 1 DAY")).withColumn("gameId", F.col("gameId") + 10**9)
    box.unionByName(more).write.parquet(f"{data_dir}/box_scores.parquet")
    again = {(r["firstName"], r["lastName"]): r for r in model.slate_prediction_review(spark, data_dir, day).collect()}
    assert rows.keys() == again.keys()
    seen = [r for r in rows.values() if r["actual_fp"] is not None]
    for name, row in rows.items():
        assert again[name]["predicted_fp"] == pytest.approx(row["predicted_fp"])
        assert again[name]["season_avg_fp"] == pytest.approx(row["season_avg_fp"])
        if row["actual_fp"] is not None:
            assert again[name]["actual_fp"] == pytest.approx(row["actual_fp"] + 10)
        for column, error in (("predicted_fp", "mae"), ("season_avg_fp", "baseline_mae")):
            assert row[error] == pytest.approx(sum(abs(r[column] - r["actual_fp"]) for r in seen) / len(seen))


def test_injury_features_are_compared_on_the_same_rows(spark, small_dir):
    rows = {r["mode"]: r for r in model.injury_feature_evaluation(spark, small_dir, folds=2).collect()}
    keys = [{(r["gameId"], r["personId"]): r["bfi"] for r in f(spark, small_dir).collect()}
            for f in (features.training_features, features.injury_impact_exact, features.injury_impact_as_of)]
    common = set(keys[0]) & set(keys[1]) & set(keys[2])
    assert {m: (r["n_rows"], r["n_affected"]) for m, r in rows.items()} == {
        m: (len(common), sum(own[k] > 0 for k in common)) for m, own in zip(model.INJURY_MODES, keys)}
    assert all(r["cv_mae_mean"] > 0 for r in rows.values())
