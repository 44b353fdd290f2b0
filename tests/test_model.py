"""Folds, splits, row positions, metrics and the model jobs."""

import pytest
from pyspark.sql import functions as F

from courtline.operators import model as MO
from courtline.plans import model as MD
from courtline.plans.features import features


def test_fold_sizes(spark):
    df = spark.range(12).withColumnRenamed("id", "_row")
    sizes = {r["f"]: r["n"] for r in df.groupBy(MO.fold_of(F.col("_row"), 12, 5).alias("f"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == {1: 3, 2: 3, 3: 2, 4: 2, 5: 2}


def test_time_split_bounds():
    assert MO.time_split_bounds(20, 5)[-1] == (17, 20)
    assert [hi - lo for lo, hi in MO.time_split_bounds(600, 5)] == [100] * 5


def test_row_index_is_a_dense_order(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"), F.lit(1).alias("v"))
    indexed = MO.with_row_index(df, ["k"])
    assert [r["k"] for r in indexed.orderBy("_row").collect()] == list(range(5000))
    assert indexed.agg(F.max("_row")).first()[0] == 4999


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "fp double, predicted_fp double")
    m = MO.regression_metrics(df).first()
    assert m["n"] == 3 and abs(m["mae"] - 2 / 3) < 1e-12 and abs(m["r2"] - (1 - 2 / 8)) < 1e-12


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    return MD.model_training_cv(spark, small_dir).first()


def test_training_run(spark, small_dir, trained):
    n = features(spark, small_dir).count()
    assert trained["model_type"] == "gradient_boosted_trees" and trained["cv_folds"] == 5
    assert trained["n_rows"] == n and trained["cv_r2_std"] >= 0
    folds = MD.cross_validation_folds(spark, small_dir).orderBy("fold").collect()
    assert [f["n_test"] for f in folds] == [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]
    assert abs(sum(f["r2"] for f in folds) / 5 - trained["cv_r2_mean"]) < 1e-12
    assert all(f["mse"] >= f["mae"] ** 2 - 1e-9 for f in folds)


def test_scoring_beats_the_mean(spark, small_dir, trained):
    scored = MD.training_set_scoring(spark, small_dir)
    mean = scored.agg(F.avg("fp")).first()[0]
    m = scored.agg(F.avg(F.abs("residual")).alias("mae"),
                   F.avg(F.abs(F.col("fp") - F.lit(mean))).alias("mad")).first()
    assert m["mae"] < m["mad"]


def test_persistence_round_trip(spark, small_dir, trained):
    r = MD.model_persistence(spark, small_dir).first()
    assert r["max_abs_diff"] == 0.0 and r["n_rows"] == trained["n_rows"]


def test_predictions_and_top_lists(spark, small_dir, trained):
    preds = MD.slate_predictions(spark, small_dir)
    rows = preds.collect()
    assert all(abs(r["diff_from_season_avg"] - (r["predicted_fp"] - r["season_avg_fp"])) < 1e-9 for r in rows)
    top = MD.top_predicted(spark, small_dir).orderBy("rank").collect()
    best = sorted(rows, key=lambda r: (-r["predicted_fp"], r["lastName"], r["firstName"]))[:3]
    assert [(t["firstName"], t["lastName"]) for t in top] == [(b["firstName"], b["lastName"]) for b in best]


def test_time_slice_jobs(spark, small_dir, trained):
    n = trained["n_rows"]
    pva = MD.predicted_vs_actual(spark, small_dir)
    assert pva.count() == n // 6
    line = MD.prediction_trendline(spark, small_dir).first()
    assert line["n"] == n // 6
    hold = MD.holdout_refit_evaluation(spark, small_dir).first()
    assert (hold["n_train"], hold["n_test"]) == (n - n // 6, n // 6) and hold["r2"] <= 1
    # Held-out accuracy: a model refitted on earlier rows beats predicting the mean on later rows.
    assert hold["r2"] > 0 and hold["mse"] >= hold["mae"] ** 2
    back = MD.expanding_window_backtest(spark, small_dir).orderBy("split").collect()
    assert [(b["n_train"], b["n_test"]) for b in back] == [(n - (6 - k) * (n // 6), n // 6) for k in range(1, 6)]
    assert all(0 < b["r2"] <= 1 for b in back)
