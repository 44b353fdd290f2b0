"""Model jobs: cross-validated training, the saved model, scoring and evaluation.

Each training run is committed under the data folder's model area as
``runs/v=N`` holding the fitted trees, the per-fold metrics and the
summary; scoring jobs load the latest committed run (training one first
when there is none), so every report of a run uses the same model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.config import DEFAULT_AS_OF, FEATURE_COLUMNS, LOOKBACK_DAYS, PREDICTION_DAY, SEASON_END
from courtline.operators import model as MO
from courtline.operators.boosting import BoostedTrees
from courtline.operators.features import slate_impact
from courtline.operators.form import top_k
from courtline.operators.slate import serving_averages as serving_avgs
from courtline.operators.slate import teams_playing as playing_teams
from courtline.operators.slate import with_actual_points, without_ruled_out
from courtline.plans.features import features, injury_features
from courtline.plans.inputs import Inputs
from courtline.plans.profiles import refreshed_profiles
from courtline.plans.slate import matchups
from courtline.session import dataset_dir, materialize
from courtline.sources import store

CV_FOLDS = 5
TIME_SPLITS = 5
INJURY_MODES = ("zero", "exact", "as_of")


def _model_area(spark: SparkSession, data_dir: str, as_of: dt.datetime, inputs: Inputs | None) -> str:
    # A changed input or setting leads to a new model.
    made_from = (inputs or Inputs(spark, data_dir)).key(as_of, sorted(MO.GBT_PARAMS.items()))
    return dataset_dir(spark, data_dir, "boosted_trees", made_from)


def feature_table(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  days: int = LOOKBACK_DAYS, inputs: Inputs | None = None) -> DataFrame:
    """The (stored) feature table: every fit and split reads it."""
    return features(spark, data_dir, as_of, days, inputs=inputs)


def train(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
          folds: int = CV_FOLDS, params: dict | None = None, inputs: Inputs | None = None) -> str:
    """Cross-validate, fit the final model on all rows and commit the run; returns its folder."""
    area = _model_area(spark, data_dir, as_of, inputs)
    feats = feature_table(spark, data_dir, as_of, inputs=inputs)
    n = feats.count()
    indexed = materialize(MO.with_row_index(feats, MO.FOLD_ORDER))
    [(fold_rows, final)] = MO.cross_validate(indexed, n, folds, params, final=True)
    summary = {"model_type": MO.MODEL_TYPE, "cv_folds": folds, "n_rows": n, **MO.summarize_folds(fold_rows)}

    runs = f"{area}/runs"
    path = store.fresh_path(spark, runs, store.next_version(spark, runs))
    final.save(spark, f"{path}/model")
    spark.createDataFrame(fold_rows, "fold int, n_test bigint, r2 double, mae double, mse double") \
        .coalesce(1).write.mode("errorifexists").parquet(f"{path}/folds")
    summary_df = spark.createDataFrame(
        [summary], "model_type string, cv_folds int, n_rows bigint, cv_r2_mean double, "
                   "cv_r2_std double, cv_mae_mean double, cv_mse_mean double")
    summary_df.coalesce(1).write.mode("errorifexists").parquet(f"{path}/summary")
    store.touch(spark, f"{path}/{store.MARKER}")
    # The run log: two parameters and four metrics per run, appended.
    (summary_df.select(F.lit(path).alias("run"), F.current_timestamp().alias("recorded_at"), "*")
     .coalesce(1).write.mode("append").parquet(f"{area}/run_log"))
    return path


def latest_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
               inputs: Inputs | None = None) -> str:
    """Folder of the latest committed run, training one if there is none."""
    path = store.latest_path(spark, f"{_model_area(spark, data_dir, as_of, inputs)}/runs")
    return path or train(spark, data_dir, as_of, inputs=inputs)


def load_model(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
               inputs: Inputs | None = None) -> BoostedTrees:
    return BoostedTrees.load(spark, f"{latest_run(spark, data_dir, as_of, inputs)}/model")


def model_training_cv(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      inputs: Inputs | None = None) -> DataFrame:
    """Cross-validate and fit the fantasy-points model, save it and log the run."""
    return spark.read.parquet(f"{train(spark, data_dir, as_of, inputs=inputs)}/summary")


def cross_validation_folds(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           inputs: Inputs | None = None) -> DataFrame:
    """Per-fold accuracy of the latest training run."""
    return spark.read.parquet(f"{latest_run(spark, data_dir, as_of, inputs)}/folds")


def slate_predictions(spark: SparkSession, data_dir: str, day: dt.date = PREDICTION_DAY,
                      as_of: dt.datetime = DEFAULT_AS_OF, inputs: Inputs | None = None) -> DataFrame:
    """Predicted fantasy points of every active player with a known matchup."""
    t = inputs or Inputs(spark, data_dir)
    run = latest_run(spark, data_dir, as_of, t)
    return t.shared("predictions", (day, as_of, run), lambda: _predict_slate(spark, data_dir, day, as_of, t))


def _slate_rows(spark: SparkSession, data_dir: str, day: dt.date, as_of: dt.datetime, t: Inputs) -> DataFrame:
    """The matchups of ``day`` with the model's features; rows lacking one are dropped."""
    feats = features(spark, data_dir, as_of, inputs=t)
    serving = serving_avgs(feats, playing_teams(t.schedule, t.teams, day))
    m = matchups(spark, data_dir, day, as_of, inputs=t)
    return (m.join(serving.drop("playerteamName"), ["firstName", "lastName"])
            .withColumn("bfi", F.lit(0.0)).dropna(subset=list(FEATURE_COLUMNS)))


def _predict_slate(spark: SparkSession, data_dir: str, day: dt.date, as_of: dt.datetime, t: Inputs) -> DataFrame:
    model = load_model(spark, data_dir, as_of, t)
    prof = refreshed_profiles(spark, data_dir, inputs=t).select(F.col("full_name").alias("_full"), "image_url")
    scored = MO.predict(model, _slate_rows(spark, data_dir, day, as_of, t))
    scored = scored.join(prof, F.concat_ws(" ", "firstName", "lastName") == F.col("_full"), "left")
    return scored.select(
        "firstName", "lastName", "playerteamName", "opponentteamName", "predicted_fp",
        "season_avg_fp", (F.col("predicted_fp") - F.col("season_avg_fp")).alias("diff_from_season_avg"),
        "image_url", "oss_message")


def slate_prediction_review(spark: SparkSession, data_dir: str, day: dt.date = SEASON_END) -> DataFrame:
    """Predictions for a played day beside what the players then scored.

    Everything behind them, from the profiles to the trained model, is made from box scores
    before ``day``.  ``mae`` and ``baseline_mae``, the error of expecting the season average,
    are taken over the players who played and stand on every row.
    """
    as_of = dt.datetime.combine(day, dt.time())
    earlier = Inputs(spark, data_dir, before=as_of)
    rows = materialize(with_actual_points(slate_predictions(spark, data_dir, day, as_of, inputs=earlier), Inputs(spark, data_dir).box, day))
    errors = rows.agg(*[F.avg(F.abs(F.col(c) - F.col("actual_fp"))) for c in ("predicted_fp", "season_avg_fp")]).first()
    return rows.select("firstName", "lastName", "playerteamName", "opponentteamName", "predicted_fp", "season_avg_fp", "actual_fp",
                       F.lit(errors[0]).cast("double").alias("mae"), F.lit(errors[1]).cast("double").alias("baseline_mae"))


def injury_model(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, inputs: Inputs | None = None) -> BoostedTrees:
    """The model trained on the as-of injury feature, fitted once per input version."""
    models = f"{_model_area(spark, data_dir, as_of, inputs)}/with_injuries"
    path = store.latest_path(spark, models)
    if path is None:
        path = store.fresh_path(spark, models, 1)
        MO.fit(injury_features(spark, data_dir, "as_of", as_of, inputs=inputs)).save(spark, f"{path}/model")
        store.touch(spark, f"{path}/{store.MARKER}")
    return BoostedTrees.load(spark, f"{path}/model")


def slate_injury_outlook(spark: SparkSession, data_dir: str, day: dt.date = PREDICTION_DAY, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The slate's predictions with its injury report, beside those with all teammates at hand.

    Players who are ruled out are left out.  For the others, ``vacated_minutes`` are the usual
    minutes of ruled-out teammates at their position, and one model predicts with and without them.
    """
    t = Inputs(spark, data_dir)
    rows = without_ruled_out(_slate_rows(spark, data_dir, day, as_of, t).drop("bfi"), t.injuries, day)
    rows = slate_impact(t.box, refreshed_profiles(spark, data_dir, inputs=t), t.injuries, rows, day, as_of)
    model = injury_model(spark, data_dir, as_of, t)
    scored = MO.predict(model, rows).withColumnsRenamed({"bfi": "vacated_minutes", "predicted_fp": "with_report"}).withColumn("bfi", F.lit(0.0))
    return MO.predict(model, scored).select(
        "firstName", "lastName", "playerteamName", "opponentteamName", "vacated_minutes", "season_avg_fp",
        F.col("with_report").alias("predicted_fp"), F.col("predicted_fp").alias("full_strength_fp"))


def injury_feature_evaluation(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, folds: int = CV_FOLDS) -> DataFrame:
    """Cross-validated accuracy of the model with each form of the injury feature.

    All forms are compared on the same folds of the rows that every form has, so differences
    come from the feature alone.
    """
    t, key = Inputs(spark, data_dir), ["gameId", "personId"]
    rows = features(spark, data_dir, as_of, inputs=t).withColumnRenamed("bfi", "zero")
    for mode in ("exact", "as_of"):
        rows = rows.join(injury_features(spark, data_dir, mode, as_of, inputs=t).select(*key, F.col("bfi").alias(mode)), key)
    indexed = materialize(MO.with_row_index(rows, MO.FOLD_ORDER))
    n, *affected = indexed.agg(F.count(F.lit(1)), *[F.count_if(F.col(mode) > 0) for mode in INJURY_MODES]).first()
    columns = [[mode if c == "bfi" else c for c in FEATURE_COLUMNS] for mode in INJURY_MODES]
    results = []
    for mode, above, (fold_rows, _) in zip(INJURY_MODES, affected, MO.cross_validate(indexed, n, folds, features=columns)):
        scores = MO.summarize_folds(fold_rows)
        results.append((mode, n, above, scores["cv_r2_mean"], scores["cv_mae_mean"], scores["cv_mse_mean"]))
    return spark.createDataFrame(results, "mode string, n_rows bigint, n_affected bigint, cv_r2_mean double, cv_mae_mean double, cv_mse_mean double")


def _top3(df: DataFrame, col: str) -> DataFrame:
    top = top_k(df, 3, [F.col(col).desc(), F.col("lastName").asc(), F.col("firstName").asc()])
    return top.select(F.col("rank").cast("int"), *df.columns)


def top_predicted(spark: SparkSession, data_dir: str, day: dt.date = PREDICTION_DAY,
                  as_of: dt.datetime = DEFAULT_AS_OF, inputs: Inputs | None = None) -> DataFrame:
    """The three highest predictions of the slate."""
    return _top3(slate_predictions(spark, data_dir, day, as_of, inputs), "predicted_fp")


def boom_candidates(spark: SparkSession, data_dir: str, day: dt.date = PREDICTION_DAY,
                    as_of: dt.datetime = DEFAULT_AS_OF, inputs: Inputs | None = None) -> DataFrame:
    """The three players predicted to beat their season average by the most."""
    return _top3(slate_predictions(spark, data_dir, day, as_of, inputs), "diff_from_season_avg")


def _time_indexed(spark: SparkSession, data_dir: str, as_of: dt.datetime,
                  inputs: Inputs | None) -> tuple[DataFrame, int]:
    t = inputs or Inputs(spark, data_dir)
    feats = feature_table(spark, data_dir, as_of, inputs=t)
    indexed = t.shared("time_index", (as_of,), lambda: MO.with_row_index(feats, MO.TIME_ORDER))
    return indexed, feats.count()


def predicted_vs_actual(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        inputs: Inputs | None = None) -> DataFrame:
    """Actual and predicted fp on the latest time slice, with R² and MAE on every row.

    The slice is scored by the saved model, which was fitted on all rows.
    """
    indexed, n = _time_indexed(spark, data_dir, as_of, inputs)
    start, _ = MO.time_split_bounds(n, TIME_SPLITS)[-1]
    test = indexed.where(F.col("_row") >= start)
    scored = materialize(MO.predict(load_model(spark, data_dir, as_of, inputs), test))
    m = MO.regression_metrics(scored).first()
    return scored.select(
        "gameId", "personId", "firstName", "lastName", "gameDate", F.col("fp").alias("actual_fp"),
        "predicted_fp", F.lit(m["r2"]).cast("double").alias("r2"), F.lit(m["mae"]).cast("double").alias("mae"))


def prediction_trendline(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         inputs: Inputs | None = None) -> DataFrame:
    """Least-squares line of predicted on actual fp over the latest time slice."""
    return MO.trendline(predicted_vs_actual(spark, data_dir, as_of, inputs), "actual_fp", "predicted_fp")


def training_set_scoring(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         inputs: Inputs | None = None) -> DataFrame:
    """Every feature row scored by the saved model, with its residual."""
    scored = MO.predict(load_model(spark, data_dir, as_of, inputs), features(spark, data_dir, as_of, inputs=inputs))
    return scored.select("gameId", "personId", "fp", "predicted_fp",
                         (F.col("fp") - F.col("predicted_fp")).alias("residual"))


def _split_eval(indexed: DataFrame, bounds: list[tuple[int, int]]) -> list[dict]:
    """Accuracy on each test slice of a model fitted on all rows before it; the slices follow one another."""
    # A row's part is the number of test slices that have begun by then.
    parts = indexed.where(F.col("_row") < bounds[-1][1]) \
        .withColumn("_part", sum(((F.col("_row") >= lo).cast("int") for lo, _ in bounds), F.lit(0)))
    models = MO.fit_parts(parts.where(F.col("_row") < bounds[-1][0]), "_part", [set(range(s)) for s in range(1, len(bounds) + 1)])
    metrics = MO.held_out_metrics(parts, "_part", dict(enumerate(models, 1)))
    return [{"n_train": lo, **metrics[s]} for s, (lo, _) in enumerate(bounds, 1)]


def holdout_refit_evaluation(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             inputs: Inputs | None = None) -> DataFrame:
    """Accuracy on the latest time slice of a model refitted on the earlier rows only."""
    indexed, n = _time_indexed(spark, data_dir, as_of, inputs)
    return spark.createDataFrame(_split_eval(indexed, MO.time_split_bounds(n, TIME_SPLITS)[-1:]), "n_train bigint, n_test bigint, r2 double, mae double, mse double")


def expanding_window_backtest(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                              inputs: Inputs | None = None) -> DataFrame:
    """Five expanding time splits, each refitted on all earlier rows."""
    indexed, n = _time_indexed(spark, data_dir, as_of, inputs)
    results = _split_eval(indexed, MO.time_split_bounds(n, TIME_SPLITS))
    rows = [{"split": i + 1, **{k: r[k] for k in ("n_train", "n_test", "r2", "mae")}} for i, r in enumerate(results)]
    return spark.createDataFrame(rows, "split int, n_train bigint, n_test bigint, r2 double, mae double")


def model_persistence(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      inputs: Inputs | None = None) -> DataFrame:
    """Save the latest model, load it in a fresh session and compare the two scorings.

    The fresh session reads the feature table and writes its predictions as
    files; the comparison joins them with this session's predictions.
    """
    run = latest_run(spark, data_dir, as_of, inputs)
    model = BoostedTrees.load(spark, f"{run}/model")
    check = store.fresh_path(spark, f"{run}_roundtrip", 1)
    model.save(spark, f"{check}/model")
    feature_table(spark, data_dir, as_of, inputs=inputs).write.mode("errorifexists").parquet(f"{check}/features")

    fresh = spark.newSession()
    reloaded = BoostedTrees.load(fresh, f"{check}/model")
    MO.predict(reloaded, fresh.read.parquet(f"{check}/features")) \
        .select("gameId", "personId", F.col("predicted_fp").alias("b")) \
        .write.mode("errorifexists").parquet(f"{check}/reloaded_predictions")

    feats = spark.read.parquet(f"{check}/features")
    a = MO.predict(model, feats).select("gameId", "personId", F.col("predicted_fp").alias("a"))
    b = spark.read.parquet(f"{check}/reloaded_predictions")
    j = a.join(b, ["gameId", "personId"])
    return j.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                 F.coalesce(F.max(F.abs(F.col("a") - F.col("b"))), F.lit(0.0)).alias("max_abs_diff"))
