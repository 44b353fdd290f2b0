"""Feature-table jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courtline.config import DEFAULT_AS_OF, LOOKBACK_DAYS, SEASON_START
from courtline.operators import features as FE
from courtline.operators.absences import absence_splits
from courtline.operators.injuries import normalize_injuries
from courtline.plans.inputs import Inputs
from courtline.plans.profiles import refreshed_profiles
from courtline.session import dataset_dir
from courtline.sources import store


def features(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
             days: int = LOOKBACK_DAYS, inputs: Inputs | None = None) -> DataFrame:
    """The feature table, stored once per input version (slate and model jobs all read it)."""
    t = inputs or Inputs(spark, data_dir)
    return t.shared("features", (as_of, days), lambda: FE.training_features(
        t.box, refreshed_profiles(spark, data_dir, inputs=t), as_of, days))


def training_features(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      days: int = LOOKBACK_DAYS, table_dir: str | None = None) -> DataFrame:
    """Build the feature table and write it as the version of this as-of time."""
    table_dir = table_dir or dataset_dir(spark, data_dir, "training_features", Inputs(spark, data_dir).key(as_of, days))
    version = int(as_of.strftime("%Y%m%d%H%M"))
    return spark.read.parquet(store.commit_version(features(spark, data_dir, as_of, days), table_dir, version))


def rolling_form_season(spark: SparkSession, data_dir: str, start: dt.datetime = SEASON_START) -> DataFrame:
    """Season-long lagged form of every played game."""
    return FE.rolling_form(Inputs(spark, data_dir).box, start)


def _with_injuries(spark: SparkSession, data_dir: str, mode: str, as_of: dt.datetime, days: int) -> DataFrame:
    t = Inputs(spark, data_dir)
    return FE.training_features_with_injuries(
        t.box, refreshed_profiles(spark, data_dir, inputs=t), t.injuries, mode, as_of, days)


def injury_features(spark: SparkSession, data_dir: str, mode: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    days: int = LOOKBACK_DAYS, inputs: Inputs | None = None) -> DataFrame:
    """The feature table with one form of the injury feature, stored once per input version."""
    t = inputs or Inputs(spark, data_dir)
    if mode == "zero":
        return features(spark, data_dir, as_of, days, inputs=t)
    return t.shared(f"features_{mode}", (as_of, days), lambda: FE.training_features_with_injuries(
        t.box, refreshed_profiles(spark, data_dir, inputs=t), t.injuries, mode, as_of, days))


def injury_impact_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        days: int = LOOKBACK_DAYS) -> DataFrame:
    """Features whose injury term sums usual minutes of same-position teammates ruled out."""
    return _with_injuries(spark, data_dir, "as_of", as_of, days)


def injury_impact_exact(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        days: int = LOOKBACK_DAYS) -> DataFrame:
    """Features whose injury term only counts ruled-out teammates with a row in that game."""
    return _with_injuries(spark, data_dir, "exact", as_of, days)


def injury_report_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The injury report with 'First Last' names and an out flag, repeats collapsed."""
    return normalize_injuries(Inputs(spark, data_dir).injuries)


def minutes_vacated_daily(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          days: int = LOOKBACK_DAYS) -> DataFrame:
    """Minutes usually played by teammates ruled out, per team, game and position code."""
    t = Inputs(spark, data_dir)
    return FE.minutes_vacated_daily(t.box, refreshed_profiles(spark, data_dir, inputs=t), t.injuries, as_of, days)


def teammate_absence_splits(spark: SparkSession, data_dir: str, start: dt.datetime = SEASON_START) -> DataFrame:
    """Each player's minutes and fantasy points with each teammate and in games that teammate is ruled out of."""
    t = Inputs(spark, data_dir)
    return absence_splits(t.box, t.injuries, start)
