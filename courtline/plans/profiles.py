"""Jobs around the player profile table: scoring, totals, names, refresh, export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courtline.config import HEADSHOT_URL_TEMPLATE, SEASON_START
from courtline.functions import fantasy_points as fp_expr
from courtline.functions import played
from courtline.operators import profiles as P
from courtline.operators.dedup import distinct_games
from courtline.plans.inputs import Inputs
from courtline.session import dataset_dir
from courtline.sources import keyed_json, store


def fantasy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct box-score row scored in fantasy points, with a played flag."""
    box = Inputs(spark, data_dir).box
    return distinct_games(box).select(
        "gameId", "personId", "firstName", "lastName", "gameDate", "playerteamName",
        "opponentteamName", "numMinutes", fp_expr().alias("fp"), played().alias("played"))


def season_totals(spark: SparkSession, data_dir: str, season_start: dt.datetime = SEASON_START) -> DataFrame:
    """Total and average fantasy points and games per name pair since the season start."""
    return P.season_totals(Inputs(spark, data_dir).box, season_start)


def player_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position code of every person in the player dimension."""
    return P.player_positions(Inputs(spark, data_dir).players)


def resolve_players(spark: SparkSession, data_dir: str, season_start: dt.datetime = SEASON_START) -> DataFrame:
    """Season names mapped to the lowest matching person id and its position."""
    t = Inputs(spark, data_dir)
    return P.resolve_players(t.box, t.players, season_start)


def unmatched_players(spark: SparkSession, data_dir: str, season_start: dt.datetime = SEASON_START) -> DataFrame:
    """Season names missing from the player dimension, with their row counts."""
    t = Inputs(spark, data_dir)
    return P.unmatched_players(t.box, t.players, season_start)


def distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct name pairs of the box scores with person and row counts."""
    return P.distinct_players(Inputs(spark, data_dir).box)


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name pairs shared by several person ids."""
    t = Inputs(spark, data_dir)
    return P.namesakes(t.box, t.players)


def refreshed_profiles(spark: SparkSession, data_dir: str, season_start: dt.datetime = SEASON_START,
                       template: str = HEADSHOT_URL_TEMPLATE, inputs: Inputs | None = None) -> DataFrame:
    """The refreshed profile table, stored once per input version.

    Most jobs join it, several of them more than once; it is bounded by the
    number of players.  Inputs with ``backfill`` give it with positions from the roster.
    """
    t = inputs or Inputs(spark, data_dir)

    def build() -> DataFrame:
        fresh = P.refresh_profiles(t.box, t.players, t.profile_cache, season_start, template)
        return P.backfill_positions(fresh, t.roster) if t.backfill else fresh

    return t.shared("profiles", (season_start, template), build)


def profile_changes(spark: SparkSession, data_dir: str, season_start: dt.datetime = SEASON_START) -> DataFrame:
    """Profile entries the refresh adds or changes compared with the previous snapshot."""
    t = Inputs(spark, data_dir)
    return P.profile_changes(refreshed_profiles(spark, data_dir, season_start, inputs=t), t.profile_cache)


def publish_snapshot(new: DataFrame, previous: DataFrame, table_dir: str) -> tuple[DataFrame, bool]:
    """Commit ``new`` as the next version unless nothing changed against ``previous``.

    The latest committed version is the baseline, or ``previous`` if there is none; the input is
    never overwritten.  Returns the current snapshot and whether a version was written.
    """
    spark = new.sparkSession
    latest = store.read_latest(spark, table_dir)
    base = latest if latest is not None else previous
    changed = P.profile_changes(new, base).limit(1).count() > 0
    removed = base.join(new, "full_name", "left_anti").limit(1).count() > 0
    if changed or removed:
        path = store.commit_version(new, table_dir)
        return spark.read.parquet(path), True
    return base.select(*P.PROFILE_COLUMNS), False


def player_profiles_refresh(spark: SparkSession, data_dir: str, season_start: dt.datetime = SEASON_START,
                            table_dir: str | None = None) -> DataFrame:
    """Refresh the profile table and commit it as a new version when anything changed.

    Each version's changes and the unmatched names are written next to it; a run that finds
    them missing, because an earlier one was stopped, writes them from the stored versions.
    """
    t = Inputs(spark, data_dir)
    table_dir = table_dir or dataset_dir(spark, data_dir, "profiles")
    current, _ = publish_snapshot(refreshed_profiles(spark, data_dir, season_start, inputs=t), t.profile_cache, table_dir)
    versions = store.committed_versions(spark, table_dir)
    if versions and not store.committed_path(spark, f"{table_dir}_unmatched", versions[-1]):
        before = spark.read.parquet(store.committed_path(spark, table_dir, versions[-2])) if len(versions) > 1 else t.profile_cache
        store.commit_version(P.profile_changes(current, before), f"{table_dir}_changes", versions[-1])
        store.commit_version(P.unmatched_players(t.box, t.players, season_start), f"{table_dir}_unmatched", versions[-1])
    return current


def game_log_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct box-score row with fp and the player's profile fields."""
    t = Inputs(spark, data_dir)
    return P.game_log(t.box, refreshed_profiles(spark, data_dir, inputs=t))


def roster_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position codes of the active-player lookup."""
    return P.roster_positions(Inputs(spark, data_dir).roster)


def backfilled_profiles(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Refreshed profiles with empty positions filled from the roster (lazy)."""
    t = inputs or Inputs(spark, data_dir)
    if t.backfill:
        return refreshed_profiles(spark, data_dir, inputs=t)
    return t.shared("profiles_backfilled", (), lambda: P.backfill_positions(
        refreshed_profiles(spark, data_dir, inputs=t), t.roster))


def position_backfill(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Fill empty profile positions from the roster; commit a new version only if one was filled."""
    t = Inputs(spark, data_dir)
    table_dir = table_dir or dataset_dir(spark, data_dir, "profiles_backfilled")
    refreshed = refreshed_profiles(spark, data_dir, inputs=t)
    patched = P.backfill_positions(refreshed, t.roster)
    latest = store.read_latest(spark, table_dir)
    base = latest if latest is not None else refreshed
    if P.profile_changes(patched, base).limit(1).count() > 0:
        return spark.read.parquet(store.commit_version(patched, table_dir))
    return base


def profile_lookup_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The refreshed profiles as one JSON object keyed by full name, written as one text file.

    Without ``path`` the file goes to a new export version of the data
    folder; a given ``path`` must not exist yet.
    """
    if path is None:
        exports = dataset_dir(spark, data_dir, "exports", "profiles_json")
        path = store.fresh_path(spark, exports, store.next_version(spark, exports))
        keyed_json.write_keyed_json(refreshed_profiles(spark, data_dir), "full_name", path)
        store.touch(spark, f"{path}/{store.MARKER}")
    else:
        keyed_json.write_keyed_json(refreshed_profiles(spark, data_dir), "full_name", path)
    return keyed_json.read_document(spark, path)

