"""Player profiles: season totals, name resolution and snapshot merging.

A profile is keyed by the full name ``firstName + " " + lastName``; namesakes
with different person ids share one profile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.config import HEADSHOT_URL_TEMPLATE, SEASON_START
from courtline.functions import (
    fantasy_points,
    full_name,
    headshot_url,
    normalize_position,
    position_from_flags,
    round1,
)
from courtline.operators.dedup import PLAYER_KEY, distinct_games, named, since

PROFILE_COLUMNS = ("full_name", "player_id", "image_url", "season_fp", "games_played",
                   "avg_fp", "position")
# Profile fields compared when deciding whether an entry changed.
COMPARED_FIELDS = ("player_id", "image_url", "season_fp", "games_played", "avg_fp", "position")


def season_rows(box: DataFrame, season_start: dt.datetime = SEASON_START) -> DataFrame:
    """Distinct named box-score rows of the season."""
    return distinct_games(named(since(box, season_start)))


def season_totals(box: DataFrame, season_start: dt.datetime = SEASON_START) -> DataFrame:
    """Per name pair: rounded fantasy total, games (all rows) and rounded average.

    A partial aggregation combines map-side, so a very common name costs one
    row per input partition in the shuffle.
    """
    rows = season_rows(box, season_start).withColumn("fp", fantasy_points())
    totals = rows.groupBy(*PLAYER_KEY).agg(
        F.coalesce(F.sum("fp"), F.lit(0.0)).alias("fp_sum"),
        F.count(F.lit(1)).alias("games_played"),
    )
    return finish_totals(totals)


def finish_totals(totals: DataFrame) -> DataFrame:
    """Round a raw ``fp_sum`` and derive the average from the rounded total."""
    season_fp = round1(F.col("fp_sum"))
    return totals.select(
        *PLAYER_KEY,
        season_fp.alias("season_fp"),
        F.col("games_played").cast("bigint").alias("games_played"),
        round1(season_fp / F.col("games_played")).alias("avg_fp"),
    )


def player_positions(players: DataFrame) -> DataFrame:
    """Position code of every person from the guard, forward and center flags."""
    return players.select("personId", "firstName", "lastName",
                          position_from_flags().alias("position"))


def dimension_by_name(players: DataFrame) -> DataFrame:
    """One row per exact name pair of the dimension: the lowest person id and its position."""
    best = F.min(F.struct(F.col("personId"), position_from_flags().alias("position")))
    return (named(players).groupBy(*PLAYER_KEY).agg(best.alias("_best"))
            .select(*PLAYER_KEY, "_best.personId", "_best.position"))


def season_names(box: DataFrame, season_start: dt.datetime = SEASON_START) -> DataFrame:
    """Distinct named pairs of the season with their row counts."""
    return season_rows(box, season_start).groupBy(*PLAYER_KEY).agg(
        F.count(F.lit(1)).alias("games"))


def resolve_players(box: DataFrame, players: DataFrame,
                    season_start: dt.datetime = SEASON_START) -> DataFrame:
    """Season name pairs with the lowest matching person id and its position."""
    names = season_names(box, season_start).select(*PLAYER_KEY)
    return names.join(dimension_by_name(players), list(PLAYER_KEY))


def unmatched_players(box: DataFrame, players: DataFrame,
                      season_start: dt.datetime = SEASON_START) -> DataFrame:
    """Season name pairs without an exact match in the dimension."""
    dim_names = named(players).select(*PLAYER_KEY).distinct()
    return season_names(box, season_start).join(dim_names, list(PLAYER_KEY), "left_anti")


def distinct_players(box: DataFrame) -> DataFrame:
    """Distinct name pairs (a NULL part is a value) with person and row counts."""
    return distinct_games(box).groupBy(*PLAYER_KEY).agg(
        F.countDistinct("personId").alias("persons"),
        F.count(F.lit(1)).alias("rows"),
    )


def namesakes(box: DataFrame, players: DataFrame) -> DataFrame:
    """Name pairs carried by two or more person ids in the dimension or the box scores."""
    ids = (named(players).select(*PLAYER_KEY, "personId")
           .unionByName(named(box).select(*PLAYER_KEY, "personId"))
           .distinct())
    shared = (ids.groupBy(*PLAYER_KEY)
              .agg(F.count(F.lit(1)).alias("person_ids"), F.min("personId").alias("min_person_id"))
              .where(F.col("person_ids") >= 2))
    box_rows = distinct_games(named(box)).groupBy(*PLAYER_KEY).agg(F.count(F.lit(1)).alias("box_rows"))
    return (shared.join(box_rows, list(PLAYER_KEY), "left")
            .select(*PLAYER_KEY, F.col("person_ids").cast("bigint"), "min_person_id",
                    F.coalesce(F.col("box_rows"), F.lit(0)).cast("bigint").alias("box_rows")))


def fresh_profiles(totals: DataFrame, resolved: DataFrame,
                   template: str = HEADSHOT_URL_TEMPLATE) -> DataFrame:
    """Profile rows from season totals and resolved ids, one per full name.

    Two name pairs can give one full name ("A B" + "C" and "A" + "B C"); the
    lower person id wins.
    """
    joined = totals.join(resolved, list(PLAYER_KEY)).withColumn("full_name", full_name())
    pick = F.min(F.struct("personId", "season_fp", "games_played", "avg_fp", "position"))
    one = joined.groupBy("full_name").agg(pick.alias("_p"))
    player_id = F.col("_p.personId").cast("string")
    return one.select(
        "full_name",
        player_id.alias("player_id"),
        headshot_url(player_id, template).alias("image_url"),
        F.col("_p.season_fp").alias("season_fp"),
        F.col("_p.games_played").alias("games_played"),
        F.col("_p.avg_fp").alias("avg_fp"),
        F.col("_p.position").alias("position"),
    )


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def merge_profiles(old: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert fresh profiles into an old snapshot, keyed by full name.

    Fresh values win, except that a non-empty old position is kept; entries
    only in the old snapshot survive unchanged.
    """
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in PROFILE_COLUMNS])
    f = fresh.select(*[F.col(c).alias(f"f_{c}") for c in PROFILE_COLUMNS])
    j = o.join(f, F.col("o_full_name") == F.col("f_full_name"), "full_outer")
    in_fresh = F.col("f_full_name").isNotNull()
    cols = [F.coalesce(F.col("f_full_name"), F.col("o_full_name")).alias("full_name")]
    for c in PROFILE_COLUMNS[1:]:
        if c == "position":
            value = F.when(_nonempty(F.col("o_position")), F.col("o_position")).otherwise(
                F.when(in_fresh, F.col("f_position")).otherwise(F.col("o_position")))
        else:
            value = F.when(in_fresh, F.col(f"f_{c}")).otherwise(F.col(f"o_{c}"))
        cols.append(value.alias(c))
    return j.select(*cols)


def refresh_profiles(box: DataFrame, players: DataFrame, previous: DataFrame,
                     season_start: dt.datetime = SEASON_START,
                     template: str = HEADSHOT_URL_TEMPLATE) -> DataFrame:
    """The refreshed profile table: season totals merged into the previous snapshot."""
    fresh = fresh_profiles(season_totals(box, season_start),
                           resolve_players(box, players, season_start), template)
    return merge_profiles(previous.select(*PROFILE_COLUMNS), fresh)


def profile_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Entries of ``new`` that are added or differ from ``old`` (NULL-safe)."""
    o = old.select("full_name", F.lit(True).alias("_in_old"),
                   *[F.col(c).alias(f"o_{c}") for c in COMPARED_FIELDS])
    j = new.join(o, "full_name", "left")
    exists = F.coalesce(F.col("_in_old"), F.lit(False))
    differs = None
    for c in COMPARED_FIELDS:
        d = ~F.col(c).eqNullSafe(F.col(f"o_{c}"))
        differs = d if differs is None else differs | d
    change = F.when(~exists, F.lit("added")).when(differs, F.lit("updated"))
    return (j.withColumn("change_type", change).where(F.col("change_type").isNotNull())
            .select("full_name", "change_type", "player_id", "season_fp", "games_played",
                    "avg_fp", "position"))


def roster_positions(roster: DataFrame) -> DataFrame:
    """Position code of each roster entry from its free-text label."""
    return roster.select("id", "full_name", normalize_position("POSITION").alias("position"))


def backfill_positions(profiles: DataFrame, roster: DataFrame) -> DataFrame:
    """Fill NULL or empty profile positions from the lowest-id roster entry of that name."""
    coded = roster_positions(roster)
    best = (coded.groupBy("full_name")
            .agg(F.min(F.struct("id", "position")).alias("_r"))
            .select("full_name", F.col("_r.position").alias("roster_position")))
    j = profiles.join(best, "full_name", "left")
    filled = F.when(~_nonempty(F.col("position")) & F.col("roster_position").isNotNull(),
                    F.col("roster_position")).otherwise(F.col("position"))
    return j.select(*[filled.alias(c) if c == "position" else F.col(c) for c in PROFILE_COLUMNS])


def game_log(box: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every distinct box-score row with fantasy points and its profile fields."""
    rows = distinct_games(box).withColumn("fp", fantasy_points()).withColumn("full_name", full_name())
    prof = profiles.select("full_name", "player_id", "image_url", "position")
    j = rows.join(prof, "full_name", "left")
    return j.select(
        "gameId", "personId", "firstName", "lastName", "gameDate", "playerteamName",
        "opponentteamName", "numMinutes", "fp", "player_id", "image_url", "position",
        F.nullif(F.substring("position", 1, 1), F.lit("")).alias("primary_position"),
    )
