"""Opponent strength: what each team allows to guards, forwards and centers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.config import DEFAULT_AS_OF, LOOKBACK_DAYS, POSITION_CODES, SEASON_END, SEASON_START
from courtline.functions import fantasy_points, full_name, played
from courtline.operators.dedup import distinct_games, since, trailing_days
from courtline.operators.games import game_sides
from courtline.operators.windows import rank_in_groups


def with_profile_position(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach the profile position by full name; rows without a non-empty one are dropped.

    The profile side has one row per name and grows only with the number of
    players: AQE broadcasts it when its measured size allows and otherwise
    keeps a sort-merge join, splitting the partition of a very common name.
    """
    prof = (profiles.select("full_name", "position")
            .where(F.col("position").isNotNull() & (F.col("position") != "")))
    return rows.withColumn("full_name", full_name()).join(prof, "full_name")


def allowed_rows(box: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct played rows with one row per listed position code ('G-F' counts twice)."""
    rows = with_profile_position(distinct_games(box.where(played())), profiles)
    return explode_codes(rows)


def explode_codes(rows: DataFrame) -> DataFrame:
    return rows.withColumn("code", F.explode(F.split("position", "-")))


def wide_from_rows(rows: DataFrame, measure: str = "points") -> DataFrame:
    """Team x code pivot of the mean ``measure`` plus ``n_<code>`` row counts.

    ``measure`` is ``points`` (real points) or ``fp`` (fantasy points).
    """
    value = fantasy_points() if measure == "fp" else F.col(measure)
    rows = explode_codes(rows).withColumn("_v", value)
    return (rows.groupBy("opponentteamName").pivot("code", list(POSITION_CODES))
            .agg(F.avg("_v").alias("avg"), F.count(F.lit(1)).alias("n")))


def opponent_strength_from_rows(rows: DataFrame, measure: str = "points") -> DataFrame:
    """Long table (opponentteamName, position, avg_fp_allowed) from played rows with positions.

    Every kept team gets a row for every code that occurs in the rows, 0
    where it has none or none with a value; a code nobody holds gets no rows at all, so lookups
    for it miss.
    """
    wide = wide_from_rows(rows, measure)
    present = wide.agg(*[F.max(f"{c}_n").alias(c) for c in POSITION_CODES])
    stacked = wide.select(
        "opponentteamName",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("position"),
                     F.when(F.coalesce(F.col(f"{c}_n"), F.lit(0)) == 0, F.lit(0.0))
                     .otherwise(F.coalesce(F.col(f"{c}_avg"), F.lit(0.0))).alias("avg_fp_allowed"))
            for c in POSITION_CODES
        ])).alias("_cell"),
    ).select("opponentteamName", "_cell.*")
    codes = present.select(F.explode(F.array(*[
        F.when(F.coalesce(F.col(c), F.lit(0)) > 0, F.lit(c)) for c in POSITION_CODES])).alias("position")
    ).where(F.col("position").isNotNull())
    # At most three codes: a bounded broadcast.
    return stacked.join(F.broadcast(codes), "position", "left_semi").select(
        "opponentteamName", "position", "avg_fp_allowed")


def opponent_strength(box: DataFrame, profiles: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                      days: int = LOOKBACK_DAYS, measure: str = "points") -> DataFrame:
    """Mean ``measure`` allowed per (team, code) over the trailing window, gaps filled with 0."""
    rows = with_profile_position(distinct_games(trailing_days(box, as_of, days).where(played())), profiles)
    return opponent_strength_from_rows(rows, measure)


def strength_matrix(strength: DataFrame) -> DataFrame:
    """One row per team with columns C, F and G; a missing cell is 0."""
    wide = strength.groupBy("opponentteamName").pivot("position", ["C", "F", "G"]).agg(
        F.first("avg_fp_allowed"))
    return wide.select("opponentteamName",
                       *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("C", "F", "G")])


def rank_opponents(strength: DataFrame) -> DataFrame:
    """Rank teams within each code, most allowed first, ties by team name."""
    cells = strength.select("position", "opponentteamName", "avg_fp_allowed")
    return rank_in_groups(cells, "position", [F.col("avg_fp_allowed").desc(), F.col("opponentteamName").asc()])


def strength_history(box: DataFrame, profiles: DataFrame, days: int = LOOKBACK_DAYS,
                     start: dt.datetime = SEASON_START, end: dt.date = SEASON_END) -> DataFrame:
    """Points allowed per (as-of date, team, code) over the ``days`` before each date.

    Rows are pre-aggregated per game day, team and code; each daily cell is
    then spread to the ``days`` as-of dates whose window holds it, so the
    expansion multiplies the small daily table, not the box scores.
    """
    hi = dt.datetime.combine(end, dt.time()) + dt.timedelta(days=1)
    box = box.where(F.col("gameDate") < F.lit(hi))
    game_days = since(box, start).select(F.to_date("gameDate").alias("as_of_date")).distinct()
    return strength_on_dates(box, profiles, game_days, start, days)


def strength_on_dates(box: DataFrame, profiles: DataFrame, dates: DataFrame, start: dt.datetime = SEASON_START,
                      days: int = LOOKBACK_DAYS) -> DataFrame:
    """As :func:`strength_history`, for any ``dates`` (``as_of_date``) from ``start`` on, with games or without."""
    rows = allowed_rows(since(box, start - dt.timedelta(days=days)), profiles)
    daily = rows.groupBy(F.to_date("gameDate").alias("game_day"), "opponentteamName", "code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("points").alias("s"), F.count("points").alias("c"))
    spread = daily.select(
        F.explode(F.sequence(F.date_add("game_day", 1), F.date_add("game_day", days))).alias("as_of_date"),
        "opponentteamName", "code", "n", "s", "c")
    # Bounded by the calendar, so broadcasting is safe.
    kept = spread.join(F.broadcast(dates), "as_of_date", "left_semi")
    agg = kept.groupBy("as_of_date", "opponentteamName", F.col("code").alias("position")).agg(
        F.sum("n").alias("rows"), F.sum("s").alias("_s"), F.sum("c").alias("_c"))
    return agg.select("as_of_date", "opponentteamName", "position",
                      F.col("rows").cast("bigint").alias("rows"),
                      F.when(F.col("_c") > 0, F.col("_s") / F.col("_c")).alias("avg_fp_allowed"))


def team_weeks(schedule: DataFrame, start: dt.datetime = SEASON_START) -> DataFrame:
    """Both sides of each game since ``start``: ``(week_start, teamId, otherId, second_night)``.

    Weeks begin on Monday.  ``second_night`` marks a game on the day after another of the
    team's games, be it in the same week or in the one before.
    """
    sides = game_sides(since(schedule, start, "gameDateTimeEst")).withColumn("day", F.to_date("gameDateTimeEst"))
    day_after = sides.select("teamId", F.date_add("day", 1).alias("day"), F.lit(True).alias("_played")).distinct()
    return sides.join(day_after, ["teamId", "day"], "left").select(
        F.trunc("day", "week").alias("week_start"), "teamId", "otherId", F.col("_played").isNotNull().alias("second_night"))


def weekly_outlook(schedule: DataFrame, teams: DataFrame, box: DataFrame, profiles: DataFrame, start: dt.datetime = SEASON_START,
                   days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each team's games of a week, back-to-backs, and what its opponents allow to each position.

    Opponents are taken as they stood when the week began.  A game whose opponent is unknown or
    has not been scored on at a position is left out of that position's mean.
    """
    weeks = team_weeks(schedule, start)
    first = start - dt.timedelta(days=start.weekday())
    dates = weeks.select(F.col("week_start").alias("as_of_date")).distinct()
    cells = strength_on_dates(box, profiles, dates, first, days).groupBy("as_of_date", "opponentteamName") \
        .pivot("position", list(POSITION_CODES)).agg(F.first("avg_fp_allowed"))
    opponents = teams.select(F.col("teamId").alias("otherId"), F.col("simpleName").alias("opponentteamName"))
    games = (weeks.join(teams.select("teamId", "simpleName"), "teamId").join(opponents, "otherId", "left")
             .join(cells.withColumnRenamed("as_of_date", "week_start"), ["week_start", "opponentteamName"], "left"))
    return games.groupBy("week_start", "teamId", "simpleName").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("second_night").alias("back_to_backs"), *[F.avg(c).alias(c) for c in ("C", "F", "G")])


def with_opponent_strength(df: DataFrame, strength: DataFrame, position_col: str = "position",
                           out_col: str = "opponent_oss") -> DataFrame:
    """Inner lookup of (opponentteamName, first letter of the position)."""
    s = strength.select("opponentteamName", F.col("position").alias("_code"),
                        F.col("avg_fp_allowed").alias(out_col))
    return (df.withColumn("_code", F.substring(F.col(position_col), 1, 1))
            .join(s, ["opponentteamName", "_code"]).drop("_code"))
