"""How players do with a given teammate and in the games that teammate is ruled out of."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.config import SEASON_START
from courtline.functions import fantasy_points, full_name, played
from courtline.operators.dedup import BOX_KEY, named, since
from courtline.operators.injuries import ruled_out


def team_games(rows: DataFrame) -> DataFrame:
    """``(gameId, playerteamName, days, players)``: one row for each team's game, with all who played for it.

    Repeats are dropped and teams gathered after one shuffle on the game.
    """
    rows = rows.where("gameId IS NOT NULL AND playerteamName IS NOT NULL").repartition("gameId").dropDuplicates(list(BOX_KEY))
    return rows.groupBy("gameId", "playerteamName").agg(
        F.collect_set(F.to_date("gameDate")).alias("days"),
        F.collect_list(F.struct("personId", "firstName", "lastName", full_name().alias("full_name"), "numMinutes", "fp")).alias("players"))


def with_teammates(games: DataFrame, injuries: DataFrame) -> DataFrame:
    """The games of teams with ruled-out players, with ``mates``: ``(teammate, present)`` for each of these that counts.

    A teammate is present in games with a row of that name for the team, and absent from the
    team's games on days that a report rules the name out, unless there is a row all the
    same.  Players who are never ruled out have no games without them and are left out.
    """
    outs = ruled_out(injuries).groupBy(F.col("TEAM").alias("playerteamName")).agg(
        F.collect_list(F.struct("DATE", "player_name")).alias("outs"), F.collect_set("player_name").alias("ever_out"))
    here = F.array_distinct(F.col("players.full_name"))
    out_now = F.filter("outs", lambda line: F.array_contains("days", line["DATE"]))["player_name"]

    def marked(names: F.Column, present: bool) -> F.Column:
        return F.transform(names, lambda name: F.struct(name.alias("teammate"), F.lit(present).alias("present")))

    return games.join(outs, "playerteamName").select("playerteamName", "players", F.concat(
        marked(F.array_intersect(here, "ever_out"), True), marked(F.array_except(out_now, here), False)).alias("mates"))


def absence_splits(box: DataFrame, injuries: DataFrame, start: dt.datetime = SEASON_START) -> DataFrame:
    """Each player's games, minutes and fantasy points with and without each teammate.

    Rows are played games since ``start``; players need games of both kinds.  Games are
    brought together by team before players meet their teammates, so that the pairs are
    summed up where they arise and only the games themselves are shuffled.
    """
    games = team_games(named(since(box, start)).where(played()).withColumn("fp", fantasy_points()))
    pairs = (with_teammates(games.repartition("playerteamName"), injuries)
             .select("playerteamName", "mates", F.inline("players")).select("*", F.inline("mates")).where("teammate <> full_name"))

    def side(kind: str, here: F.Column) -> list[F.Column]:
        return [F.count_if(here).alias(f"games_{kind}"), F.avg(F.when(here, F.col("numMinutes"))).alias(f"minutes_{kind}"),
                F.avg(F.when(here, F.col("fp"))).alias(f"fp_{kind}")]

    splits = pairs.groupBy("personId", "firstName", "lastName", "playerteamName", "teammate").agg(
        *side("with", F.col("present")), *side("without", ~F.col("present")))
    return splits.where("games_with > 0 AND games_without > 0")
