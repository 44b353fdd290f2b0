"""Model features: lagged form, opponent strength and minutes vacated by injuries.

Rows are filtered first (window, minutes, profile position, opponent
strength) and only then lagged, so a player's first kept row has no history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.config import DEFAULT_AS_OF, LOOKBACK_DAYS
from courtline.functions import fantasy_points, played
from courtline.operators.dedup import GAME_ORDER, PLAYER_KEY, distinct_games, named, since, trailing_days
from courtline.operators.injuries import ruled_out
from courtline.operators.matchups import opponent_strength_from_rows, with_opponent_strength, with_profile_position
from courtline.operators.windows import lagged_means
from courtline.session import materialize

TRAINING_COLUMNS = ("gameId", "personId", "firstName", "lastName", "playerteamName", "gameDate",
                    "numMinutes", "opponent_oss", "recent_avg_fp", "season_avg_fp", "bfi", "fp")
RECENT_GAMES = 5


def add_lags(rows: DataFrame, key=PLAYER_KEY, order=GAME_ORDER, n: int = RECENT_GAMES) -> DataFrame:
    """recent_avg_fp, season_avg_fp, avg_minutes and games_before from earlier rows."""
    return lagged_means(
        rows, key, order,
        rolling={"recent_avg_fp": ("fp", n)},
        expanding={"season_avg_fp": "fp", "avg_minutes": "numMinutes"},
        count_col="games_before",
    )


def played_window_rows(box: DataFrame, profiles: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       days: int = LOOKBACK_DAYS) -> DataFrame:
    """Distinct played rows of the trailing window with a non-empty profile position and fp."""
    rows = distinct_games(trailing_days(box, as_of, days).where(played()))
    return with_profile_position(rows, profiles).withColumn("fp", fantasy_points())


def kept_rows(window_rows: DataFrame, strength: DataFrame) -> DataFrame:
    """Window rows whose (opponent, primary position) has a strength cell."""
    return with_opponent_strength(window_rows, strength)


def _window_inputs(box: DataFrame, profiles: DataFrame, as_of: dt.datetime, days: int,
                   measure: str = "points") -> tuple[DataFrame, DataFrame]:
    """(kept rows, strength table) from one materialized copy of the window's rows."""
    window_rows = materialize(played_window_rows(box, profiles, as_of, days))
    strength = opponent_strength_from_rows(window_rows, measure)
    return kept_rows(window_rows, strength), strength


def _finish(lagged: DataFrame) -> DataFrame:
    out = lagged.select(*[F.col(c) for c in TRAINING_COLUMNS])
    return out.dropna(subset=list(TRAINING_COLUMNS))


def training_features(box: DataFrame, profiles: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                      days: int = LOOKBACK_DAYS, n: int = RECENT_GAMES) -> DataFrame:
    """The feature table with ``bfi = 0``; rows lacking any value are dropped."""
    kept, _ = _window_inputs(box, profiles, as_of, days)
    rows = kept.withColumn("bfi", F.lit(0.0))
    return _finish(add_lags(rows, n=n))


def _candidates(kept: DataFrame, injuries: DataFrame) -> DataFrame:
    """Ruled-out players (by full name) who have a kept row for the listing team."""
    on_team = kept.select(F.col("full_name").alias("q_name"), F.col("playerteamName").alias("TEAM"),
                          F.col("position").alias("q_position")).distinct()
    outs = ruled_out(injuries).withColumnRenamed("player_name", "q_name")
    return outs.join(on_team, ["TEAM", "q_name"])


def _targets(kept: DataFrame) -> DataFrame:
    """Distinct (team, tip-off) pairs of the kept rows with the report date."""
    return kept.select(F.col("playerteamName").alias("TEAM"), F.col("gameDate").alias("t")).distinct() \
        .withColumn("DATE", F.to_date("t"))


def _impact_as_of(kept: DataFrame, injuries: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Per (team, tip-off, code): summed mean minutes of out players before that tip-off."""
    return (vacated_minutes(kept, injuries, targets)
            .groupBy("TEAM", "t", F.substring("q_position", 1, 1).alias("_code"))
            .agg(F.coalesce(F.sum("q_minutes"), F.lit(0.0)).alias("_impact"),
                 F.lit(True).alias("_matched")))


def vacated_minutes(kept: DataFrame, injuries: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Per (team, tip-off, ruled-out name): that player's mean minutes over kept rows before the tip-off.

    ``targets`` are the tip-offs ``(TEAM, t, DATE)`` to look at, by default those of the kept rows.
    """
    cand = (_targets(kept) if targets is None else targets).join(_candidates(kept, injuries), ["TEAM", "DATE"])
    # As-of lookup without a range join: probes are unioned into each name's
    # per-tip-off minute totals and a running sum is read at each probe.  A
    # name has at most one totals row per tip-off time, so its window is
    # bounded by the calendar, not by the data volume.
    totals = kept.groupBy(F.col("full_name").alias("q_name"), F.col("gameDate").alias("ts")).agg(
        F.sum("numMinutes").alias("s"), F.count("numMinutes").alias("c"))
    probes = cand.select("q_name", F.col("t").alias("ts")).distinct()
    timeline = (totals.withColumn("_probe", F.lit(False))
                .unionByName(probes.select("q_name", "ts", F.lit(None).cast("double").alias("s"),
                                           F.lit(None).cast("bigint").alias("c"),
                                           F.lit(True).alias("_probe"))))
    w = (Window.partitionBy("q_name").orderBy("ts", F.col("_probe").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (timeline.select("q_name", "ts", "_probe", F.sum("s").over(w).alias("S"),
                              F.sum("c").over(w).alias("C"))
              .where("_probe")
              .select("q_name", F.col("ts").alias("t"),
                      F.when(F.col("C") > 0, F.col("S") / F.col("C")).alias("q_minutes")))
    return cand.join(before, ["q_name", "t"], "left")


def _impact_exact(lagged: DataFrame, injuries: DataFrame) -> DataFrame:
    """Per (team, tip-off, code): summed lagged minutes of out players who also have a row then."""
    cand = _targets(lagged).join(_candidates(lagged, injuries), ["TEAM", "DATE"])
    # Several rows of one name at one tip-off: the last in game order counts.
    at_t = (lagged.groupBy(F.col("full_name").alias("q_name"), F.col("gameDate").alias("t"))
            .agg(F.max_by("avg_minutes", F.struct("gameId", "personId")).alias("q_minutes")))
    impacts = cand.join(at_t, ["q_name", "t"])
    all_known = F.count("q_minutes") == F.count(F.lit(1))
    return (impacts.groupBy("TEAM", "t", F.substring("q_position", 1, 1).alias("_code"))
            .agg(F.when(all_known, F.sum("q_minutes")).alias("_impact"), F.lit(True).alias("_matched")))


def _attach_bfi(rows: DataFrame, impact: DataFrame) -> DataFrame:
    j = rows.join(impact,
                  (rows["playerteamName"] == impact["TEAM"]) & (rows["gameDate"] == impact["t"])
                  & (F.substring(rows["position"], 1, 1) == impact["_code"]), "left")
    bfi = F.when(F.col("_matched").isNull(), F.lit(0.0)).otherwise(F.col("_impact"))
    return j.withColumn("bfi", bfi).drop("TEAM", "t", "_code", "_impact", "_matched")


def training_features_with_injuries(box: DataFrame, profiles: DataFrame, injuries: DataFrame,
                                    mode: str = "as_of", as_of: dt.datetime = DEFAULT_AS_OF,
                                    days: int = LOOKBACK_DAYS, n: int = RECENT_GAMES) -> DataFrame:
    """The feature table with ``bfi`` from the injury report.

    ``mode="as_of"``: each same-position teammate listed Out that day adds
    their mean minutes over kept rows before the game.  ``mode="exact"``: they
    add only if they also have a kept row at that exact tip-off, and then that
    row's lagged mean minutes (a missing mean voids the row).
    ``mode="zero"`` is :func:`training_features`.
    """
    if mode == "zero":
        return training_features(box, profiles, as_of, days, n)
    kept, _ = _window_inputs(box, profiles, as_of, days)
    if mode == "as_of":
        lagged = add_lags(_attach_bfi(kept, _impact_as_of(kept, injuries)), n=n)
    elif mode == "exact":
        lagged = materialize(add_lags(kept, n=n))  # read by four branches
        lagged = _attach_bfi(lagged, _impact_exact(lagged, injuries))
    else:
        raise ValueError(f"unknown injury mode {mode!r}")
    return _finish(lagged)


def slate_impact(box: DataFrame, profiles: DataFrame, injuries: DataFrame, rows: DataFrame, day: dt.date,
                 as_of: dt.datetime = DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Slate ``rows`` (with ``playerteamName`` and ``position``) and the ``bfi`` that the day's report gives them.

    It is the as-of injury feature for a game at the start of ``day``.
    """
    kept, _ = _window_inputs(box, profiles, as_of, days)
    rows = rows.withColumn("gameDate", F.lit(dt.datetime.combine(day, dt.time())))
    targets = rows.select(F.col("playerteamName").alias("TEAM"), F.col("gameDate").alias("t"), F.lit(day).alias("DATE")).distinct()
    return _attach_bfi(rows, _impact_as_of(kept, injuries, targets)).drop("gameDate")


def rolling_form(box: DataFrame, start: dt.datetime, n: int = RECENT_GAMES) -> DataFrame:
    """Season-long lagged form of every played, named, distinct row since ``start``."""
    rows = distinct_games(named(since(box, start)).where(played())).withColumn("fp", fantasy_points())
    lagged = add_lags(rows, n=n)
    return lagged.select("gameId", "personId", "firstName", "lastName", "gameDate", "fp",
                         "recent_avg_fp", "season_avg_fp", "avg_minutes", "games_before")



def minutes_vacated_daily(box: DataFrame, profiles: DataFrame, injuries: DataFrame,
                          as_of: dt.datetime = DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per (team, tip-off, position code): players ruled out and their usual minutes.

    A ruled-out player counts for the first letter of their position; their
    usual minutes are their mean over kept rows before the tip-off (with no
    earlier rows they are counted but add no minutes).
    """
    kept, _ = _window_inputs(box, profiles, as_of, days)
    vac = vacated_minutes(kept, injuries)
    return vac.groupBy(F.col("TEAM").alias("playerteamName"), F.col("t").alias("gameDate"),
                       F.substring("q_position", 1, 1).alias("position")).agg(
        F.count(F.lit(1)).alias("out_players"),
        F.coalesce(F.sum("q_minutes"), F.lit(0.0)).alias("minutes_vacated"))
