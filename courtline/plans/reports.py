"""Dashboard report jobs: leaderboards, hot players, trade lists, sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.config import DEFAULT_AS_OF, SEASON_END, SEASON_START
from courtline.functions import played
from courtline.operators import form as FO
from courtline.operators import leaderboards as LB
from courtline.operators import profiles as P
from courtline.operators import sketches as SK
from courtline.operators.dedup import on_day, since
from courtline.plans.inputs import Inputs
from courtline.plans.profiles import refreshed_profiles


def recent_form(spark: SparkSession, data_dir: str, start: dt.datetime = SEASON_START,
                inputs: Inputs | None = None) -> DataFrame:
    """Mean fp, games played and latest team over each player's last five games."""
    return FO.recent_form((inputs or Inputs(spark, data_dir)).box, start)


def hot_players(spark: SparkSession, data_dir: str, start: dt.datetime = SEASON_START, k: int = 3,
                inputs: Inputs | None = None) -> DataFrame:
    """The players with the most fantasy points over their last five games."""
    return FO.hot_players((inputs or Inputs(spark, data_dir)).box, start, k=k)


def leader_history(spark: SparkSession, data_dir: str, start: dt.datetime = SEASON_START, k: int = 3,
                   inputs: Inputs | None = None) -> DataFrame:
    """Game-by-game fp of the hot players, the trend chart's data."""
    t = inputs or Inputs(spark, data_dir)
    return FO.leader_history(t.box, refreshed_profiles(spark, data_dir, inputs=t), start, k=k)


def candidates(spark: SparkSession, data_dir: str, start: dt.datetime = SEASON_START,
               inputs: Inputs | None = None) -> DataFrame:
    t = inputs or Inputs(spark, data_dir)
    return t.shared("candidates", (start,), lambda: FO.trade_candidates(
        refreshed_profiles(spark, data_dir, inputs=t), FO.recent_form(t.box, start)))


def trade_candidates(spark: SparkSession, data_dir: str, start: dt.datetime = SEASON_START,
                     inputs: Inputs | None = None) -> DataFrame:
    """Regular high scorers whose recent form departs from their season average."""
    return candidates(spark, data_dir, start, inputs=inputs)


def trade_breakdown(spark: SparkSession, data_dir: str, start: dt.datetime = SEASON_START) -> DataFrame:
    """Each candidate's gap between recent form and season average by statistic, to tell a bigger role from a hot hand."""
    t = Inputs(spark, data_dir)
    return FO.trade_breakdown(candidates(spark, data_dir, start, inputs=t), t.box, start)


def buy_low(spark: SparkSession, data_dir: str, k: int = 2, inputs: Inputs | None = None) -> DataFrame:
    """The candidates furthest below their season average."""
    return FO.buy_low(candidates(spark, data_dir, inputs=inputs), k)


def sell_high(spark: SparkSession, data_dir: str, k: int = 2, inputs: Inputs | None = None) -> DataFrame:
    """The candidates furthest above their season average."""
    return FO.sell_high(candidates(spark, data_dir, inputs=inputs), k)


def form_comparison(spark: SparkSession, data_dir: str, k: int = 2, inputs: Inputs | None = None) -> DataFrame:
    """Last-five and season averages of the buy-low and sell-high players."""
    pool = candidates(spark, data_dir, inputs=inputs)
    return FO.form_comparison({"buy_low": FO.buy_low(pool, k), "sell_high": FO.sell_high(pool, k)})


def slate_leaderboards(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       k: int = 5, inputs: Inputs | None = None) -> DataFrame:
    """Top performers of the previous slate overall and by position."""
    t = inputs or Inputs(spark, data_dir)
    day = LB.previous_slate(as_of)
    rows = LB.board_rows(on_day(t.box, day), refreshed_profiles(spark, data_dir, inputs=t))
    return LB.leaderboards(rows, k).drop("game_date")


def daily_top_performers(spark: SparkSession, data_dir: str, start: dt.datetime = SEASON_START,
                         end: dt.date = SEASON_END, k: int = 5, inputs: Inputs | None = None) -> DataFrame:
    """Leaderboards for every game day of the season."""
    t = inputs or Inputs(spark, data_dir)
    hi = dt.datetime.combine(end, dt.time()) + dt.timedelta(days=1)
    box = since(t.box, start).where(F.col("gameDate") < F.lit(hi))
    return LB.leaderboards(LB.board_rows(box, refreshed_profiles(spark, data_dir, inputs=t)), k)


def approx_distinct_players_by_team(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """HyperLogLog estimate of the distinct players who appeared for each team."""
    box = (inputs or Inputs(spark, data_dir)).box
    return SK.approx_distinct_by(box, "playerteamName", "personId", "approx_players")


def approx_fp_quantiles_by_position(spark: SparkSession, data_dir: str,
                                    start: dt.datetime = SEASON_START, inputs: Inputs | None = None) -> DataFrame:
    """Sketch percentiles (10th, 50th, 90th) of single-game fp per primary position."""
    t = inputs or Inputs(spark, data_dir)
    log = P.game_log(since(t.box, start), refreshed_profiles(spark, data_dir, inputs=t))
    rows = log.where(played() & F.col("fp").isNotNull() & F.col("primary_position").isNotNull())
    return SK.approx_quantiles_by(rows, "primary_position", "fp")



def fp_consistency(spark: SparkSession, data_dir: str, start: dt.datetime = SEASON_START,
                   inputs: Inputs | None = None) -> DataFrame:
    """Season spread of single-game fantasy points per player (boom/bust view)."""
    return FO.fp_consistency((inputs or Inputs(spark, data_dir)).box, start)
