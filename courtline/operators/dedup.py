"""Removal of repeated box-score rows and the common row filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A box-score row is identified by its game and person; rows that share them
# are copies of one another.
BOX_KEY = ("gameId", "personId")
PLAYER_KEY = ("firstName", "lastName")
# Order of a player's games: tip-off, then game id, then person id (namesakes).
GAME_ORDER = ("gameDate", "gameId", "personId")


def distinct_games(box: DataFrame) -> DataFrame:
    """One row per (gameId, personId).

    Repeats are copies, so keeping any one of them is exact.  Repeats are
    rare, so a map-side combine would sort every input split for almost no
    reduction: the rows are hashed on the two ids first (no popular-name
    skew) and de-duplicated after that single shuffle.  Filter before this
    call: copies pass or fail together, and Spark moves no filter below it.
    """
    return box.repartition(*BOX_KEY).dropDuplicates(list(BOX_KEY))


def named(df: DataFrame) -> DataFrame:
    """Rows whose first and last name are both present (the player key)."""
    return df.where(F.col("firstName").isNotNull() & F.col("lastName").isNotNull())


def since(df: DataFrame, start: dt.datetime, col: str = "gameDate") -> DataFrame:
    """Rows at or after ``start``; a timestamp range the Parquet scan can push down."""
    return df.where(F.col(col) >= F.lit(start))


def trailing_days(df: DataFrame, as_of: dt.datetime, days: int, col: str = "gameDate") -> DataFrame:
    """Rows with ``as_of - days <= col <= as_of``; time of day counts."""
    lo = as_of - dt.timedelta(days=days)
    return df.where((F.col(col) >= F.lit(lo)) & (F.col(col) <= F.lit(as_of)))


def on_day(df: DataFrame, day: dt.date, col: str = "gameDate") -> DataFrame:
    """Rows in the half-open range [day 00:00, day + 1 00:00)."""
    lo = dt.datetime.combine(day, dt.time())
    return df.where((F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(lo + dt.timedelta(days=1))))
