"""Box-score validation rules shared by the ingest and quarantine jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.sources.tables import STAT_COLUMNS

REQUIRED_COLUMNS = ("gameId", "personId", "lastName", "gameDate", "playerteamName", "opponentteamName")
MAX_MINUTES = 70.0
# (made, attempted) pairs that must satisfy made <= attempted.
MADE_ATTEMPTED = (
    ("fieldGoalsMade", "fieldGoalsAttempted"),
    ("threePointersMade", "threePointersAttempted"),
    ("freeThrowsMade", "freeThrowsAttempted"),
    ("threePointersMade", "fieldGoalsMade"),
)


def _any(conds: list[Column]) -> Column:
    out = None
    for c in conds:
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else out | c
    return out


def failure_reason() -> Column:
    """Name of the first rule a row breaks, or NULL for a valid row.

    Rules in order: a required column is NULL; a statistic other than
    plus-minus is negative; minutes above 70; a made count above its
    attempts (or threes made above field goals made).  NULL statistics pass.
    """
    missing = _any([F.col(c).isNull() for c in REQUIRED_COLUMNS])
    negative = _any([F.col(c) < 0 for c in STAT_COLUMNS if c != "plusMinusPoints"])
    too_long = _any([F.col("numMinutes") > MAX_MINUTES])
    over = _any([F.col(m) > F.col(a) for m, a in MADE_ATTEMPTED])
    return (F.when(missing, F.lit("missing_key"))
            .when(negative, F.lit("negative_stat"))
            .when(too_long, F.lit("minutes_over_70"))
            .when(over, F.lit("made_over_attempted")))


def _distinct(box: DataFrame) -> DataFrame:
    """Full-row distinct, with rows brought together by time.

    Equal rows share their time and ids, so the one shuffle that brings them together also
    gathers each month's rows, and no rows are held in memory before it.
    """
    return box.repartitionByRange("gameDate", "gameId", "personId").distinct()


def split_valid(box: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with game_month, invalid rows with reason), exact repeats removed.

    Full-row distinct: the ingest job is where row identity is established,
    so it relies on no key.  Either side lies in order of time.
    """
    reason = failure_reason()
    valid = _distinct(box.where(reason.isNull())).withColumn("game_month", F.trunc(F.to_date("gameDate"), "month"))
    return valid, _distinct(box.where(reason.isNotNull())).withColumn("reason", reason)
