"""Fantasy scoring, the played flag and one-decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fantasy-point weight of each box-score statistic.  Free-throw misses cost a
# point: -1 per attempt and +1 per make.
FP_WEIGHTS = {
    "points": 1.0,
    "reboundsTotal": 1.0,
    "assists": 2.0,
    "turnovers": -2.0,
    "fieldGoalsMade": 2.0,
    "fieldGoalsAttempted": -1.0,
    "blocks": 4.0,
    "steals": 4.0,
    "freeThrowsAttempted": -1.0,
    "freeThrowsMade": 1.0,
    "threePointersMade": 1.0,
}


def fantasy_points(weights: dict[str, float] | None = None) -> Column:
    """Weighted sum of the statistics; NULL when any weighted statistic is NULL."""
    total = None
    for name, weight in (weights or FP_WEIGHTS).items():
        term = F.col(name).cast("double") * F.lit(float(weight))
        total = term if total is None else total + term
    return total


def played(minutes: str | Column = "numMinutes") -> Column:
    """True when minutes are above zero; zero or missing minutes are false."""
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return F.coalesce(m > 0, F.lit(False))


def round1(x: str | Column) -> Column:
    """Round to one decimal with halves to even after scaling by ten.

    ``rint`` rounds the scaled double half-to-even, so 0.25 -> 0.2 and
    0.35 -> 0.4; Spark's ``round`` works on decimals and gives 0.3 for 0.25.
    """
    c = F.col(x) if isinstance(x, str) else x
    return F.rint(c * 10.0) / 10.0
