"""Display strings: headshot URLs and matchup messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.config import HEADSHOT_URL_TEMPLATE


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def headshot_url(player_id: str | Column, template: str = HEADSHOT_URL_TEMPLATE) -> Column:
    """Image URL of a player from the stringified id."""
    return F.format_string(template, _c(player_id))


def matchup_message(team: str | Column, position: str | Column, oss: str | Column,
                    rank: str | Column) -> Column:
    """'{team} allow {rank}ᵗʰ highest FP to {position}s'.

    'vs. {team}' when the cell has no rank, and the empty string when the
    strength is 0.  The ordinal suffix is always 'ᵗʰ'.
    """
    team, position, oss, rank = _c(team), _c(position), _c(oss), _c(rank)
    ranked = F.concat(team, F.lit(" allow "), rank.cast("string"),
                      F.lit("ᵗʰ highest FP to "), position, F.lit("s"))
    return (
        F.when(oss == 0, F.lit(""))
        .when(rank.isNull(), F.concat(F.lit("vs. "), team))
        .otherwise(ranked)
    )
