"""Column expressions used across the jobs; all run JVM-side inside codegen."""

from courtline.functions.names import full_name, reorder_name, split_name
from courtline.functions.positions import (
    at_position,
    normalize_position,
    position_from_flags,
    primary_position,
)
from courtline.functions.scoring import FP_WEIGHTS, fantasy_points, played, round1
from courtline.functions.text import headshot_url, matchup_message

__all__ = [
    "FP_WEIGHTS", "at_position", "fantasy_points", "full_name", "headshot_url",
    "matchup_message", "normalize_position", "played", "position_from_flags",
    "primary_position", "reorder_name", "round1", "split_name",
]
