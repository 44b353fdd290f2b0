"""Position codes: from flags, from free-text labels, and prefix tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _join_codes(guard: Column, forward: Column, center: Column) -> Column:
    # concat_ws skips NULLs; with no code at all it yields "", which becomes NULL.
    joined = F.concat_ws(
        "-",
        F.when(guard, F.lit("G")),
        F.when(forward, F.lit("F")),
        F.when(center, F.lit("C")),
    )
    return F.nullif(joined, F.lit(""))


def position_from_flags(guard: str | Column = "guard", forward: str | Column = "forward",
                        center: str | Column = "center") -> Column:
    """Join the set flags as G, F, C with '-'; a NULL flag counts as false."""
    return _join_codes(
        F.coalesce(_c(guard), F.lit(False)),
        F.coalesce(_c(forward), F.lit(False)),
        F.coalesce(_c(center), F.lit(False)),
    )


def normalize_position(label: str | Column) -> Column:
    """Code of a free-text label such as 'Forward-Guard' (-> 'G-F').

    Looks for GUARD, FORWARD and CENTER ignoring case; word order in the label
    does not matter.  NULL when no word is found.
    """
    upper = F.upper(_c(label))
    return _join_codes(
        F.coalesce(upper.contains("GUARD"), F.lit(False)),
        F.coalesce(upper.contains("FORWARD"), F.lit(False)),
        F.coalesce(upper.contains("CENTER"), F.lit(False)),
    )


def primary_position(position: str | Column = "position") -> Column:
    """First letter of the code; NULL for a NULL or empty code."""
    return F.nullif(F.substring(_c(position), 1, 1), F.lit(""))


def at_position(position: str | Column, code: str | None) -> Column:
    """Whether the code starts with ``code``; ``None`` or 'All' accepts any known code."""
    pos = _c(position)
    if code is None or code == "All":
        return pos.isNotNull()
    return F.coalesce(pos.startswith(code), F.lit(False))
