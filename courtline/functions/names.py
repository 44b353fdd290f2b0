"""Player-name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def full_name(first: str | Column = "firstName", last: str | Column = "lastName") -> Column:
    """Lookup key ``first + " " + last``; NULL when either part is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def split_name(full: str | Column) -> tuple[Column, Column]:
    """Split a full name at its first space into (first, rest)."""
    parts = F.split(_c(full), " ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def reorder_name(listed: str | Column) -> Column:
    """``Last, First`` to ``First Last``.

    The text is split at every ", "; with two or more pieces the result is the
    second piece, a space and the first piece.  Anything else gives NULL.
    Nothing is trimmed, so a trailing space survives.
    """
    parts = F.split(_c(listed), ", ")
    return F.when(F.size(parts) >= 2, F.concat(F.get(parts, 1), F.lit(" "), F.get(parts, 0)))
