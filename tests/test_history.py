"""The profile table of a past day equals refreshing day by day up to it; absence splits by hand."""

from __future__ import annotations

import datetime as dt
import os

from cases import box, box_row, day, injuries
from courtline.operators.absences import absence_splits
from courtline.operators.profiles import refresh_profiles


def _rows(table):
    return sorted(map(repr, table.collect()))


def test_absence_splits_by_hand(spark):
    # Made up: B misses games 2 and 3, but only game 2 is in a report; C is listed for game 1 and plays all the same.
    rows = [box_row(g, 1, "Ann", "A", day(g), numMinutes=20.0 + g, points=float(g)) for g in (1, 2, 3, 4)]
    rows += [box_row(g, 2, "Bob", "B", day(g)) for g in (1, 4)] + [box_row(g, 3, "Cy", "C", day(g)) for g in (1, 2)] + [box_row(2, 4, "Bob", "B", day(2), team="Y", opp="X")]
    lines = [(2, "B, Bob"), (2, "B, Bob"), (1, "C, Cy"), (4, "A, Ann"), (3, "D, Di")]
    report = injuries(spark, [{"DATE": day(d).date(), "PLAYER": name, "TEAM": "X", "STATUS": "Out", "REASON": str(k)} for k, (d, name) in enumerate(lines)])
    found = {(r["firstName"], r["teammate"]): tuple(r)[5:] for r in absence_splits(box(spark, rows + rows[:2]), report).collect()}
    assert found == {("Ann", "Bob B"): (2, 22.5, 2.5, 1, 22.0, 2.0), ("Cy", "Bob B"): (1, 30.0, 10.0, 1, 30.0, 10.0)}


def test_absence_splits_shuffle_games_and_no_pairs_of_teammates(spark, capsys):
    report = injuries(spark, [{"DATE": day(2).date(), "PLAYER": "B, Bob", "TEAM": "X", "STATUS": "Out", "REASON": None}])
    absence_splits(box(spark, [box_row(1, 1, "Ann", "A", day(1))]), report).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "teammate" in line]
