"""Weekly outlook and trade breakdown on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from cases import box, box_row, profiles, schedule, teams
from courtline.operators.matchups import weekly_outlook


def test_back_to_backs_across_weeks_and_strength_at_week_start(spark):
    start = dt.datetime(2025, 3, 1)
    # Sunday 2 and Monday 3 March lie in different weeks; team 9 is unknown.
    games = [(1, dt.datetime(2025, 3, 2, 23), 1, 2), (2, dt.datetime(2025, 3, 3, 1), 3, 1), (3, dt.datetime(2025, 3, 4, 20), 1, 9), (4, dt.datetime(2025, 2, 28), 1, 2)]
    table = schedule(spark, [{"gameId": g, "gameDateTimeEst": t, "hometeamId": h, "awayteamId": a, "arenaCity": "C"} for g, t, h, a in games])
    clubs = teams(spark, [{"teamId": k, "simpleName": n, "abbreviation": n, "teamName": n, "location": n} for k, n in ((1, "X"), (2, "Y"), (3, "Z"))])
    rows = [box_row(1, 1, "Gus", "G", dt.datetime(2025, 2, 20), opp="Y", points=8.0), box_row(2, 1, "Gus", "G", dt.datetime(2025, 3, 2, 20), opp="Z", points=20.0),
            box_row(3, 1, "Gus", "G", dt.datetime(2025, 3, 3), opp="Z", points=99.0), box_row(4, 2, "Flo", "F", dt.datetime(2025, 1, 1), opp="Y", points=50.0)]
    prof = profiles(spark, [{"full_name": "Gus G", "position": "G-F"}, {"full_name": "Flo F", "position": "F"}])
    found = {(r["week_start"].isoformat(), r["simpleName"]): tuple(r)[3:] for r in weekly_outlook(table, clubs, box(spark, rows), prof, start).collect()}
    assert found == {("2025-02-24", "X"): (1, 0, None, 8.0, 8.0), ("2025-02-24", "Y"): (1, 0, None, None, None),
                     ("2025-03-03", "X"): (2, 2, None, 20.0, 20.0), ("2025-03-03", "Z"): (1, 0, None, None, None)}
