"""Small hand-made box-score tables for the semantic cases.

Every player name, team and statistic here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

from courtline.sources.tables import BOX_SCORES, INJURIES, PLAYERS, PROFILES, SCHEDULE, TEAMS

STATS = {"numMinutes": 30.0, "points": 10.0, "assists": 0.0, "blocks": 0.0, "steals": 0.0,
         "fieldGoalsAttempted": 0.0, "fieldGoalsMade": 0.0, "threePointersAttempted": 0.0,
         "threePointersMade": 0.0, "freeThrowsAttempted": 0.0, "freeThrowsMade": 0.0,
         "reboundsDefensive": 0.0, "reboundsOffensive": 0.0, "reboundsTotal": 0.0,
         "foulsPersonal": 0.0, "turnovers": 0.0, "plusMinusPoints": 0.0}


def box_row(game_id, person_id, first, last, when, team="X", opp="Y", **stats):
    row = {"gameId": game_id, "personId": person_id, "firstName": first, "lastName": last,
           "gameDate": when, "playerteamCity": "C", "playerteamName": team, "opponentteamCity": "D",
           "opponentteamName": opp, "gameType": "Regular Season", "win": 1, "home": 1, **STATS}
    row.update(stats)
    return row


def frame(spark, rows, schema):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def box(spark, rows):
    return frame(spark, rows, BOX_SCORES)


def players(spark, rows):
    return frame(spark, rows, PLAYERS)


def profiles(spark, rows):
    return frame(spark, rows, PROFILES)


def injuries(spark, rows):
    return frame(spark, rows, INJURIES)


def schedule(spark, rows):
    return frame(spark, rows, SCHEDULE)


def teams(spark, rows):
    return frame(spark, rows, TEAMS)


def day(d: int, hour: int = 19) -> dt.datetime:
    """Tip-off ``d`` days after 2025-03-01."""
    return dt.datetime(2025, 3, 1, hour) + dt.timedelta(days=d)


def copy_tables(data_dir: str, scratch: str, *left_out: str) -> str:
    """The tables of a folder, but for some, in a new folder that can be written to."""
    target = os.path.join(scratch, "tables")
    os.makedirs(target)
    for file in os.listdir(data_dir):
        if file.removesuffix(".parquet") not in left_out:
            shutil.copyfile(os.path.join(data_dir, file), os.path.join(target, file))
    return target
