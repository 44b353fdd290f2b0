"""Defaults shared by the jobs and the session helpers.

Every job takes these as keyword parameters; the values here are the season
calendar the product was built for.
"""

from __future__ import annotations

import datetime as dt

# First day of the regular season; profile, form and history jobs start here.
SEASON_START = dt.datetime(2024, 10, 22)
# Last box-score day of the season.
SEASON_END = dt.date(2025, 4, 12)
# Day whose profile table the history job shows by default.
HISTORY_DAY = dt.date(2025, 1, 15)
# As-of time of the 30-day jobs (opponent strength, training features).
DEFAULT_AS_OF = dt.datetime(2025, 4, 13, 12, 0, 0)
# The slate the prediction jobs score.
PREDICTION_DAY = dt.date(2025, 4, 13)
# Length of the trailing window of opponent strength and training features.
LOOKBACK_DAYS = 30
# Hours subtracted from as_of before taking the previous slate's date.
SLATE_OFFSET_HOURS = 8
# Headshot location, filled with the stringified person id.
HEADSHOT_URL_TEMPLATE = "https://images.example.invalid/headshots/260x190/%s.png"

# Position codes in the order they are joined ("G-F", "F-C", ...).
POSITION_CODES = ("G", "F", "C")
# Leaderboard categories and the position prefix each one filters on.
LEADERBOARD_CATEGORIES = (("Guards", "G"), ("Forwards", "F"), ("Centers", "C"))

# Names of the model's input columns and its label.
FEATURE_COLUMNS = ("numMinutes", "opponent_oss", "recent_avg_fp", "season_avg_fp", "bfi")
LABEL_COLUMN = "fp"
