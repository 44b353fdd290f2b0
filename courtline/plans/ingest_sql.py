"""DuckDB statements of what the ingest jobs return; the tests compare the jobs with them."""

_STATS = ("numMinutes", "points", "assists", "blocks", "steals", "fieldGoalsAttempted", "fieldGoalsMade",
          "threePointersAttempted", "threePointersMade", "freeThrowsAttempted", "freeThrowsMade",
          "reboundsDefensive", "reboundsOffensive", "reboundsTotal", "foulsPersonal", "turnovers")

REASON = f"""
CASE
  WHEN gameId IS NULL OR personId IS NULL OR lastName IS NULL OR gameDate IS NULL
       OR playerteamName IS NULL OR opponentteamName IS NULL THEN 'missing_key'
  WHEN {" OR ".join(f"coalesce({c} < 0, false)" for c in _STATS)} THEN 'negative_stat'
  WHEN coalesce(numMinutes > 70, false) THEN 'minutes_over_70'
  WHEN coalesce(fieldGoalsMade > fieldGoalsAttempted, false)
    OR coalesce(threePointersMade > threePointersAttempted, false)
    OR coalesce(freeThrowsMade > freeThrowsAttempted, false)
    OR coalesce(threePointersMade > fieldGoalsMade, false) THEN 'made_over_attempted'
END"""

BOX_SCORE_INGEST_SQL = f"""
SELECT *, CAST(date_trunc('month', gameDate) AS DATE) AS game_month
FROM (SELECT DISTINCT * FROM box_scores) WHERE ({REASON}) IS NULL
"""

BOX_SCORE_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT *, {REASON} AS reason FROM (SELECT DISTINCT * FROM box_scores)) WHERE reason IS NOT NULL
"""
