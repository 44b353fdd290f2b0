"""DuckDB statements of what the slate jobs return; the tests compare the jobs with them."""

from courtline.plans.features_sql import KEPT_CTE, NOT_NULL, OUTPUT

DAY_START = "TIMESTAMP '2025-04-13 00:00:00'"

GAMES_CTE = f"""
games AS (
  SELECT * FROM schedule
  WHERE gameDateTimeEst >= {DAY_START} AND gameDateTimeEst < {DAY_START} + INTERVAL 1 DAY
),
sides AS (
  SELECT gameId, gameDateTimeEst, hometeamId AS teamId, awayteamId AS otherId FROM games
  UNION ALL
  SELECT gameId, gameDateTimeEst, awayteamId AS teamId, hometeamId AS otherId FROM games
),
playing AS (
  SELECT DISTINCT t.teamId, t.simpleName FROM sides s JOIN teams t ON t.teamId = s.teamId
)"""

TEAMS_PLAYING_SQL = f"""
WITH {GAMES_CTE}
SELECT * FROM playing
"""

OPPONENTS_CTE = f"""
{GAMES_CTE},
firsts AS (
  SELECT * FROM sides QUALIFY row_number() OVER (PARTITION BY teamId ORDER BY gameDateTimeEst, gameId) = 1
),
opponents AS (
  SELECT f.teamId, t.simpleName, f.gameId, o.simpleName AS opponentteamName
  FROM firsts f JOIN teams t ON t.teamId = f.teamId LEFT JOIN teams o ON o.teamId = f.otherId
)"""

SLATE_OPPONENTS_SQL = f"""
WITH {OPPONENTS_CTE}
SELECT * FROM opponents
"""

ACTIVE_CTE = f"""
{KEPT_CTE},
features AS (SELECT {OUTPUT} FROM (SELECT *, 0.0 AS bfi FROM lagged) WHERE {NOT_NULL}),
{OPPONENTS_CTE},
on_slate AS (SELECT * FROM features WHERE playerteamName IN (SELECT simpleName FROM playing)),
last5 AS (
  SELECT *, row_number() OVER (PARTITION BY firstName, lastName
                               ORDER BY gameDate DESC, gameId DESC, personId DESC) AS rn
  FROM on_slate QUALIFY rn <= 5
),
active AS (
  SELECT firstName, lastName, arg_min(playerteamName, rn) AS playerteamName
  FROM last5 GROUP BY ALL HAVING count(*) FILTER (WHERE numMinutes > 0) >= 4
),
serving AS (
  SELECT a.firstName, a.lastName, a.playerteamName,
         (SELECT avg(fp) FROM last5 l WHERE l.firstName = a.firstName AND l.lastName = a.lastName) AS recent_avg_fp,
         (SELECT avg(numMinutes) FROM last5 l WHERE l.firstName = a.firstName AND l.lastName = a.lastName) AS numMinutes,
         (SELECT avg(fp) FROM on_slate s WHERE s.firstName = a.firstName AND s.lastName = a.lastName) AS season_avg_fp
  FROM active a
),
ranks AS (
  SELECT position AS code, opponentteamName,
         row_number() OVER (PARTITION BY position ORDER BY avg_fp_allowed DESC, opponentteamName) AS oss_rank
  FROM strength
),
matchups AS (
  SELECT a.firstName, a.lastName, a.playerteamName, o.opponentteamName, p.position,
         s.avg_fp_allowed AS opponent_oss, CAST(r.oss_rank AS INTEGER) AS oss_rank
  FROM active a
  LEFT JOIN (SELECT DISTINCT ON (simpleName) simpleName, opponentteamName FROM opponents) o
    ON o.simpleName = a.playerteamName
  LEFT JOIN profiles p ON p.full_name = a.firstName || ' ' || a.lastName
  JOIN strength s ON s.opponentteamName = o.opponentteamName AND s.position = substr(p.position, 1, 1)
  LEFT JOIN ranks r ON r.opponentteamName = o.opponentteamName AND r.code = substr(p.position, 1, 1)
)"""

ACTIVE_PLAYERS_SQL = f"""
WITH {ACTIVE_CTE}
SELECT firstName, lastName, playerteamName FROM active
"""

SERVING_AVERAGES_SQL = f"""
WITH {ACTIVE_CTE}
SELECT * FROM serving
"""

SLATE_MATCHUPS_SQL = f"""
WITH {ACTIVE_CTE}
SELECT *, CASE WHEN opponent_oss = 0 THEN ''
               WHEN oss_rank IS NULL THEN 'vs. ' || opponentteamName
               ELSE opponentteamName || ' allow ' || oss_rank || 'ᵗʰ highest FP to ' || position || 's' END
          AS oss_message
FROM matchups
"""
