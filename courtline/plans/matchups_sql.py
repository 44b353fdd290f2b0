"""DuckDB statements of what the opponent-strength jobs return; the tests compare the jobs with them."""

from courtline.plans.profiles_sql import FP_EXPR, PROFILES_CTE

AS_OF = "TIMESTAMP '2025-04-13 12:00:00'"

# Played, distinct rows of the 30 days up to as_of with a non-empty profile position.
WINDOW_ROWS_CTE = f"""
{PROFILES_CTE},
window_rows AS (
  SELECT b.*, p.position, CAST({FP_EXPR} AS DOUBLE) AS fp
  FROM (SELECT DISTINCT * FROM box_scores
        WHERE gameDate >= {AS_OF} - INTERVAL 30 DAY AND gameDate <= {AS_OF} AND numMinutes > 0) b
  JOIN profiles p ON p.full_name = b.firstName || ' ' || b.lastName
  WHERE p.position IS NOT NULL AND p.position <> ''
),
coded AS (SELECT *, unnest(string_split(position, '-')) AS code FROM window_rows)"""


def _strength_cte(measure: str) -> str:
    return f"""
{WINDOW_ROWS_CTE},
cells AS (SELECT opponentteamName, code, avg({measure}) AS a FROM coded GROUP BY ALL),
teams_kept AS (SELECT DISTINCT opponentteamName FROM coded),
codes AS (SELECT DISTINCT code FROM coded),
strength AS (
  SELECT t.opponentteamName, c.code AS position, coalesce(x.a, CASE WHEN x.code IS NULL THEN 0.0 END) AS avg_fp_allowed
  FROM teams_kept t CROSS JOIN codes c
  LEFT JOIN cells x ON x.opponentteamName = t.opponentteamName AND x.code = c.code
)"""


STRENGTH_CTE = _strength_cte("points")

OPPONENT_STRENGTH_REFRESH_SQL = f"""
WITH {STRENGTH_CTE}
SELECT * FROM strength
"""

OPPONENT_STRENGTH_FP_SQL = f"""
WITH {_strength_cte("fp")}
SELECT * FROM strength
"""

OPPONENT_STRENGTH_WIDE_SQL = f"""
WITH {STRENGTH_CTE}
SELECT opponentteamName,
       coalesce(max(avg_fp_allowed) FILTER (WHERE position = 'C'), 0.0) AS C,
       coalesce(max(avg_fp_allowed) FILTER (WHERE position = 'F'), 0.0) AS F,
       coalesce(max(avg_fp_allowed) FILTER (WHERE position = 'G'), 0.0) AS G
FROM strength GROUP BY opponentteamName
"""

OPPONENT_RANKINGS_SQL = f"""
WITH {STRENGTH_CTE}
SELECT position, opponentteamName, avg_fp_allowed,
       CAST(row_number() OVER (PARTITION BY position ORDER BY avg_fp_allowed DESC,
                                opponentteamName ASC) AS INTEGER) AS rank
FROM strength
"""

OPPONENT_STRENGTH_HISTORY_SQL = f"""
WITH {PROFILES_CTE},
days AS (
  SELECT DISTINCT CAST(gameDate AS DATE) AS d FROM box_scores
  WHERE gameDate >= TIMESTAMP '2024-10-22 00:00:00' AND gameDate < TIMESTAMP '2025-04-13 00:00:00'
),
rows AS (
  SELECT b.gameDate, b.opponentteamName, b.points, unnest(string_split(p.position, '-')) AS code
  FROM (SELECT DISTINCT * FROM box_scores WHERE numMinutes > 0) b
  JOIN profiles p ON p.full_name = b.firstName || ' ' || b.lastName
  WHERE p.position IS NOT NULL AND p.position <> ''
)
SELECT d.d AS as_of_date, r.opponentteamName, r.code AS position, count(*) AS rows,
       avg(r.points) AS avg_fp_allowed
FROM days d JOIN rows r
  ON r.gameDate >= CAST(d.d AS TIMESTAMP) - INTERVAL 30 DAY AND r.gameDate < CAST(d.d AS TIMESTAMP)
GROUP BY ALL
"""

WEEKLY_MATCHUP_OUTLOOK_SQL = f"""
WITH {PROFILES_CTE},
sides AS (
  SELECT hometeamId AS teamId, awayteamId AS otherId, CAST(gameDateTimeEst AS DATE) AS day FROM schedule WHERE gameDateTimeEst >= TIMESTAMP '2024-10-22 00:00:00'
  UNION ALL SELECT awayteamId, hometeamId, CAST(gameDateTimeEst AS DATE) FROM schedule WHERE gameDateTimeEst >= TIMESTAMP '2024-10-22 00:00:00'
),
games AS (
  SELECT CAST(date_trunc('week', s.day) AS DATE) AS week_start, s.teamId, t.simpleName, o.simpleName AS opponent,
    EXISTS (SELECT 1 FROM sides q WHERE q.teamId = s.teamId AND q.day = s.day - 1) AS second_night
  FROM sides s JOIN teams t ON t.teamId = s.teamId LEFT JOIN teams o ON o.teamId = s.otherId
),
rows AS (
  SELECT b.gameDate, b.opponentteamName, b.points, unnest(string_split(p.position, '-')) AS code
  FROM (SELECT DISTINCT * FROM box_scores WHERE numMinutes > 0) b
  JOIN profiles p ON p.full_name = b.firstName || ' ' || b.lastName
  WHERE p.position IS NOT NULL AND p.position <> ''
),
cells AS (
  SELECT w.week_start, r.opponentteamName, avg(points) FILTER (code = 'C') AS C, avg(points) FILTER (code = 'F') AS F, avg(points) FILTER (code = 'G') AS G
  FROM (SELECT DISTINCT week_start FROM games) w
  JOIN rows r ON r.gameDate >= CAST(w.week_start AS TIMESTAMP) - INTERVAL 30 DAY AND r.gameDate < CAST(w.week_start AS TIMESTAMP)
  GROUP BY ALL
)
SELECT g.week_start, g.teamId, g.simpleName, count(*) AS games, count(*) FILTER (g.second_night) AS back_to_backs,
  avg(c.C) AS C, avg(c.F) AS F, avg(c.G) AS G
FROM games g LEFT JOIN cells c ON c.week_start = g.week_start AND c.opponentteamName = g.opponent
GROUP BY g.week_start, g.teamId, g.simpleName
"""
