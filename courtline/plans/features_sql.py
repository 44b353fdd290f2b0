"""DuckDB statements of what the feature jobs return; the tests compare the jobs with them."""

from courtline.plans.matchups_sql import STRENGTH_CTE
from courtline.plans.profiles_sql import FP_EXPR

# Window rows with a strength cell for (opponent, primary position), lagged per name pair.
KEPT_CTE = f"""
{STRENGTH_CTE},
kept AS (
  SELECT w.*, s.avg_fp_allowed AS opponent_oss
  FROM window_rows w JOIN strength s
    ON s.opponentteamName = w.opponentteamName AND s.position = substr(w.position, 1, 1)
),
lagged AS (
  SELECT *,
    avg(fp) OVER (PARTITION BY firstName, lastName ORDER BY gameDate, gameId, personId
                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent_avg_fp,
    avg(fp) OVER (PARTITION BY firstName, lastName ORDER BY gameDate, gameId, personId
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS season_avg_fp,
    avg(numMinutes) OVER (PARTITION BY firstName, lastName ORDER BY gameDate, gameId, personId
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS avg_minutes
  FROM kept
)"""

OUTPUT = ("gameId, personId, firstName, lastName, playerteamName, gameDate, numMinutes, opponent_oss, "
          "recent_avg_fp, season_avg_fp, bfi, fp")
NOT_NULL = " AND ".join(f"{c.strip()} IS NOT NULL" for c in OUTPUT.split(","))

TRAINING_FEATURES_SQL = f"""
WITH {KEPT_CTE}
SELECT {OUTPUT} FROM (SELECT *, 0.0 AS bfi FROM lagged) WHERE {NOT_NULL}
"""

ROLLING_FORM_SEASON_SQL = f"""
WITH rows AS (
  SELECT *, CAST({FP_EXPR} AS DOUBLE) AS fp FROM (SELECT DISTINCT * FROM box_scores)
  WHERE gameDate >= TIMESTAMP '2024-10-22 00:00:00' AND numMinutes > 0
    AND firstName IS NOT NULL AND lastName IS NOT NULL
)
SELECT gameId, personId, firstName, lastName, gameDate, fp,
  avg(fp) OVER (PARTITION BY firstName, lastName ORDER BY gameDate, gameId, personId
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent_avg_fp,
  avg(fp) OVER (PARTITION BY firstName, lastName ORDER BY gameDate, gameId, personId
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS season_avg_fp,
  avg(numMinutes) OVER (PARTITION BY firstName, lastName ORDER BY gameDate, gameId, personId
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS avg_minutes,
  count(*) OVER (PARTITION BY firstName, lastName ORDER BY gameDate, gameId, personId
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS games_before
FROM rows
"""

INJURY_REPORT_NORMALIZED_SQL = """
SELECT DATE, PLAYER, TEAM, STATUS,
       CASE WHEN len(string_split(PLAYER, ', ')) >= 2
            THEN string_split(PLAYER, ', ')[2] || ' ' || string_split(PLAYER, ', ')[1] END AS player_name,
       coalesce(STATUS = 'Out', false) AS is_out
FROM (SELECT DISTINCT DATE, PLAYER, TEAM, STATUS FROM injuries)
"""

# Distinct ruled-out names per (date, team) whose name has a kept row for that team.
OUTS_CTE = f"""
outs AS (
  SELECT DISTINCT DATE, TEAM, player_name FROM ({INJURY_REPORT_NORMALIZED_SQL})
  WHERE is_out AND player_name IS NOT NULL
),
listed AS (
  SELECT o.DATE, o.TEAM, o.player_name AS q, k.position AS q_position
  FROM outs o JOIN (SELECT DISTINCT playerteamName, firstName || ' ' || lastName AS q, position FROM kept) k
    ON k.playerteamName = o.TEAM AND k.q = o.player_name
)"""

INJURY_IMPACT_AS_OF_SQL = f"""
WITH {KEPT_CTE}, {OUTS_CTE},
impact AS (
  SELECT r.gameId, r.personId,
         sum((SELECT avg(k2.numMinutes) FROM kept k2
              WHERE k2.firstName || ' ' || k2.lastName = l.q AND k2.gameDate < r.gameDate)) AS bfi
  FROM lagged r JOIN listed l
    ON l.TEAM = r.playerteamName AND l.DATE = CAST(r.gameDate AS DATE)
   AND starts_with(l.q_position, substr(r.position, 1, 1))
  GROUP BY r.gameId, r.personId
)
SELECT {OUTPUT} FROM (
  SELECT l.*, coalesce(i.bfi, 0.0) AS bfi FROM lagged l
  LEFT JOIN impact i ON i.gameId = l.gameId AND i.personId = l.personId
) WHERE {NOT_NULL}
"""

INJURY_IMPACT_EXACT_SQL = f"""
WITH {KEPT_CTE}, {OUTS_CTE},
at_time AS (
  SELECT firstName || ' ' || lastName AS q, gameDate,
         arg_max(avg_minutes, (gameId, personId)) AS q_minutes
  FROM lagged GROUP BY ALL
),
impact AS (
  SELECT r.gameId, r.personId,
         CASE WHEN count(a.q_minutes) = count(*) THEN sum(a.q_minutes) END AS bfi
  FROM lagged r
  JOIN listed l ON l.TEAM = r.playerteamName AND l.DATE = CAST(r.gameDate AS DATE)
   AND starts_with(l.q_position, substr(r.position, 1, 1))
  JOIN at_time a ON a.q = l.q AND a.gameDate = r.gameDate
  GROUP BY r.gameId, r.personId
)
SELECT {OUTPUT} FROM (
  SELECT l.*, CASE WHEN i.gameId IS NULL THEN 0.0 ELSE i.bfi END AS bfi FROM lagged l
  LEFT JOIN impact i ON i.gameId = l.gameId AND i.personId = l.personId
) WHERE {NOT_NULL}
"""

MINUTES_VACATED_DAILY_SQL = f"""
WITH {KEPT_CTE}, {OUTS_CTE},
games AS (SELECT DISTINCT playerteamName AS TEAM, gameDate AS t FROM kept)
SELECT g.TEAM AS playerteamName, g.t AS gameDate, substr(l.q_position, 1, 1) AS position,
       count(*) AS out_players,
       coalesce(sum((SELECT avg(k2.numMinutes) FROM kept k2
                     WHERE k2.firstName || ' ' || k2.lastName = l.q AND k2.gameDate < g.t)), 0.0) AS minutes_vacated
FROM games g JOIN listed l ON l.TEAM = g.TEAM AND l.DATE = CAST(g.t AS DATE)
GROUP BY ALL
"""

TEAMMATE_ABSENCE_SPLITS_SQL = f"""
WITH report AS ({INJURY_REPORT_NORMALIZED_SQL}),
kept AS (
  SELECT *, firstName || ' ' || lastName AS full_name, CAST({FP_EXPR} AS DOUBLE) AS fp
  FROM (SELECT DISTINCT * FROM box_scores)
  WHERE gameDate >= TIMESTAMP '2024-10-22 00:00:00' AND numMinutes > 0 AND firstName IS NOT NULL AND lastName IS NOT NULL
),
names AS (SELECT DISTINCT playerteamName, full_name AS teammate FROM kept),
pairs AS (
  SELECT k.*, n.teammate,
    EXISTS (SELECT 1 FROM kept q WHERE q.gameId = k.gameId AND q.playerteamName = k.playerteamName AND q.full_name = n.teammate) AS here,
    EXISTS (SELECT 1 FROM report r WHERE r.is_out AND r.player_name = n.teammate AND r.TEAM = k.playerteamName
            AND r.DATE = CAST(k.gameDate AS DATE)) AS listed
  FROM kept k JOIN names n ON n.playerteamName = k.playerteamName AND n.teammate <> k.full_name
)
SELECT personId, firstName, lastName, playerteamName, teammate,
  count(*) FILTER (here) AS games_with, avg(numMinutes) FILTER (here) AS minutes_with, avg(fp) FILTER (here) AS fp_with,
  count(*) FILTER (NOT here AND listed) AS games_without, avg(numMinutes) FILTER (NOT here AND listed) AS minutes_without,
  avg(fp) FILTER (NOT here AND listed) AS fp_without
FROM pairs GROUP BY ALL HAVING games_with > 0 AND games_without > 0
"""
