"""DuckDB statements of what the profile jobs return; the tests compare the jobs with them.

Each constant states the result of the job of the same name over views
named after the input tables.  The profile refresh is a CTE the other
statements build on.
"""

# Fantasy points of a box-score row, NULL when a statistic is missing.
FP_EXPR = ("(points + reboundsTotal + 2 * assists - 2 * turnovers + 2 * fieldGoalsMade"
           " - fieldGoalsAttempted + 4 * blocks + 4 * steals"
           " - (freeThrowsAttempted - freeThrowsMade) + threePointersMade)")

SEASON_START = "TIMESTAMP '2024-10-22 00:00:00'"

POSITION_FROM_FLAGS = ("nullif(concat_ws('-', CASE WHEN coalesce(guard, false) THEN 'G' END,"
                       " CASE WHEN coalesce(forward, false) THEN 'F' END,"
                       " CASE WHEN coalesce(center, false) THEN 'C' END), '')")

FANTASY_POINTS_SQL = f"""
SELECT gameId, personId, firstName, lastName, gameDate, playerteamName, opponentteamName,
       numMinutes, CAST({FP_EXPR} AS DOUBLE) AS fp, coalesce(numMinutes > 0, false) AS played
FROM (SELECT DISTINCT * FROM box_scores)
"""

SEASON_ROWS_CTE = f"""
season_rows AS (
  SELECT DISTINCT * FROM box_scores
  WHERE gameDate >= {SEASON_START} AND firstName IS NOT NULL AND lastName IS NOT NULL
)"""

SEASON_TOTALS_SQL = f"""
WITH {SEASON_ROWS_CTE},
sums AS (
  SELECT firstName, lastName, round_even(coalesce(sum({FP_EXPR}), 0) * 10, 0) / 10 AS season_fp,
         count(*) AS games_played
  FROM season_rows GROUP BY firstName, lastName
)
SELECT firstName, lastName, season_fp, games_played,
       round_even(season_fp / games_played * 10, 0) / 10 AS avg_fp
FROM sums
"""

PLAYER_POSITIONS_SQL = f"""
SELECT personId, firstName, lastName, {POSITION_FROM_FLAGS} AS position FROM players
"""

DIMENSION_CTE = f"""
dim AS (
  SELECT p.firstName, p.lastName, p.personId, {POSITION_FROM_FLAGS} AS position
  FROM players p
  JOIN (SELECT firstName, lastName, min(personId) AS personId FROM players
        WHERE firstName IS NOT NULL AND lastName IS NOT NULL GROUP BY ALL) m
    ON p.personId = m.personId
)"""

RESOLVE_PLAYERS_SQL = f"""
WITH {SEASON_ROWS_CTE}, {DIMENSION_CTE}
SELECT n.firstName, n.lastName, d.personId, d.position
FROM (SELECT DISTINCT firstName, lastName FROM season_rows) n
JOIN dim d ON n.firstName = d.firstName AND n.lastName = d.lastName
"""

UNMATCHED_PLAYERS_SQL = f"""
WITH {SEASON_ROWS_CTE}
SELECT firstName, lastName, count(*) AS games
FROM season_rows s
WHERE NOT EXISTS (SELECT 1 FROM players p WHERE p.firstName = s.firstName AND p.lastName = s.lastName)
GROUP BY firstName, lastName
"""

DISTINCT_PLAYERS_SQL = """
SELECT firstName, lastName, count(DISTINCT personId) AS persons, count(*) AS rows
FROM (SELECT DISTINCT * FROM box_scores) GROUP BY firstName, lastName
"""

NAMESAKES_SQL = """
WITH ids AS (
  SELECT firstName, lastName, personId FROM players WHERE firstName IS NOT NULL AND lastName IS NOT NULL
  UNION
  SELECT firstName, lastName, personId FROM box_scores WHERE firstName IS NOT NULL AND lastName IS NOT NULL
), shared AS (
  SELECT firstName, lastName, count(*) AS person_ids, min(personId) AS min_person_id
  FROM ids GROUP BY ALL HAVING count(*) >= 2
), box_rows AS (
  SELECT firstName, lastName, count(*) AS box_rows FROM (SELECT DISTINCT * FROM box_scores)
  WHERE firstName IS NOT NULL AND lastName IS NOT NULL GROUP BY ALL
)
SELECT s.firstName, s.lastName, s.person_ids, s.min_person_id, coalesce(b.box_rows, 0) AS box_rows
FROM shared s LEFT JOIN box_rows b ON s.firstName = b.firstName AND s.lastName = b.lastName
"""

# The refreshed profile table as a CTE named "profiles".
PROFILES_CTE = f"""
{SEASON_ROWS_CTE}, {DIMENSION_CTE},
sums AS (
  SELECT firstName, lastName, round_even(coalesce(sum({FP_EXPR}), 0) * 10, 0) / 10 AS season_fp,
         count(*) AS games_played
  FROM season_rows GROUP BY firstName, lastName
),
fresh_all AS (
  SELECT s.firstName || ' ' || s.lastName AS full_name, CAST(d.personId AS VARCHAR) AS player_id,
         d.personId, s.season_fp, s.games_played,
         round_even(s.season_fp / s.games_played * 10, 0) / 10 AS avg_fp, d.position
  FROM sums s JOIN dim d ON s.firstName = d.firstName AND s.lastName = d.lastName
),
fresh AS (
  SELECT full_name, player_id,
         'https://images.example.invalid/headshots/260x190/' || player_id || '.png' AS image_url,
         season_fp, games_played, avg_fp, position
  FROM fresh_all QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY personId) = 1
),
profiles AS (
  SELECT coalesce(f.full_name, o.full_name) AS full_name,
         CASE WHEN f.full_name IS NOT NULL THEN f.player_id ELSE o.player_id END AS player_id,
         CASE WHEN f.full_name IS NOT NULL THEN f.image_url ELSE o.image_url END AS image_url,
         CASE WHEN f.full_name IS NOT NULL THEN f.season_fp ELSE o.season_fp END AS season_fp,
         CASE WHEN f.full_name IS NOT NULL THEN f.games_played ELSE o.games_played END AS games_played,
         CASE WHEN f.full_name IS NOT NULL THEN f.avg_fp ELSE o.avg_fp END AS avg_fp,
         CASE WHEN o.position IS NOT NULL AND o.position <> '' THEN o.position
              WHEN f.full_name IS NOT NULL THEN f.position ELSE o.position END AS position
  FROM profile_cache o FULL OUTER JOIN fresh f ON o.full_name = f.full_name
)"""

PLAYER_PROFILES_REFRESH_SQL = f"""
WITH {PROFILES_CTE}
SELECT * FROM profiles
"""

PROFILE_CHANGES_SQL = f"""
WITH {PROFILES_CTE}
SELECT n.full_name,
       CASE WHEN o.full_name IS NULL THEN 'added' ELSE 'updated' END AS change_type,
       n.player_id, n.season_fp, n.games_played, n.avg_fp, n.position
FROM profiles n LEFT JOIN profile_cache o ON n.full_name = o.full_name
WHERE o.full_name IS NULL
   OR n.player_id IS DISTINCT FROM o.player_id OR n.image_url IS DISTINCT FROM o.image_url
   OR n.season_fp IS DISTINCT FROM o.season_fp OR n.games_played IS DISTINCT FROM o.games_played
   OR n.avg_fp IS DISTINCT FROM o.avg_fp OR n.position IS DISTINCT FROM o.position
"""

GAME_LOG_WITH_PROFILE_SQL = f"""
WITH {PROFILES_CTE}
SELECT b.gameId, b.personId, b.firstName, b.lastName, b.gameDate, b.playerteamName,
       b.opponentteamName, b.numMinutes, CAST({FP_EXPR} AS DOUBLE) AS fp, p.player_id, p.image_url,
       p.position, nullif(substr(p.position, 1, 1), '') AS primary_position
FROM (SELECT DISTINCT * FROM box_scores) b
LEFT JOIN profiles p ON p.full_name = b.firstName || ' ' || b.lastName
"""

ROSTER_CODE = ("nullif(concat_ws('-', CASE WHEN upper(POSITION) LIKE '%GUARD%' THEN 'G' END,"
               " CASE WHEN upper(POSITION) LIKE '%FORWARD%' THEN 'F' END,"
               " CASE WHEN upper(POSITION) LIKE '%CENTER%' THEN 'C' END), '')")

ROSTER_POSITIONS_SQL = f"""
SELECT id, full_name, {ROSTER_CODE} AS position FROM roster
"""

POSITION_BACKFILL_SQL = f"""
WITH {PROFILES_CTE},
best AS (
  SELECT full_name, {ROSTER_CODE} AS code FROM roster
  QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY id) = 1
)
SELECT p.full_name, p.player_id, p.image_url, p.season_fp, p.games_played, p.avg_fp,
       CASE WHEN (p.position IS NULL OR p.position = '') AND b.code IS NOT NULL THEN b.code
            ELSE p.position END AS position
FROM profiles p LEFT JOIN best b ON p.full_name = b.full_name
"""
