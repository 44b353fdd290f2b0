"""DuckDB statements of what the report jobs return; the tests compare the jobs with them."""

from courtline.plans.profiles_sql import FP_EXPR, PROFILES_CTE

LAST5_CTE = f"""
season AS (
  SELECT *, CAST({FP_EXPR} AS DOUBLE) AS fp FROM (SELECT DISTINCT * FROM box_scores)
  WHERE gameDate >= TIMESTAMP '2024-10-22 00:00:00' AND firstName IS NOT NULL AND lastName IS NOT NULL
),
last5 AS (
  SELECT *, row_number() OVER (PARTITION BY firstName, lastName
                               ORDER BY gameDate DESC, gameId DESC, personId DESC) AS rn
  FROM season QUALIFY rn <= 5
)"""

RECENT_FORM_SQL = f"""
WITH {LAST5_CTE}
SELECT firstName, lastName, avg(fp) AS recent_avg_fp,
       count(*) FILTER (WHERE numMinutes > 0) AS played_5_count,
       arg_min(playerteamName, rn) AS playerteamName
FROM last5 GROUP BY firstName, lastName
"""

HOT_CTE = f"""
{LAST5_CTE},
totals AS (
  SELECT firstName, lastName, coalesce(sum(fp), 0.0) AS total_fp, arg_min(playerteamName, rn) AS playerteamName
  FROM last5 GROUP BY ALL
),
hot AS (
  SELECT CAST(row_number() OVER (ORDER BY total_fp DESC, lastName, firstName) AS INTEGER) AS rank, *
  FROM totals QUALIFY rank <= 3
)"""

HOT_PLAYERS_SQL = f"""
WITH {HOT_CTE}
SELECT rank, firstName, lastName, playerteamName, total_fp FROM hot
"""

LEADER_HISTORY_SQL = f"""
WITH {PROFILES_CTE}, {HOT_CTE}
SELECT h.rank, CAST(count(*) OVER (PARTITION BY l.firstName, l.lastName) - l.rn + 1 AS INTEGER) AS game_index,
       l.firstName, l.lastName, l.gameId, l.gameDate, l.playerteamName, l.opponentteamName, l.fp,
       p.player_id, p.image_url, p.position
FROM last5 l JOIN hot h ON h.firstName = l.firstName AND h.lastName = l.lastName
LEFT JOIN profiles p ON p.full_name = l.firstName || ' ' || l.lastName
"""

CANDIDATES_CTE = f"""
{PROFILES_CTE}, {LAST5_CTE},
form AS (
  SELECT firstName, lastName, avg(fp) AS recent_avg_fp,
         count(*) FILTER (WHERE numMinutes > 0) AS played_5_count,
         arg_min(playerteamName, rn) AS playerteamName
  FROM last5 GROUP BY ALL
),
form_one AS (
  SELECT firstName || ' ' || lastName AS full_name, * FROM form
  QUALIFY row_number() OVER (PARTITION BY firstName || ' ' || lastName
                             ORDER BY length(firstName), firstName) = 1
),
candidates AS (
  SELECT p.full_name, p.player_id, p.image_url, p.position, p.avg_fp, f.recent_avg_fp,
         f.played_5_count, f.playerteamName, f.recent_avg_fp - p.avg_fp AS diff
  FROM profiles p JOIN form_one f ON f.full_name = p.full_name
  WHERE p.avg_fp >= 30 AND f.played_5_count >= 4
),
buy AS (
  SELECT *, CAST(row_number() OVER (ORDER BY diff ASC NULLS LAST, full_name) AS INTEGER) AS rank
  FROM candidates QUALIFY rank <= 2
),
sell AS (
  SELECT *, CAST(row_number() OVER (ORDER BY diff DESC NULLS LAST, full_name) AS INTEGER) AS rank
  FROM candidates QUALIFY rank <= 2
)"""

TRADE_CANDIDATES_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT * FROM candidates
"""

BUY_LOW_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT * FROM buy
"""

SELL_HIGH_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT * FROM sell
"""

FORM_COMPARISON_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT 'buy_low' AS list, full_name, 'Last 5 Avg' AS metric, recent_avg_fp AS value FROM buy
UNION ALL SELECT 'buy_low', full_name, 'Season Avg', avg_fp FROM buy
UNION ALL SELECT 'sell_high', full_name, 'Last 5 Avg', recent_avg_fp FROM sell
UNION ALL SELECT 'sell_high', full_name, 'Season Avg', avg_fp FROM sell
"""


def _boards(day_filter: str) -> str:
    return f"""
WITH {PROFILES_CTE},
rows AS (
  SELECT b.*, CAST(b.gameDate AS DATE) AS game_date, CAST({FP_EXPR} AS DOUBLE) AS fp,
         p.player_id, p.image_url, p.position
  FROM (SELECT DISTINCT * FROM box_scores WHERE {day_filter}) b
  JOIN profiles p ON p.full_name = b.firstName || ' ' || b.lastName
  WHERE p.position IS NOT NULL
),
cats AS (
  SELECT *, 'All' AS category FROM rows
  UNION ALL SELECT *, 'Guards' FROM rows WHERE starts_with(position, 'G')
  UNION ALL SELECT *, 'Forwards' FROM rows WHERE starts_with(position, 'F')
  UNION ALL SELECT *, 'Centers' FROM rows WHERE starts_with(position, 'C')
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY game_date, category
      ORDER BY fp DESC NULLS LAST, lastName, firstName, personId) AS INTEGER) AS rank
  FROM cats QUALIFY rank <= 5
)"""


BOARD_COLUMNS = ("category, rank, gameId, personId, firstName, lastName, playerteamName, opponentteamName, "
                 "position, player_id, image_url, fp")

SLATE_LEADERBOARDS_SQL = _boards(
    "gameDate >= TIMESTAMP '2025-04-12 00:00:00' AND gameDate < TIMESTAMP '2025-04-13 00:00:00'") + f"""
SELECT {BOARD_COLUMNS} FROM ranked
"""

DAILY_TOP_PERFORMERS_SQL = _boards(
    "gameDate >= TIMESTAMP '2024-10-22 00:00:00' AND gameDate < TIMESTAMP '2025-04-13 00:00:00'") + f"""
SELECT game_date, {BOARD_COLUMNS} FROM ranked
"""

FP_ALLOWED_DAILY_SQL = f"""
WITH {PROFILES_CTE}
SELECT CAST(b.gameDate AS DATE) AS game_date, b.opponentteamName, c.code AS position, count(*) AS rows,
       sum(b.points) AS points_sum, avg(b.points) AS avg_points_allowed
FROM (SELECT DISTINCT * FROM box_scores WHERE gameDate >= TIMESTAMP '2024-10-22 00:00:00' AND numMinutes > 0) b
JOIN profiles p ON p.full_name = b.firstName || ' ' || b.lastName AND p.position IS NOT NULL AND p.position <> ''
CROSS JOIN LATERAL (SELECT unnest(string_split(p.position, '-')) AS code) c
GROUP BY ALL
"""

DAILY_BOARDS_ALL_DATES_SQL = _boards("gameDate >= TIMESTAMP '2024-10-22 00:00:00'") + f"""
SELECT game_date, {BOARD_COLUMNS} FROM ranked
"""

FP_CONSISTENCY_SQL = f"""
SELECT firstName, lastName, count(*) AS games, avg(fp) AS avg_fp, stddev_pop(fp) AS fp_stddev,
       min(fp) AS min_fp, max(fp) AS max_fp
FROM (SELECT *, CAST({FP_EXPR} AS DOUBLE) AS fp FROM (SELECT DISTINCT * FROM box_scores)
      WHERE gameDate >= TIMESTAMP '2024-10-22 00:00:00' AND numMinutes > 0
        AND firstName IS NOT NULL AND lastName IS NOT NULL)
WHERE fp IS NOT NULL
GROUP BY firstName, lastName
"""

_WEIGHTS = {"points": 1, "reboundsTotal": 1, "assists": 2, "turnovers": -2, "fieldGoalsMade": 2, "fieldGoalsAttempted": -1, "blocks": 4, "steals": 4,
            "freeThrowsAttempted": -1, "freeThrowsMade": 1, "threePointersMade": 1}

TRADE_BREAKDOWN_SQL = f"""
WITH {CANDIDATES_CTE},
own AS (
  SELECT c.full_name, s.*, row_number() OVER (PARTITION BY c.full_name ORDER BY s.gameDate DESC, s.gameId DESC, s.personId DESC) AS nth
  FROM candidates c JOIN form_one f ON f.full_name = c.full_name JOIN season s ON s.firstName = f.firstName AND s.lastName = f.lastName
),
parts AS ({" UNION ALL ".join(f"SELECT full_name, nth, '{c}' AS statistic, CASE WHEN fp IS NOT NULL THEN {w} * {c} END AS part FROM own" for c, w in _WEIGHTS.items())})
SELECT full_name, statistic, avg(part) FILTER (nth <= 5) AS recent_part, coalesce(sum(part), 0) / count(*) AS season_part,
       recent_part - season_part AS change
FROM parts GROUP BY full_name, statistic
"""
