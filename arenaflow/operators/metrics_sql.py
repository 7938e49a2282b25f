"""Reference SQL (DuckDB dialect) for the performance metrics.

Each constant extends the silver views of ``silver_sql`` with one query and
states the metric independently of the Spark plan in ``metrics``.
"""

from __future__ import annotations

from arenaflow.operators.silver_sql import SILVER_VIEWS, mean_hundredths_sql, ratio_sql

_GOLD_BODY = f"""
SELECT game_date, game_version, champion_id, champion_name,
  CAST(count(*) AS BIGINT) AS player_games,
  CAST(count(DISTINCT match_id) AS BIGINT) AS matches_played,
  CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE NOT won) AS BIGINT) AS losses,
  {ratio_sql('count(*) FILTER (WHERE won)', 'count(*)', 4)} AS win_rate,
  {mean_hundredths_sql('kda')} AS average_kda,
  {ratio_sql('sum(cs)', 'count(cs)', 2)} AS average_cs,
  {mean_hundredths_sql('damage_per_minute')} AS average_damage_per_minute
FROM silver_participants
GROUP BY game_date, game_version, champion_id, champion_name"""

GOLD_CHAMPION_PERFORMANCE_SQL = SILVER_VIEWS + _GOLD_BODY

GOLD_VIEWS = SILVER_VIEWS + ", gold AS (" + _GOLD_BODY + ")"

CHAMPION_WIN_RATE_BY_PATCH_SQL = SILVER_VIEWS + f"""
SELECT game_version, champion_id, champion_name,
  CAST(count(*) AS BIGINT) AS player_games,
  CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE NOT won) AS BIGINT) AS losses,
  {ratio_sql('count(*) FILTER (WHERE won)', 'count(*)', 4)} AS win_rate
FROM silver_participants
GROUP BY game_version, champion_id, champion_name"""

CHAMPION_WINS_LEADERBOARD_SQL = SILVER_VIEWS + """
SELECT CAST(row_number() OVER (ORDER BY wins DESC, champion_name ASC NULLS LAST) AS INTEGER)
    AS rank, champion_name, player_rows, wins
FROM (SELECT champion_name, CAST(count(*) AS BIGINT) AS player_rows,
        CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins
      FROM silver_participants GROUP BY champion_name)"""

TOP_CHAMPIONS_BY_WIN_RATE_SQL = GOLD_VIEWS + f"""
SELECT CAST(row_number() OVER (ORDER BY win_rate DESC NULLS LAST, player_games DESC,
    champion_name ASC NULLS LAST, champion_id ASC NULLS LAST) AS INTEGER) AS rank,
  champion_id, champion_name, player_games, wins, win_rate
FROM (SELECT champion_id, champion_name, CAST(sum(player_games) AS BIGINT) AS player_games,
        CAST(sum(wins) AS BIGINT) AS wins,
        {ratio_sql('sum(wins)', 'sum(player_games)', 4)} AS win_rate
      FROM gold GROUP BY champion_id, champion_name)
ORDER BY rank LIMIT 10"""


def _by_keys_with_kda(keys: str, source: str = "silver_participants") -> str:
    return f"""
SELECT {keys}, CAST(count(*) AS BIGINT) AS player_games,
  CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins,
  {ratio_sql('count(*) FILTER (WHERE won)', 'count(*)', 4)} AS win_rate,
  {mean_hundredths_sql('kda')} AS average_kda
FROM {source} GROUP BY {keys}"""


CHAMPION_PERFORMANCE_BY_POSITION_SQL = SILVER_VIEWS + _by_keys_with_kda(
    "team_position, champion_id")

CHAMPION_PERFORMANCE_BY_QUEUE_SQL = SILVER_VIEWS + _by_keys_with_kda(
    "queue_id, champion_id",
    "(SELECT p.*, m.queue_id FROM silver_participants p JOIN silver_matches m USING (match_id))")

CHAMPION_PICK_RATE_BY_PATCH_SQL = SILVER_VIEWS + f"""
SELECT c.game_version, c.champion_id, c.matches_with_champion, v.version_matches,
  {ratio_sql('c.matches_with_champion', 'v.version_matches', 4)} AS pick_rate
FROM (SELECT game_version, champion_id,
        CAST(count(DISTINCT match_id) AS BIGINT) AS matches_with_champion
      FROM silver_participants GROUP BY game_version, champion_id) c
JOIN (SELECT game_version, CAST(count(DISTINCT match_id) AS BIGINT) AS version_matches
      FROM silver_participants GROUP BY game_version) v
  ON c.game_version IS NOT DISTINCT FROM v.game_version"""

PLAYER_PERFORMANCE_SUMMARY_SQL = SILVER_VIEWS + f"""
SELECT puuid, CAST(count(*) AS BIGINT) AS games,
  CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE NOT won) AS BIGINT) AS losses,
  {ratio_sql('count(*) FILTER (WHERE won)', 'count(*)', 4)} AS win_rate,
  {mean_hundredths_sql('kda')} AS average_kda,
  {ratio_sql('sum(cs)', 'count(cs)', 2)} AS average_cs,
  {mean_hundredths_sql('damage_per_minute')} AS average_damage_per_minute,
  min(game_date) AS first_game_date, max(game_date) AS last_game_date
FROM silver_participants GROUP BY puuid"""

PLAYER_CHAMPION_STATS_SQL = SILVER_VIEWS + f"""
SELECT puuid, champion_id, CAST(count(*) AS BIGINT) AS games,
  CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins,
  {ratio_sql('count(*) FILTER (WHERE won)', 'count(*)', 4)} AS win_rate,
  {mean_hundredths_sql('kda')} AS average_kda,
  max(game_date) AS last_game_date
FROM silver_participants GROUP BY puuid, champion_id"""

CHAMPION_LANE_MATCHUPS_SQL = SILVER_VIEWS + f"""
SELECT a.team_position, a.champion_id, b.champion_id AS opponent_champion_id,
  CAST(count(*) AS BIGINT) AS games,
  CAST(count(*) FILTER (WHERE a.won) AS BIGINT) AS wins,
  {ratio_sql('count(*) FILTER (WHERE a.won)', 'count(*)', 4)} AS win_rate
FROM silver_participants a
JOIN silver_participants b
  ON a.match_id = b.match_id AND a.team_position = b.team_position
  AND a.team_id <> b.team_id
JOIN silver_matches m ON m.match_id = a.match_id
WHERE m.game_mode = 'CLASSIC' AND a.team_position <> ''
GROUP BY a.team_position, a.champion_id, b.champion_id"""

CHAMPION_ROLLING_WIN_RATE_SQL = SILVER_VIEWS + f""", daily AS (
  SELECT champion_id, game_date, count(*) AS games, count(*) FILTER (WHERE won) AS wins
  FROM silver_participants WHERE game_date IS NOT NULL GROUP BY champion_id, game_date)
SELECT d.champion_id, d.game_date, CAST(sum(h.games) AS BIGINT) AS games_7d,
  CAST(sum(h.wins) AS BIGINT) AS wins_7d,
  {ratio_sql('sum(h.wins)', 'sum(h.games)', 4)} AS win_rate_7d
FROM daily d JOIN daily h
  ON d.champion_id IS NOT DISTINCT FROM h.champion_id
  AND h.game_date BETWEEN d.game_date - 6 AND d.game_date
GROUP BY d.champion_id, d.game_date"""

PATCH_WIN_RATE_CHANGE_SQL = SILVER_VIEWS + f""", per_version AS (
  SELECT game_version, champion_id, CAST(count(*) AS BIGINT) AS player_games,
    count(*) FILTER (WHERE won) AS wins,
    list_transform(string_split(game_version, '.'), lambda x: TRY_CAST(x AS BIGINT)) AS vkey
  FROM silver_participants GROUP BY game_version, champion_id
), rated AS (
  SELECT *, {ratio_sql('wins', 'player_games', 4)} AS win_rate FROM per_version
), ordered AS (
  SELECT *, lag(game_version) OVER w AS previous_version,
    lag(win_rate) OVER w AS previous_win_rate
  FROM rated WHERE game_version IS NOT NULL
  WINDOW w AS (PARTITION BY champion_id ORDER BY vkey, game_version)
)
SELECT champion_id, game_version, player_games, win_rate, previous_version,
  previous_win_rate,
  CAST(round(win_rate * 10000) - round(previous_win_rate * 10000) AS BIGINT) / 10000.0
    AS change
FROM ordered
UNION ALL
SELECT champion_id, game_version, player_games, win_rate, NULL, NULL, NULL
FROM rated WHERE game_version IS NULL"""

MATCH_DURATION_BY_PATCH_SQL = SILVER_VIEWS + f"""
SELECT game_version, CAST(count(*) AS BIGINT) AS matches,
  {ratio_sql('sum(game_duration_seconds)', 'count(game_duration_seconds)', 2)}
    AS average_duration_seconds,
  CAST(max(game_duration_seconds) FILTER (WHERE rn = (cnt + 1) // 2) AS BIGINT)
    AS median_duration_seconds,
  min(game_duration_seconds) AS min_duration_seconds,
  max(game_duration_seconds) AS max_duration_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY game_version ORDER BY game_duration_seconds)
        AS rn, count(*) OVER (PARTITION BY game_version) AS cnt FROM silver_matches)
GROUP BY game_version"""

PLAYER_RECENT_FORM_SQL = SILVER_VIEWS + f"""
SELECT puuid, CAST(count(*) AS BIGINT) AS games,
  CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins,
  {ratio_sql('count(*) FILTER (WHERE won)', 'count(*)', 4)} AS win_rate,
  {mean_hundredths_sql('kda')} AS average_kda,
  max(game_created_at) AS last_game_at
FROM (SELECT p.*, m.game_created_at, row_number() OVER (PARTITION BY p.puuid
        ORDER BY m.game_created_at DESC NULLS LAST, p.match_id DESC) AS rn
      FROM silver_participants p JOIN silver_matches m USING (match_id))
WHERE rn <= 10
GROUP BY puuid"""
