"""Reference SQL (DuckDB dialect) for the pair, session and tier reports."""

from __future__ import annotations

from arenaflow.operators.silver_sql import SILVER_VIEWS, ratio_sql

CHAMPION_SYNERGIES_SQL = SILVER_VIEWS + f"""
, classic AS (
  SELECT p.* FROM silver_participants p JOIN silver_matches m USING (match_id)
  WHERE m.game_mode = 'CLASSIC'
), pairs AS (
  SELECT least(a.champion_id, b.champion_id) AS champion_id,
    greatest(a.champion_id, b.champion_id) AS partner_champion_id,
    coalesce(a.won AND b.won, false) AS won
  FROM classic a JOIN classic b ON a.match_id = b.match_id AND a.team_id = b.team_id
    AND coalesce(a.participant_id, -1) < coalesce(b.participant_id, -1)
  WHERE a.champion_id IS NOT NULL AND b.champion_id IS NOT NULL
)
SELECT champion_id, partner_champion_id, CAST(count(*) AS BIGINT) AS games,
  CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins,
  {ratio_sql('count(*) FILTER (WHERE won)', 'count(*)', 4)} AS win_rate
FROM pairs GROUP BY champion_id, partner_champion_id"""

PLAYER_SESSIONS_SQL = SILVER_VIEWS + """
, games AS (
  SELECT p.puuid, p.won, m.game_created_at AS created_at,
    lag(m.game_created_at) OVER (PARTITION BY p.puuid ORDER BY m.game_created_at) AS previous_at
  FROM silver_participants p JOIN silver_matches m USING (match_id)
  WHERE m.game_created_at IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN previous_at IS NULL
      OR created_at - previous_at > INTERVAL 2 HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY puuid ORDER BY created_at) AS session
  FROM games
)
SELECT puuid, min(created_at) AS session_start, max(created_at) AS last_game_at,
  CAST(count(*) AS BIGINT) AS games, CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins
FROM numbered GROUP BY puuid, session"""

TIER_BENCHMARKS_SQL = SILVER_VIEWS + """
, tiers AS (
  SELECT DISTINCT tier, puuid FROM ladder_entries WHERE queue = 'RANKED_SOLO_5x5'
)
SELECT t.tier, p.team_position, CAST(count(DISTINCT p.puuid) AS BIGINT) AS players,
  CAST(count(*) AS BIGINT) AS games,
  count(*) FILTER (WHERE p.won) / count(*) AS win_rate,
  avg(p.kda) AS average_kda, avg(p.cs) AS average_cs,
  avg(p.damage_per_minute) AS average_damage_per_minute
FROM silver_participants p JOIN silver_matches m USING (match_id) JOIN tiers t USING (puuid)
WHERE m.queue_id = 420
GROUP BY t.tier, p.team_position"""
