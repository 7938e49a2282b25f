"""Reference SQL (DuckDB dialect) for the storage jobs: what each reads back."""

from __future__ import annotations

from arenaflow.operators.silver_sql import DOCUMENTS_SQL_CTES, SILVER_VIEWS

PARSE_JSON_PAYLOADS_SQL = f"""WITH {DOCUMENTS_SQL_CTES}
SELECT source_match_id AS match_id, run_id, parsed,
  CASE WHEN parsed THEN doc_match_id END AS doc_match_id,
  CASE WHEN parsed THEN game_id END AS game_id,
  CASE WHEN parsed THEN game_creation END AS game_creation,
  CASE WHEN parsed THEN game_duration END AS game_duration,
  CASE WHEN parsed THEN game_mode END AS game_mode,
  CASE WHEN parsed THEN game_version END AS game_version,
  CASE WHEN parsed THEN queue_id END AS queue_id,
  participant_entries,
  CASE WHEN parsed THEN CAST(coalesce((
    SELECT count(DISTINCT TRY_CAST(trim(json_extract_string(e, '$.participantId')) AS INTEGER))
    FROM (SELECT unnest(json_extract(body, '$.info.participants[*]')) AS e)
    WHERE regexp_full_match(json_extract_string(e, '$.participantId'), '\\s*[+-]?[0-9]+\\s*')
  ), 0) AS INTEGER) END AS distinct_participant_ids
FROM documents"""

BRONZE_TO_SILVER_SQL = SILVER_VIEWS + """
SELECT CAST((SELECT count(*) FROM documents) AS BIGINT) AS raw_matches,
  CAST((SELECT coalesce(sum(participant_entries), 0) FROM documents) AS BIGINT)
    AS raw_participants,
  CAST((SELECT coalesce(sum(participant_entries), 0) FROM documents)
       - (SELECT count(*) FROM candidate_participants) AS BIGINT) AS rejected_participants,
  CAST((SELECT count(*) FROM candidate_matches) - (SELECT count(*) FROM silver_matches)
       AS BIGINT) AS rejected_matches,
  CAST((SELECT count(*) FROM silver_matches) AS BIGINT) AS silver_matches,
  CAST((SELECT count(*) FROM silver_participants) AS BIGINT) AS silver_participants"""

PUBLISH_SILVER_TABLES_SQL = SILVER_VIEWS + """
SELECT 'silver_matches' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT game_date) AS BIGINT) AS date_count,
  min(game_date) AS min_game_date, max(game_date) AS max_game_date FROM silver_matches
UNION ALL
SELECT 'silver_participants', CAST(count(*) AS BIGINT), CAST(count(DISTINCT game_date) AS BIGINT),
  min(game_date), max(game_date) FROM silver_participants"""

LAND_BY_RUN_SQL = "SELECT match_id, ingest_date, run_id, payload FROM match_payloads"

INGEST_PLAYERS_SQL = """
WITH players AS (
  SELECT game_name, tag_line, puuid FROM (
    SELECT *, row_number() OVER (PARTITION BY game_name, tag_line
      ORDER BY fetched_at DESC, puuid DESC) AS rn FROM accounts) WHERE rn = 1
), recent AS (
  SELECT puuid, match_id, CAST(rn AS INTEGER) AS recency_rank FROM (
    SELECT puuid, match_id, row_number() OVER (PARTITION BY puuid
      ORDER BY max(game_creation) DESC, match_id DESC) AS rn
    FROM match_refs GROUP BY puuid, match_id) WHERE rn <= 3
)
SELECT p.game_name, p.tag_line, p.puuid, r.match_id, r.recency_rank,
  DATE '2026-05-01' AS ingest_date, '20260501T000000Z' AS run_id,
  'match-details/ingest_date=2026-05-01/run_id=20260501T000000Z/match_id=' || r.match_id
    || '.json' AS object_name
FROM players p JOIN recent r USING (puuid)"""
