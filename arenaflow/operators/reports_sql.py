"""Reference SQL (DuckDB dialect) for the raw-input reports."""

from __future__ import annotations

from arenaflow.operators.silver_sql import DOCUMENTS_SQL_CTES, SILVER_VIEWS, ratio_sql

LANDING_KEYS_SQL = """
SELECT match_id, run_id,
  'matches/match_id=' || match_id || '.json' AS canonical_key,
  'match-details/ingest_date=' || strftime(ingest_date, '%Y-%m-%d') || '/run_id=' || run_id
    || '/match_id=' || match_id || '.json' AS run_key,
  'ingestion-runs/ingest_date=' || strftime(ingest_date, '%Y-%m-%d') || '/run_id=' || run_id
    || '.json' AS manifest_key
FROM match_payloads"""

MALFORMED_PAYLOADS_SQL = """
WITH checked AS (
  SELECT match_id, run_id, landed_at, CAST(length(payload) AS INTEGER) AS body_length,
    coalesce(payload <> '' AND json_valid(payload)
             AND json_type(CASE WHEN payload <> '' AND json_valid(payload) THEN payload END)
                 = 'OBJECT', false) AS valid
  FROM match_payloads)
SELECT match_id, run_id, landed_at, body_length,
  bool_or(valid) OVER (PARTITION BY match_id) AS has_valid_copy
FROM checked QUALIFY NOT valid"""

DUPLICATE_DOCUMENTS_REPORT_SQL = """
SELECT match_id, CAST(count(*) AS BIGINT) AS landings,
  CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
  CAST(count(DISTINCT payload) AS BIGINT) AS distinct_bodies,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM match_payloads GROUP BY match_id HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = SILVER_VIEWS + """
SELECT m.match_id, m.game_date, m.game_created_at, l.first_landed_at,
  (epoch_us(l.first_landed_at) - epoch_us(m.game_created_at)
   - m.game_duration_seconds * 1000000) / 3600000000.0 AS lag_hours,
  l.landings
FROM silver_matches m
JOIN (SELECT match_id, min(landed_at) AS first_landed_at,
        CAST(count(*) AS BIGINT) AS landings
      FROM match_payloads GROUP BY match_id) l USING (match_id)
WHERE (epoch_us(l.first_landed_at) - epoch_us(m.game_created_at)
       - m.game_duration_seconds * 1000000) / 3600000000.0 > 72"""

QUARANTINE_REJECTED_PARTICIPANTS_SQL = f"""WITH {DOCUMENTS_SQL_CTES},
lists AS (
  SELECT source_match_id, run_id, doc_id AS doc_match_id,
    json_extract(body, '$.info.participants[*]') AS parr
  FROM documents WHERE parsed
), entries AS (
  SELECT t.source_match_id, t.run_id, t.doc_match_id, CAST(r.i AS INTEGER) AS entry_index,
    t.parr[r.i + 1] AS e
  FROM lists t, range(len(t.parr)) r(i)
), typed AS (
  SELECT source_match_id, run_id, entry_index, doc_match_id,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.participantId'),
         '\\s*[+-]?[0-9]+\\s*')
      THEN TRY_CAST(trim(json_extract_string(e, '$.participantId')) AS INTEGER) END
      AS participant_id,
    trim(json_extract_string(e, '$.puuid'), ' ') AS puuid,
    trim(json_extract_string(e, '$.championName'), ' ') AS champion_name,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.kills'), '\\s*[+-]?[0-9]+\\s*')
      THEN TRY_CAST(trim(json_extract_string(e, '$.kills')) AS INTEGER) END AS kills,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.deaths'), '\\s*[+-]?[0-9]+\\s*')
      THEN TRY_CAST(trim(json_extract_string(e, '$.deaths')) AS INTEGER) END AS deaths,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.assists'), '\\s*[+-]?[0-9]+\\s*')
      THEN TRY_CAST(trim(json_extract_string(e, '$.assists')) AS INTEGER) END AS assists
  FROM entries
), reasons AS (
  SELECT *, CASE
    WHEN doc_match_id IS NULL OR doc_match_id = '' THEN 'blank_match_id'
    WHEN puuid IS NULL OR puuid = '' THEN 'blank_puuid'
    WHEN champion_name IS NULL OR champion_name = '' THEN 'blank_champion_name'
    WHEN NOT coalesce(kills >= 0 AND deaths >= 0 AND assists >= 0, false)
      THEN 'bad_combat_stats' END AS reason
  FROM typed)
SELECT source_match_id, run_id, entry_index, doc_match_id, participant_id, puuid,
  champion_name, reason
FROM reasons WHERE reason IS NOT NULL"""

ACCOUNT_NAME_HISTORY_SQL = """
SELECT puuid, CAST(count(*) AS BIGINT) AS lookups,
  CAST(count(DISTINCT (game_name, tag_line)) AS BIGINT) AS spellings,
  arg_max(game_name, (fetched_at, game_name, tag_line)) AS current_game_name,
  arg_max(tag_line, (fetched_at, game_name, tag_line)) AS current_tag_line,
  min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM accounts GROUP BY puuid"""

LADDER_DIVISION_SUMMARY_SQL = f"""
SELECT queue, tier, division, CAST(count(*) AS BIGINT) AS entries,
  CAST(count(DISTINCT puuid) FILTER (WHERE puuid IS NOT NULL AND puuid <> '') AS BIGINT)
    AS players,
  CAST(count(*) FILTER (WHERE puuid IS NULL OR puuid = '') AS BIGINT) AS blank_entries,
  {ratio_sql('sum(league_points)', 'count(league_points)', 2)} AS average_league_points,
  {ratio_sql('sum(wins)', 'sum(wins + losses)', 4)} AS season_win_rate
FROM ladder_entries GROUP BY queue, tier, division"""

# For documents whose field names hold no characters that DuckDB quotes in a path.
DOCUMENT_FIELD_PROFILE_SQL = """
WITH objects AS (
  SELECT row_number() OVER () AS document, landed_at, CASE WHEN json_valid(payload)
    AND json_type(payload) = 'OBJECT' THEN payload ELSE '{}' END AS payload
  FROM match_payloads
), found AS (
  SELECT DISTINCT document, landed_at,
    regexp_replace(substr(t.fullkey, 3), '\\[\\d+\\]', '[]', 'g') AS path,
    CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM objects, json_tree(payload) t WHERE t.fullkey <> '$'
)
SELECT path, json_type, CAST(count(*) AS BIGINT) AS documents, min(landed_at) AS first_landed_at,
  max(landed_at) AS last_landed_at
FROM found GROUP BY path, json_type"""
