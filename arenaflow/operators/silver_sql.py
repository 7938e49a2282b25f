"""Reference SQL (DuckDB dialect) for the silver tables, used to test the
Spark plans against an independent formulation.

The SQL reads a view ``match_payloads`` with the columns of the landed-payload
table. ``SILVER_VIEWS`` is a chain of common table expressions ending in
``silver_matches`` and ``silver_participants``; the constants below append one
final ``SELECT`` to it. Integer ratios are rounded half away from zero with
integer arithmetic, exactly as the Spark code does.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str, places: int) -> str:
    """``round(num / den, places)``, half away from zero, computed on integers."""
    scale = 10 ** places
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    whole = f"((2 * {scale} * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (f"(CASE WHEN {d} = 0 THEN NULL "
            f"WHEN ({n} < 0) <> ({d} < 0) THEN -{whole} ELSE {whole} END)"
            f"::DOUBLE / {float(scale)}")


def mean_hundredths_sql(value: str, places: int = 2) -> str:
    """Mean of values already rounded to 2 places, rounded to ``places``."""
    total = f"sum(CAST(round({value} * 100) AS BIGINT))"
    return ratio_sql(total, f"(100 * count({value}))", places)


def _int(expr: str, kind: str = "BIGINT") -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim({expr}) AS {kind}) END)")


def _bool(expr: str) -> str:
    return f"(CASE {expr} WHEN 'true' THEN true WHEN 'false' THEN false END)"


def _doc(path: str) -> str:
    return f"json_extract_string(body, '{path}')"


def _entry(field: str) -> str:
    return f"json_extract_string(e, '$.{field}')"


DOCUMENTS_SQL_CTES = f"""
src AS (
  SELECT match_id AS source_match_id, run_id, ingest_date, landed_at, payload,
         CASE WHEN payload <> '' AND json_valid(payload) THEN payload END AS body0
  FROM match_payloads
), bodies AS (
  SELECT *, CASE WHEN json_type(body0) = 'OBJECT' THEN body0 END AS body FROM src
), documents AS (
  SELECT source_match_id, run_id, ingest_date, landed_at, payload,
    body IS NOT NULL AS parsed, body,
    {_doc('$.metadata.matchId')} AS doc_match_id,
    trim({_doc('$.metadata.matchId')}, ' ') AS doc_id,
    {_int(_doc('$.info.gameId'))} AS game_id,
    {_int(_doc('$.info.gameCreation'))} AS game_creation,
    to_timestamp({_int(_doc('$.info.gameCreation'))} // 1000) AS game_created_at,
    DATE '1970-01-01' + CAST(floor(({_int(_doc('$.info.gameCreation'))} // 1000) / 86400)
      AS INTEGER) AS game_date,
    {_int(_doc('$.info.gameDuration'))} AS game_duration,
    {_doc('$.info.gameMode')} AS game_mode,
    {_doc('$.info.gameType')} AS game_type,
    {_doc('$.info.gameVersion')} AS game_version,
    {_int(_doc('$.info.queueId'), 'INTEGER')} AS queue_id,
    CASE WHEN body IS NOT NULL THEN
      CAST(len(json_extract(body, '$.info.participants[*]')) AS INTEGER) END
      AS participant_entries
  FROM bodies
)"""

SILVER_VIEWS = f"""WITH {DOCUMENTS_SQL_CTES},
usable AS (
  SELECT *, doc_id AS match_id FROM documents WHERE doc_id IS NOT NULL AND doc_id <> ''
), candidate_matches AS (
  SELECT match_id, game_id, game_created_at, game_duration AS game_duration_seconds,
         game_mode, game_type, game_version, queue_id, game_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY
      game_id NULLS FIRST, game_created_at NULLS FIRST, game_duration NULLS FIRST,
      game_mode NULLS FIRST, game_type NULLS FIRST, game_version NULLS FIRST,
      queue_id NULLS FIRST, game_date NULLS FIRST) AS rn
    FROM usable WHERE game_duration > 0)
  WHERE rn = 1
), entry_lists AS (
  SELECT match_id, game_date, game_version, game_duration,
         json_extract(body, '$.info.participants[*]') AS parr
  FROM usable
), entries AS (
  SELECT t.match_id, t.game_date, t.game_version, t.game_duration, r.i AS entry_index,
         t.parr[r.i + 1] AS e
  FROM entry_lists t, range(len(t.parr)) r(i)
), typed_entries AS (
  SELECT match_id, entry_index, game_date, game_version, game_duration,
    {_int(_entry('participantId'), 'INTEGER')} AS participant_id,
    trim({_entry('puuid')}, ' ') AS puuid,
    {_entry('summonerName')} AS summoner_name,
    {_int(_entry('teamId'), 'INTEGER')} AS team_id,
    {_entry('teamPosition')} AS team_position,
    {_int(_entry('championId'), 'INTEGER')} AS champion_id,
    trim({_entry('championName')}, ' ') AS champion_name,
    {_bool(_entry('win'))} AS won,
    {_int(_entry('kills'), 'INTEGER')} AS kills,
    {_int(_entry('deaths'), 'INTEGER')} AS deaths,
    {_int(_entry('assists'), 'INTEGER')} AS assists,
    {_int(_entry('goldEarned'), 'INTEGER')} AS gold_earned,
    {_int(_entry('totalMinionsKilled'), 'INTEGER')} AS lane_minions_killed,
    {_int(_entry('neutralMinionsKilled'), 'INTEGER')} AS neutral_minions_killed,
    {_int(_entry('totalDamageDealtToChampions'))} AS damage_to_champions,
    {_int(_entry('visionScore'), 'INTEGER')} AS vision_score
  FROM entries
), valid_entries AS (
  SELECT * FROM typed_entries
  WHERE puuid IS NOT NULL AND puuid <> '' AND champion_name IS NOT NULL
    AND champion_name <> '' AND kills >= 0 AND deaths >= 0 AND assists >= 0
), candidate_participants AS (
  SELECT match_id, game_date, game_version, participant_id, puuid, summoner_name, team_id,
    team_position, champion_id, champion_name, won, kills, deaths, assists, gold_earned,
    lane_minions_killed, neutral_minions_killed, damage_to_champions, vision_score,
    {ratio_sql('kills + assists', 'greatest(deaths, 1)', 2)} AS kda,
    lane_minions_killed + neutral_minions_killed AS cs,
    {ratio_sql('damage_to_champions * 60', 'game_duration', 2)} AS damage_per_minute
  FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, participant_id ORDER BY
      puuid, summoner_name NULLS FIRST, team_id NULLS FIRST, team_position NULLS FIRST,
      champion_id NULLS FIRST, champion_name NULLS FIRST, won NULLS FIRST,
      kills NULLS FIRST, deaths NULLS FIRST, assists NULLS FIRST, gold_earned NULLS FIRST,
      lane_minions_killed NULLS FIRST, neutral_minions_killed NULLS FIRST,
      damage_to_champions NULLS FIRST, vision_score NULLS FIRST, game_date NULLS FIRST,
      game_version NULLS FIRST, game_duration NULLS FIRST, entry_index) AS rn
    FROM valid_entries)
  WHERE rn = 1
), roster AS (
  SELECT m.match_id, m.game_mode, CAST(count(p.match_id) AS BIGINT) AS valid_players
  FROM candidate_matches m LEFT JOIN candidate_participants p USING (match_id)
  GROUP BY m.match_id, m.game_mode
), decisions AS (
  SELECT match_id, game_mode, valid_players,
    coalesce(game_mode IS NOT NULL AND game_mode <> 'CLASSIC', false)
      OR valid_players = 10 AS kept
  FROM roster
), silver_matches AS (
  SELECT m.* FROM candidate_matches m JOIN decisions d USING (match_id) WHERE d.kept
), silver_participants AS (
  SELECT p.* FROM candidate_participants p
  WHERE p.match_id IN (SELECT match_id FROM silver_matches)
)"""

SILVER_MATCHES_SQL = SILVER_VIEWS + "\nSELECT * FROM silver_matches"

SILVER_PARTICIPANTS_SQL = SILVER_VIEWS + "\nSELECT * FROM silver_participants"

ROSTER_GATE_DECISIONS_SQL = SILVER_VIEWS + "\nSELECT * FROM decisions"
