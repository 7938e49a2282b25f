"""Reference SQL (DuckDB dialect) for cohort selection and match discovery, with
the default parameters: ranked-solo Gold I, 10 players, their 20 most recent
queue-420 matches, store as of 2026-05-01T00:00:00Z."""

from __future__ import annotations

RUN_START_SQL = "TIMESTAMPTZ '2026-05-01 00:00:00+00'"

_COHORT = """
cohort AS (
  SELECT CAST(row_number() OVER (ORDER BY position) AS INTEGER) AS cohort_rank,
         position, puuid, league_points
  FROM (SELECT * FROM ladder_entries
        WHERE queue = 'RANKED_SOLO_5x5' AND tier = 'GOLD' AND division = 'I'
        QUALIFY row_number() OVER (PARTITION BY position ORDER BY fetched_at DESC) = 1)
  ORDER BY position LIMIT 10
)"""


def recent_sql(k: int = 20, queue: int | None = 420) -> str:
    where = f"WHERE queue_id = {queue}" if queue is not None else ""
    return f"""
SELECT puuid, match_id, CAST(rn AS INTEGER) AS recency_rank, game_creation FROM (
  SELECT puuid, match_id, max(game_creation) AS game_creation,
    row_number() OVER (PARTITION BY puuid ORDER BY max(game_creation) DESC, match_id DESC)
      AS rn
  FROM match_refs {where} GROUP BY puuid, match_id)
WHERE rn <= {k}"""


_VIEWS = f"""WITH {_COHORT},
recent AS ({recent_sql()}),
refs AS (
  SELECT c.cohort_rank, r.recency_rank, r.puuid, r.match_id
  FROM cohort c JOIN recent r ON c.puuid = r.puuid
), uniq AS (
  SELECT match_id, CAST(row_number() OVER (ORDER BY cohort_rank, recency_rank, match_id)
      AS INTEGER) AS first_seen, reference_count
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY cohort_rank, recency_rank)
          AS rn, CAST(count(*) OVER (PARTITION BY match_id) AS BIGINT) AS reference_count
        FROM refs)
  WHERE rn = 1
), stored AS (
  SELECT DISTINCT match_id FROM match_payloads WHERE landed_at < {RUN_START_SQL}
), new_ids AS (
  SELECT match_id, first_seen FROM uniq WHERE match_id NOT IN (SELECT match_id FROM stored)
)"""

SELECT_COHORT_SQL = f"WITH {_COHORT} SELECT * FROM cohort"

REQUIRE_COHORT_KEYS_SQL = (f"WITH {_COHORT} SELECT cohort_rank, position, puuid FROM cohort "
                           "WHERE puuid IS NULL OR puuid = ''")

RESOLVE_PLAYERS_SQL = """
SELECT game_name, tag_line, puuid, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY game_name, tag_line
    ORDER BY fetched_at DESC, puuid DESC) AS rn FROM accounts)
WHERE rn = 1"""

RECENT_MATCHES_PER_PLAYER_SQL = recent_sql()

UNION_MATCH_REFERENCES_SQL = _VIEWS + " SELECT * FROM refs"

DISTINCT_MATCH_IDS_SQL = _VIEWS + " SELECT * FROM uniq"

NEW_MATCH_IDS_SQL = _VIEWS + " SELECT * FROM new_ids"

ATTACH_PAYLOADS_SQL = _VIEWS + """
SELECT n.match_id, n.first_seen, p.payload FROM new_ids n
JOIN (SELECT * FROM match_payloads
      QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, run_id) = 1) p
  USING (match_id)"""

INGESTION_COUNTS_SQL = _VIEWS + """
SELECT (SELECT count(*) FROM cohort) AS players,
       (SELECT count(*) FROM refs) AS reference_count,
       (SELECT count(*) FROM uniq) AS unique_matches,
       (SELECT count(*) FROM new_ids) AS new_matches,
       (SELECT count(*) FROM uniq) - (SELECT count(*) FROM new_ids) AS skipped_matches"""

MULTI_COHORT_DISCOVERY_SQL = f"""WITH cohorts AS (
  SELECT queue, tier, division, puuid FROM (
    SELECT *, row_number() OVER (PARTITION BY queue, tier, division ORDER BY position) AS rk
    FROM (SELECT * FROM ladder_entries QUALIFY row_number() OVER (
            PARTITION BY queue, tier, division, position ORDER BY fetched_at DESC) = 1))
  WHERE rk <= 10
), recent AS ({recent_sql()}),
refs AS (
  SELECT c.queue, c.tier, c.division, r.match_id
  FROM cohorts c JOIN recent r ON c.puuid = r.puuid
  WHERE c.puuid IS NOT NULL AND c.puuid <> ''
), stored AS (
  SELECT DISTINCT match_id FROM match_payloads WHERE landed_at < {RUN_START_SQL}
), per_list AS (
  SELECT c.queue, c.tier, c.division, CAST(count(*) AS BIGINT) AS players,
    CAST(coalesce((SELECT count(*) FROM refs r WHERE r.queue = c.queue AND r.tier = c.tier
                   AND r.division = c.division), 0) AS BIGINT) AS reference_count,
    CAST(coalesce((SELECT count(DISTINCT match_id) FROM refs r WHERE r.queue = c.queue
                   AND r.tier = c.tier AND r.division = c.division), 0) AS BIGINT)
      AS unique_matches,
    CAST(coalesce((SELECT count(DISTINCT match_id) FROM refs r WHERE r.queue = c.queue
                   AND r.tier = c.tier AND r.division = c.division
                   AND r.match_id NOT IN (SELECT match_id FROM stored)), 0) AS BIGINT)
      AS new_matches
  FROM cohorts c GROUP BY c.queue, c.tier, c.division
)
SELECT * FROM per_list
UNION ALL
SELECT NULL, NULL, NULL, CAST((SELECT count(*) FROM cohorts) AS BIGINT),
  CAST((SELECT count(*) FROM refs) AS BIGINT),
  CAST((SELECT count(DISTINCT match_id) FROM refs) AS BIGINT),
  CAST((SELECT count(DISTINCT match_id) FROM refs
        WHERE match_id NOT IN (SELECT match_id FROM stored)) AS BIGINT)"""
