"""Reference SQL (DuckDB dialect) for the ingestion of all regions into an empty store."""

from __future__ import annotations

INGEST_REGIONS_SQL = """
WITH stored AS (
  SELECT match_id, arg_min(struct_pack(run_id, platform), (landed_at, run_id)) AS first
  FROM regional_payloads GROUP BY match_id
), fetched AS (
  SELECT DISTINCT run_id, routing, platform, match_id FROM regional_payloads
)
SELECT f.run_id, f.routing, f.platform, CAST(count(*) AS BIGINT) AS unique_match_count,
  CAST(count(*) FILTER (WHERE s.first.run_id = f.run_id AND s.first.platform = f.platform)
    AS BIGINT) AS uploaded_new,
  CAST(count(*) FILTER (WHERE NOT (s.first.run_id = f.run_id AND s.first.platform = f.platform))
    AS BIGINT) AS skipped_existing
FROM fetched f JOIN stored s USING (match_id)
GROUP BY f.run_id, f.routing, f.platform"""
