"""Reference SQL (DuckDB dialect) for the data tests over undamaged silver and gold."""

from __future__ import annotations

from arenaflow.operators.metrics_sql import GOLD_VIEWS
from arenaflow.operators.quality import GOLD_REQUIRED, SILVER_REQUIRED
from arenaflow.operators.silver_sql import SILVER_VIEWS


def _not_null(table: str, columns: list[str], keys: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {keys} FROM {table} WHERE {c} IS NULL" for c in columns)


CHECK_SILVER_NOT_NULL_SQL = SILVER_VIEWS + "\n" + _not_null(
    "silver_participants", SILVER_REQUIRED, "match_id, participant_id")

CHECK_GOLD_NOT_NULL_SQL = GOLD_VIEWS + "\n" + _not_null(
    "gold", GOLD_REQUIRED, "game_date, game_version, champion_id, champion_name")

CHECK_GOLD_GRAIN_UNIQUE_SQL = GOLD_VIEWS + """
SELECT game_date, game_version, champion_id, CAST(count(*) AS BIGINT) AS duplicate_rows
FROM gold GROUP BY game_date, game_version, champion_id HAVING count(*) > 1"""

CHECK_SILVER_NOT_EMPTY_SQL = SILVER_VIEWS + """
SELECT CAST(count(*) AS BIGINT) AS silver_matches, count(*) > 0 AS passed
FROM silver_matches"""

_SILVER_COUNTS = "\nUNION ALL\n".join(
    f"SELECT 'not_null_silver_participants_{c}' AS check_name, "
    f"'silver_participants' AS table_name, count(*) FILTER (WHERE {c} IS NULL) AS failures "
    f"FROM silver_participants" for c in SILVER_REQUIRED)
_GOLD_COUNTS = "\nUNION ALL\n".join(
    f"SELECT 'not_null_gold_champion_performance_{c}', 'gold_champion_performance', "
    f"count(*) FILTER (WHERE {c} IS NULL) FROM gold" for c in GOLD_REQUIRED)

RUN_QUALITY_SUITE_SQL = GOLD_VIEWS + f""", report AS (
{_SILVER_COUNTS}
UNION ALL
SELECT 'silver_participant_key_is_unique', 'silver_participants', count(*) FROM (
  SELECT match_id, participant_id FROM silver_participants
  GROUP BY match_id, participant_id HAVING count(*) > 1)
UNION ALL
{_GOLD_COUNTS}
UNION ALL
SELECT 'gold_champion_performance_has_unique_grain', 'gold_champion_performance', count(*)
FROM (SELECT 1 FROM gold GROUP BY game_date, game_version, champion_id HAVING count(*) > 1)
UNION ALL
SELECT 'gold_champion_performance_has_valid_metrics', 'gold_champion_performance', count(*)
FROM gold WHERE win_rate < 0 OR win_rate > 1 OR player_games <= 0 OR matches_played <= 0
  OR wins < 0 OR losses < 0)
SELECT check_name, table_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM report"""
