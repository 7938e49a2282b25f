"""Readers of the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder the
caller passes in. Readers select only the columns a job uses, so the scan
prunes everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_PAYLOADS = "match_payloads"
MATCH_REFS = "match_refs"
LADDER_ENTRIES = "ladder_entries"
ACCOUNTS = "accounts"
REGIONAL_PAYLOADS = "regional_payloads"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """The table ``name`` under ``tables_dir``, pruned to ``columns`` when given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def payloads(spark: SparkSession, tables_dir: str,
             columns: list[str] | None = None) -> DataFrame:
    """Landed match documents: match_id, ingest_date, run_id, landed_at, payload."""
    return read_table(spark, tables_dir, MATCH_PAYLOADS, columns)


def regional_payloads(spark: SparkSession, tables_dir: str,
                      columns: list[str] | None = None) -> DataFrame:
    """Match documents landed from other regions: as payloads, with platform and routing."""
    return read_table(spark, tables_dir, REGIONAL_PAYLOADS, columns)


def match_refs(spark: SparkSession, tables_dir: str,
               columns: list[str] | None = None) -> DataFrame:
    """Match-list responses: puuid, match_id, queue_id, game_creation, list_rank, fetched_at."""
    return read_table(spark, tables_dir, MATCH_REFS, columns)


def ladder(spark: SparkSession, tables_dir: str,
           columns: list[str] | None = None) -> DataFrame:
    """Ranked ladder entries."""
    return read_table(spark, tables_dir, LADDER_ENTRIES, columns)


def accounts(spark: SparkSession, tables_dir: str,
             columns: list[str] | None = None) -> DataFrame:
    """Account lookups: game_name, tag_line, puuid, fetched_at."""
    return read_table(spark, tables_dir, ACCOUNTS, columns)
