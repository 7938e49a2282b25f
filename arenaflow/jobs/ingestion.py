"""Ingestion selection jobs over the ladder, account, match-list and payload tables.

The default parameters select the first 10 players of ranked-solo Gold I and
their 20 most recent queue-420 matches, with the store as it was at
2026-05-01T00:00:00Z.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenaflow.operators import cleaning, discovery, ingest
from arenaflow.operators.ingest import CohortParams
from arenaflow.session import ensure_checkpoint_dir
from arenaflow.sources import tables

PARAMS = CohortParams()


def select_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten entries of ranked-solo Gold I by position."""
    return ingest.select_cohort(tables.ladder(spark, tables_dir), PARAMS)


def require_cohort_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort entries without a usable puuid; any row stops an ingestion run."""
    return ingest.cohort_key_violations(select_cohort(spark, tables_dir))


def resolve_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (game_name, tag_line) of the account table resolved to its current puuid."""
    accounts = tables.accounts(spark, tables_dir)
    resolved = ingest.resolve_players(accounts, accounts)
    ingest.require_resolved(resolved)
    return resolved


def recent_matches_per_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed player's 20 most recent distinct queue-420 matches."""
    refs = tables.match_refs(spark, tables_dir, ["puuid", "match_id", "queue_id",
                                                 "game_creation"])
    return ingest.recent_matches(refs, PARAMS.matches_per_player, PARAMS.match_queue)


def _references(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    cohort = select_cohort(spark, tables_dir)
    refs = tables.match_refs(spark, tables_dir, ["puuid", "match_id", "queue_id",
                                                 "game_creation"])
    return cohort, ingest.union_match_references(cohort, refs, PARAMS)


def _fixed(df: DataFrame) -> DataFrame:
    """Fix a small, parameter-bounded frame that later steps read more than once,
    so the match-list table is scanned once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def union_match_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort's match references together, duplicates kept."""
    return _references(spark, tables_dir)[1]


def distinct_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort's distinct match ids in first-seen order."""
    return ingest.distinct_match_ids(_references(spark, tables_dir)[1])


def _store_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.stored_ids(tables.payloads(spark, tables_dir, ["match_id", "landed_at"]),
                             PARAMS.run_start)


def new_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cohort ids not stored before the run start."""
    unique = _fixed(distinct_match_ids(spark, tables_dir))
    return ingest.new_match_ids(unique, _store_ids(spark, tables_dir), few=True)


def attach_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest-landed body of each new id; fails when one has no body."""
    new = _fixed(new_match_ids(spark, tables_dir))
    attached = _fixed(ingest.attach_payloads(new, tables.payloads(spark, tables_dir),
                                             few=True))
    ingest.require_payloads(attached)
    return attached.select("match_id", "first_seen", "payload")


def ingestion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players, references, unique, new and skipped matches of one cohort run."""
    cohort, refs = _references(spark, tables_dir)
    cohort, refs = _fixed(cohort), _fixed(refs)
    unique = _fixed(ingest.distinct_match_ids(refs))
    new = ingest.new_match_ids(unique, _store_ids(spark, tables_dir), few=True)
    return ingest.ingestion_counts(cohort, refs, unique, new)


def multi_cohort_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort discovery for every ladder list at once, plus an all-lists row."""
    ladder = tables.ladder(spark, tables_dir, ["queue", "tier", "division", "position",
                                               "puuid", "fetched_at"])
    refs = tables.match_refs(spark, tables_dir, ["puuid", "match_id", "queue_id",
                                                 "game_creation"])
    return ingest.discovery_per_list(ladder, refs, _store_ids(spark, tables_dir),
                                     PARAMS.players, PARAMS.matches_per_player,
                                     PARAMS.match_queue)


def snowball_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player whom ranked matches link to the cohort, and whose lists are still to fetch."""
    refs = tables.match_refs(spark, tables_dir, ["puuid", "match_id", "queue_id"])
    seats = cleaning.silver_participants(tables.payloads(spark, tables_dir))
    return discovery.snowball_players(select_cohort(spark, tables_dir), refs, seats,
                                      PARAMS.match_queue)
