"""Ingestion runs: a ladder cohort into the create-only store, and named players
into the per-run store.

A cohort run selects and validates the cohort, discovers its recent ranked
matches, drops ids already stored, fetches the earliest landed body of each
new id, appends those to the create-only store and finally writes one
manifest for the run. A failure after some payloads were stored keeps them
and writes no manifest; a rerun then stores only what is missing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions import keys
from arenaflow.functions.times import iso_utc, parse_utc
from arenaflow.operators import ingest
from arenaflow.operators.ingest import CohortParams
from arenaflow.schemas import MANIFEST_SCHEMA
from arenaflow.session import ensure_checkpoint_dir
from arenaflow.sinks import landing


@dataclass
class CohortRun:
    """Where a cohort run reads and writes."""

    store_path: str
    manifest_root: str
    run_id: str
    started_at: str
    clock: datetime | None = None


def discover_new(ladder: DataFrame, refs: DataFrame, store: DataFrame | None,
                 params: CohortParams) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(unique, new, skipped)`` ids of one cohort against the store's ids.

    Fails before anything is fetched when a cohort entry has no puuid."""
    ensure_checkpoint_dir(ladder.sparkSession)
    cohort = ingest.select_cohort(ladder, params).checkpoint(eager=True)
    ingest.require_cohort_keys(cohort)
    references = ingest.union_match_references(cohort, refs, params)
    unique = ingest.distinct_match_ids(references).checkpoint(eager=True)
    if store is None:
        empty = unique.limit(0)
        return unique, unique, empty
    new, skipped = ingest.split_new(unique, store.select("match_id"), few=True)
    return unique, new, skipped


def manifest_frame(spark: SparkSession, unique: DataFrame, run_id: str, started_at: str,
                   completed_at: str, uploaded_new: int) -> DataFrame:
    """The run's manifest as one row; ids in first-seen order."""
    row = unique.agg(
        F.sort_array(F.collect_list(F.struct("first_seen", "match_id"))).alias("ids"))
    ids = F.transform(F.coalesce(F.col("ids"), F.array()), lambda s: s["match_id"])
    return row.select(
        F.lit(run_id).alias("run_id"), F.lit(started_at).alias("started_at"),
        F.lit(completed_at).alias("completed_at"), ids.alias("unique_match_ids"),
        F.size(ids).cast("long").alias("unique_match_count"),
        F.lit(uploaded_new).cast("long").alias("uploaded_new"),
        (F.size(ids) - F.lit(uploaded_new)).cast("long").alias("skipped_existing"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in MANIFEST_SCHEMA.fields])


def ingest_cohort(spark: SparkSession, ladder: DataFrame, refs: DataFrame,
                  payloads: DataFrame, run: CohortRun,
                  params: CohortParams = CohortParams()) -> DataFrame:
    """One cohort ingestion; returns the manifest as read back from storage.

    ``payloads`` stands in for the match-detail source: the body of an id is
    the one of its earliest landed row. New bodies are appended unchanged to
    the create-only store at ``run.store_path``.
    """
    ensure_checkpoint_dir(spark)
    store = landing.read_store(spark, run.store_path)
    unique, new, _ = discover_new(ladder, refs, store, params)
    new = new.checkpoint(eager=True)
    attached = ingest.attach_payloads(new, payloads, few=True)
    ingest.require_payloads(attached)
    rows = attached.select("match_id", "payload", F.lit(run.run_id).alias("run_id"),
                           F.col("landed_at"))
    result = landing.land_create_only(spark, rows, run.store_path)
    completed = iso_utc(max(run.clock or datetime.now(timezone.utc),
                            parse_utc(run.started_at)))
    manifest = manifest_frame(spark, unique, run.run_id, iso_utc(parse_utc(run.started_at)),
                              completed, result.inserted)
    ingest_date = parse_utc(run.started_at).date().isoformat()
    path = landing.write_run_manifest(manifest, run.manifest_root, ingest_date, run.run_id)
    return landing.read_run_manifest(spark, path)


def seed_store(spark: SparkSession, payloads: DataFrame, store_path: str,
               before: str) -> landing.LandingResult:
    """Land every id with a row before the instant ``before`` (its earliest row)."""
    from arenaflow.functions.times import utc_instant

    earlier = payloads.filter(F.col("landed_at") < utc_instant(before))
    return landing.land_create_only(spark, earlier, store_path)


def ingest_players(spark: SparkSession, accounts: DataFrame, refs: DataFrame,
                   payloads: DataFrame, root: str, run_id: str, ingest_date: str,
                   k: int = 3) -> DataFrame:
    """Resolve every distinct (game_name, tag_line) of ``accounts``, take each
    player's K most recent matches of any queue and land their earliest bodies
    under ``ingest_date=<D>/run_id=<R>/`` at ``root``.

    Fails on an unknown player or an id without a body. Returns one row per
    (player, listed match) with its object name; no dedupe across players.
    """
    resolved = ingest.resolve_players(accounts, accounts)
    ingest.require_resolved(resolved)
    players = resolved.select("game_name", "tag_line", "puuid")
    recent = ingest.recent_matches(refs, k, None)
    listed = players.join(recent, "puuid").select("game_name", "tag_line", "puuid",
                                                  "match_id", "recency_rank")
    ensure_checkpoint_dir(spark)
    listed = listed.checkpoint(eager=True)
    ids = listed.select("match_id").distinct()
    # the existence check reads only the id column; the bodies are read once, to land
    missing = ids.join(payloads.select("match_id"), "match_id", "left_anti")
    ingest.require_payloads(missing.withColumn("found", F.lit(False)))
    attached = ingest.earliest_rows(
        payloads.select("match_id", "payload", "run_id", "landed_at")
        .join(ids, "match_id", "left_semi"), ["match_id", "payload"])
    day = F.to_date(F.lit(ingest_date))
    landing.land_by_run(attached.select("match_id", "payload", day.alias("ingest_date"),
                                        F.lit(run_id).alias("run_id")), root)
    return listed.select(
        "game_name", "tag_line", "puuid", "match_id", "recency_rank",
        day.alias("ingest_date"), F.lit(run_id).alias("run_id"),
        keys.run_key(day, F.lit(run_id), F.col("match_id")).alias("object_name"))
