"""Cohort selection and match discovery, as table operators.

The selection logic of an ingestion run: take the first N players of a ladder
list, list each player's K most recent matches, merge the lists in discovery
order, drop ids already stored and fetch the bodies of the rest.

Scale notes. The cohort is bounded by N and the candidate ids by N * K, both
parameters, so such ids may be collected and filter the payload scan; the caller
says so. Everything else is joined, by the join that Spark chooses. The
per-player limit of ``recent_matches`` runs before the shuffle as well, so a
heavily polled player is cut to K rows per partition early.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.functions.times import utc_instant
from arenaflow.functions.values import is_blank


@dataclass(frozen=True)
class CohortParams:
    """Which ladder list, how many players and which of their matches."""

    queue: str = "RANKED_SOLO_5x5"
    tier: str = "GOLD"
    division: str = "I"
    players: int = 10
    matches_per_player: int = 20
    match_queue: int | None = 420
    run_start: str = "2026-05-01T00:00:00Z"


class IngestionError(RuntimeError):
    """A run stops: a bad cohort entry, an unknown player or a missing body."""


def select_cohort(ladder: DataFrame, params: CohortParams = CohortParams()) -> DataFrame:
    """The first N entries of one queue, tier and division list by position.

    Entries with a blank puuid are kept (``require_cohort_keys`` rejects them);
    a player listed twice may fill two places. Rows equal in list and position
    are copies of one entry and count once (the latest fetch wins).
    Columns: cohort_rank, position, puuid, league_points.
    """
    entries = ladder.filter((F.col("queue") == params.queue) & (F.col("tier") == params.tier)
                            & (F.col("division") == params.division))
    per_position = entries.groupBy("position").agg(
        F.max(F.struct("fetched_at", "puuid", "league_points")).alias("e"))
    top = per_position.orderBy("position").limit(params.players)
    rank = F.row_number().over(Window.orderBy("position")).cast("int")
    return top.select(rank.alias("cohort_rank"), "position", F.col("e.puuid").alias("puuid"),
                      F.col("e.league_points").alias("league_points"))


def cohort_key_violations(cohort: DataFrame) -> DataFrame:
    """Cohort entries whose puuid is NULL or empty; spaces count as present."""
    return cohort.filter(is_blank("puuid")).select("cohort_rank", "position", "puuid")


def require_cohort_keys(cohort: DataFrame) -> None:
    """Stop the run before any lookup when an entry has no usable puuid."""
    bad = cohort_key_violations(cohort)
    if not bad.isEmpty():
        ranks = [r.cohort_rank for r in bad.limit(20).collect()]
        raise IngestionError(f"cohort entries without a puuid at ranks {ranks}")


def newest_accounts(accounts: DataFrame) -> DataFrame:
    """Per exact (game_name, tag_line): the puuid of its newest lookup."""
    return accounts.groupBy("game_name", "tag_line").agg(
        F.max(F.struct("fetched_at", "puuid")).alias("n")
    ).select("game_name", "tag_line", F.col("n.puuid").alias("puuid"),
             F.col("n.fetched_at").alias("fetched_at"))


def resolve_players(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Map each requested (game_name, tag_line) to its current puuid.

    Returns one row per request with ``puuid`` NULL when unknown; see
    :func:`require_resolved`.
    """
    reqs = requests.select("game_name", "tag_line").distinct()
    return reqs.join(newest_accounts(accounts), ["game_name", "tag_line"], "left")


def require_resolved(resolved: DataFrame) -> None:
    """Fail when a requested player has no account."""
    missing = resolved.filter(F.col("puuid").isNull())
    if not missing.isEmpty():
        names = [f"{r.game_name}#{r.tag_line}" for r in missing.limit(20).collect()]
        raise IngestionError(f"unknown players: {names}")


def recent_matches(refs: DataFrame, k: int, queue: int | None) -> DataFrame:
    """Per puuid, its K most recent distinct matches (of ``queue``, or of any
    queue when ``queue`` is None), newest first by game_creation then match_id.

    Repeated fetches and exact repeats count once; a NULL queue never matches
    a given queue. Columns: puuid, match_id, recency_rank, game_creation.
    """
    listed = refs if queue is None else refs.filter(F.col("queue_id") == queue)
    distinct = listed.groupBy("puuid", "match_id").agg(
        F.max("game_creation").alias("game_creation"))
    newest = Window.partitionBy("puuid").orderBy(F.col("game_creation").desc(),
                                                 F.col("match_id").desc())
    return (distinct.withColumn("recency_rank", F.row_number().over(newest).cast("int"))
            .filter(F.col("recency_rank") <= k)
            .select("puuid", "match_id", "recency_rank", "game_creation"))


def union_match_references(cohort: DataFrame, refs: DataFrame,
                           params: CohortParams = CohortParams()) -> DataFrame:
    """Every cohort entry's listed matches, duplicates kept.

    Only the cohort's players are listed: ``refs`` is semi-joined with the
    (bounded) cohort before the per-player limit runs.
    Columns: cohort_rank, recency_rank, puuid, match_id.
    """
    players = cohort.select("puuid").distinct()
    own = refs.join(players, "puuid", "left_semi")
    lists = recent_matches(own, params.matches_per_player, params.match_queue)
    entries = cohort.select("cohort_rank", "puuid")
    return lists.join(entries, "puuid").select("cohort_rank", "recency_rank", "puuid",
                                               "match_id")


def distinct_match_ids(references: DataFrame) -> DataFrame:
    """Repeated ids removed, numbered by first sighting (cohort_rank, then
    recency_rank). Columns: match_id, first_seen, reference_count."""
    firsts = references.groupBy("match_id").agg(
        F.min(F.struct("cohort_rank", "recency_rank")).alias("first"),
        F.count(F.lit(1)).alias("reference_count"))
    order = Window.orderBy(F.col("first.cohort_rank"), F.col("first.recency_rank"),
                           F.col("match_id"))
    return firsts.select("match_id", F.row_number().over(order).cast("int").alias("first_seen"),
                         "reference_count")


def stored_ids(payloads: DataFrame, before: str) -> DataFrame:
    """Ids with a landed row before the instant ``before``, whatever the body."""
    return payloads.filter(F.col("landed_at") < utc_instant(before)).select("match_id")


def rows_of_ids(rows: DataFrame, ids: DataFrame, key: str = "match_id") -> DataFrame:
    """Rows whose ``key`` is one of ``ids``, of any number."""
    return rows.join(ids.select(key).distinct(), key, "left_semi")


def rows_of_few_ids(rows: DataFrame, ids: DataFrame, key: str = "match_id") -> DataFrame:
    """Rows whose ``key`` is one of ``ids``, which the caller knows to be few.

    The ids are collected and reach the scan as an IN filter, so row groups
    that hold none of them are skipped. For ids that a run's parameters bound,
    such as players times matches per player."""
    return rows.filter(F.col(key).isin([r[0] for r in ids.select(key).distinct().collect()]))


def split_new(candidates: DataFrame, store_ids: DataFrame,
              few: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(new, skipped)``: candidate ids not yet stored, and those already stored.

    ``few`` says that the candidates are bounded by the run's parameters (see
    :func:`rows_of_few_ids`).
    """
    pick = rows_of_few_ids if few else rows_of_ids
    hits = pick(store_ids, candidates).distinct()
    new = candidates.join(hits, "match_id", "left_anti")
    skipped = candidates.join(hits, "match_id", "left_semi")
    return new, skipped


def new_match_ids(candidates: DataFrame, store_ids: DataFrame,
                  few: bool = False) -> DataFrame:
    """Candidate ids (match_id, first_seen) that are not stored yet."""
    return split_new(candidates, store_ids, few)[0].select("match_id", "first_seen")


def earliest_rows(payloads: DataFrame, columns: list[str]) -> DataFrame:
    """Per match_id, the row with the earliest landed_at (then smallest run_id).

    An aggregation, so the copies of one id combine map-side."""
    rest = [c for c in columns if c not in ("match_id", "landed_at", "run_id")]
    first = payloads.groupBy("match_id").agg(
        F.min(F.struct("landed_at", "run_id", *rest)).alias("f"))
    return first.select("match_id", *[F.col("f")[c].alias(c) for c in columns
                                      if c != "match_id"]).select(*columns)


def attach_payloads(new_ids: DataFrame, payloads: DataFrame,
                    few: bool = False) -> DataFrame:
    """Each id with the body of its earliest-landed row, unchanged.

    Returns ``match_id, first_seen, payload, run_id, landed_at, found``;
    ``found`` is false for an id without any row (see :func:`require_payloads`).
    """
    pick = rows_of_few_ids if few else rows_of_ids
    rows = pick(payloads.select("match_id", "payload", "run_id", "landed_at"), new_ids)
    first = earliest_rows(rows, ["match_id", "payload", "run_id", "landed_at"]) \
        .withColumn("found", F.lit(True))
    return new_ids.join(first, "match_id", "left").withColumn(
        "found", F.coalesce(F.col("found"), F.lit(False)))


def require_payloads(attached: DataFrame) -> None:
    """Fail when a requested id has no landed row."""
    missing = attached.filter(~F.col("found"))
    if not missing.isEmpty():
        ids = [r.match_id for r in missing.limit(20).collect()]
        raise IngestionError(f"no payload for match ids {ids}")


def ingestion_counts(cohort: DataFrame, references: DataFrame, unique: DataFrame,
                     new: DataFrame) -> DataFrame:
    """One row: players, reference_count, unique_matches, new_matches and
    skipped_matches; all 0 when nothing is found. One aggregation over the
    tagged union of the four (bounded) frames."""
    tagged = (cohort.select(F.lit("players").alias("t"))
              .unionByName(references.select(F.lit("refs").alias("t")))
              .unionByName(unique.select(F.lit("unique").alias("t")))
              .unionByName(new.select(F.lit("new").alias("t"))))

    def n(tag: str) -> Column:
        return F.count_if(F.col("t") == tag)

    return tagged.agg(
        n("players").alias("players"), n("refs").alias("reference_count"),
        n("unique").alias("unique_matches"), n("new").alias("new_matches"),
        (n("unique") - n("new")).alias("skipped_matches"))


def discovery_per_list(ladder: DataFrame, refs: DataFrame, store_ids: DataFrame,
                       players: int = 10, k: int = 20, queue: int | None = 420) -> DataFrame:
    """Cohort discovery for every ladder list at once.

    One row per (queue, tier, division): players (first N entries), reference
    count, unique and new matches within the list; plus one row with NULL keys
    for all lists together, where unique and new are distinct across lists.
    """
    lists = ["queue", "tier", "division"]
    per_position = ladder.groupBy(*lists, "position").agg(
        F.max(F.struct("fetched_at", "puuid")).alias("e"))
    first_n = Window.partitionBy(*lists).orderBy("position")
    cohorts = (per_position.withColumn("cohort_rank", F.row_number().over(first_n))
               .filter(F.col("cohort_rank") <= players)
               .select(*lists, "cohort_rank", F.col("e.puuid").alias("puuid")))
    # Each player's list is cut to K before the join, so no player is too large for it.
    recent = recent_matches(refs, k, queue)
    references = cohorts.join(recent, "puuid").select(*lists, "match_id")
    # one row per list and distinct id, with the number of references to it
    per_list_ids = references.groupBy(*lists, "match_id").agg(F.count(F.lit(1)).alias("refs"))
    hits = store_ids.join(per_list_ids.select("match_id").distinct(), "match_id",
                          "left_semi").distinct().withColumn("stored", F.lit(True))
    flagged = per_list_ids.join(hits, "match_id", "left").withColumn(
        "stored", F.coalesce(F.col("stored"), F.lit(False)))
    per_list = flagged.groupBy(*lists).agg(
        F.sum("refs").alias("reference_count"),
        F.count(F.lit(1)).alias("unique_matches"),
        F.count_if(~F.col("stored")).alias("new_matches"))
    sizes = cohorts.groupBy(*lists).agg(F.count(F.lit(1)).alias("players"))
    rows = sizes.join(per_list, lists, "left").select(
        *lists, "players",
        F.coalesce("reference_count", F.lit(0)).cast("long").alias("reference_count"),
        F.coalesce("unique_matches", F.lit(0)).cast("long").alias("unique_matches"),
        F.coalesce("new_matches", F.lit(0)).cast("long").alias("new_matches"))
    overall_ids = flagged.groupBy("match_id").agg(F.max("stored").alias("stored"))
    # the all-lists row: one aggregation over a tagged union of bounded frames
    tagged = (sizes.select(F.lit("players").alias("t"), F.col("players").alias("v"),
                           F.lit(None).cast("boolean").alias("stored"))
              .unionByName(per_list.select(F.lit("refs").alias("t"),
                                           F.col("reference_count").alias("v"),
                                           F.lit(None).cast("boolean").alias("stored")))
              .unionByName(overall_ids.select(F.lit("id").alias("t"),
                                              F.lit(1).cast("long").alias("v"), "stored")))
    overall = tagged.agg(
        F.coalesce(F.sum(F.when(F.col("t") == "players", F.col("v"))), F.lit(0))
        .cast("long").alias("players"),
        F.coalesce(F.sum(F.when(F.col("t") == "refs", F.col("v"))), F.lit(0))
        .cast("long").alias("reference_count"),
        F.count_if(F.col("t") == "id").alias("unique_matches"),
        F.count_if((F.col("t") == "id") & ~F.col("stored")).alias("new_matches"))
    overall = overall.select(*[F.lit(None).cast("string").alias(c) for c in lists],
                             "players", "reference_count", "unique_matches", "new_matches")
    return rows.unionByName(overall)
