"""Bronze to silver: flatten, validate and deduplicate match documents.

Plan shape. Payloads are scanned and parsed once. Each usable document copy
becomes one match row and one row per valid player entry; a single
aggregation keyed by ``(match_id, kind, participant_id)`` keeps the
surviving copy of each match and the survivor of each seat. It combines
map-side, so a match landed any number of times collapses before the shuffle
(no group of copies ever lands in one task). The roster count and the gate
are then window functions over at most one row per seat plus one, hash-
partitioned by match id, and everything downstream keyed by match id (gold's
distinct matches, lane pairs, joins to match fields) reuses that
partitioning.

Both silver tables are filters of that one stream (:func:`match_stream`),
so no query scans the bodies twice. The shuffles carry only projected
fields, never the raw body.

Order of the rules: row checks first, then dedupe, then the roster count,
then the gate. An invalid copy of a player never displaces a valid one, a
repeated entry never makes an eleventh player, and one bad player removes a
whole gated match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from arenaflow.functions.stats import creep_score, damage_per_minute, kda
from arenaflow.functions.values import present
from arenaflow.schemas import (
    ITEM_DOCUMENT_SCHEMA, MATCH_COLUMNS, PARTICIPANT_COLUMNS, TEAM_DOCUMENT_SCHEMA,
)
from arenaflow.sources.payloads import match_documents, typed_participant_with_build

GATED_MODE = "CLASSIC"
ROSTER_SIZE = 10

PLAYER_FIELDS = [
    "participant_id", "puuid", "summoner_name", "team_id", "team_position", "champion_id",
    "champion_name", "won", "kills", "deaths", "assists", "gold_earned",
    "lane_minions_killed", "neutral_minions_killed", "damage_to_champions", "vision_score",
]

# Match fields of one copy, in the order used to pick the surviving copy.
_COPY_FIELDS = ["game_id", "game_created_at", "game_duration_seconds", "game_mode",
                "game_type", "game_version", "queue_id", "game_date"]


def usable_documents(payloads: DataFrame, keep: list[str] | None = None,
                     observation: Observation | None = None, **parsing) -> DataFrame:
    """Parsed documents whose trimmed id is non-empty, with ``match_id`` = that id.

    ``parsing`` goes to ``match_documents``, for further fields of the documents.

    With ``observation``, the raw document count and the total number of
    player entries (0 for invalid bodies) are observed on the parse itself,
    before any filter, at no extra pass."""
    docs = match_documents(payloads, keep=keep, **parsing)
    if observation is not None:
        docs = docs.observe(
            observation, F.count(F.lit(1)).alias("raw_matches"),
            F.coalesce(F.sum("participant_entries"), F.lit(0)).alias("raw_participants"))
    return docs.filter(present("doc_id")).withColumnRenamed("doc_id", "match_id")


def passes_row_checks(p: Column) -> Column:
    """Non-blank puuid and champion name (already trimmed); kills, deaths and
    assists all at least 0. Never NULL: a NULL counter or entry fails."""
    stats_ok = (p["kills"] >= 0) & (p["deaths"] >= 0) & (p["assists"] >= 0)
    return F.coalesce(p.isNotNull() & present(p["puuid"]) & present(p["champion_name"])
                      & stats_ok, F.lit(False))


def gate_keeps(mode: Column, valid_players: Column,
               gated_mode: str = GATED_MODE, roster_size: int = ROSTER_SIZE) -> Column:
    """The complete-roster gate: keep a non-NULL mode other than the gated one
    (case-sensitive, untrimmed), or exactly ``roster_size`` valid players.
    Never NULL."""
    other_mode = mode.isNotNull() & (mode != gated_mode)
    return other_mode | F.coalesce(valid_players == roster_size, F.lit(False))


def copy_fields(extra: list[str] | None = None) -> Column:
    """The match fields of one document copy as a struct, NULL unless its
    duration is above 0 (the duration filter). Columns named in ``extra`` come
    last, so they decide only between copies that are otherwise equal."""
    return F.when(F.col("game_duration") > 0, F.struct(
        F.col("game_id"), F.col("game_created_at"),
        F.col("game_duration").alias("game_duration_seconds"), F.col("game_mode"),
        F.col("game_type"), F.col("game_version"), F.col("queue_id"), F.col("game_date"),
        *[F.col(c) for c in extra or []]))


DOCUMENT_COLUMNS = ["match_id", "game_date", "game_version", "game_duration", "copy",
                    "participants"]


def silver_documents(payloads: DataFrame, observation: Observation | None = None) -> DataFrame:
    """The projection of each usable document that silver needs: its id, its own
    date, version and duration, its match fields (``copy``) and typed players.

    This is what the silver shuffle carries; it can also be stored, so that an
    incremental refresh recomputes a match from all of its copies without
    parsing old bodies again."""
    return _project_usable(usable_documents(payloads, observation=observation))


def silver_documents_of_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`silver_documents` of rows already parsed by ``match_documents``."""
    usable = parsed.filter(present("doc_id")).select(
        F.col("doc_id").alias("match_id"), "game_date", "game_version", "game_duration",
        "game_id", "game_created_at", "game_mode", "game_type", "queue_id", "participants")
    return _project_usable(usable)


def _project_usable(usable: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return usable.select("match_id", "game_date", "game_version", "game_duration",
                         copy_fields(extra).alias("copy"), "participants")


def match_stream(payloads: DataFrame, gated_mode: str = GATED_MODE,
                 roster_size: int = ROSTER_SIZE,
                 observation: Observation | None = None) -> DataFrame:
    """The decided stream (see :func:`decide`) of landed payload rows."""
    return decide(silver_documents(payloads, observation), gated_mode, roster_size)


_SEAT_FIELDS = [c for c in PLAYER_FIELDS if c != "participant_id"]


def _seat(p: Column, index: Column, extra: list[str]) -> Column:
    """One valid entry as a comparable struct: ordering by it picks the seat
    survivor (smallest puuid, then every other field, NULLs first)."""
    return F.struct(*[p[f].alias(f) for f in _SEAT_FIELDS],
                    F.col("game_date").alias("game_date"),
                    F.col("game_version").alias("game_version"),
                    F.col("game_duration").alias("game_duration"),
                    index.alias("entry_index"),
                    *[p[f].alias(f) for f in extra])


def decide(documents: DataFrame, gated_mode: str = GATED_MODE,
           roster_size: int = ROSTER_SIZE) -> DataFrame:
    """The silver decisions for rows shaped like :func:`silver_documents`.

    Each document copy emits one match row (its match fields, NULL unless its
    duration passes) and one seat row per valid player entry. One aggregation
    keyed by ``(match_id, kind, participant_id)`` keeps the smallest value of
    each: the surviving copy of the match and the survivor of each seat. It
    combines map-side, so any number of copies of one match collapse before
    the shuffle. The per-match count and gate then run over at most one row
    per seat plus one, partitioned by match id.

    Columns: ``match_id``, ``is_match_row`` (one per match id), ``is_player``
    (one per surviving seat), ``match`` (struct of the surviving copy's match
    fields, NULL when no copy passes the duration filter), ``valid_players``,
    ``kept``, and for seat rows the typed player fields with the copy's own
    ``game_date``, ``game_version``, ``game_duration`` and ``entry_index``.
    Further fields of the player entries follow.
    """
    docs = documents.select(*DOCUMENT_COLUMNS)
    extra = [f for f in docs.schema["participants"].dataType.elementType.names
             if f not in PLAYER_FIELDS]
    copy_type = docs.schema["copy"].dataType
    seats = F.filter(
        F.transform("participants", lambda p, i: F.when(
            passes_row_checks(p),
            F.struct(p["participant_id"].alias("participant_id"), _seat(p, i, extra).alias("seat")))),
        lambda e: e.isNotNull())
    seat_type = docs.select(seats.alias("s")).schema["s"].dataType.elementType
    seat_value_type = seat_type["seat"].dataType
    match_row = F.struct(F.lit(0).alias("kind"),
                         F.lit(None).cast("int").alias("participant_id"),
                         F.col("copy").alias("copy"),
                         F.lit(None).cast(seat_value_type).alias("seat"))
    seat_rows = F.transform(seats, lambda e: F.struct(
        F.lit(1).alias("kind"), e["participant_id"].alias("participant_id"),
        F.lit(None).cast(copy_type).alias("copy"), e["seat"].alias("seat")))
    rows = docs.select("match_id",
                       F.explode(F.concat(F.array(match_row), seat_rows)).alias("r"))
    best = rows.groupBy("match_id", F.col("r.kind").alias("kind"),
                        F.col("r.participant_id").alias("participant_id")).agg(
        F.min("r.copy").alias("copy"), F.min("r.seat").alias("seat"))
    per_match = Window.partitionBy("match_id")
    decided = (best
               .withColumn("match", F.max("copy").over(per_match))
               .withColumn("valid_players",
                           F.sum((F.col("kind") == 1).cast("long")).over(per_match)))
    return decided.select(
        "match_id",
        (F.col("kind") == 0).alias("is_match_row"),
        (F.col("kind") == 1).alias("is_player"),
        "match", "valid_players",
        (F.col("match").isNotNull()
         & gate_keeps(F.col("match.game_mode"), F.col("valid_players"),
                      gated_mode, roster_size)).alias("kept"),
        "participant_id",
        *[F.col("seat")[f].alias(f) for f in _SEAT_FIELDS],
        F.col("seat.game_date").alias("game_date"),
        F.col("seat.game_version").alias("game_version"),
        F.col("seat.game_duration").alias("game_duration"),
        F.col("seat.entry_index").alias("entry_index"),
        *[F.col("seat")[f].alias(f) for f in extra],
    )


def with_player_stats(players: DataFrame) -> DataFrame:
    """Add kda, cs and damage_per_minute (from the row's own copy's duration)."""
    return (players
            .withColumn("kda", kda())
            .withColumn("cs", creep_score())
            .withColumn("damage_per_minute",
                        damage_per_minute("damage_to_champions", "game_duration")))


def participants_of(stream: DataFrame, accepted_only: bool = True,
                    extra: list[Column] | None = None) -> DataFrame:
    """Player rows in silver order. ``accepted_only=False`` gives the candidates
    before the gate; ``extra`` appends columns (for example match fields)."""
    cond = F.col("is_player") & (F.col("kept") if accepted_only else F.lit(True))
    players = with_player_stats(stream.filter(cond))
    return players.select(*PARTICIPANT_COLUMNS, *(extra or []))


def matches_of(stream: DataFrame, accepted_only: bool = True,
               extra: list[str] | None = None) -> DataFrame:
    """One row per match in silver order. ``accepted_only=False`` gives every
    candidate that passed the id and duration filters and the dedupe; ``extra``
    names further fields of the surviving copy."""
    cond = F.col("is_match_row") & F.col("match").isNotNull()
    if accepted_only:
        cond = cond & F.col("kept")
    return stream.filter(cond).select(
        "match_id", *[F.col("match")[c].alias(c) for c in [*_COPY_FIELDS, *(extra or [])]]
    ).select(*MATCH_COLUMNS, *(extra or []))


def roster_decisions(stream: DataFrame) -> DataFrame:
    """Each candidate match, its mode as written, its valid-player count (0 when
    none) and whether the gate keeps it."""
    return (stream.filter(F.col("is_match_row") & F.col("match").isNotNull())
            .select("match_id", F.col("match.game_mode").alias("game_mode"),
                    F.col("valid_players").cast("long").alias("valid_players"), "kept"))


def silver_matches(payloads: DataFrame) -> DataFrame:
    """One validated row per match after the complete-roster gate."""
    return matches_of(match_stream(payloads))


def silver_participants(payloads: DataFrame) -> DataFrame:
    """One validated player row per match seat, for accepted matches only."""
    return participants_of(match_stream(payloads))


def participants_with_match(payloads: DataFrame, match_fields: list[str]) -> DataFrame:
    """Silver participants with fields of their accepted match appended.

    This is the join of silver participants to silver matches on match_id,
    computed inside the same partitioning: every accepted player row already
    carries its match's surviving copy.
    """
    extra = [F.col("match")[c].alias("match_" + c) if c in PARTICIPANT_COLUMNS
             else F.col("match")[c].alias(c) for c in match_fields]
    return participants_of(match_stream(payloads), extra=extra)


def matches_with_teams(payloads: DataFrame) -> DataFrame:
    """Silver matches with ``teams``, the team entries of the surviving copy."""
    documents = usable_documents(payloads, schema=TEAM_DOCUMENT_SCHEMA)
    return matches_of(decide(_project_usable(documents, ["teams"])), extra=["teams"])


def participants_with_teams(payloads: DataFrame) -> DataFrame:
    """Silver participants with ``game_mode`` and ``teams`` of their match."""
    documents = usable_documents(payloads, schema=TEAM_DOCUMENT_SCHEMA)
    return participants_of(decide(_project_usable(documents, ["teams"])),
                           extra=[F.col("match.game_mode"), F.col("match.teams")])


def participants_with_builds(payloads: DataFrame) -> DataFrame:
    """Silver participants with ``build``, the final items of the surviving entry."""
    documents = usable_documents(payloads, schema=ITEM_DOCUMENT_SCHEMA,
                                 participant=typed_participant_with_build)
    return participants_of(decide(_project_usable(documents)), extra=[F.col("build")])
