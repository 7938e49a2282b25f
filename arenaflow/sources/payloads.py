"""Parsing of landed JSON bodies into typed match documents.

A body is parsed once with ``from_json`` against a declared schema (nothing is
inferred). An empty body, a truncated body or one that is not a JSON object is
flagged ``parsed = false`` and all of its document fields are NULL; it still
counts as a raw document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.functions.times import epoch_millis_to_timestamp, utc_date_of_epoch_millis
from arenaflow.functions.values import as_bool, as_int, as_long, trim_spaces
from arenaflow.schemas import ITEM_FIELDS, OBJECTIVE_NAMES, SILVER_DOCUMENT_SCHEMA


# Plain JSON only: no single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_end_mark(body: Column, schema: T.StructType) -> Column:
    """The parsed elements of ``[body, {"_end": hash of body}]``.

    The parser stops at the end of the first value, so it does not notice text
    after an object. Only a body that is exactly one value leaves two elements
    of which the second holds the body's own hash."""
    marked = F.concat(F.lit("["), body, F.lit(',{"_end":"'), F.xxhash64(body).cast("string"),
                      F.lit('"}]'))
    element = T.StructType([*schema.fields, T.StructField("_end", T.StringType())])
    return F.from_json(marked, T.ArrayType(element), STRICT_JSON)


def _is_whole_object(elements: Column, body: Column) -> Column:
    return F.coalesce((F.size(elements) == 2) & F.get(elements, F.lit(0)).isNotNull()
                      & (F.get(elements, F.lit(1))["_end"] == F.xxhash64(body).cast("string")),
                      F.lit(False))


def is_json_object(body: Column) -> Column:
    """Whether a body is exactly one complete JSON object, whatever its fields hold.

    A name may occur twice in it. Text after the object, a second object or a
    comma makes it invalid."""
    return _is_whole_object(_with_end_mark(body, T.StructType([])), body)


def spread_for_parsing(payloads: DataFrame) -> DataFrame:
    """Deal rows out to as many tasks as ``spark.arenaflow.parsePartitions`` says.

    Set it when the payload table consists of a few large row groups, which
    Parquet cannot split: the CPU-heavy parse would then use a few cores only.
    Unset, which is right for a table of many files, rows stay where they are."""
    tasks = payloads.sparkSession.conf.get("spark.arenaflow.parsePartitions", None)
    return payloads if tasks is None or payloads.isStreaming else payloads.repartition(int(tasks))


def with_document(payloads: DataFrame, body: str = "payload",
                  schema: T.StructType = SILVER_DOCUMENT_SCHEMA) -> DataFrame:
    """Add ``doc`` (the parsed struct, NULL when invalid) and ``parsed``.

    The parse is the costliest step of every job. It runs inside a one-element
    generator: the optimizer pushes later filters on document fields below
    plain projections by copying the expression, which would parse a body
    once per reference, but it cannot push them below a generator. Each body
    is therefore parsed exactly once."""
    spread = spread_for_parsing(payloads)
    raw = spread.select(*spread.columns, F.explode(F.array(
        _with_end_mark(F.col(body), schema))).alias("_elements"))
    whole = _is_whole_object(F.col("_elements"), F.col(body))
    return (raw.withColumn("doc", F.when(whole, F.get("_elements", F.lit(0)).dropFields("_end")))
            .withColumn("parsed", F.col("doc").isNotNull()).drop("_elements"))


def typed_participant(p: Column) -> Column:
    """One info.participants entry with converted values and trimmed identifiers."""
    return F.struct(
        as_int(p["participantId"]).alias("participant_id"),
        trim_spaces(p["puuid"]).alias("puuid"),
        p["summonerName"].alias("summoner_name"),
        as_int(p["teamId"]).alias("team_id"),
        p["teamPosition"].alias("team_position"),
        as_int(p["championId"]).alias("champion_id"),
        trim_spaces(p["championName"]).alias("champion_name"),
        as_bool(p["win"]).alias("won"),
        as_int(p["kills"]).alias("kills"),
        as_int(p["deaths"]).alias("deaths"),
        as_int(p["assists"]).alias("assists"),
        as_int(p["goldEarned"]).alias("gold_earned"),
        as_int(p["totalMinionsKilled"]).alias("lane_minions_killed"),
        as_int(p["neutralMinionsKilled"]).alias("neutral_minions_killed"),
        as_long(p["totalDamageDealtToChampions"]).alias("damage_to_champions"),
        as_int(p["visionScore"]).alias("vision_score"),
    )


def typed_participant_with_build(p: Column) -> Column:
    """:func:`typed_participant` with ``build``: the item ids held at the end in
    ascending order, joined by ``-``; empty slots (NULL or 0) are left out."""
    held = F.filter(F.array(*[as_int(p[slot]) for slot in ITEM_FIELDS]), lambda i: i != 0)
    return typed_participant(p).withField(
        "build", F.array_join(F.array_sort(held).cast("array<string>"), "-"))


def typed_team(t: Column) -> Column:
    """One info.teams entry: its id, whether it won, the champions it banned and
    the names of the objectives that it took first."""
    took_first = F.array(*[F.when(as_bool(t["objectives"][name]["first"]), F.lit(name))
                           for name in OBJECTIVE_NAMES])
    bans = F.transform(t["bans"], lambda b: as_int(b["championId"]))
    return F.struct(
        as_int(t["teamId"]).alias("team_id"),
        as_bool(t["win"]).alias("won"),
        F.filter(bans, lambda champion: champion >= 1).alias("banned"),
        F.array_compact(took_first).alias("took_first"),
    )


def match_documents(payloads: DataFrame, keep: list[str] | None = None,
                    schema: T.StructType = SILVER_DOCUMENT_SCHEMA,
                    participant: Callable[[Column], Column] = typed_participant) -> DataFrame:
    """One typed row per landed body.

    Columns: those named in ``keep`` from the input, ``parsed``,
    ``doc_match_id`` (as written), ``doc_id`` (trimmed), ``game_id``,
    ``game_creation``, ``game_created_at``, ``game_date``, ``game_duration``,
    ``game_mode``, ``game_type``, ``game_version``, ``queue_id``,
    ``participant_entries`` (0 for a valid document without the array, NULL for
    an invalid body) and ``participants`` (array of typed player structs). A
    schema with team entries adds ``teams`` (array of typed team structs).
    """
    keep = list(keep or [])
    source_cols = keep + ([] if "payload" in keep else ["payload"])
    docs = with_document(payloads.select(*source_cols), schema=schema)
    info = F.col("doc.info")
    creation = as_long(info["gameCreation"])
    players = info["participants"]
    has_teams = "teams" in schema["info"].dataType.names
    teams = [F.transform(info["teams"], typed_team).alias("teams")] if has_teams else []
    return docs.select(
        *keep,
        "parsed",
        F.col("doc.metadata.matchId").alias("doc_match_id"),
        trim_spaces(F.col("doc.metadata.matchId")).alias("doc_id"),
        as_long(info["gameId"]).alias("game_id"),
        creation.alias("game_creation"),
        epoch_millis_to_timestamp(creation).alias("game_created_at"),
        utc_date_of_epoch_millis(creation).alias("game_date"),
        as_long(info["gameDuration"]).alias("game_duration"),
        info["gameMode"].alias("game_mode"),
        info["gameType"].alias("game_type"),
        info["gameVersion"].alias("game_version"),
        as_int(info["queueId"]).alias("queue_id"),
        F.when(F.col("parsed"), F.when(players.isNull(), F.lit(0)).otherwise(F.size(players)))
        .alias("participant_entries"),
        F.transform(players, participant).alias("participants"),
        *teams,
    )
