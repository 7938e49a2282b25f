"""Reports on the raw inputs: bronze health, landing keys, accounts and ladder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.functions import keys
from arenaflow.functions.ratios import rounded_ratio
from arenaflow.functions.values import is_blank, present
from arenaflow.session import ensure_checkpoint_dir
from arenaflow.sources.payloads import match_documents, with_document

# The smallest schema that still makes the parser read a whole body; used when
# only validity matters.
_VALIDITY_SCHEMA = T.StructType([T.StructField("metadata", T.StructType([
    T.StructField("matchId", T.StringType())]))])


def landing_keys(payloads: DataFrame) -> DataFrame:
    """Per landed row: its permanent key, its per-run key and its run's manifest key.
    Ids are used as stored, without trimming or escaping."""
    mid, day, run = F.col("match_id"), F.col("ingest_date"), F.col("run_id")
    return payloads.select(
        "match_id", "run_id",
        keys.canonical_key(mid).alias("canonical_key"),
        keys.run_key(day, run, mid).alias("run_key"),
        keys.manifest_key(day, run).alias("manifest_key"))


def malformed_payloads(payloads: DataFrame) -> DataFrame:
    """Rows whose body is empty or not one complete JSON object, with its length
    and whether another row of the same id holds a valid body.

    Validity is computed once into a narrow table (no bodies), fixed by a
    checkpoint; whether an id has a valid copy is a map-side combined
    aggregate, joined to the few invalid rows, so many copies of one id never
    gather in one task."""
    ensure_checkpoint_dir(payloads.sparkSession)
    checked = with_document(payloads.select("match_id", "run_id", "landed_at", "payload"),
                            schema=_VALIDITY_SCHEMA).select(
        "match_id", "run_id", "landed_at",
        F.char_length("payload").cast("int").alias("body_length"),
        F.col("parsed").alias("valid")).checkpoint(eager=True)
    valid_ids = checked.groupBy("match_id").agg(F.max("valid").alias("has_valid_copy"))
    return (checked.filter(~F.col("valid")).join(valid_ids, "match_id")
            .select("match_id", "run_id", "landed_at", "body_length", "has_valid_copy"))


def duplicate_documents_report(payloads: DataFrame) -> DataFrame:
    """Ids landed more than once: copies, runs, distinct bodies, first and last landing.

    Bodies are compared by their SHA-256 digest and length, so the shuffle
    carries 40 bytes per row instead of the body."""
    digests = payloads.select(
        "match_id", "run_id", "landed_at",
        F.struct(F.sha2("payload", 256).alias("h"),
                 F.length("payload").alias("n")).alias("body"))
    return (digests.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct("body").alias("distinct_bodies"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
        .filter(F.col("landings") > 1))


def late_arrivals(matches: DataFrame, payloads: DataFrame, hours: int = 72) -> DataFrame:
    """Accepted matches whose first payload landed more than ``hours`` after the
    game ended (creation plus duration); the lag is exact to the microsecond."""
    landings = payloads.groupBy("match_id").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("landings"))
    joined = matches.join(landings, "match_id")
    end_micros = (F.unix_micros("game_created_at")
                  + F.col("game_duration_seconds") * F.lit(1_000_000))
    lag = ((F.unix_micros("first_landed_at") - end_micros).cast("double")
           / F.lit(3_600_000_000.0))
    return (joined.withColumn("lag_hours", lag)
            .filter(F.col("lag_hours") > hours)
            .select("match_id", "game_date", "game_created_at", "first_landed_at",
                    "lag_hours", "landings"))


def rejected_participants(payloads: DataFrame) -> DataFrame:
    """Player entries of every document that fail the row checks, with the first
    reason that applies. A narrow operation: no shuffle."""
    return rejected_of_parsed(match_documents(payloads, keep=["match_id", "run_id"]))


def rejected_of_parsed(docs: DataFrame) -> DataFrame:
    """:func:`rejected_participants` of rows parsed by ``match_documents`` that
    kept the source ``match_id`` and ``run_id``."""
    entries = docs.select(
        F.col("match_id").alias("source_match_id"), "run_id",
        F.col("doc_id").alias("doc_match_id"),
        F.posexplode("participants").alias("entry_index", "p"))
    p = F.col("p")
    stats_ok = F.coalesce((p["kills"] >= 0) & (p["deaths"] >= 0) & (p["assists"] >= 0),
                          F.lit(False))
    reason = (F.when(is_blank("doc_match_id"), F.lit("blank_match_id"))
              .when(is_blank(p["puuid"]), F.lit("blank_puuid"))
              .when(is_blank(p["champion_name"]), F.lit("blank_champion_name"))
              .when(~stats_ok, F.lit("bad_combat_stats")))
    return (entries.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("source_match_id", "run_id", F.col("entry_index").cast("int"),
                    "doc_match_id", p["participant_id"].alias("participant_id"),
                    p["puuid"].alias("puuid"), p["champion_name"].alias("champion_name"),
                    "reason"))


def account_name_history(accounts: DataFrame) -> DataFrame:
    """Per puuid: lookups, distinct exact spellings, the newest name and tag, and
    the first and last lookup times."""
    return accounts.groupBy("puuid").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count_distinct("game_name", "tag_line").alias("spellings"),
        F.max(F.struct("fetched_at", "game_name", "tag_line")).alias("_cur"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    ).select("puuid", "lookups", "spellings",
             F.col("_cur.game_name").alias("current_game_name"),
             F.col("_cur.tag_line").alias("current_tag_line"), "first_seen", "last_seen")


def ladder_division_summary(ladder: DataFrame) -> DataFrame:
    """Per ladder list: entries, distinct players, blank entries, average points
    and the season win rate from summed wins and losses."""
    return ladder.groupBy("queue", "tier", "division").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(F.when(present("puuid"), F.col("puuid"))).alias("players"),
        F.count_if(is_blank("puuid")).alias("blank_entries"),
        F.sum(F.col("league_points").cast("long")).alias("_lp"),
        F.count("league_points").alias("_lp_n"),
        F.sum(F.col("wins").cast("long")).alias("_w"),
        F.sum(F.col("wins").cast("long") + F.col("losses").cast("long")).alias("_g"),
    ).select("queue", "tier", "division", "entries", "players", "blank_entries",
             rounded_ratio("_lp", "_lp_n", 2).alias("average_league_points"),
             rounded_ratio("_w", "_g", 4).alias("season_win_rate"))

