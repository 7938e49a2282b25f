"""Reports on how players play: their sittings, and what each ranked tier achieves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.functions.ratios import hundredths


def player_sessions(players_with_time: DataFrame, longest_break_minutes: int = 120) -> DataFrame:
    """Each player's games split into sittings.

    A game starts a new session when it was created more than
    ``longest_break_minutes`` after the player's previous one. Games without a
    creation time are left out.

    Games are first combined per player and time slot as long as the break:
    two games of one slot are always in the same session. The window that
    looks for breaks then sees a few rows per player and day, however many
    games a player has."""
    break_micros = longest_break_minutes * 60 * 1_000_000
    slot = F.floor(F.unix_micros("game_created_at") / F.lit(break_micros))
    slots = (players_with_time.filter(F.col("game_created_at").isNotNull())
             .groupBy("puuid", slot.alias("_slot"))
             .agg(F.min("game_created_at").alias("_first"),
                  F.max("game_created_at").alias("_last"),
                  F.count(F.lit(1)).alias("_games"), F.count_if("won").alias("_wins")))
    in_order = Window.partitionBy("puuid").orderBy("_slot")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    numbered = (slots.withColumn("_starts", F.coalesce(pause > break_micros, F.lit(True)))
                .withColumn("_session", F.count_if("_starts").over(in_order)))
    return (numbered.groupBy("puuid", "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("last_game_at"),
                 F.sum("_games").alias("games"), F.sum("_wins").alias("wins"))
            .drop("_session"))


def _mean(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def tier_benchmarks(ladder: DataFrame, ranked_players: DataFrame) -> DataFrame:
    """What the players of each ranked tier achieve per position.

    ``ladder`` holds ``tier`` and ``puuid``; a player listed in two tiers counts
    in both. Rates and means are not rounded.

    Games are summed per player and position before the join, so it meets at
    most one row per player and position."""
    tiers = ladder.filter(F.col("puuid").isNotNull()).select("tier", "puuid").distinct()
    per_player = ranked_players.groupBy("puuid", "team_position").agg(
        F.count(F.lit(1)).alias("_games"), F.count_if("won").alias("_wins"),
        F.sum(hundredths("kda")).alias("_kda"), F.count("kda").alias("_kda_n"),
        F.sum(F.col("cs").cast("long")).alias("_cs"), F.count("cs").alias("_cs_n"),
        F.sum(hundredths("damage_per_minute")).alias("_dpm"),
        F.count("damage_per_minute").alias("_dpm_n"))
    sums = ["_games", "_wins", "_kda", "_kda_n", "_cs", "_cs_n", "_dpm", "_dpm_n"]
    per_tier = (per_player.join(tiers, "puuid").groupBy("tier", "team_position")
                .agg(F.count(F.lit(1)).alias("players"), *[F.sum(c).alias(c) for c in sums]))
    return per_tier.select(
        "tier", "team_position", "players", F.col("_games").alias("games"),
        _mean("_wins", "_games").alias("win_rate"),
        (_mean("_kda", "_kda_n") / 100).alias("average_kda"),
        _mean("_cs", "_cs_n").alias("average_cs"),
        (_mean("_dpm", "_dpm_n") / 100).alias("average_damage_per_minute"))
