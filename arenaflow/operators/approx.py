"""Approximate aggregates for dashboards at scale.

Distinct counts use HyperLogLog sketches of 2^14 registers, which are exact for
small groups and have a standard error under 1% for large ones;
quantiles use ``percentile_approx`` (Greenwald-Khanna summaries) whose rank
error is at most ``n / accuracy``. Both are mergeable partial aggregates,
so hot groups are combined before the shuffle and no group is ever gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.schemas import GOLD_KEYS

SKETCH_BITS = 14
QUANTILE_ACCURACY = 10000


def _distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).cast("double")


def distinct_players_per_champion(participants: DataFrame) -> DataFrame:
    """Rows (exact) and estimated distinct puuids per version and champion."""
    return participants.groupBy("game_version", "champion_id").agg(
        F.count(F.lit(1)).alias("player_games"),
        _distinct("puuid").alias("approx_players"))


def damage_per_minute_quantiles(participants: DataFrame) -> DataFrame:
    """Exact count and approximate p50 and p90 of damage per minute per champion;
    each quantile is an observed value."""
    rows = participants.filter(F.col("damage_per_minute").isNotNull())
    q = F.percentile_approx("damage_per_minute", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("champion_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("champion_id", "n", F.col("_q")[0].alias("p50_damage_per_minute"),
             F.col("_q")[1].alias("p90_damage_per_minute"))


def matches_played(participants: DataFrame) -> DataFrame:
    """Gold-grain player games and wins (exact) and estimated distinct matches."""
    return participants.groupBy(*GOLD_KEYS).agg(
        F.count(F.lit(1)).alias("player_games"),
        F.count_if(F.col("won")).alias("wins"),
        _distinct("match_id").alias("approx_matches_played"))
