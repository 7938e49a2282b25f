"""Jobs over a folder of input tables: silver, gold and the performance reports.

Each job takes the Spark session and the folder holding the input tables and
returns a lazy DataFrame. Each reads ``match_payloads`` (and other tables
where named) and builds silver in the same plan, so the bodies are scanned
and parsed once per job.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions.times import utc_instant
from arenaflow.operators import (
    approx, cleaning, metrics, player_play, reconcile, restated, strength, team_play,
)
from arenaflow.session import scratch_path
from arenaflow.sources import tables
from arenaflow.sources.payloads import match_documents


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.match_stream(tables.payloads(spark, tables_dir))


def _participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.participants_of(_stream(spark, tables_dir))


def silver_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validated row per match, after the complete-roster gate."""
    return cleaning.matches_of(_stream(spark, tables_dir))


def silver_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validated player row per match seat, for accepted matches only."""
    return _participants(spark, tables_dir)


def roster_gate_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate match with its mode, valid-player count and gate decision."""
    return cleaning.roster_decisions(_stream(spark, tables_dir))


def gold_champion_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily champion performance per game version, rebuilt from silver."""
    return metrics.gold_champion_performance(_participants(spark, tables_dir))


def champion_win_rate_by_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion win rate per whole version string over all dates."""
    return metrics.champion_win_rate_by_patch(_participants(spark, tables_dir))


def champion_wins_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player rows and wins per champion name, most wins first."""
    return metrics.champion_wins_leaderboard(_participants(spark, tables_dir))


def top_champions_by_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best champion win rates over all loaded matches."""
    gold = metrics.gold_champion_performance(_participants(spark, tables_dir))
    return metrics.top_champions_by_win_rate(gold, k=10)


def champion_performance_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion games, win rate and kda split by the position played."""
    return metrics.champion_performance_by_position(_participants(spark, tables_dir))


def champion_performance_by_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion games, win rate and kda per queue of the accepted match."""
    players = cleaning.participants_with_match(tables.payloads(spark, tables_dir), ["queue_id"])
    return metrics.champion_performance_by_queue(players)


def champion_pick_rate_by_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each version's matches in which a champion was played."""
    return metrics.champion_pick_rate_by_patch(_participants(spark, tables_dir))


def player_performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-player totals, rates, averages and first and last game dates."""
    return metrics.player_performance_summary(_participants(spark, tables_dir))


def player_champion_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and champion: games, wins, win rate and kda."""
    return metrics.player_champion_stats(_participants(spark, tables_dir))


def _classic_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    players = cleaning.participants_with_match(tables.payloads(spark, tables_dir),
                                               ["game_mode"])
    return players.filter(F.col("game_mode") == cleaning.GATED_MODE)


def champion_lane_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion against opposing champion in the same position, CLASSIC matches."""
    return metrics.champion_lane_matchups(_classic_players(spark, tables_dir))


def champion_synergies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate of each pair of champions on the same team, CLASSIC matches."""
    return team_play.champion_synergies(_classic_players(spark, tables_dir))


def _matches_with_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.matches_with_teams(tables.payloads(spark, tables_dir))


def side_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate of the blue and the red side per queue and version."""
    return team_play.side_win_rates(_matches_with_teams(spark, tables_dir))


def champion_ban_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each version's matches in which a champion was banned."""
    return team_play.champion_ban_rates(_matches_with_teams(spark, tables_dir))


def team_objective_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate of the team that took the first baron, dragon, tower or herald."""
    return team_play.team_objective_win_rates(_matches_with_teams(spark, tables_dir))


def champion_strength_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each champion changes its team's odds of winning, CLASSIC matches."""
    players = cleaning.participants_with_teams(tables.payloads(spark, tables_dir))
    decided = team_play.with_winner(players.filter(F.col("game_mode") == cleaning.GATED_MODE))
    return strength.champion_strength(decided)


def champion_item_builds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final item sets per champion and version, over the matches of all regions."""
    bodies = tables.payloads(spark, tables_dir, ["payload"]).unionByName(
        tables.regional_payloads(spark, tables_dir, ["payload"]))
    return team_play.champion_item_builds(cleaning.participants_with_builds(bodies))


def champion_rolling_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing games and win rate per champion and date."""
    return metrics.champion_rolling_win_rate(_participants(spark, tables_dir))


def patch_win_rate_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each champion's win rate from its previous version."""
    return metrics.patch_win_rate_change(_participants(spark, tables_dir))


def match_duration_by_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, median, shortest and longest accepted match per version."""
    return metrics.match_duration_by_patch(silver_matches(spark, tables_dir))


def player_recent_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's last ten accepted games."""
    players = cleaning.participants_with_match(tables.payloads(spark, tables_dir),
                                               ["game_created_at"])
    return metrics.player_recent_form(players)


def approx_distinct_players_per_champion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per champion and version."""
    return approx.distinct_players_per_champion(_participants(spark, tables_dir))


def approx_damage_per_minute_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of damage per minute per champion."""
    return approx.damage_per_minute_quantiles(_participants(spark, tables_dir))


def approx_matches_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold-grain counts with an estimated distinct match count."""
    return approx.matches_played(_participants(spark, tables_dir))


def player_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's games split into sittings by breaks of over two hours."""
    players = cleaning.participants_with_match(tables.payloads(spark, tables_dir),
                                               ["game_created_at"])
    return player_play.player_sessions(players)


def tier_benchmarks(spark: SparkSession, tables_dir: str,
                    queue: str = "RANKED_SOLO_5x5", queue_id: int = 420) -> DataFrame:
    """Results per ranked tier and position; the ladder names a queue, matches its number."""
    ladder = tables.ladder(spark, tables_dir, ["queue", "tier", "puuid"])
    players = cleaning.participants_with_match(tables.payloads(spark, tables_dir), ["queue_id"])
    return player_play.tier_benchmarks(ladder.filter(F.col("queue") == queue),
                                       players.filter(F.col("queue_id") == queue_id))


def reconcile_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match id listed or landed and the check at which it was lost, if any."""
    return reconcile.reconcile_matches(tables.match_refs(spark, tables_dir, ["match_id"]),
                                       tables.payloads(spark, tables_dir, ["match_id", "payload"]))


def restated_champion_figures(spark: SparkSession, tables_dir: str,
                              published: date = date(2026, 3, 1)) -> DataFrame:
    """Daily champion figures published at the start of a day (UTC) that late landings changed.

    Bodies are parsed once; both builds read the parsed documents."""
    path = scratch_path(spark, "restated")
    match_documents(tables.payloads(spark, tables_dir, ["landed_at", "payload"]),
                    keep=["landed_at"]).write.parquet(path)
    parsed = spark.read.parquet(path)

    def gold(documents: DataFrame) -> DataFrame:
        return metrics.gold_champion_performance(cleaning.participants_of(
            cleaning.decide(cleaning.silver_documents_of_parsed(documents))))

    in_time = F.col("landed_at") < utc_instant(f"{published.isoformat()}T00:00:00Z")
    return restated.restated_figures(gold(parsed.filter(in_time)), gold(parsed), published)
