"""Reports on teams: sides, bans, objectives taken first and champions that play together.

Inputs are silver matches with their team entries
(``cleaning.matches_with_teams``) or silver participants. A match holds a few
team entries and one roster, so whatever is gathered per match stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.functions.ratios import rounded_ratio

BLUE_TEAM, RED_TEAM = 100, 200
REPORTED_OBJECTIVES = ["baron", "dragon", "tower", "riftHerald"]


def _team_won(team_id: int) -> Column:
    """Whether a team entry with this id says that it won. Never NULL."""
    return F.coalesce(F.exists("teams", lambda t: (t["team_id"] == team_id) & t["won"]),
                      F.lit(False))


def with_winner(rows: DataFrame) -> DataFrame:
    """Rows of matches that exactly one side won, with ``blue_won``."""
    blue, red = _team_won(BLUE_TEAM), _team_won(RED_TEAM)
    return rows.withColumn("blue_won", blue).filter(blue != red)


def side_win_rates(matches: DataFrame) -> DataFrame:
    """Win rate of the blue and the red side per queue and game version.

    A match without a recorded winner counts as a match that neither won."""
    per_group = matches.groupBy("queue_id", "game_version").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(_team_won(BLUE_TEAM)).alias("blue_wins"),
        F.count_if(_team_won(RED_TEAM)).alias("red_wins"))
    return (per_group
            .withColumn("blue_win_rate", rounded_ratio("blue_wins", "matches", 4))
            .withColumn("red_win_rate", rounded_ratio("red_wins", "matches", 4)))


def champion_ban_rates(matches: DataFrame) -> DataFrame:
    """Share of a version's matches in which each champion was banned.

    Each match emits one row per different champion banned in it and one row
    without a champion; the latter count the version's matches."""
    banned = F.array_distinct(F.flatten(F.filter(
        F.transform("teams", lambda t: t["banned"]), lambda b: b.isNotNull())))
    rows = matches.select("game_version", F.explode(F.concat(
        F.coalesce(banned, F.array().cast("array<int>")),
        F.array(F.lit(None).cast("int")))).alias("champion_id"))
    counted = rows.groupBy("game_version", "champion_id").agg(
        F.count(F.lit(1)).alias("matches_banned"))
    version_matches = F.max(F.when(F.col("champion_id").isNull(), F.col("matches_banned"))) \
        .over(Window.partitionBy("game_version"))
    return (counted.withColumn("version_matches", version_matches)
            .filter(F.col("champion_id").isNotNull())
            .withColumn("ban_rate", rounded_ratio("matches_banned", "version_matches", 4)))


def team_objective_win_rates(matches: DataFrame,
                             objectives: list[str] | None = None) -> DataFrame:
    """Win rate, per game version, of the teams that took an objective first.

    A team whose result is unknown stays in ``games`` without a win."""
    teams = matches.select("game_version", F.explode("teams").alias("team"))
    firsts = teams.select("game_version", F.col("team.won").alias("won"),
                          F.explode("team.took_first").alias("objective"))
    return (firsts.filter(F.col("objective").isin(objectives or REPORTED_OBJECTIVES))
            .groupBy("game_version", "objective")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
            .withColumn("win_rate", rounded_ratio("wins", "games", 4)))


def champion_synergies(classic_players: DataFrame) -> DataFrame:
    """Win rate of each pair of champions on the same team.

    The pairs are formed inside one team of one match, which the complete-roster
    gate bounds to ten players. ``champion_id`` is the smaller id of a pair."""
    named = classic_players.filter(F.col("team_id").isNotNull()
                                   & F.col("champion_id").isNotNull())
    teams = named.groupBy("match_id", "team_id").agg(F.array_sort(F.collect_list(F.struct(
        "champion_id", F.coalesce("won", F.lit(False)).alias("won")))).alias("players"))
    pairs = F.flatten(F.transform("players", lambda a, i: F.transform(
        F.slice("players", i + 2, F.size("players")),
        lambda b: F.struct(a["champion_id"].alias("champion_id"),
                           b["champion_id"].alias("partner_champion_id"),
                           (a["won"] & b["won"]).alias("won")))))
    return (teams.select(F.explode(pairs).alias("pair")).select("pair.*")
            .groupBy("champion_id", "partner_champion_id")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
            .withColumn("win_rate", rounded_ratio("wins", "games", 4)))


def champion_item_builds(players_with_builds: DataFrame) -> DataFrame:
    """Every final item set of each champion and version, most frequent first.

    Builds with equally many games share a rank. The ranking runs over one row
    per different build, after the games are counted."""
    keys = ["game_version", "champion_id"]
    builds = players_with_builds.groupBy(*keys, "build").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
    by_games = Window.partitionBy(*keys).orderBy(F.col("games").desc())
    return builds.withColumn("build_rank", F.rank().over(by_games))
