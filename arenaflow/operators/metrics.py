"""Champion and player performance metrics over silver participants.

Every metric is a ``groupBy().agg()`` with map-side partial aggregation, so a
very active player or a popular champion is combined before the shuffle.
Win rates and averages are rounded exactly from integer sums (see
``arenaflow.functions.ratios``), so results do not depend on partitioning.

Distinct match counts use a two-level aggregation: first per ``match_id`` and
group key, which needs no exchange when the input is still partitioned by
match id (as silver is when built in the same plan), then per group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.functions.ratios import hundredths, mean_of_hundredths, rounded_ratio, rounded_units
from arenaflow.functions.versions import version_sort_key
from arenaflow.schemas import GOLD_COLUMNS, GOLD_KEYS


def _wins() -> Column:
    return F.count_if(F.col("won"))


def _losses() -> Column:
    return F.count_if(~F.col("won"))


def _partial_sums(keys: list[str]) -> list[Column]:
    """Integer partial sums from which every average is finished exactly."""
    return [
        F.count(F.lit(1)).alias("_n"),
        _wins().alias("_wins"),
        _losses().alias("_losses"),
        F.sum(hundredths("kda")).alias("_kda_h"),
        F.count("kda").alias("_kda_n"),
        F.sum(F.col("cs").cast("long")).alias("_cs_sum"),
        F.count("cs").alias("_cs_n"),
        F.sum(hundredths("damage_per_minute")).alias("_dpm_h"),
        F.count("damage_per_minute").alias("_dpm_n"),
    ]


def _merge_sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in
            ["_n", "_wins", "_losses", "_kda_h", "_kda_n", "_cs_sum", "_cs_n", "_dpm_h",
             "_dpm_n"]]


def gold_champion_performance(participants: DataFrame) -> DataFrame:
    """Daily champion performance per game version.

    One row per ``(game_date, game_version, champion_id, champion_name)``;
    names compare exactly and NULL keys form their own groups.
    """
    per_match = participants.groupBy("match_id", *GOLD_KEYS).agg(*_partial_sums(GOLD_KEYS))
    gold = per_match.groupBy(*GOLD_KEYS).agg(
        *_merge_sums(), F.count(F.lit(1)).alias("matches_played"))
    return gold.select(
        *GOLD_KEYS,
        F.col("_n").alias("player_games"),
        F.col("matches_played"),
        F.col("_wins").alias("wins"),
        F.col("_losses").alias("losses"),
        rounded_ratio("_wins", "_n", 4).alias("win_rate"),
        mean_of_hundredths("_kda_h", "_kda_n").alias("average_kda"),
        rounded_ratio("_cs_sum", "_cs_n", 2).alias("average_cs"),
        mean_of_hundredths("_dpm_h", "_dpm_n").alias("average_damage_per_minute"),
    ).select(*GOLD_COLUMNS)


def _games_wins_rate(keys: list[str], df: DataFrame, games: str = "player_games",
                     with_losses: bool = False, with_kda: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(games), _wins().alias("wins")]
    if with_losses:
        aggs.append(_losses().alias("losses"))
    if with_kda:
        aggs += [F.sum(hundredths("kda")).alias("_kda_h"), F.count("kda").alias("_kda_n")]
    out = df.groupBy(*keys).agg(*aggs).withColumn(
        "win_rate", rounded_ratio("wins", games, 4))
    if with_kda:
        out = out.withColumn("average_kda", mean_of_hundredths("_kda_h", "_kda_n")) \
                 .drop("_kda_h", "_kda_n")
    return out


def champion_win_rate_by_patch(participants: DataFrame) -> DataFrame:
    """Win rate per whole version string and champion (id and exact name), from
    summed games and wins over all dates."""
    keys = ["game_version", "champion_id", "champion_name"]
    return _games_wins_rate(keys, participants, with_losses=True).select(
        *keys, "player_games", "wins", "losses", "win_rate")


def champion_wins_leaderboard(participants: DataFrame) -> DataFrame:
    """Rows and wins per exact champion name, ranked by wins then name.

    The ranking window is global, but it runs after the aggregation, over one
    row per distinct champion name."""
    per_name = participants.groupBy("champion_name").agg(
        F.count(F.lit(1)).alias("player_rows"), _wins().alias("wins"))
    rank = F.row_number().over(Window.orderBy(F.col("wins").desc(),
                                              F.col("champion_name").asc_nulls_last()))
    return per_name.select(rank.cast("int").alias("rank"), "champion_name", "player_rows",
                           "wins")


def top_champions_by_win_rate(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best win rates per champion over all dates and versions."""
    per_champion = gold.groupBy("champion_id", "champion_name").agg(
        F.sum("player_games").alias("player_games"), F.sum("wins").alias("wins"))
    scored = per_champion.withColumn("win_rate", rounded_ratio("wins", "player_games", 4))
    order = [F.col("win_rate").desc_nulls_last(), F.col("player_games").desc(),
             F.col("champion_name").asc_nulls_last(), F.col("champion_id").asc_nulls_last()]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "champion_id", "champion_name", "player_games", "wins", "win_rate")


def champion_performance_by_position(participants: DataFrame) -> DataFrame:
    """Games, win rate and average kda per position as written and champion."""
    keys = ["team_position", "champion_id"]
    return _games_wins_rate(keys, participants, with_kda=True).select(
        *keys, "player_games", "wins", "win_rate", "average_kda")


def champion_performance_by_queue(players_with_queue: DataFrame) -> DataFrame:
    """Games, win rate and average kda per queue and champion; input rows carry
    their accepted match's ``queue_id``."""
    keys = ["queue_id", "champion_id"]
    return _games_wins_rate(keys, players_with_queue, with_kda=True).select(
        *keys, "player_games", "wins", "win_rate", "average_kda")


def champion_pick_rate_by_patch(participants: DataFrame) -> DataFrame:
    """Share of a version's matches in which each champion was played.

    Per match and version, the distinct champions are gathered (bounded by
    the roster) without an exchange; each match then emits one row per
    champion plus one version-total row, and one aggregation counts both.
    """
    per_match = participants.groupBy("match_id", "game_version").agg(
        F.array_distinct(F.collect_list(F.struct(F.lit(False).alias("total"),
                                                 F.col("champion_id")))).alias("picks"))
    total = F.array(F.struct(F.lit(True).alias("total"),
                             F.lit(None).cast("int").alias("champion_id")))
    rows = per_match.select("game_version",
                            F.explode(F.concat("picks", total)).alias("pick"))
    counted = rows.groupBy("game_version", F.col("pick.total").alias("total"),
                           F.col("pick.champion_id").alias("champion_id")) \
        .agg(F.count(F.lit(1)).alias("matches"))
    per_version = Window.partitionBy("game_version")
    version_matches = F.max(F.when(F.col("total"), F.col("matches"))).over(per_version)
    return (counted.withColumn("version_matches", version_matches)
            .filter(~F.col("total"))
            .select("game_version", "champion_id",
                    F.col("matches").alias("matches_with_champion"), "version_matches",
                    rounded_ratio("matches", "version_matches", 4).alias("pick_rate")))


def player_performance_summary(participants: DataFrame) -> DataFrame:
    """Per puuid: games, wins, losses, win rate, exact rounded averages and first
    and last game dates."""
    agg = participants.groupBy("puuid").agg(
        *_partial_sums(["puuid"]),
        F.min("game_date").alias("first_game_date"),
        F.max("game_date").alias("last_game_date"))
    return agg.select(
        "puuid",
        F.col("_n").alias("games"), F.col("_wins").alias("wins"),
        F.col("_losses").alias("losses"),
        rounded_ratio("_wins", "_n", 4).alias("win_rate"),
        mean_of_hundredths("_kda_h", "_kda_n").alias("average_kda"),
        rounded_ratio("_cs_sum", "_cs_n", 2).alias("average_cs"),
        mean_of_hundredths("_dpm_h", "_dpm_n").alias("average_damage_per_minute"),
        "first_game_date", "last_game_date")


def player_champion_stats(participants: DataFrame) -> DataFrame:
    """Per puuid and champion id: games, wins, win rate, average kda and the last
    game date."""
    keys = ["puuid", "champion_id"]
    agg = participants.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games"), _wins().alias("wins"),
        F.sum(hundredths("kda")).alias("_kda_h"), F.count("kda").alias("_kda_n"),
        F.max("game_date").alias("last_game_date"))
    return agg.select(*keys, "games", "wins",
                      rounded_ratio("wins", "games", 4).alias("win_rate"),
                      mean_of_hundredths("_kda_h", "_kda_n").alias("average_kda"),
                      "last_game_date")


def champion_lane_matchups(classic_players: DataFrame) -> DataFrame:
    """Win rate of each champion against each opposing champion in the same
    position, over ordered pairs of players of one match on different teams.

    Players are first counted per match, position, team and champion; the
    pairs are formed from those counts inside each match and position (a group
    bounded by the roster), so games and wins are products of counts and no
    per-player pair list is materialised.
    """
    lanes = classic_players.filter(F.col("team_position").isNotNull()
                                   & (F.col("team_position") != "")
                                   & F.col("team_id").isNotNull())
    sides = lanes.groupBy("match_id", "team_position", "team_id", "champion_id").agg(
        F.count(F.lit(1)).alias("n"), _wins().alias("w"))
    per_lane = sides.groupBy("match_id", "team_position").agg(
        F.collect_list(F.struct("team_id", "champion_id", "n", "w")).alias("sides"))
    pairs = per_lane.select(
        "team_position",
        F.explode(F.flatten(F.transform(
            "sides",
            lambda a: F.transform(
                F.filter("sides", lambda b: b["team_id"] != a["team_id"]),
                lambda b: F.struct(a["champion_id"].alias("champion_id"),
                                   b["champion_id"].alias("opponent_champion_id"),
                                   (a["n"] * b["n"]).alias("games"),
                                   (a["w"] * b["n"]).alias("wins")))))).alias("pair"))
    out = pairs.groupBy("team_position", F.col("pair.champion_id").alias("champion_id"),
                        F.col("pair.opponent_champion_id").alias("opponent_champion_id")) \
        .agg(F.sum("pair.games").alias("games"), F.sum("pair.wins").alias("wins"))
    return out.withColumn("win_rate", rounded_ratio("wins", "games", 4))


def champion_rolling_win_rate(participants: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day games and win rate per champion, for each date it
    was played. Daily counts are aggregated first; the range window then runs
    over one row per champion and date."""
    daily = (participants.filter(F.col("game_date").isNotNull())
             .groupBy("champion_id", "game_date")
             .agg(F.count(F.lit(1)).alias("games"), _wins().alias("wins"))
             .withColumn("_day", F.unix_date("game_date")))
    trailing = Window.partitionBy("champion_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "champion_id", "game_date",
        F.sum("games").over(trailing).alias("games_7d"),
        F.sum("wins").over(trailing).alias("wins_7d"),
    ).withColumn("win_rate_7d", rounded_ratio("wins_7d", "games_7d", 4))


def patch_win_rate_change(participants: DataFrame) -> DataFrame:
    """Each champion's win rate per version and its change from the previous
    version in which it was played; versions order by their numeric parts."""
    per_version = participants.groupBy("game_version", "champion_id").agg(
        F.count(F.lit(1)).alias("player_games"), _wins().alias("wins"))
    ranked = per_version.withColumn("_key", version_sort_key(F.col("game_version")))
    ordered = Window.partitionBy("champion_id", F.col("game_version").isNull()) \
        .orderBy("_key", "game_version")
    with_rate = ranked.withColumn("_wr_units", rounded_units("wins", "player_games", 4)) \
        .withColumn("win_rate", F.col("_wr_units").cast("double") / F.lit(10000.0))
    prev_version = F.when(F.col("game_version").isNotNull(),
                          F.lag("game_version").over(ordered))
    prev_units = F.when(F.col("game_version").isNotNull(), F.lag("_wr_units").over(ordered))
    prev_rate = F.when(F.col("game_version").isNotNull(), F.lag("win_rate").over(ordered))
    return with_rate.select(
        "champion_id", "game_version", "player_games", "win_rate",
        prev_version.alias("previous_version"),
        prev_rate.alias("previous_win_rate"),
        ((F.col("_wr_units") - prev_units).cast("double") / F.lit(10000.0)).alias("change"),
    )


def match_duration_by_patch(matches: DataFrame) -> DataFrame:
    """Accepted match count, mean, median (the ceil(n/2)-th smallest), shortest and
    longest duration per game version, as stored."""
    return matches.groupBy("game_version").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("game_duration_seconds").alias("_sum"),
        F.count("game_duration_seconds").alias("_n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY game_duration_seconds)")
        .alias("_median"),
        F.min("game_duration_seconds").alias("min_duration_seconds"),
        F.max("game_duration_seconds").alias("max_duration_seconds"),
    ).select("game_version", "matches",
             rounded_ratio("_sum", "_n", 2).alias("average_duration_seconds"),
             F.col("_median").cast("long").alias("median_duration_seconds"),
             "min_duration_seconds", "max_duration_seconds")


def player_recent_form(players_with_time: DataFrame, last: int = 10) -> DataFrame:
    """Each player's last ``last`` accepted games (newest ``game_created_at``,
    then ``match_id`` descending): wins, win rate and average kda.

    The per-player limit is pushed below the shuffle, so a very active player
    contributes at most ``last`` rows per input partition."""
    newest = Window.partitionBy("puuid").orderBy(F.col("game_created_at").desc_nulls_last(),
                                                 F.col("match_id").desc())
    kept = players_with_time.withColumn("_rn", F.row_number().over(newest)) \
        .filter(F.col("_rn") <= last)
    agg = kept.groupBy("puuid").agg(
        F.count(F.lit(1)).alias("games"), _wins().alias("wins"),
        F.sum(hundredths("kda")).alias("_kda_h"), F.count("kda").alias("_kda_n"),
        F.max("game_created_at").alias("last_game_at"))
    return agg.select("puuid", "games", "wins",
                      rounded_ratio("wins", "games", 4).alias("win_rate"),
                      mean_of_hundredths("_kda_h", "_kda_n").alias("average_kda"),
                      "last_game_at")
