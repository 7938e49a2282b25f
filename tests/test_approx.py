"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from arenaflow.jobs import analytics
from arenaflow.operators import cleaning
from arenaflow.sources import tables


def test_distinct_players_within_five_percent(spark, small_dir):
    approx = {(r.game_version, r.champion_id): r for r in
              analytics.approx_distinct_players_per_champion(spark, small_dir).collect()}
    players = analytics.silver_participants(spark, small_dir)
    exact = players.groupBy("game_version", "champion_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("puuid").alias("d")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r.game_version, r.champion_id)]
        assert a.player_games == r.n
        assert abs(a.approx_players - r.d) <= 0.05 * r.d


def test_matches_played_within_five_percent(spark, odd_dir):
    approx = analytics.approx_matches_played(spark, odd_dir).collect()
    exact = {(r.game_date, r.game_version, r.champion_id, r.champion_name): r for r in
             analytics.gold_champion_performance(spark, odd_dir).collect()}
    assert len(approx) == len(exact)
    for a in approx:
        e = exact[(a.game_date, a.game_version, a.champion_id, a.champion_name)]
        assert (a.player_games, a.wins) == (e.player_games, e.wins)
        assert abs(a.approx_matches_played - e.matches_played) <= 0.05 * e.matches_played


def test_quantiles_are_observed_values_within_rank_error(spark, small_dir):
    got = {r.champion_id: r for r in
           analytics.approx_damage_per_minute_quantiles(spark, small_dir).collect()}
    players = cleaning.silver_participants(tables.payloads(spark, small_dir)).filter(
        F.col("damage_per_minute").isNotNull())
    values: dict = {}
    for r in players.select("champion_id", "damage_per_minute").collect():
        values.setdefault(r.champion_id, []).append(r.damage_per_minute)
    assert set(values) == set(got)
    for champ, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[champ]
        assert row.n == n
        for q, v in ((0.5, row.p50_damage_per_minute), (0.9, row.p90_damage_per_minute)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "the quantile must be an observed value"
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n
