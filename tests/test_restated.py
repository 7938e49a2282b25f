"""Champion figures that changed after they were published."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from arenaflow.jobs import analytics
from arenaflow.operators import cleaning, metrics, restated
from arenaflow.sources import tables

GOLD = ("game_date date, game_version string, champion_id int, champion_name string, "
        "player_games bigint, wins bigint, losses bigint, win_rate double")
DAY, UNTIL = date(2026, 2, 1), date(2026, 3, 1)


def test_only_changed_groups_before_the_day_are_listed(spark):
    before = [(DAY, "1", 1, "A", 4, 2, 2, 0.5), (DAY, "1", 2, "B", 3, 1, 2, 0.3333),
              (DAY, None, None, "C", 1, 1, 0, 1.0), (DAY, "1", 4, "gone", 2, 0, 2, 0.0),
              (None, "1", 5, "undated", 1, 1, 0, 1.0), (UNTIL, "1", 1, "A", 1, 0, 1, 0.0)]
    now = [(DAY, "1", 1, "A", 4, 2, 2, 0.5), (DAY, "1", 2, "B", 3, 2, 1, 0.6667),
           (DAY, None, None, "C", 2, 1, 0, 0.5), (DAY, "1", 4, "new", 1, 1, 0, 1.0),
           (UNTIL, "1", 1, "A", 9, 0, 9, 0.0)]
    got = restated.restated_figures(*[spark.createDataFrame(g, GOLD) for g in (before, now)], UNTIL)
    assert {tuple(r) for r in got.collect()} == {
        (DAY, "1", 2, "B", 3, 3, 1, 2, 2, 1, 0.3333, 0.6667),
        (DAY, None, None, "C", 1, 2, 1, 1, 0, 0, 1.0, 0.5),
        (DAY, "1", 4, "gone", 2, 0, 0, 0, 2, 0, 0.0, None),
        (DAY, "1", 4, "new", 0, 1, 0, 1, 0, 0, None, 1.0)}


def test_figures_of_the_table_equal_two_builds(spark, small_dir):
    payloads = tables.payloads(spark, small_dir)

    def gold(rows):
        built = metrics.gold_champion_performance(cleaning.silver_participants(rows)).collect()
        return {tuple(r)[:4]: (r.player_games, r.wins, r.losses, r.win_rate) for r in built
                if r.game_date is not None and r.game_date < UNTIL}

    before = gold(payloads.filter(F.col("landed_at") < F.lit(datetime(2026, 3, 1))))
    now, none = gold(payloads), (0, 0, 0, None)
    want = {(*k, *[v for pair in zip(before.get(k, none), now.get(k, none)) for v in pair])
            for k in before.keys() | now.keys() if before.get(k, none)[:3] != now.get(k, none)[:3]}
    got = analytics.restated_champion_figures(spark, small_dir)
    assert got.columns[4:6] == ["player_games_before", "player_games_now"]
    assert {tuple(r) for r in got.collect()} == want and want
