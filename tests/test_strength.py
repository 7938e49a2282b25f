"""Champion weights against an exact solver."""

from __future__ import annotations

import numpy as np
import pytest

from arenaflow.jobs import analytics
from arenaflow.operators import cleaning, strength, team_play
from arenaflow.sources import tables

PLAYERS = "match_id string, team_id int, champion_id int, blue_won boolean"


def exact_factors(rows):
    """Newton's method with the true second derivatives."""
    matches = sorted({r[0] for r in rows})
    champions = sorted({r[2] for r in rows if r[2] is not None and r[1] in (100, 200)})
    x = np.zeros((len(matches), len(champions) + 1))
    x[:, 0], won = 1, np.zeros(len(matches))
    for match, team, champion, blue_won in rows:
        at = matches.index(match)
        won[at] = blue_won
        if champion is not None and team in (100, 200):
            x[at, champions.index(champion) + 1] += 1 if team == 100 else -1
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)),
                             x.T @ (won - p) - w)
    return dict(zip(champions, np.exp(w[1:])))


def check(result, rows):
    exact = exact_factors(rows)
    got = {r.champion_id: r for r in result.collect()}
    assert set(got) == set(exact)
    for champion, factor in exact.items():
        assert got[champion].odds_factor == pytest.approx(factor, rel=1e-3)
        assert got[champion].games == sum(r[2] == champion and r[1] in (100, 200) for r in rows)


def test_weights_of_built_matches(spark):
    rng = np.random.default_rng(5)
    rows = [(f"m{m}", 100 if seat < 3 else 200, int(c), bool(m % 5))
            for m in range(60) for seat, c in enumerate(rng.integers(1, 9, 6))]
    # always winning, without a champion, of neither side, and on both sides of one match
    rows += [(f"m{m}", 100, 50, True) for m in range(60) if m % 5]
    rows += [("m1", 100, None, True), ("m1", 300, 60, True), ("m1", None, 60, True),
             ("m2", 100, 70, True), ("m2", 200, 70, True)]
    check(strength.champion_strength(spark.createDataFrame(rows, PLAYERS)), rows)


def test_no_matches_give_no_champions(spark):
    assert strength.champion_strength(spark.createDataFrame([], PLAYERS)).collect() == []


def test_too_many_champions_are_refused(spark, monkeypatch):
    monkeypatch.setattr(strength, "MAX_CHAMPIONS", 2)
    rows = [("m", 100, c, True) for c in range(3)]
    with pytest.raises(ValueError, match="more than 2"):
        strength.champion_strength(spark.createDataFrame(rows, PLAYERS))


def test_weights_over_the_table(spark, small_dir):
    payloads = tables.payloads(spark, small_dir)
    players = cleaning.participants_with_match(payloads, ["game_mode"]).filter(
        "game_mode = 'CLASSIC'").select("match_id", "team_id", "champion_id").collect()
    sides = {m.match_id: [any(t.team_id == side and t.won for t in m.teams or [])
                          for side in (100, 200)]
             for m in cleaning.matches_with_teams(payloads).select("match_id", "teams").collect()}
    rows = [(*p, sides[p.match_id][0]) for p in players
            if sides[p.match_id][0] != sides[p.match_id][1]]
    check(analytics.champion_strength_model(spark, small_dir), rows)


def test_only_matches_with_one_winner_count(spark):
    teams = "match_id string, teams array<struct<team_id: int, won: boolean>>"
    rows = spark.createDataFrame([
        ("blue", [(100, True), (200, False)]), ("red", [(100, None), (200, True)]),
        ("both", [(100, True), (200, True)]), ("none", [(100, False)]), ("unknown", None)], teams)
    assert {(r.match_id, r.blue_won) for r in team_play.with_winner(rows).collect()} == {
        ("blue", True), ("red", False)}
