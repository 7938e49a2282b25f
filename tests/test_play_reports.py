"""Team, player and reconciliation reports on built matches with expected rows written out."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from arenaflow.jobs import analytics
from arenaflow.operators import cleaning, play_sql, player_play, reconcile, team_play
from tests.documents import CREATED_MS, PAYLOAD_DDL, document, player, rows
from tests.helpers import assert_same, duck


def payloads(spark, *docs):
    return spark.createDataFrame(rows(*docs), PAYLOAD_DDL)


def team(team_id, win, bans=(), first=()):
    """A made-up team entry that banned ``bans`` and took the objectives ``first``."""
    return {"teamId": team_id, "win": win,
            "bans": [{"championId": c, "pickTurn": i} for i, c in enumerate(bans)],
            "objectives": {o: {"first": o in first, "kills": 1}
                           for o in ["baron", "dragon", "tower", "riftHerald", "champion"]}}


def as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def matches(spark):
    one = document("NA1_1", teams=[team(100, True, [7, 7, -1], ["baron", "champion"]),
                                   team(200, False, [7, 8], ["dragon"])])
    two = document("NA1_2", teams=[team(100, False, [0], []),
                                   team(200, None, [8, None], ["dragon", "baron"])])
    unknown = document("NA1_3")
    incomplete = document("NA1_4", players=[player(1)], teams=[team(100, True, [9], ["tower"])])
    other = document("NA1_5", gameVersion=None, queueId=450, teams=[team(200, "true", [3])])
    return cleaning.matches_with_teams(
        payloads(spark, one, one, two, unknown, incomplete, other)).cache()


def test_side_win_rates(matches):
    assert as_set(team_play.side_win_rates(matches)) == {
        (420, "16.1.1", 3, 1, 0, 0.3333, 0.0), (450, None, 1, 0, 1, 0.0, 1.0)}


def test_champion_ban_rates(matches):
    assert as_set(team_play.champion_ban_rates(matches)) == {
        ("16.1.1", 7, 1, 3, 0.3333), ("16.1.1", 8, 2, 3, 0.6667), (None, 3, 1, 1, 1.0)}


def test_team_objective_win_rates(matches):
    assert as_set(team_play.team_objective_win_rates(matches)) == {
        ("16.1.1", "baron", 2, 1, 0.5), ("16.1.1", "dragon", 2, 0, 0.0)}


def test_champion_synergies_counts_ten_pairs_per_full_team(spark):
    doc = document(players=[player(s, championId=min(s, 4)) for s in range(1, 11)])
    got = as_set(team_play.champion_synergies(cleaning.silver_participants(payloads(spark, doc))))
    assert got == {
        (1, 2, 1, 1, 1.0), (1, 3, 1, 1, 1.0), (1, 4, 2, 2, 1.0), (2, 3, 1, 1, 1.0),
        (2, 4, 2, 2, 1.0), (3, 4, 2, 2, 1.0), (4, 4, 11, 1, 0.0909)}


def test_champion_item_builds_ignore_slots_and_share_ranks(spark):
    def with_items(seat, *items):
        return player(seat, championId=1, win=seat == 1,
                      **{f"item{i}": item for i, item in enumerate(items)})
    doc = document(mode="ARAM", players=[
        with_items(1, 3020, 0, 1001, 3020), with_items(2, 1001, 3020, None, "3020"),
        with_items(3), with_items(4, 20, 100), with_items(5, 0, 0)])
    got = as_set(team_play.champion_item_builds(
        cleaning.participants_with_builds(payloads(spark, doc, doc))))
    assert got == {("16.1.1", 1, "1001-3020-3020", 2, 1, 1), ("16.1.1", 1, "", 2, 0, 1),
                   ("16.1.1", 1, "20-100", 1, 0, 3)}


def test_player_sessions_split_only_after_more_than_the_break(spark):
    start = datetime(2026, 2, 2, 1, 59)
    offsets = [timedelta(0), timedelta(minutes=1), timedelta(hours=2, minutes=1),
               timedelta(hours=4, minutes=1, seconds=1), timedelta(hours=4, minutes=2)]
    games = [("a", start + o, i % 2 == 0) for i, o in enumerate(offsets)]
    games += [("a", None, True), ("A", start, None), ("A", start, True)]
    df = spark.createDataFrame(games, "puuid string, game_created_at timestamp, won boolean")
    assert as_set(player_play.player_sessions(df)) == {
        ("a", start, start + offsets[2], 3, 2),
        ("a", start + offsets[3], start + offsets[4], 2, 1), ("A", start, start, 2, 1)}


def test_tier_benchmarks_count_a_player_once_per_tier(spark):
    ladder = spark.createDataFrame(
        [("GOLD", "p"), ("GOLD", "p"), ("IRON", "p"), ("GOLD", "q"), ("GOLD", None)],
        "tier string, puuid string")
    games = spark.createDataFrame(
        [("p", "TOP", True, 1.0, 100, None), ("p", "TOP", False, 2.0, None, None),
         ("q", "TOP", True, 4.5, 50, None), ("r", "TOP", True, 9.0, 9, 9.0),
         ("q", None, None, None, None, 10.25)],
        "puuid string, team_position string, won boolean, kda double, cs int, "
        "damage_per_minute double")
    assert as_set(player_play.tier_benchmarks(ladder, games)) == {
        ("GOLD", "TOP", 2, 3, 2 / 3, 2.5, 75.0, None), ("IRON", "TOP", 1, 2, 0.5, 1.5, 100.0, None),
        ("GOLD", None, 1, 1, 0.0, None, None, 10.25)}


def test_reconcile_matches_reports_the_furthest_stage(spark):
    good = json.dumps(document("NA1_1"))
    landed = [("NA1_1", good), ("NA1_1", "{"), ("NA1_1", good), ("NA1_2", ""),
              ("NA1_3", json.dumps(document("  "))),
              ("NA1_4", json.dumps(document("NA1_4", duration=0))),
              ("NA1_5", json.dumps(document("NA1_5", players=[player(1)]))),
              # landed under another id than its own, which is in silver
              ("NA1_6", json.dumps(document(" NA1_1 ", gameCreation=CREATED_MS)))]
    bodies = spark.createDataFrame(landed, "match_id string, payload string")
    refs = spark.createDataFrame([("NA1_1",), ("NA1_1",), ("NA1_7",)], "match_id string")
    assert as_set(reconcile.reconcile_matches(refs, bodies)) == {
        ("NA1_1", True, 3, "silver"), ("NA1_2", False, 1, "unreadable"),
        ("NA1_3", False, 1, "blank_match_id"), ("NA1_4", False, 1, "bad_duration"),
        ("NA1_5", False, 1, "incomplete_roster"), ("NA1_6", False, 1, "silver"),
        ("NA1_7", True, 0, "not_landed")}


@pytest.mark.parametrize("job,sql", [
    (analytics.champion_synergies, play_sql.CHAMPION_SYNERGIES_SQL),
    (analytics.player_sessions, play_sql.PLAYER_SESSIONS_SQL),
    (analytics.tier_benchmarks, play_sql.TIER_BENCHMARKS_SQL),
], ids=["synergies", "sessions", "tiers"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, tables_dir), duck(tables_dir), sql)
