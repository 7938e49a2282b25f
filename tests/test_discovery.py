"""Snowball discovery against a plain breadth-first search."""

from __future__ import annotations

from collections import defaultdict

from arenaflow.jobs import ingestion
from arenaflow.operators import cleaning, discovery
from arenaflow.sources import tables

REFS = "puuid string, match_id string, queue_id int"
SEATS = "match_id string, puuid string"


def plain_search(seeds, refs, seats, queue=420):
    lists, players = defaultdict(set), defaultdict(set)
    for puuid, match_id, queue_id in refs:
        if queue_id == queue:
            lists[puuid].add(match_id)
    for match_id, puuid in seats:
        players[match_id].add(puuid)
    hops, frontier, hop = {}, {s for s in seeds if s}, 0
    while frontier:
        hops |= dict.fromkeys(frontier, hop)
        frontier = {p for f in frontier for m in lists[f] for p in players[m]} - set(hops)
        hop += 1
    fetched = {r[0] for r in refs}
    return {(p, h, p in fetched) for p, h in hops.items()}


def found(spark, seeds, refs, seats):
    result = discovery.snowball_players(
        spark.createDataFrame([(s,) for s in seeds], "puuid string"),
        spark.createDataFrame(refs, REFS), spark.createDataFrame(seats, SEATS))
    return sorted(map(tuple, result.collect()))


def test_hops_follow_only_listed_matches_of_the_queue(spark):
    refs = [("a", "1", 420), ("a", "1", 420), ("b", "2", 420), ("b", "3", 440), ("b", "4", None),
            ("c", "5", 420), ("d", "9", 450), (None, "6", 420), ("a", None, 420), ("z", "7", 420)]
    seats = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "c"), ("2", "A"), ("3", "x"), ("4", "x"),
             ("5", "a"), ("5", "d"), ("6", "x"), ("7", "y"), (None, "x")]
    assert found(spark, ["a", None, "", "a"], refs, seats) == [
        ("A", 2, False), ("a", 0, True), ("b", 1, True), ("c", 2, True), ("d", 3, True)]


def test_no_seeds_reach_nobody(spark):
    assert found(spark, [None, ""], [("a", "1", 420)], [("1", "a")]) == []
    assert found(spark, ["a"], [], []) == [("a", 0, False)]


def test_list_of_a_hot_player_is_divided(spark, monkeypatch):
    """A chain of players, one of whom has most of the links."""
    monkeypatch.setattr(discovery, "HOT_SHARE", 3)
    refs = [("hot", f"m{i}", 420) for i in range(200)]
    refs += [(f"p{i}", f"n{i}", 420) for i in range(150)]
    seats = [(f"m{i}", f"p{i % 7}") for i in range(200)] + [("n3", "hot"), ("n0", "p100")]
    seats += [(f"n{i}", f"p{i + 1}") for i in range(4, 12)]
    links = spark.createDataFrame(refs, REFS)
    assert [r.puuid for r in discovery.hot_players(links).collect()] == ["hot"]
    assert set(found(spark, ["p3"], refs, seats)) == plain_search(["p3"], refs, seats)


def test_discovery_over_the_tables_equals_a_plain_search(spark, small_dir, odd_dir):
    for tables_dir in (small_dir, odd_dir):
        got = {tuple(r) for r in ingestion.snowball_discovery(spark, tables_dir).collect()}
        seeds = [r.puuid for r in ingestion.select_cohort(spark, tables_dir).collect()]
        refs = tables.match_refs(spark, tables_dir, ["puuid", "match_id", "queue_id"]).collect()
        seats = cleaning.silver_participants(tables.payloads(spark, tables_dir)).select(
            "match_id", "puuid").collect()
        assert got == plain_search(seeds, refs, seats)
        assert max(hop for _, hop, _ in got) > 1
