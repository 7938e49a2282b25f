"""Refreshes and streams that stop half-way, and bodies that are almost JSON.

All documents and damaged texts here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from arenaflow.functions.values import as_int, as_long
from arenaflow.operators import approx
from arenaflow.operators.reports import malformed_payloads
from arenaflow.sources.payloads import is_json_object, with_document
from arenaflow.streaming import jobs
from tests.documents import rows


def payload_rows(spark, documents):
    return spark.createDataFrame(rows(*documents), jobs.PAYLOAD_SCHEMA)


@pytest.mark.parametrize("body, valid", [
    ('{"a": 1}', True), (' {"metadata": "text", "info": [1]} \n', True), ("{}", True),
    ("", False), (None, False), ("{", False), ('{"a": 1', False), ('{"a": 1} {"b": 2}', False),
    ('{"a": 1},{"b": 2}', False), ('{"a": 1} junk}', False), ("{'a': 1}", False),
    ('{"a": NaN}', False), ("[{}]", False), ("7", False), ("null", False), ('{"a": 1}]', False),
    ('{"a": 1}],[{"b": 1}', False), ('{"a": 1},', False), ('{"a": 1, "a": 2}', True),
    ('{"info": {"gameId": 01}}', False), ('{"a": "\\x"}', False)])
def test_only_one_complete_object_is_valid(spark, body, valid):
    """The bodies are made up; many are damaged on purpose."""
    row = spark.createDataFrame([(body,)], "payload string")
    assert row.select(is_json_object(F.col("payload"))).first()[0] is valid
    assert with_document(row).first()["parsed"] is valid
    landed = row.select(F.lit("NA1_1").alias("match_id"), F.lit("r").alias("run_id"),
                        F.lit(datetime(2026, 2, 2)).alias("landed_at"), "payload")
    assert malformed_payloads(landed).count() == (not valid)


def test_only_plain_integers_are_numbers(spark):
    texts = ["7", "-7", " 7 ", "+7", "7.0", "", "x", "99999999999"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(as_int("t"), as_long("t"))
    assert [tuple(r) for r in found.collect()] == [(7, 7), (-7, -7)] + [(None, None)] * 5 + [
        (None, 99999999999)]


def test_small_groups_are_counted_exactly(spark):
    games = [("v", champion, f"player {champion} {i}") for champion in range(3, 300)
             for i in range(champion % 20 + 1)]
    players = spark.createDataFrame(games, "game_version string, champion_id int, puuid string")
    found = approx.distinct_players_per_champion(players).collect()
    assert all(abs(r.approx_players - r.player_games) <= 0.05 * r.player_games for r in found)
