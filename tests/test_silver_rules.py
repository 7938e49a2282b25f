"""The silver rules on small built documents: golden values, damaged variants
and the complete-roster gate in every mode."""

from __future__ import annotations

import pytest

from arenaflow.operators import cleaning
from arenaflow.plans import silver
from tests.documents import PAYLOAD_DDL, clone, document, player, rows


def build(spark, *docs):
    payloads = spark.createDataFrame(rows(*docs), PAYLOAD_DDL)
    stream = cleaning.match_stream(payloads)
    return cleaning.matches_of(stream).collect(), cleaning.participants_of(stream).collect()


def counts(spark, tmp_path, *docs):
    payloads = spark.createDataFrame(rows(*docs), PAYLOAD_DDL)
    run = silver.bronze_to_silver(spark, payloads, str(tmp_path / "m"), str(tmp_path / "p"))
    return run


def test_valid_match_golden_values(spark):
    matches, players = build(spark, document())
    assert len(matches) == 1 and len(players) == 10
    by_seat = {p.participant_id: p for p in players}
    assert by_seat[1].game_version == "16.1.1"
    assert (by_seat[1].kda, by_seat[1].cs, by_seat[1].damage_per_minute) == (3.0, 184, 613.75)
    assert (by_seat[3].kda, by_seat[3].cs, by_seat[3].damage_per_minute) == (5.67, 201, 764.04)
    assert (by_seat[5].kda, by_seat[5].damage_per_minute) == (2.86, 231.27)
    # 21 / 8 = 2.625 exactly: half away from zero gives 2.63, not 2.62
    assert (by_seat[7].kda, by_seat[7].cs, by_seat[7].damage_per_minute) == (2.63, 144, 452.77)
    # no deaths: kda is kills + assists
    assert by_seat[10].kda == 12.0
    m = matches[0]
    assert str(m.game_date) == "2026-02-02" and m.game_duration_seconds == DURATION_S


DURATION_S = 1842


@pytest.mark.parametrize("field", ["puuid", "championName"])
def test_one_blank_identifier_rejects_a_classic_match(spark, field):
    doc = document()
    doc["info"]["participants"][3][field] = ""
    assert build(spark, doc) == ([], [])


def test_empty_match_id_gives_nothing(spark):
    assert build(spark, document(match_id="")) == ([], [])


def test_padded_match_id_is_trimmed(spark):
    matches, players = build(spark, document(match_id="  NA1_0000000001 "))
    assert [m.match_id for m in matches] == ["NA1_0000000001"]
    assert len(players) == 10


def test_negative_kills_rejects_player_and_match(spark, tmp_path):
    doc = document()
    doc["info"]["participants"][0]["kills"] = -1
    with pytest.raises(Exception):
        counts(spark, tmp_path, doc)  # no match survives: nothing is written
    assert build(spark, doc) == ([], [])


def test_repeated_player_still_ten(spark, tmp_path):
    doc = document()
    doc["info"]["participants"].append(player(4))
    run = counts(spark, tmp_path, doc)
    assert (run.rejected_participants, run.rejected_matches, run.silver_matches,
            run.silver_participants) == (1, 0, 1, 10)


def test_whole_document_repeated(spark, tmp_path):
    doc = document()
    run = counts(spark, tmp_path, doc, clone(doc))
    assert (run.raw_matches, run.raw_participants, run.rejected_participants,
            run.silver_matches, run.silver_participants) == (2, 20, 10, 1, 10)


def test_zero_duration_drops_match(spark):
    assert build(spark, document(duration=0)) == ([], [])


def test_eleventh_distinct_player_rejects_classic(spark):
    doc = document()
    doc["info"]["participants"].append(player(1, participantId=11, puuid="test-player-11"))
    assert build(spark, doc) == ([], [])


def test_aram_keeps_valid_players_after_a_bad_one(spark):
    doc = document(mode="ARAM")
    doc["info"]["participants"][2]["kills"] = -1
    matches, players = build(spark, doc)
    assert len(matches) == 1 and len(players) == 9


def test_aram_without_players_is_kept(spark):
    matches, players = build(spark, document(mode="ARAM", players=[]))
    assert len(matches) == 1 and players == []


def test_null_mode_needs_ten(spark):
    assert [len(x) for x in build(spark, document(mode=None))] == [1, 10]
    doc = document(mode=None)
    doc["info"]["participants"][0]["puuid"] = ""
    assert build(spark, doc) == ([], [])


def test_lower_case_classic_is_not_gated(spark):
    doc = document(mode="classic")
    doc["info"]["participants"].pop()
    matches, players = build(spark, doc)
    assert len(matches) == 1 and len(players) == 9


def test_null_participant_ids_collapse(spark):
    one = document()
    one["info"]["participants"][0]["participantId"] = None
    assert [len(x) for x in build(spark, one)] == [1, 10]
    two = document()
    two["info"]["participants"][0]["participantId"] = None
    two["info"]["participants"][1]["participantId"] = None
    assert build(spark, two) == ([], [])


def test_quoted_counters_convert(spark):
    doc = document()
    for p in doc["info"]["participants"]:
        p["kills"] = str(p["kills"])
    doc["info"]["gameDuration"] = str(DURATION_S)
    matches, players = build(spark, doc)
    assert len(matches) == 1 and len(players) == 10


def test_invalid_and_empty_bodies_count_as_raw(spark, tmp_path):
    good = document()
    run = counts(spark, tmp_path, good, '{"metadata": {"matchId": "NA1_2"', "")
    assert (run.raw_matches, run.raw_participants, run.silver_matches) == (3, 10, 1)


def test_partial_copies_merge_player_by_player(spark):
    first = document()
    first["info"]["participants"] = first["info"]["participants"][:6]
    second = document()
    second["info"]["participants"] = second["info"]["participants"][4:]
    matches, players = build(spark, first, second)
    assert len(matches) == 1 and len(players) == 10


def test_invalid_copy_never_displaces_valid_one(spark):
    good = document()
    bad = document()
    bad["info"]["participants"][0]["puuid"] = "   "
    bad["info"]["participants"][0]["kills"] = -1
    matches, players = build(spark, bad, good)
    assert len(matches) == 1 and len(players) == 10


def test_tab_only_puuid_is_not_blank(spark):
    doc = document()
    doc["info"]["participants"][0]["puuid"] = "\t"
    matches, players = build(spark, doc)
    assert len(players) == 10


def test_result_does_not_depend_on_input_order_or_partitions(spark):
    docs = [document(match_id=f"NA1_{i}", gameId=i) for i in range(6)]
    payloads = spark.createDataFrame(rows(*docs), PAYLOAD_DDL)
    a = sorted(cleaning.silver_participants(payloads).collect())
    b = sorted(cleaning.silver_participants(payloads.repartition(5).orderBy("run_id",
                                                                           ascending=False))
               .collect())
    assert a == b and len(a) == 60
