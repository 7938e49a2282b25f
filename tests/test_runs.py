"""Ingestion runs, incremental merges and streams on small built inputs.

Every player, id and document here is made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from arenaflow.operators.ingest import CohortParams, IngestionError
from arenaflow.plans import ingestion
from tests.documents import PAYLOAD_DDL, document, player

LADDER_DDL = ("queue string, tier string, division string, position long, puuid string, "
              "league_points int, fetched_at timestamp")
REFS_DDL = "puuid string, match_id string, queue_id int, game_creation long"
PARAMS = CohortParams(players=2, matches_per_player=2)
T0 = datetime(2026, 5, 1, tzinfo=timezone.utc)


def _ladder(spark, puuids):
    return spark.createDataFrame(
        [("RANKED_SOLO_5x5", "GOLD", "I", i * 10, p, 50, datetime(2026, 4, 1))
         for i, p in enumerate(puuids)], LADDER_DDL)


def _refs(spark):
    return spark.createDataFrame([
        ("p-a", "NA1_1", 420, 300), ("p-a", "NA1_2", 420, 200), ("p-a", "NA1_3", 420, 100),
        ("p-a", "NA1_1", 420, 300), ("p-b", "NA1_2", 420, 200), ("p-b", "NA1_4", 450, 900),
        ("p-b", "NA1_5", 420, 50),
    ], REFS_DDL)


def _payloads(spark):
    return spark.createDataFrame([
        (f"NA1_{i}", datetime(2026, 4, 1).date(), f"r{i}", datetime(2026, 4, i), "{}")
        for i in range(1, 6)], PAYLOAD_DDL)


def _run(tmp, run_id="R1"):
    return ingestion.CohortRun(store_path=os.path.join(tmp, "store"), manifest_root=tmp,
                               run_id=run_id, started_at="2026-05-01T00:00:00Z", clock=T0)


def test_blank_cohort_entry_fails_before_any_write(spark, scratch_dir):
    ladder = _ladder(spark, ["p-a", ""])
    with pytest.raises(IngestionError):
        ingestion.ingest_cohort(spark, ladder, _refs(spark), _payloads(spark),
                                _run(scratch_dir), PARAMS)
    assert not os.path.exists(os.path.join(scratch_dir, "store"))


def test_blank_entry_past_the_cohort_is_harmless(spark, scratch_dir):
    ladder = _ladder(spark, ["p-a", "p-b", ""])
    m = ingestion.ingest_cohort(spark, ladder, _refs(spark), _payloads(spark),
                                _run(scratch_dir), PARAMS).collect()[0]
    assert m.unique_match_count == 3


def test_missing_payload_fails(spark, scratch_dir):
    payloads = _payloads(spark).filter(F.col("match_id") != "NA1_5")
    with pytest.raises(IngestionError):
        ingestion.ingest_cohort(spark, _ladder(spark, ["p-a", "p-b"]), _refs(spark), payloads,
                                _run(scratch_dir), PARAMS)


def test_unknown_player_fails(spark, scratch_dir):
    accounts = spark.createDataFrame([("Name", "TAG", None, datetime(2026, 1, 1))],
                                     "game_name string, tag_line string, puuid string, "
                                     "fetched_at timestamp")
    with pytest.raises(IngestionError):
        ingestion.ingest_players(spark, accounts, _refs(spark), _payloads(spark),
                                 scratch_dir, "R1", "2026-05-01")


def _document_payloads(spark, won_missing: bool = False):
    import json
    docs = []
    for i in range(1, 6):
        doc = document(match_id=f"NA1_{i}", gameId=i)
        if won_missing and i == 2:
            doc["info"]["participants"][0]["win"] = None
        docs.append((f"NA1_{i}", datetime(2026, 4, 1).date(), f"r{i}", datetime(2026, 4, i),
                     json.dumps(doc)))
    return spark.createDataFrame(docs, PAYLOAD_DDL)
