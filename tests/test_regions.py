"""Ingestion of several regions at once; the bodies are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from arenaflow.plans import regions

SCHEMA = ("run_id string, routing string, platform string, match_id string, landed_at timestamp, "
          "payload string")
START = datetime(2026, 5, 7)


def landed(spark, *rows):
    """Rows of (run, platform, match, minute, body)."""
    return spark.createDataFrame(
        [(run, "asia" if platform == "KR" else "europe", platform, match,
          START + timedelta(minutes=minute), body) for run, platform, match, minute, body in rows],
        SCHEMA)


def ingest(spark, rows, root):
    result = regions.ingest_regions(spark, rows, f"{root}/matches", f"{root}/manifests")
    manifests = {(m.run_id, m.platform): tuple(m)[3:]
                 for m in regions.read_manifests(spark, f"{root}/manifests").collect()}
    store = {(r.platform, r.match_id): (r.run_id, r.payload)
             for r in spark.read.parquet(f"{root}/matches").collect()}
    return result, manifests, store


def test_first_landing_is_stored_and_reruns_change_nothing(spark, scratch_dir):
    rows = landed(spark, ("r2", "KR", "KR_1", 5, "late"), ("r1", "KR", "KR_1", 5, "{broken"),
                  ("r1", "KR", "KR_1", 9, "again"), ("r1", "KR", "KR_2", 1, ""),
                  ("r1", "EUW1", "EUW1_1", 1, "{}"), ("r1", "EUW1", "EUW1_1", 1, "{}"),
                  ("r2", "EUW1", "euw1_1", 1, "{}"))
    result, manifests, store = ingest(spark, rows, scratch_dir)
    assert (result.matches.inserted, result.matches.skipped) == (4, 0)
    assert store == {("KR", "KR_1"): ("r1", "{broken"), ("KR", "KR_2"): ("r1", ""),
                     ("EUW1", "EUW1_1"): ("r1", "{}"), ("EUW1", "euw1_1"): ("r2", "{}")}
    assert manifests == {("r1", "KR"): (2, 2, 0), ("r2", "KR"): (1, 0, 1),
                         ("r1", "EUW1"): (1, 1, 0), ("r2", "EUW1"): (1, 1, 0)}

    again, same_manifests, same_store = ingest(spark, rows, scratch_dir)
    assert (again.matches.inserted, again.manifests_written, again.manifests_refused) == (0, 0, 4)
    assert (same_manifests, same_store) == (manifests, store)

    # a later run finds one match stored; an earlier landing that comes late replaces nothing
    more = landed(spark, ("r3", "KR", "KR_1", 0, "earlier"), ("r3", "KR", "KR_3", 7, "{}"))
    result, later, grown = ingest(spark, more, scratch_dir)
    assert (result.matches.inserted, result.matches.skipped, result.manifests_written) == (1, 1, 1)
    assert later == manifests | {("r3", "KR"): (2, 1, 1)}
    assert grown == store | {("KR", "KR_3"): ("r3", "{}")}


def test_manifests_lost_after_the_merge_are_written_by_the_rerun(spark, scratch_dir):
    rows = landed(spark, ("r1", "KR", "KR_1", 1, "{}"), ("r2", "KR", "KR_1", 2, "{}"))
    regions.landing.land_create_only(spark, rows, f"{scratch_dir}/matches", "platform")
    _, manifests, _ = ingest(spark, rows, scratch_dir)
    assert manifests == {("r1", "KR"): (1, 1, 0), ("r2", "KR"): (1, 0, 1)}


def test_no_rows(spark, scratch_dir):
    rows = landed(spark, ("r1", "KR", "KR_1", 1, "{}")).filter(F.lit(False))
    result = regions.ingest_regions(spark, rows, f"{scratch_dir}/a", f"{scratch_dir}/b")
    assert result.manifests_written == 0
    assert regions.read_manifests(spark, f"{scratch_dir}/b").count() == 0


def test_folders_of_manifests_do_not_grow_with_the_runs(spark, scratch_dir):
    rows = landed(spark, *[(f"r{i}", "KR", f"KR_{i}", i, "{}") for i in range(40)])
    _, manifests, _ = ingest(spark, rows, scratch_dir)
    assert manifests == {(f"r{i}", "KR"): (1, 1, 0) for i in range(40)}
    folders = [d for d, _, files in os.walk(f"{scratch_dir}/manifests")
               if any(f.endswith(".json") for f in files)]
    assert [os.path.relpath(d, scratch_dir) for d in folders] == ["manifests/routing=asia/platform=KR"]
