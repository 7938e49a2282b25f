"""Write-and-read-back behaviour of the sinks and the partitioned scan."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from arenaflow.sinks.parquet import (DestinationExists, mirror_dataset, replace_table,
                                     write_partitioned_parquet)
from arenaflow.sources.partitioned import NoDataFiles, scan_partitioned_parquet

DDL = "match_id string, value int, game_date date"


def _frame(spark, days):
    return spark.createDataFrame(
        [(f"NA1_{i}", i, d) for i, d in enumerate(days)], DDL)


def test_error_mode_refuses_and_changes_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_partitioned_parquet(_frame(spark, [date(2025, 12, 1), None]), path, "error")
    with pytest.raises(DestinationExists):
        write_partitioned_parquet(_frame(spark, [date(2026, 1, 5)]), path, "error")
    back = scan_partitioned_parquet(spark, path, columns=["match_id", "value", "game_date"])
    assert sorted(r.game_date is None for r in back.collect()) == [False, True]
    assert back.count() == 2


def test_overwrite_leaves_no_stale_date(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_partitioned_parquet(_frame(spark, [date(2025, 12, 1), date(2026, 1, 2)]), path)
    write_partitioned_parquet(_frame(spark, [date(2026, 1, 2)]), path, "overwrite")
    folders = sorted(n for n in os.listdir(path) if n.startswith("game_date="))
    assert folders == ["game_date=2026-01-02"]


def test_glob_scan_keeps_partition_column_and_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_partitioned_parquet(_frame(spark, [date(2025, 12, 1), date(2026, 1, 2)]), path)
    open(os.path.join(path, ".hidden"), "w").close()
    got = scan_partitioned_parquet(spark, path, glob="game_date=*",
                                   columns=["game_date", "match_id", "value"])
    assert got.columns == ["game_date", "match_id", "value"]
    assert {r.game_date for r in got.collect()} == {date(2025, 12, 1), date(2026, 1, 2)}


def test_scan_of_folder_without_data_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "empty")
    os.makedirs(path)
    open(os.path.join(path, "_SUCCESS"), "w").close()
    with pytest.raises(NoDataFiles):
        scan_partitioned_parquet(spark, path)


def test_replace_table_keeps_only_newest_load(spark, scratch_dir):
    other = replace_table(_frame(spark, [date(2024, 1, 1)]), "other_tbl",
                          os.path.join(scratch_dir, "other"))
    replace_table(_frame(spark, [date(2025, 1, 1)] * 3), "tbl", os.path.join(scratch_dir, "a"))
    table = replace_table(_frame(spark, [date(2026, 1, 1)]), "tbl",
                          os.path.join(scratch_dir, "a"))
    assert table.count() == 1
    assert other.count() == 1 and spark.table("other_tbl").count() == 1


def test_mirror_removes_dates_gone_from_source(spark, scratch_dir):
    src1, src2, dst = (os.path.join(scratch_dir, n) for n in ("s1", "s2", "d"))
    write_partitioned_parquet(_frame(spark, [date(2026, 5, 1), date(2026, 6, 2)]), src1)
    write_partitioned_parquet(_frame(spark, [date(2026, 5, 1)]), src2)
    mirror_dataset(spark, src1, dst)
    mirror_dataset(spark, src2, dst)
    folders = sorted(n for n in os.listdir(dst) if n.startswith("game_date="))
    assert folders == ["game_date=2026-05-01"]


STORE_DDL = "match_id string, payload string, run_id string, landed_at timestamp"
