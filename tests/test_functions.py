"""Scalar helpers: exact rounding, strict conversions, keys and version order."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arenaflow.functions import keys
from arenaflow.functions.ratios import mean_of_hundredths, rounded_ratio
from arenaflow.functions.values import as_bool, as_int, as_long
from arenaflow.functions.versions import version_sort_key


def _expected(n: int, d: int, places: int) -> float | None:
    if d == 0:
        return None
    q = Decimal(n) / Decimal(d)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)),
                min_size=1, max_size=40),
       st.sampled_from([0, 2, 4]))
def test_rounded_ratio_is_exact_half_away_from_zero(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", places)).collect()]
    assert got == [_expected(n, d, places) for n, d in pairs]


def test_halves_round_away_from_zero(spark):
    df = spark.createDataFrame([(13, 8), (-13, 8), (3, 20000), (1, 3)], "n long, d long")
    assert [r[0] for r in df.select(rounded_ratio("n", "d", 2)).collect()] == \
        [1.63, -1.63, 0.0, 0.33]
    assert df.select(rounded_ratio("n", "d", 4)).collect()[2][0] == 0.0002


def test_mean_of_hundredths(spark):
    df = spark.createDataFrame([(1005, 2), (None, 0)], "s long, n long")
    assert [r[0] for r in df.select(mean_of_hundredths("s", "n")).collect()] == [5.03, None]


def test_strict_conversions(spark):
    df = spark.createDataFrame([("7",), ("-1",), ("1.5",), ("x",), ("true",), (None,)], "v string")
    rows = df.select(as_int("v"), as_long("v"), as_bool("v")).collect()
    assert [r[0] for r in rows] == [7, -1, None, None, None, None]
    assert [r[2] for r in rows] == [None, None, None, None, True, None]


def test_landing_keys_and_run_ids(spark):
    from datetime import datetime, timezone
    df = spark.createDataFrame([("NA1_1", "R", "2026-05-01")], "m string, r string, d string")
    row = df.select(keys.canonical_key(F.col("m")),
                    keys.run_key(F.to_date("d"), F.col("r"), F.col("m")),
                    keys.manifest_key(F.to_date("d"), F.col("r"))).first()
    assert row[0] == "matches/match_id=NA1_1.json"
    assert row[1] == "match-details/ingest_date=2026-05-01/run_id=R/match_id=NA1_1.json"
    assert row[2] == "ingestion-runs/ingest_date=2026-05-01/run_id=R.json"
    clock = datetime(2026, 5, 1, 3, 4, 5, tzinfo=timezone.utc)
    assert keys.new_run_id(clock, "0a1b2c3d") == "20260501T030405Z-0a1b2c3d"


def test_versions_order_numerically(spark):
    df = spark.createDataFrame([("16.10.1",), ("16.9.3",), ("15.14.700.9503",), ("16.9.3.1",)],
                               "v string")
    ordered = [r.v for r in df.orderBy(version_sort_key(F.col("v"))).collect()]
    assert ordered == ["15.14.700.9503", "16.9.3", "16.9.3.1", "16.10.1"]
