"""Which published daily figures have changed since, and by how much."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.schemas import GOLD_KEYS

COUNTS = ["player_games", "wins", "losses"]


def restated_figures(before: DataFrame, now: DataFrame, until: date) -> DataFrame:
    """Champion days before ``until`` whose games, wins or losses differ between two builds.

    ``before`` and ``now`` are shaped like the gold table. A group that one of them
    lacks counts as 0 there and has no win rate. Rows without a date are left out;
    other null keys equal each other. Both builds have one row per group, so they are
    put side by side by one aggregation, which needs no outer join on nullable keys."""
    figures = [*COUNTS, "win_rate"]
    sides = before.select(*GOLD_KEYS, *figures, F.lit("before").alias("side")).unionByName(
        now.select(*GOLD_KEYS, *figures, F.lit("now").alias("side")))

    def of(figure: str, side: str):
        value = F.max(F.when(F.col("side") == side, F.col(figure)))
        return (value if figure == "win_rate" else F.coalesce(value, F.lit(0))).alias(
            f"{figure}_{side}")

    compared = sides.filter(F.col("game_date") < F.lit(until)).groupBy(*GOLD_KEYS).agg(
        *[of(figure, side) for figure in figures for side in ("before", "now")])
    changed = F.lit(False)
    for figure in COUNTS:
        changed = changed | (F.col(f"{figure}_before") != F.col(f"{figure}_now"))
    return compared.filter(changed)
