"""Per-player derived statistics: kda, creep score and damage per minute."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arenaflow.functions.ratios import rounded_ratio


def kda(kills: str = "kills", deaths: str = "deaths", assists: str = "assists") -> Column:
    """``(kills + assists) / deaths`` to 2 places; ``kills + assists`` when there
    were no deaths. NULL if any input is NULL."""
    takedowns = F.col(kills).cast("long") + F.col(assists).cast("long")
    divisor = F.greatest(F.col(deaths).cast("long"), F.lit(1))
    return F.when(F.col(deaths).isNotNull(), rounded_ratio(takedowns, divisor, 2))


def creep_score(lane: str = "lane_minions_killed",
                neutral: str = "neutral_minions_killed") -> Column:
    """Lane plus neutral minions; NULL if either is NULL or the sum overflows."""
    return F.try_add(F.col(lane), F.col(neutral))


def damage_per_minute(damage: str = "damage_to_champions",
                      duration_seconds: str = "game_duration_seconds") -> Column:
    """``damage * 60 / duration`` to 2 places; NULL for a zero or NULL duration."""
    return rounded_ratio(F.try_multiply(F.col(damage).cast("long"), F.lit(60)),
                         F.col(duration_seconds), 2)
