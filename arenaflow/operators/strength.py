"""How much each champion changes its team's odds of winning.

A logistic model over whole matches: the score of a match is the advantage of
the blue side plus the weights of the blue champions minus those of the red
ones, and the blue side wins with the probability 1 / (1 + exp(-score)). The
weights minimise the negative log-likelihood plus half the sum of their squares,
which has exactly one minimum.

How it is fitted. The curvature of a logistic likelihood is never above a
quarter of the design's cross products. That bound doesn't depend on the
weights, so one aggregation over pairs of champions in a match gives it for
good. Each round then needs only the gradient, a second small aggregation, and
solves for the step with the bound in place of the true curvature. Such steps
always lower the loss, and they converge fast because most matches are close.

Scale notes. Matches are reduced once to a result and the numbers of their
champions, some 50 bytes each, and written to shared storage; every round reads
that table. Aggregations combine map-side to one row per champion or pair of
champions. Only these small sums reach the driver: a game has some hundred
champions, and more than ``MAX_CHAMPIONS`` are refused.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.operators.team_play import BLUE_TEAM, RED_TEAM
from arenaflow.session import scratch_path

MAX_CHAMPIONS = 2000
"""With more different champion ids than this the sums would be too large for the driver."""
GRADIENT_TOLERANCE = 1e-4
"""Rounds end at this length of the gradient. As the penalty alone gives the loss a
curvature of 1, no weight is then further than this from its exact value."""
MAX_ROUNDS = 500


def _sparse_matches(players: DataFrame) -> DataFrame:
    """One row per match: whether blue won and ``champions``, each different one with its
    ``sign``: how often blue has it, less how often red has it."""
    sided = players.filter(F.col("team_id").isin(BLUE_TEAM, RED_TEAM)
                           & F.col("champion_id").isNotNull())
    per_champion = sided.groupBy("match_id", "champion_id").agg(
        F.first("blue_won").alias("blue_won"), F.count(F.lit(1)).alias("games"),
        F.sum(F.when(F.col("team_id") == BLUE_TEAM, 1).otherwise(-1)).alias("sign"))
    return per_champion.groupBy("match_id").agg(
        F.first("blue_won").alias("blue_won"),
        F.collect_list(F.struct("champion_id", "games", "sign")).alias("champions"))


def _number_champions(matches: DataFrame, champion_ids: list[int]) -> DataFrame:
    """Matches as (blue_won, entries), an entry being the place of a weight and its sign.

    Place 0 is the advantage of the blue side; champions follow in the given order."""
    place = F.create_map(*[F.lit(v) for i, c in enumerate(champion_ids, 1) for v in (c, i)])
    entries = F.transform("champions", lambda c: F.struct(
        place[c["champion_id"]].alias("place"), c["sign"].cast("int").alias("sign")))
    blue = F.array(F.struct(F.lit(0).alias("place"), F.lit(1).alias("sign")))
    return matches.select("blue_won", F.concat(blue, F.filter(
        entries, lambda e: e["sign"] != 0)).alias("entries"))


def _curvature_bound(matches: DataFrame, size: int) -> np.ndarray:
    """A quarter of the summed cross products of the entries, plus the penalty's 1."""
    pairs = F.flatten(F.transform("entries", lambda a: F.transform("entries", lambda b: F.struct(
        a["place"].alias("row"), b["place"].alias("column"),
        (a["sign"] * b["sign"]).alias("product")))))
    sums = (matches.select(F.explode(pairs).alias("p")).groupBy("p.row", "p.column")
            .agg(F.sum("p.product").alias("total")).collect())
    bound = np.eye(size)
    for s in sums:
        bound[s["row"], s["column"]] += s["total"] / 4
    return bound


def _surprise(weights: np.ndarray) -> Column:
    """The result of a match less the probability that the weights give it."""
    known = F.lit([float(w) for w in weights])
    score = F.aggregate("entries", F.lit(0.0),
                        lambda total, e: total + F.get(known, e["place"]) * e["sign"])
    return F.col("blue_won").cast("double") - 1 / (1 + F.exp(-score))


def _fit(matches: DataFrame, size: int) -> np.ndarray:
    bound = _curvature_bound(matches, size)
    weights = np.zeros(size)
    for _ in range(MAX_ROUNDS):
        sums = (matches.select(_surprise(weights).alias("surprise"), F.explode("entries").alias("e"))
                .groupBy("e.place").agg(F.sum(F.col("surprise") * F.col("e.sign")).alias("total"))
                .collect())
        gradient = -weights
        for s in sums:
            gradient[s["place"]] += s["total"]
        if np.linalg.norm(gradient) <= GRADIENT_TOLERANCE:
            return weights
        weights = weights + np.linalg.solve(bound, gradient)
    raise RuntimeError(f"the champion weights did not settle in {MAX_ROUNDS} rounds")


def champion_strength(players: DataFrame) -> DataFrame:
    """The factor by which each champion multiplies its team's odds of winning.

    ``players`` are the player rows of decided matches: match_id, team_id,
    champion_id and ``blue_won``, the same in all rows of a match. Rows without a
    champion, or of neither side, weigh nothing and are not counted. A champion
    on both sides of a match cancels out.

    Columns: champion_id, games (its player rows), odds_factor.
    """
    spark = players.sparkSession
    root = scratch_path(spark, "champion-strength")
    _sparse_matches(players).write.parquet(f"{root}/matches")
    matches = spark.read.parquet(f"{root}/matches")
    games = (matches.select(F.explode("champions").alias("c")).groupBy("c.champion_id")
             .agg(F.sum("c.games").alias("games")))
    counted = games.orderBy("champion_id").limit(MAX_CHAMPIONS + 1).collect()
    if len(counted) > MAX_CHAMPIONS:
        raise ValueError(f"more than {MAX_CHAMPIONS} different champion ids")
    schema = "champion_id int, games bigint, odds_factor double"
    if not counted:
        return spark.createDataFrame([], schema)
    _number_champions(matches, [c.champion_id for c in counted]).write.parquet(f"{root}/entries")
    weights = _fit(spark.read.parquet(f"{root}/entries"), len(counted) + 1)
    return spark.createDataFrame(
        [(c.champion_id, c.games, float(np.exp(w))) for c, w in zip(counted, weights[1:])], schema)
