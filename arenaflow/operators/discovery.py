"""Snowball discovery: from a few players to everybody they can be linked to by matches.

Players and matches form a graph. A match list leads from a player to matches,
and a match leads to the players in it. The search follows both from the seeds,
one hop at a time: each hop joins only the players found last with the match
lists, and their matches with the rosters.

Scale notes. The two link tables are written once, as narrow rows, and every hop
reads them. What a hop finds is written as one partition of the result, so a
lost executor repeats one hop at most and plans don't grow with the number of
hops. Matches that were followed need no mark: when one comes up again, its
players are all known, so it adds nobody.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.values import is_blank
from arenaflow.session import scratch_path

HOT_SHARE = 1000
"""A player is hot with more than this fraction (one in 1000) of all links; there
can't be more hot players than that."""
HOT_PARTS = 64
"""Into how many parts the match list of a hot player is divided for joins."""


def hot_players(links: DataFrame) -> DataFrame:
    """The players with more than one in ``HOT_SHARE`` of all links, so at most so many."""
    per_player = links.groupBy("puuid").agg(F.count(F.lit(1)).alias("links"))
    total = links.count()
    return per_player.filter(F.col("links") * HOT_SHARE > total).select(
        "puuid", F.lit(True).alias("hot"))


def snowball_players(seeds: DataFrame, refs: DataFrame, seats: DataFrame,
                     queue: int | None = 420) -> DataFrame:
    """Every player whom a chain of matches links to a seed.

    ``seeds`` has a puuid column, ``refs`` are match lists (puuid, match_id,
    queue_id), ``seats`` name the players of each match (match_id, puuid). Only
    listed matches of ``queue`` are followed, or all if it is None. Blank seeds
    are left out; repeated rows change nothing.

    Columns: puuid, ``hop`` (the fewest matches from any seed, 0 for seeds) and
    ``list_fetched`` (whether ``refs`` hold a row of the player, of any queue).
    """
    spark = seeds.sparkSession
    root = scratch_path(spark, "snowball")
    followed = refs if queue is None else refs.filter(F.col("queue_id") == queue)
    followed.select("puuid", "match_id").distinct().write.parquet(f"{root}/lists")
    hot = F.broadcast(hot_players(spark.read.parquet(f"{root}/lists")))

    def with_hot(players: DataFrame) -> DataFrame:
        return players.join(hot, "puuid", "left")

    part = F.when(F.col("hot"), F.pmod(F.xxhash64("match_id"), F.lit(HOT_PARTS))) \
        .otherwise(0).cast("int")
    with_hot(spark.read.parquet(f"{root}/lists")).select("puuid", part.alias("part"), "match_id") \
        .write.parquet(f"{root}/lists_in_parts")
    seats.select("match_id", "puuid").distinct().write.parquet(f"{root}/seats")
    lists = spark.read.parquet(f"{root}/lists_in_parts")
    seats = spark.read.parquet(f"{root}/seats")

    found = f"{root}/players"
    parts = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))) \
        .otherwise(F.array(F.lit(0)))
    newest = seeds.filter(~is_blank("puuid")).select("puuid").distinct()
    hop = 0
    while True:
        newest.write.parquet(f"{found}/hop={hop}")
        newest = spark.read.parquet(f"{found}/hop={hop}")
        if newest.isEmpty():
            break
        sources = with_hot(newest).select("puuid", F.explode(parts).alias("part"))
        matches = lists.join(sources, ["puuid", "part"], "left_semi").select("match_id").distinct()
        met = seats.join(matches, "match_id", "left_semi").select("puuid").distinct()
        newest = met.join(spark.read.parquet(found).select("puuid"), "puuid", "left_anti")
        hop += 1

    fetched = refs.select("puuid").distinct().withColumn("list_fetched", F.lit(True))
    reached = spark.read.schema("puuid string, hop int").parquet(found)
    return reached.join(fetched, "puuid", "left").select(
        "puuid", "hop", F.coalesce("list_fetched", F.lit(False)).alias("list_fetched"))
