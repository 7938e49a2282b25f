"""Where each match id was lost on its way from the match lists to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.values import present
from arenaflow.operators.cleaning import silver_matches
from arenaflow.sources.payloads import match_documents

# From first to last; a match id has the furthest stage that any of its bodies reached.
STAGES = ["not_landed", "unreadable", "blank_match_id", "bad_duration", "incomplete_roster",
          "silver"]


def _stage(name: str):
    return F.lit(STAGES.index(name))


def reconcile_matches(match_refs: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per match id ever listed or landed, with its landings and status.

    Bodies and references are combined per match id before and after the join
    with the silver ids, so an id landed or listed very often stays one row."""
    reached = (F.when(~F.col("parsed"), _stage("unreadable"))
               .when(~present("doc_id"), _stage("blank_match_id"))
               .when(~F.coalesce(F.col("game_duration") > 0, F.lit(False)),
                     _stage("bad_duration"))
               .otherwise(_stage("incomplete_roster")))
    # A body without an id of its own goes by the id it landed under, which spreads such rows.
    bodies = (match_documents(payloads, keep=["match_id"])
              .select("match_id", reached.alias("reached"),
                      F.when(present("doc_id"), F.col("doc_id")).otherwise(F.col("match_id"))
                      .alias("silver_id"))
              .groupBy("match_id", "silver_id", "reached")
              .agg(F.count(F.lit(1)).alias("landings")))
    accepted = silver_matches(payloads).select(F.col("match_id").alias("silver_id"),
                                               F.lit(True).alias("accepted"))
    is_silver = F.col("accepted") & (F.col("reached") == _stage("incomplete_roster"))
    landed = bodies.join(accepted, "silver_id", "left").select(
        "match_id", F.lit(False).alias("listed"), "landings",
        F.when(is_silver, _stage("silver")).otherwise(F.col("reached")).alias("reached"))
    listed = match_refs.select("match_id").distinct().select(
        "match_id", F.lit(True).alias("listed"), F.lit(0).cast("long").alias("landings"),
        _stage("not_landed").alias("reached"))
    return (landed.unionByName(listed).groupBy("match_id")
            .agg(F.max("listed").alias("listed"), F.sum("landings").alias("landings"),
                 F.max("reached").alias("_reached"))
            .withColumn("status", F.array(*map(F.lit, STAGES))[F.col("_reached")])
            .drop("_reached"))
