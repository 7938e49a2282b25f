"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from arenaflow.session import scratch_path


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b")))))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    # The link to the smallest neighbour stays; the others lead from there to it.
    node = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    return links.join(least, "a").select(node.alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every linked node.

    ``links`` has the columns ``a`` and ``b``, in any order and with repeats. In
    each pass, nodes are linked to ever smaller ones until every component is a
    star around its smallest node; the number of passes grows with the logarithm
    of the longest chain. Each pass is written to the shared scratch folder as
    Parquet: a few links are then read by a few tasks, however many partitions
    the pass had, so the driver has fewer tasks to keep track of.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "components")
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct()
    state, number = None, 0
    while True:
        links.write.parquet(f"{path}/{number}")
        links = spark.read.parquet(f"{path}/{number}")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                    .first())
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))\
                .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))
                             .distinct())
        state, number = now, number + 1
        links = _hang_smaller(_hang_larger(links))
