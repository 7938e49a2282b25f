"""Spread rows over shards by a consistent-hash ring with bounded loads.

Every shard owns many points of a ring. A row belongs to the shard that owns
its key's point; where that shard is full, it goes on clockwise to the next
shard with room. All shards end up with equal numbers of rows, at most one
apart, while a change in the number of shards moves few rows. The rows
themselves are handled by DataFrame functions only.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window, functions as F

RING_POINTS = 1 << 14
VIRTUAL_NODES = 256


def ring_owners(n_shards: int) -> list[int]:
    """The shard that owns each point of the ring: that of the next virtual node clockwise."""
    nodes = sorted((zlib.crc32(f"shard {shard}, node {node}".encode()) * RING_POINTS >> 32, shard)
                   for shard in range(n_shards) for node in range(VIRTUAL_NODES))
    positions = [position for position, _ in nodes]
    return [nodes[bisect_left(positions, point) % len(nodes)][1] for point in range(RING_POINTS)]


def bounded_loads(counts: list[int], n_shards: int) -> list[tuple[int, int, int, int, int]]:
    """Which rows of each ring point go to which shard, from the rows' number per point.

    Gives ``(point, first, end, shard, slot)``: rows ``first`` to ``end - 1`` of
    the point fill the shard from ``slot`` on.
    """
    owners = ring_owners(n_shards)
    each, more = divmod(sum(counts), n_shards)
    room = [each + (shard < more) for shard in range(n_shards)]
    used = [0] * n_shards
    pieces = []
    for point, count in enumerate(counts):
        first, at = 0, point
        while first < count:
            shard = owners[at % RING_POINTS]
            taken = min(count - first, room[shard] - used[shard])
            if taken:
                pieces.append((point, first, first + taken, shard, used[shard]))
                used[shard] += taken
                first += taken
            at += 1
    return pieces


def assign_shards(rows: DataFrame, keys: list[str], n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless number in its shard, to every row.

    ``keys`` are the columns that place a row on the ring; nulls are a value like
    any other. Select the columns that are needed before the call, as all of
    them are shuffled. Repeated rows are counted before the shuffle and written
    out again after it, so that no number of copies lands in one task.

    Only the number of rows at each of the ``RING_POINTS`` points goes to the
    driver, which fills the shards; the table it sends back has at most a row
    for each point and one for each time a shard fills up.
    """
    spark = rows.sparkSession
    columns = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    distinct = rows.groupBy(*columns).agg(F.count("*").alias("_copies")).withColumn(
        "_point", F.pmod(F.xxhash64(*keys), F.lit(RING_POINTS)).cast("int"))
    counts = [0] * RING_POINTS
    for point in distinct.groupBy("_point").agg(F.sum("_copies").alias("n")).collect():
        counts[point["_point"]] = point["n"]
    pieces = spark.createDataFrame(
        bounded_loads(counts, n_shards),
        "_at int, _first long, _end long, shard int, _slot long")

    order = Window.partitionBy("_point").orderBy(F.xxhash64(*columns), *columns)
    placed = (distinct.withColumn("_rank", F.sum("_copies").over(order) - F.col("_copies"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
              .withColumn("_rank", F.col("_rank") + F.col("_copy")))
    here = ((F.col("_point") == F.col("_at")) & (F.col("_rank") >= F.col("_first"))
            & (F.col("_rank") < F.col("_end")))
    return (placed.join(F.broadcast(pieces), here)
            .select(*columns, "shard", (F.col("_slot") + F.col("_rank") - F.col("_first"))
                    .alias("slot")))
