"""Ingestion of many regions at once: one store, one manifest per run and platform.

A regional run fetches the matches of several platforms. All landed rows are
merged in one distributed step into the create-only store, which keeps a folder
per platform. The manifests then follow from what the store holds: a run
uploaded a match if the stored body is its own. They can therefore be written
again after a stop between the two steps and come out the same.

Manifests are create-only too. They lie apart from the bodies, one JSON record
per run, routing and platform, in folders named by routing and platform: their
number stays the same however many runs there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.sinks import landing
from arenaflow.sources.partitioned import has_data_files

MANIFEST_KEYS = ["run_id", "routing", "platform"]
MANIFEST_FOLDERS = ["routing", "platform"]
MANIFEST_SCHEMA = ("run_id string, routing string, platform string, unique_match_count bigint, "
                   "uploaded_new bigint, skipped_existing bigint")


@dataclass
class RegionalResult:
    """What one ingestion stored and which manifests it wrote or found written."""

    matches: landing.LandingResult
    manifests_written: int
    manifests_refused: int


def regional_manifests(rows: DataFrame, store: DataFrame) -> DataFrame:
    """What each run contributed per platform to ``store`` (match_id, run_id, platform).

    A match fetched several times by one run counts once."""
    fetched = rows.select("match_id", *MANIFEST_KEYS).distinct()
    own = store.select("match_id", "run_id", "platform").withColumn("stored", F.lit(1))
    return (fetched.join(own, ["match_id", "run_id", "platform"], "left")
            .groupBy(*MANIFEST_KEYS)
            .agg(F.count(F.lit(1)).alias("unique_match_count"),
                 F.count("stored").alias("uploaded_new"))
            .withColumn("skipped_existing", F.col("unique_match_count") - F.col("uploaded_new")))


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """All manifests under ``root``; none if nothing was written yet."""
    if not has_data_files(spark, root):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    columns = [f.split()[0] for f in MANIFEST_SCHEMA.split(", ")]
    return spark.read.schema(MANIFEST_SCHEMA).json(root).select(*columns)


def write_manifests(manifests: DataFrame, root: str) -> tuple[int, int]:
    """Write each manifest once; those of keys that have one are refused and stay as they are.

    Returns how many were written and how many refused."""
    spark = manifests.sparkSession
    existing = read_manifests(spark, root).select(*MANIFEST_KEYS, F.lit(True).alias("exists"))
    checked = manifests.join(existing, MANIFEST_KEYS, "left").checkpoint(eager=True)
    new = checked.filter(F.col("exists").isNull()).drop("exists")
    total, written = checked.count(), new.count()
    if written:
        (new.hint("rebalance", *MANIFEST_FOLDERS)
         .write.mode("append").partitionBy(*MANIFEST_FOLDERS).json(root))
    return written, total - written


def ingest_regions(spark: SparkSession, rows: DataFrame, store_path: str,
                   manifest_root: str) -> RegionalResult:
    """Store each match of ``rows`` once under its platform and write the runs' manifests.

    ``rows`` are landed bodies with match_id, payload, run_id, landed_at, routing
    and platform. The earliest landing of a match is stored, unchanged even if
    its body is invalid; later ones, and matches stored before, are skipped.
    Ingesting the same rows again stores nothing and changes no manifest."""
    result = landing.land_create_only(spark, rows, store_path, partition_by="platform")
    if not result.inserted + result.skipped:
        return RegionalResult(result, 0, 0)
    store = spark.read.parquet(store_path)
    return RegionalResult(result, *write_manifests(regional_manifests(rows, store), manifest_root))
