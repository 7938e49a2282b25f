"""Structured Streaming jobs over arriving payloads and match lists.

Every stream writes through ``foreachBatch`` into tables on shared storage,
and every micro-batch is idempotent, so a batch replayed after a failure (the
checkpoint commits a batch only after its sink returned) changes nothing:

* landing is a create-only merge (an id already stored is skipped);
* silver and gold are refreshed with the batch merge of ``plans.refresh``,
  which recomputes touched matches from all of their stored copies;
* folds (first and last sightings, discovery) write the batch's partial
  aggregates to a folder named by the batch id, overwritten on replay; the
  current result is the merge of all partials. No unbounded state store is
  kept, and late or out-of-order rows are still counted.

Nothing is dropped as too late: a copy landing weeks after its game updates
the dates it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from arenaflow.operators import ingest
from arenaflow.plans import refresh
from arenaflow.sinks import landing

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

REF_SCHEMA = T.StructType([
    T.StructField("puuid", T.StringType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("queue_id", T.IntegerType()),
    T.StructField("game_creation", T.LongType()),
    T.StructField("list_rank", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int = 1) -> DataFrame:
    """A Parquet folder (or glob) read as a stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    return (stream.writeStream.queryName(name).foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def land_payloads(stream: DataFrame, store_path: str, checkpoint: str) -> StreamingQuery:
    """Land arriving payloads into the create-only store; the first arrival of an
    id wins and later copies are ignored."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        landing.land_create_only(batch.sparkSession, batch, store_path)
    return _run(stream, handle, checkpoint, "land_payloads")


def bronze_to_silver(stream: DataFrame, tables: refresh.TableSet,
                     checkpoint: str) -> StreamingQuery:
    """Keep silver and gold current as payloads arrive: each batch upserts the
    matches it touches, retracting players of matches that stop passing the
    gate, and rewrites only the dates that change."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        if not refresh.is_built(spark, tables):  # also after a stop during the first build
            refresh.full_refresh(spark, batch, tables)
        else:
            refresh.merge_landed(spark, batch, tables)
    return _run(stream, handle, checkpoint, "bronze_to_silver")


def _write_partials(partials: DataFrame, root: str, batch_id: int) -> None:
    partials.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def fold_match_refs(stream: DataFrame, partials_root: str, checkpoint: str) -> StreamingQuery:
    """Fold match-list responses into per-(puuid, match_id) partial sightings."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_partials(batch.groupBy("puuid", "match_id").agg(
            F.max("queue_id").alias("queue_id"),
            F.max("game_creation").alias("game_creation"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.count(F.lit(1)).alias("fetches")), partials_root, batch_id)
    return _run(stream, handle, checkpoint, "fold_match_refs")


def distinct_match_refs(spark: SparkSession, partials_root: str) -> DataFrame:
    """The current fold: one row per (puuid, match_id) with first and last
    sighting, fetch count, the non-NULL queue id if any and the game creation."""
    parts = spark.read.parquet(partials_root)
    return parts.groupBy("puuid", "match_id").agg(
        F.max("queue_id").alias("queue_id"),
        F.max("game_creation").alias("game_creation"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.sum("fetches").cast("long").alias("fetches"))


def discover_and_land(stream: DataFrame, payloads: DataFrame, partials_root: str,
                      store_path: str, checkpoint: str) -> StreamingQuery:
    """As match lists arrive, record each id's first sighting and land every
    newly seen id once, with the body of its earliest landed payload row.

    Ids and times decide which landings are stored; only then are bodies read, once
    per batch. A batch fails when a new id has no payload row."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = batch.groupBy("match_id").agg(
            F.min(F.struct("fetched_at", "puuid")).alias("first"))
        _write_partials(seen, partials_root, batch_id)
        ids = seen.select("match_id")
        stored = landing.read_store(spark, store_path)
        if stored is not None:
            ids = ids.join(stored.select("match_id"), "match_id", "left_anti")
        landings = ingest.rows_of_ids(payloads.select("match_id", "run_id", "landed_at"), ids)
        found = landings.select("match_id").distinct().withColumn("found", F.lit(True))
        ingest.require_payloads(ids.join(found, "match_id", "left")
                                .withColumn("found", F.coalesce("found", F.lit(False))))
        landing.land_create_only(spark, landings, store_path, bodies=payloads)
    return _run(stream, handle, checkpoint, "discover_and_land")


def discoveries(spark: SparkSession, partials_root: str, store_path: str) -> DataFrame:
    """Per discovered id: when and by whom it was first seen, and when its landed
    payload row had landed."""
    parts = spark.read.parquet(partials_root)
    first = parts.groupBy("match_id").agg(F.min("first").alias("first"))
    store = spark.read.parquet(store_path).select(
        "match_id", F.col("landed_at").alias("payload_landed_at"))
    return first.join(store, "match_id", "left").select(
        "match_id", F.col("first.fetched_at").alias("discovered_at"),
        F.col("first.puuid").alias("discovered_by"), "payload_landed_at")
