"""The bronze-to-silver job: build, guard, write and report.

The bodies are parsed once and the parsed documents persisted; the raw
counters, the quarantine of rejected entries and the match stream (see
``operators.cleaning``) all read them. The stream is persisted too, so the
two table writes and the silver counters share one shuffle.

Both tables are written before either is published. In mode ``error`` both
destinations are checked first and a failed second write removes the first
table this run wrote. In mode ``overwrite`` both tables are first written to
staging folders of this run; only when both succeeded are the destinations
replaced, each with a static overwrite, so no stale date survives.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.operators import cleaning, quality, reports
from arenaflow.schemas import MATCH_COLUMNS, PARTICIPANT_COLUMNS
from arenaflow.sinks.parquet import DestinationExists, write_partitioned_parquet
from arenaflow.sources.partitioned import fs_exists
from arenaflow.sources.payloads import match_documents

COUNTER_COLUMNS = ["raw_matches", "raw_participants", "rejected_participants",
                   "rejected_matches", "silver_matches", "silver_participants"]


@dataclass
class SilverRun:
    """The six counters of a run."""

    raw_matches: int
    raw_participants: int
    rejected_participants: int
    rejected_matches: int
    silver_matches: int
    silver_participants: int

    def as_row(self) -> tuple:
        return tuple(getattr(self, c) for c in COUNTER_COLUMNS)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging or a half-published table)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def stream_counters(stream: DataFrame) -> tuple[int, int, int, int]:
    """(candidate players, candidate matches, silver matches, silver players) in
    one aggregation over the persisted stream."""
    row = stream.agg(
        F.count_if("is_player").alias("cand_players"),
        F.count_if(F.col("is_match_row") & F.col("match").isNotNull()).alias("cand_matches"),
        F.count_if(F.col("is_match_row") & F.col("match").isNotNull() & F.col("kept"))
        .alias("silver_matches"),
        F.count_if(F.col("is_player") & F.col("kept")).alias("silver_players"),
    ).first()
    return (int(row.cand_players), int(row.cand_matches), int(row.silver_matches),
            int(row.silver_players))


def bronze_to_silver(spark: SparkSession, payloads: DataFrame, matches_path: str,
                     participants_path: str, mode: str = "error",
                     quarantine_path: str | None = None) -> SilverRun:
    """Build both silver tables from landed payload rows, write them partitioned
    by game_date and return the six counters.

    Raises before writing anything when no match survives or, in mode
    ``error``, when either destination exists.
    """
    if mode not in ("error", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "error":
        for path in (matches_path, participants_path):
            if fs_exists(spark, path):
                raise DestinationExists(f"destination already exists: {path}")
    parsed = match_documents(payloads, keep=["match_id", "run_id"]).persist(
        StorageLevel.MEMORY_AND_DISK)
    stream = cleaning.decide(cleaning.silver_documents_of_parsed(parsed)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        raw = parsed.agg(F.count(F.lit(1)).alias("n"),
                         F.coalesce(F.sum("participant_entries"), F.lit(0)).alias("e")).first()
        raw_matches, raw_players = int(raw.n), int(raw.e)
        cand_players, cand_matches, n_matches, n_players = stream_counters(stream)
        matches = cleaning.matches_of(stream)
        participants = cleaning.participants_of(stream)
        if n_matches == 0:
            raise quality.DataTestFailure(
                "no silver match survived validation; nothing is written")
        if mode == "error":
            write_partitioned_parquet(matches, matches_path, "error")
            try:
                write_partitioned_parquet(participants, participants_path, "error")
            except Exception:
                _remove_own(spark, matches_path)
                raise
        else:
            tag = uuid.uuid4().hex
            staged = {matches_path: f"{matches_path.rstrip('/')}.staging-{tag}",
                      participants_path: f"{participants_path.rstrip('/')}.staging-{tag}"}
            try:
                write_partitioned_parquet(matches, staged[matches_path], "error")
                write_partitioned_parquet(participants, staged[participants_path], "error")
                for dest, columns in ((matches_path, MATCH_COLUMNS),
                                      (participants_path, PARTICIPANT_COLUMNS)):
                    copy = spark.read.parquet(staged[dest]).select(*columns)
                    write_partitioned_parquet(copy, dest, "overwrite")
            finally:
                for path in staged.values():
                    if fs_exists(spark, path):
                        _remove_own(spark, path)
        if quarantine_path:
            reports.rejected_of_parsed(parsed).write.mode("overwrite").parquet(quarantine_path)
        return SilverRun(raw_matches=raw_matches, raw_participants=raw_players,
                         rejected_participants=raw_players - cand_players,
                         rejected_matches=cand_matches - n_matches,
                         silver_matches=n_matches, silver_participants=n_players)
    finally:
        stream.unpersist()
        parsed.unpersist()


def counters_frame(spark: SparkSession, run: SilverRun) -> DataFrame:
    """The counters as a one-row DataFrame."""
    return spark.createDataFrame([run.as_row()], ", ".join(f"{c} bigint" for c in COUNTER_COLUMNS))
