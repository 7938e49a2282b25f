"""Report jobs over the raw tables: bronze health, keys, accounts and ladder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenaflow.operators import cleaning, fields, reports
from arenaflow.session import scratch_path
from arenaflow.sources import tables


def _quarantined(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder of their own and read them back."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def landing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permanent, per-run and manifest keys of every landed row."""
    return reports.landing_keys(
        tables.payloads(spark, tables_dir, ["match_id", "run_id", "ingest_date"]))


def malformed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bodies that are not a valid JSON match document, as set aside in a
    quarantine folder for refetching."""
    found = reports.malformed_payloads(tables.payloads(spark, tables_dir))
    return _quarantined(found, "malformed")


def duplicate_documents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match ids landed more than once, with copies, runs and distinct bodies."""
    return reports.duplicate_documents_report(tables.payloads(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted matches whose first payload landed over three days after the game."""
    payloads = tables.payloads(spark, tables_dir)
    matches = cleaning.matches_of(cleaning.match_stream(payloads))
    return reports.late_arrivals(matches, payloads.select("match_id", "landed_at"))


def quarantine_rejected_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player entries failing the row checks, with the first reason, as set aside in
    a quarantine folder."""
    found = reports.rejected_participants(tables.payloads(spark, tables_dir))
    return _quarantined(found, "rejected-participants")


def account_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account id: current name and tag and how many spellings it had."""
    return reports.account_name_history(tables.accounts(spark, tables_dir))


def ladder_division_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and health of each ladder list."""
    return reports.ladder_division_summary(tables.ladder(spark, tables_dir))


def document_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the landed documents hold, with which JSON types and since when."""
    return fields.document_field_profile(
        tables.payloads(spark, tables_dir, ["landed_at", "payload"]))
