"""Storage keys of landed payloads and run identifiers."""

from __future__ import annotations

import secrets
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Object-name layouts of the match store, the per-run store and the run manifests.
CANONICAL_PREFIX = "matches/match_id="
RUN_PREFIX = "match-details/ingest_date="
MANIFEST_PREFIX = "ingestion-runs/ingest_date="


def canonical_key(match_id: Column) -> Column:
    """``matches/match_id=<id>.json``: the one permanent location of a match."""
    return F.concat(F.lit(CANONICAL_PREFIX), match_id, F.lit(".json"))


def run_key(ingest_date: Column, run_id: Column, match_id: Column) -> Column:
    """``match-details/ingest_date=<d>/run_id=<r>/match_id=<id>.json``."""
    return F.concat(F.lit(RUN_PREFIX), F.date_format(ingest_date, "yyyy-MM-dd"),
                    F.lit("/run_id="), run_id, F.lit("/match_id="), match_id,
                    F.lit(".json"))


def manifest_key(ingest_date: Column, run_id: Column) -> Column:
    """``ingestion-runs/ingest_date=<d>/run_id=<r>.json``."""
    return F.concat(F.lit(MANIFEST_PREFIX), F.date_format(ingest_date, "yyyy-MM-dd"),
                    F.lit("/run_id="), run_id, F.lit(".json"))


def new_run_id(clock: datetime | None = None, suffix: str | None = None) -> str:
    """``yyyyMMddTHHmmssZ-<8 hex>``; clock and suffix are arguments for repeatable runs."""
    now = (clock or datetime.now(timezone.utc)).astimezone(timezone.utc)
    tail = suffix if suffix is not None else secrets.token_hex(4)
    return now.strftime("%Y%m%dT%H%M%SZ") + "-" + tail
