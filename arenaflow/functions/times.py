"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds to an instant with the milliseconds dropped."""
    return F.timestamp_seconds(F.call_function("div", millis, F.lit(1000)))


def utc_date_of_epoch_millis(millis: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant, whatever the session zone."""
    seconds = F.call_function("div", millis, F.lit(1000))
    days = F.floor(seconds / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def parse_utc(text: str) -> datetime:
    """An ISO-8601 time such as ``2026-05-01T00:00:00Z`` as an aware UTC datetime."""
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def utc_instant(text: str) -> Column:
    """A literal instant given as ISO-8601 text, independent of the session zone."""
    value = parse_utc(text)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def iso_utc(value: datetime) -> str:
    """``2026-05-01T00:00:00+00:00`` style text of an instant."""
    return value.astimezone(timezone.utc).isoformat()
