"""Ordering of game version strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_sort_key(version: Column) -> Column:
    """Dot-separated parts as an array of longs, so ``16.10.1`` sorts after
    ``16.9.3`` and ``15.14.700.9503`` before ``15.14.701.1``. Arrays compare
    element by element, a shorter prefix first."""
    return F.transform(F.split(version, r"\."), lambda part: part.try_cast("long"))
