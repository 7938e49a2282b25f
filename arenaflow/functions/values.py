"""Strict conversions of document text into typed values, and blank tests.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _integer(c: Column | str, kind: str) -> Column:
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike("^-?[0-9]+$"), text.try_cast(kind))


def as_long(c: Column | str) -> Column:
    """Integer text (quoted or not) to a long; any other text becomes NULL.

    Spaces around the digits or a plus sign make it other text."""
    return _integer(c, "long")


def as_int(c: Column | str) -> Column:
    """Integer text to an int; other text and values out of range become NULL."""
    return _integer(c, "int")


def as_bool(c: Column | str) -> Column:
    """Only the texts ``true`` and ``false`` are booleans; anything else is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == "true", F.lit(True)).when(col == "false", F.lit(False))


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other spaces stay."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col)


def is_blank(c: Column | str) -> Column:
    """True when a value is NULL or the empty string (no trimming here)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (col == "")


def present(c: Column | str) -> Column:
    """Non-NULL and non-empty; NULL-safe, so it is never NULL itself."""
    return ~is_blank(c)
