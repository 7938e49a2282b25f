"""Exact rounding of ratios, half away from zero.

Rounding a double quotient can land on the wrong side of a half (0.00015 is
stored as 0.000149999...), and a sum of doubles depends on the order in which
partitions are combined. These helpers keep numerator and denominator as
integers and round the rational value exactly, so the result is the same on
any partitioning and equals the decimal answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | int) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def rounded_units(numerator: Column | str, denominator: Column | str | int,
                  places: int) -> Column:
    """``numerator / denominator`` in units of ``10**-places``, rounded half away
    from zero, as a long. NULL when either side is NULL or the denominator is 0."""
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    scale = 10 ** places
    num = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    den = F.when(d != 0, F.abs(d) * F.lit(2))
    whole = F.call_function("div", num, den)
    return F.when((n < 0) != (d < 0), -whole).otherwise(whole)


def rounded_ratio(numerator: Column | str, denominator: Column | str | int,
                  places: int) -> Column:
    """``round(numerator / denominator, places)`` as a double, computed exactly."""
    return rounded_units(numerator, denominator, places).cast("double") / F.lit(
        float(10 ** places))


def hundredths(value: Column | str) -> Column:
    """A value already rounded to 2 places, as a whole number of hundredths."""
    return F.round(_col(value) * F.lit(100.0)).cast("long")


def mean_of_hundredths(sum_hundredths: Column | str, count: Column | str,
                       places: int = 2) -> Column:
    """Mean of values given as a sum of hundredths and a count, rounded to
    ``places`` decimals; NULL when the count is 0."""
    return rounded_ratio(sum_hundredths, _col(count).cast("long") * F.lit(100), places)
