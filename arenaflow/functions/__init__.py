"""Scalar column functions: strict conversions, exact rounding, derived stats,
time conversions, storage keys and version ordering."""

from arenaflow.functions.ratios import hundredths, mean_of_hundredths, rounded_ratio, rounded_units
from arenaflow.functions.stats import creep_score, damage_per_minute, kda
from arenaflow.functions.values import as_bool, as_int, as_long, is_blank, present, trim_spaces

__all__ = [
    "as_bool", "as_int", "as_long", "creep_score", "damage_per_minute", "hundredths",
    "is_blank", "kda", "mean_of_hundredths", "present", "rounded_ratio", "rounded_units",
    "trim_spaces",
]
