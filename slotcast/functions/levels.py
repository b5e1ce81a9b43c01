"""Delay levels, risk bands and their display labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnan,
    lit,
    try_element_at,
    when,
)

from slotcast import defaults

# Feed severity codes for each delay level. Other codes (works, notices) map to null.
SEVERITIES_BY_LEVEL = (
    (10, 18),  # 0: normal
    (7, 9, 14, 17),  # 1: minor
    (6,),  # 2: severe
    (2, 3, 16),  # 3: suspended
)
LEVELS = range(len(SEVERITIES_BY_LEVEL))

# Disruption category that the feeds use for planned work.
PLANNED_CATEGORY = "PlannedWork"

# User-facing labels for delay levels and risk bands.
LEVEL_DESCRIPTIONS = {
    0: "Good service",
    1: "Minor disruption",
    2: "Severe delays",
    3: "Suspended",
}
NO_LEVEL_DESCRIPTION = "Planned works or notice"
BAND_DESCRIPTIONS = {
    "clear": "Looks clear",
    "watch": "Worth watching",
    "likely": "Likely disrupted",
}


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), key)


@dataclass(frozen=True)
class LabelRule:
    """Maps a status to its delay level. With ``ignore_planned``, planned work maps to null."""

    severities_by_level: Sequence[Sequence[int]] = SEVERITIES_BY_LEVEL
    ignore_planned: bool = False

    def level(self, severity: Column, is_planned: Column) -> Column:
        """Return the delay level of a status, or null if it has none."""
        levels = enumerate(self.severities_by_level)
        level = lookup(
            severity, {code: level for level, codes in levels for code in codes}
        )
        return when(~is_planned, level) if self.ignore_planned else level


STANDARD_RULE = LabelRule()


def disrupted(level_col: str) -> Column:
    """Return 1 for level 1 or higher, 0 for level 0, and null for an unknown level."""
    return (col(level_col) > 0).cast("int")


def nan_to_null(level_col: str) -> Column:
    """Replace NaN with null, since some scorers write NaN for an unknown level."""
    return when(~isnan(level_col), col(level_col))


def is_known_disrupted(level_col: str) -> Column:
    """Return whether the level is known and at least 1. This is also the persistence forecast."""
    return coalesce(nan_to_null(level_col) >= 1, lit(False))


def predict_label(
    probability_col: str, threshold: float = defaults.LIKELY_THRESHOLD
) -> Column:
    """Return 1 if the probability is at least ``threshold`` and 0 if it is below."""
    return (col(probability_col) >= threshold).cast("int")


def band(
    probability: Column,
    likely_threshold: float = defaults.LIKELY_THRESHOLD,
    watch_threshold: float = defaults.WATCH_THRESHOLD,
) -> Column:
    """Map a probability to a risk band: ``clear``, ``watch`` or ``likely``."""
    return (
        when(probability < watch_threshold, "clear")
        .when(probability < likely_threshold, "watch")
        .when(probability >= likely_threshold, "likely")
    )
