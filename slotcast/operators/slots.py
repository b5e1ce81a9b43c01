"""Aggregate statuses to one state per line and slot, keeping the most severe status."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from slotcast import defaults
from slotcast.functions.clock import HOUR, to_micros, shift_timestamp, to_utc_date
from slotcast.functions.levels import disrupted
from slotcast.functions.slot_sets import SlotSet, locate_slot, count_slots
from slotcast.operators.timelines import (
    BLOCK_KEY,
    CURRENT_MASKS,
    PartitionStrategy,
    as_they_are,
    by_line,
    previously_polled_slots,
    mask_union_aggregates,
    explode_slots,
)
from slotcast.sources import schemas

SLOT_KEY = ["line_id", "time_bucket"]

# Line attributes reported with each status. They can change between polls.
LINE_ATTRIBUTES = ("line_name", "mode")

_ACTIVITY_COLUMNS = ("delay_level", "has_planned_work", "last_polled")


def build_slot_levels(
    timeline: DataFrame,
    arrange: PartitionStrategy = by_line,
    slot: timedelta = defaults.SLOT_DURATION,
) -> DataFrame:
    """Return the worst ``delay_level`` per polled line and slot, or null if no status has a level."""
    slots = explode_slots(arrange(timeline), CURRENT_MASKS.polled, slot)
    return slots.select(*SLOT_KEY, CURRENT_MASKS.level().alias("delay_level"))


def build_slot_states(
    timeline: DataFrame, slot: timedelta = defaults.SLOT_DURATION
) -> DataFrame:
    """Return the name, mode, worst level and planned work flag per line and slot.

    Takes a timeline grouped by line attributes. A line renamed within a slot still produces one
    row, with the name that sorts last.
    """
    return explode_states(resolve_line_attributes(timeline), slot).select(
        schemas.names(schemas.SLOT_STATES)
    )


def resolve_line_attributes(timeline: DataFrame) -> DataFrame:
    """Reduce a timeline grouped by line attributes to one row per line and block.

    Each attribute becomes an array of candidates: a value and the slots in which it is the maximum.
    The slot sets are disjoint, so an array has at most 48 elements, and nearly always one.
    """
    return (
        by_line(timeline)
        .withColumns(
            {
                attribute: _attribute_candidate(attribute)
                for attribute in LINE_ATTRIBUTES
            }
        )
        .groupBy(BLOCK_KEY)
        .agg(
            *mask_union_aggregates(),
            *[
                collect_list(attribute).alias(attribute)
                for attribute in LINE_ATTRIBUTES
            ],
        )
    )


def explode_states(
    blocks: DataFrame, slot: timedelta = defaults.SLOT_DURATION
) -> DataFrame:
    """Explode the output of ``resolve_line_attributes`` to one row per polled slot, with its state."""
    candidates = blocks.withColumn("name_claim", explode("line_name")).withColumn(
        "mode_claim", explode("mode")
    )
    common_slots = SlotSet("name_claim.slots") & SlotSet("mode_claim.slots")
    states = explode_slots(candidates, common_slots, slot).withColumns(
        {
            "line_name": col("name_claim.value"),
            "mode": col("mode_claim.value"),
            "delay_level": CURRENT_MASKS.level(),
            "has_planned_work": CURRENT_MASKS.planned.holds().cast("int"),
        }
    )
    return states.withColumn("is_disrupted", disrupted("delay_level"))


def aggregate_slot_activity(
    statuses: DataFrame, arrange: PartitionStrategy = as_they_are
) -> DataFrame:
    """Aggregate timestamped statuses to worst level, planned work and last poll time per line and slot."""
    activity_columns = {
        "has_planned_work": col("is_planned").cast("int"),
        "last_polled": col("ingested_at"),
    }
    return combine_activity(statuses.withColumns(activity_columns), arrange=arrange)


def combine_activity(
    *parts: DataFrame, arrange: PartitionStrategy = as_they_are
) -> DataFrame:
    """Merge ``aggregate_slot_activity`` results. All aggregates are maxima, so order is irrelevant.

    A slot's key is larger than its values, so slots are pivoted to one row per line and ``hour``
    for aggregation and for ``arrange``, then unpivoted to one row per slot at the end.
    """
    slot_offsets = range(count_slots(HOUR))
    row_offset = coalesce(
        locate_slot("time_bucket")["place"] % len(slot_offsets), lit(0)
    )
    hour = timestamp_micros(
        unix_micros("time_bucket") - col("place") * to_micros(defaults.SLOT_DURATION)
    )
    maxima = [
        F.max(when(col("place") == offset, col(name))).alias(f"{name}_{offset}")
        for name in _ACTIVITY_COLUMNS
        for offset in slot_offsets
    ]
    combined = reduce(DataFrame.unionByName, parts).withColumn(
        "place", row_offset.cast("bigint")
    )
    hourly = combined.groupBy("line_id", hour.alias("hour")).agg(*maxima)

    stack_args = []
    for offset in slot_offsets:
        stack_args += [
            shift_timestamp("hour", offset * defaults.SLOT_DURATION),
            *(f"{n}_{offset}" for n in _ACTIVITY_COLUMNS),
        ]
    return (
        arrange(hourly)
        .select(
            "line_id",
            stack(lit(len(slot_offsets)), *stack_args).alias(
                "time_bucket", *_ACTIVITY_COLUMNS
            ),
        )
        .dropna(how="all", subset=_ACTIVITY_COLUMNS)
        .withColumn("is_disrupted", disrupted("delay_level"))
        .select(schemas.names(schemas.SLOT_ACTIVITY))
    )


def hours_by_day(hours: DataFrame) -> DataFrame:
    """Rebalance hourly rows by day for writing: one task for a small day, many for a large one."""
    return hours.withColumn("day", to_utc_date("hour")).hint("rebalance", "day")


def line_slot_window() -> WindowSpec:
    """Return a window over a line's slots in time order: at most 96 rows a day at any poll rate."""
    return Window.partitionBy("line_id").orderBy("time_bucket")


def _attribute_candidate(attribute: str) -> Column:
    slots = CURRENT_MASKS.polled - previously_polled_slots(f"{attribute} DESC")
    candidate = struct(col(attribute).alias("value"), slots.column().alias("slots"))
    return when(slots.any(), candidate)
