"""Build the feature table: state, history, local time, weather and target per line and slot.

A single window over each line's blocks adds the lag and lead columns. History and target are then
computed row by row, so slots are never shuffled, sorted or self-joined.
Column names keep their ``2h`` and ``1h`` suffixes regardless of the look-back and horizon.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, isnull, lag, lead, when

from slotcast import defaults
from slotcast.functions.clock import local_day, local_hour, shift_timestamp
from slotcast.functions.slot_sets import SLOTS_PER_BLOCK, SlotSet, count_slots
from slotcast.operators.slots import SLOT_KEY, resolve_line_attributes, explode_states
from slotcast.operators.timelines import (
    CURRENT_MASKS,
    PartitionStrategy,
    StatusMasks,
    line_block_window,
    as_they_are,
    by_line,
    explode_slots,
)
from slotcast.operators.weather import align_weather_exact, with_weather
from slotcast.sources import schemas

# Days of the week are numbered from Sunday = 1. Peak hours are in local time, on weekdays only.
WEEKEND_DAYS = (1, 7)
PEAK_HOURS = (7, 8, 9, 16, 17, 18, 19)


def line_features(
    timeline: DataFrame,
    weather_readings: DataFrame,
    arrange: PartitionStrategy = as_they_are,
    look_back: timedelta = defaults.LOOKBACK_WINDOW,
    horizon: timedelta = defaults.HORIZON,
    zone: str = defaults.TIME_ZONE,
    slot: timedelta = defaults.SLOT_DURATION,
) -> DataFrame:
    """Build one feature row per slot from a timeline grouped by line attributes.

    Rows without a target yet are kept for scoring. ``look_back`` must be shorter than one block.
    """
    blocks = resolve_line_attributes(timeline).withColumns(
        _lag_block_columns() | _lead_block_columns(horizon, slot)
    )
    weather = align_weather_exact(weather_readings, slot)
    slots = explode_states(arrange(blocks), slot).withColumns(
        _history_columns(look_back, slot) | _target_columns()
    )
    return with_weather(with_calendar_features(slots, zone), weather).select(
        schemas.names(schemas.FEATURES)
    )


def build_slot_targets(
    timeline: DataFrame,
    arrange: PartitionStrategy = as_they_are,
    horizon: timedelta = defaults.HORIZON,
    slot: timedelta = defaults.SLOT_DURATION,
) -> DataFrame:
    """Return each slot's level, with its line's level and disruption flag exactly ``horizon`` later."""
    target_columns = _target_columns()
    blocks = by_line(timeline).withColumns(_lead_block_columns(horizon, slot))
    slots = explode_slots(arrange(blocks), CURRENT_MASKS.polled, slot).withColumns(
        target_columns
    )
    return slots.select(
        *SLOT_KEY, CURRENT_MASKS.level().alias("delay_level"), *target_columns
    )


def get_latest_slot_history(
    timeline: DataFrame,
    look_back: timedelta = defaults.LOOKBACK_WINDOW,
    slot: timedelta = defaults.SLOT_DURATION,
) -> DataFrame:
    """Return the latest slot for each line, with its delay level and history features."""
    history_columns = _history_columns(look_back, slot)
    blocks = timeline.withColumns(
        _lag_block_columns() | {"next_block": lead("block").over(line_block_window())}
    )
    slots = explode_slots(
        blocks.filter(isnull("next_block")), CURRENT_MASKS.polled, slot
    )
    latest_slots = slots.filter(
        ~(CURRENT_MASKS.polled - SlotSet.first("place + 1")).any()
    )
    return latest_slots.withColumns(history_columns).select(
        *SLOT_KEY, CURRENT_MASKS.level().alias("delay_level"), *history_columns
    )


def with_calendar_features(
    slots: DataFrame, zone: str = defaults.TIME_ZONE
) -> DataFrame:
    """Add the local hour and weekday of each slot, with flags for weekends and peak hours."""
    local_time_columns = {
        "hour_local": local_hour("time_bucket", zone),
        "day_of_week": dayofweek(local_day("time_bucket", zone)),
    }
    is_weekend = col("day_of_week").isin(*WEEKEND_DAYS)
    is_peak = col("hour_local").isin(*PEAK_HOURS) & ~is_weekend
    flags = {"is_weekend": is_weekend.cast("int"), "is_peak": is_peak.cast("int")}
    return slots.withColumns(local_time_columns).withColumns(flags)


def filter_recent_rows(
    features: DataFrame, duration: timedelta = defaults.HORIZON
) -> DataFrame:
    """Return the rows less than ``duration`` older than the latest slot across all lines."""
    cutoff = features.select(shift_timestamp(F.max("time_bucket"), -duration))
    return features.filter(col("time_bucket") > cutoff.scalar())


def _lag_block_columns() -> dict[str, Column]:
    """Build columns for the preceding block's masks and the line's last level, regardless of age."""
    carried_level = lag(CURRENT_MASKS.last_level(CURRENT_MASKS.polled)).over(
        line_block_window()
    )
    return CURRENT_MASKS.ahead(-SLOTS_PER_BLOCK).columns("earlier_") | {
        "carried_level": carried_level
    }


def _lead_block_columns(horizon: timedelta, slot: timedelta) -> dict[str, Column]:
    """Build columns for the line's masks one ``horizon`` ahead of each block."""
    return CURRENT_MASKS.ahead(count_slots(horizon, slot)).columns("later_")


def _history_columns(look_back: timedelta, slot: timedelta) -> dict[str, Column]:
    """Build per-slot history features from ``_lag_block_columns``. Look-back bounds are inclusive."""
    mask_pairs = zip(StatusMasks.named("earlier_"), CURRENT_MASKS, strict=True)
    trailing_masks = StatusMasks._make(
        earlier.run_into(current, "place + 1") for earlier, current in mask_pairs
    )
    look_back_mask = (
        SlotSet.last(count_slots(look_back, slot) + 1) & trailing_masks.levelled
    )
    previous_mask = CURRENT_MASKS.polled & SlotSet.first("place")
    previous_level = when(previous_mask.any(), CURRENT_MASKS.last_level(previous_mask))
    return {
        "prev_delay_level": previous_level.otherwise(col("carried_level")),
        "disrupted_buckets_2h": when(
            look_back_mask.any(), (look_back_mask & trailing_masks.disrupted).size()
        ),
        "max_delay_level_2h": trailing_masks.worst_level(look_back_mask),
    }


def _target_columns() -> dict[str, Column]:
    """Build per-slot target columns from ``_lead_block_columns``."""
    future_level = StatusMasks.named("later_").level()
    return {
        "delay_level_next_1h": future_level,
        "is_disrupted_next_1h": (future_level > 0).cast("int"),
    }
