"""Line reliability metrics: disruption episodes, level changes, daily ranks and recurring patterns."""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    lag,
    product,
    row_number,
    try_divide,
    when,
)

from slotcast import defaults
from slotcast.functions.clock import local_day, shift_timestamp
from slotcast.functions.levels import LEVELS, disrupted
from slotcast.functions.slot_sets import SLOTS_PER_BLOCK, SlotSet
from slotcast.operators.features import with_calendar_features
from slotcast.operators.joins import broadcast_if_small
from slotcast.operators.slots import SLOT_KEY, line_slot_window
from slotcast.operators.timelines import CURRENT_MASKS, ahead, by_line, explode_slots
from slotcast.scratch import checkpoint_rows

_LEVEL_COLUMNS = {"good": 0, "minor": 1, "severe": 2, "suspended": 3, "no_level": None}


def find_disruption_episodes(
    timeline: DataFrame, slot: timedelta = defaults.SLOT_DURATION
) -> DataFrame:
    """Return each line's runs of consecutive disrupted slots and whether normal service followed."""
    blocks = by_line(timeline).withColumn(
        "recovering", ahead(CURRENT_MASKS.exactly(0), 1).column()
    )
    slots = explode_slots(blocks, CURRENT_MASKS.disrupted, slot).select(
        *SLOT_KEY,
        (col("block") * SLOTS_PER_BLOCK + col("place")).alias("number"),
        CURRENT_MASKS.level().alias("delay_level"),
        SlotSet("recovering").holds().alias("recovers"),
    )
    # Gaps and islands: slot number minus row number is constant within a consecutive run.
    return (
        slots.withColumn("run", col("number") - row_number().over(line_slot_window()))
        .groupBy("line_id", "run")
        .agg(
            F.min("time_bucket").alias("started_at"),
            shift_timestamp(F.max("time_bucket"), slot).alias("ended_at"),
            count("*").alias("slots"),
            F.max("delay_level").alias("worst_level"),
            bool_or("recovers").alias("recovered"),
        )
        .drop("run")
    )


def compute_survival_curve(
    episodes: DataFrame, slot: timedelta = defaults.SLOT_DURATION
) -> DataFrame:
    """Estimate the Kaplan-Meier probability that a disruption exceeds each duration, by worst level.

    Takes the output of ``find_disruption_episodes``. An episode is right-censored if the next slot
    is unpolled or has no level. The windows hold one row per duration, so their size is bounded by
    the time span of the data.
    """
    duration_counts = episodes.groupBy("worst_level", "slots").agg(
        count("*").alias("ended"), count_if("recovered").alias("recovered")
    )
    level_window = Window.partitionBy("worst_level")
    at_risk_count = F.sum("ended").over(level_window.orderBy(desc("slots")))
    conditional_survival = 1 - col("recovered") / col("ongoing")
    return duration_counts.withColumn("ongoing", at_risk_count).select(
        "worst_level",
        (col("slots") * (slot // timedelta(minutes=1))).alias("minutes"),
        "ongoing",
        "recovered",
        product(conditional_survival)
        .over(level_window.orderBy("slots"))
        .alias("still_disrupted"),
    )


def level_changes(
    timeline: DataFrame, slot: timedelta = defaults.SLOT_DURATION
) -> DataFrame:
    """Return the slots whose level differs from the line's last known level, regardless of gaps.

    A slot with the same level as both adjacent slots cannot be on either side of a transition, so
    most slots are never exploded.
    """
    steady_masks = [
        slots & ahead(slots, -1) & ahead(slots, 1)
        for slots in map(CURRENT_MASKS.exactly, LEVELS)
    ]
    boundary_mask = CURRENT_MASKS.levelled - reduce(operator.or_, steady_masks)
    slots = explode_slots(
        by_line(timeline).withColumn("edges", boundary_mask.column()),
        SlotSet("edges"),
        slot,
    )
    transitions = slots.withColumn("to_level", CURRENT_MASKS.level()).select(
        *SLOT_KEY,
        lag("time_bucket").over(line_slot_window()).alias("previous_slot"),
        lag("to_level").over(line_slot_window()).alias("from_level"),
        "to_level",
    )
    from_level = col("from_level")
    to_level = col("to_level")
    change_type = (
        when(from_level == 0, "onset")
        .when(to_level == 0, "recovery")
        .when(to_level > from_level, "worse")
        .otherwise("better")
    )
    return transitions.filter(from_level != to_level).withColumn("change", change_type)


def compute_daily_reliability(
    slots: DataFrame, time_zone: str = defaults.TIME_ZONE
) -> DataFrame:
    """Count slots by level per line and local day, and rank each day's lines by disrupted share.

    A share is a ratio of two daily slot counts, so a day has at most about 3,000 distinct shares.
    Ranking distinct shares instead of lines keeps the window small for any number of lines.
    """
    level = col("delay_level")
    daily = checkpoint_rows(
        slots.groupBy(
            "line_id", local_day("time_bucket", time_zone).alias("local_day")
        ).agg(
            *[
                count_if(level.eqNullSafe(value)).alias(name)
                for name, value in _LEVEL_COLUMNS.items()
            ],
            avg(disrupted("delay_level")).alias("disrupted_share"),
        )
    )
    rank_keys = ["local_day", "disrupted_share"]
    rank_window = Window.partitionBy("local_day").orderBy(desc("disrupted_share"))
    preceding_count = F.sum("count").over(rank_window) - col("count")
    ranks = (
        daily.groupBy(rank_keys)
        .count()
        .select(*rank_keys, (preceding_count + 1).alias("day_rank"))
    )
    return daily.join(broadcast_if_small(ranks), rank_keys, "left").select(
        *daily.columns, "day_rank"
    )


def compute_weekly_pattern(
    states: DataFrame, time_zone: str = defaults.TIME_ZONE
) -> DataFrame:
    """Compute the shares of slots with planned work and with disruption by mode, weekday and hour."""
    return (
        with_calendar_features(states, time_zone)
        .groupBy("mode", "day_of_week", "hour_local", "is_peak")
        .agg(
            count("*").alias("slots"),
            avg("has_planned_work").alias("planned_share"),
            avg("is_disrupted").alias("disrupted_share"),
        )
    )


def compute_weather_impact(features: DataFrame) -> DataFrame:
    """Compute how often normal service becomes disrupted within an hour, by mode and weather code.

    ``lift`` is that rate divided by the mode's baseline rate across all weather.
    """
    at_risk = (col("delay_level") == 0) & col("is_disrupted_next_1h").isNotNull()
    weather_stats = checkpoint_rows(
        features.filter(at_risk)
        .groupBy("mode", "weather_code")
        .agg(
            count("*").alias("slots"),
            F.sum("is_disrupted_next_1h").alias("disrupted_next"),
            avg("is_disrupted_next_1h").alias("rate"),
            avg("precip_mm").alias("mean_precip_mm"),
            avg("wind_kmh").alias("mean_wind_kmh"),
        )
    )
    baseline_rates = weather_stats.groupBy(col("mode").alias("of_mode")).agg(
        (F.sum("disrupted_next") / F.sum("slots")).alias("usual_rate")
    )
    return weather_stats.join(
        baseline_rates, col("mode").eqNullSafe(col("of_mode"))
    ).select(
        "mode",
        "weather_code",
        "slots",
        "disrupted_next",
        "rate",
        try_divide("rate", "usual_rate").alias("lift"),
        "mean_precip_mm",
        "mean_wind_kmh",
    )
