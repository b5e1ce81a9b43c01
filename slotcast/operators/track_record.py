"""Evaluate forecasts against observed outcomes."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from slotcast import defaults
from slotcast.functions.clock import (
    DAY,
    HOUR,
    ceil_timestamp,
    floor_timestamp,
    local_day,
    to_seconds,
    to_local_timestamp,
)
from slotcast.functions.levels import band, disrupted
from slotcast.functions.slot_sets import SlotSet, count_slots
from slotcast.operators.rollups import summed, rollup_with_totals
from slotcast.operators.timelines import (
    CURRENT_MASKS,
    ahead,
    explode_slots,
    with_level_at,
)
from slotcast.scratch import checkpoint_rows

COUNT_COLUMNS = ("caught", "total", "false_alarms", "checked")


def with_outcomes(
    forecasts: DataFrame, timeline: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``actual_disrupted``, which is null if the target slot is missing or has no delay level.

    A line has one forecast per slot, so the join has no hot key.
    """
    joined = with_level_at(forecasts, timeline, "predicted_for", "actual_level", how)
    return joined.withColumn("actual_disrupted", disrupted("actual_level"))


def judged(forecasts: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the forecasts with a known outcome, labelled with ``actual_disrupted``."""
    return with_outcomes(forecasts, timeline, "inner").filter(
        isnotnull("actual_disrupted")
    )


def filter_recent_forecasts(
    forecasts: DataFrame, as_of: datetime, lookback: timedelta = defaults.TRACK_WINDOW
) -> DataFrame:
    """Keep forecasts whose target time is at or after ``as_of - lookback``."""
    return forecasts.filter(col("predicted_for") >= lit(as_of - lookback))


def compute_track_record(labelled_forecasts: DataFrame) -> DataFrame:
    """Count true positives, actual positives, false positives and evaluated forecasts in one row."""
    return labelled_forecasts.agg(*_count_aggregates())


def hourly_track_record(labelled_forecasts: DataFrame) -> DataFrame:
    """Compute the track record per UTC hour of ``predicted_for``."""
    hour = floor_timestamp("predicted_for", HOUR).alias("hour_start")
    return labelled_forecasts.groupBy(hour).agg(*_count_aggregates())


def compute_track_record_by_line(
    labelled_forecasts: DataFrame, zone: str = defaults.TIME_ZONE
) -> DataFrame:
    """Compute the track record per line and local day; line and grand totals have null keys."""
    day = local_day("predicted_for", zone).alias("local_day")
    daily = labelled_forecasts.groupBy("line_id", day).agg(*_count_aggregates())
    return rollup_with_totals(
        daily, ["line_id", "local_day"], *map(summed, COUNT_COLUMNS)
    )


def compute_rolling_track_record(
    labelled_forecasts: DataFrame, hours: int = 24
) -> DataFrame:
    """Compute the track record over the trailing ``hours`` at each hourly ``as_of``, bounds inclusive.

    Rows are pre-aggregated by hour, then each count is exploded into the few windows containing it.
    """
    hour_end = ceil_timestamp("predicted_for", HOUR)
    counts = checkpoint_rows(
        labelled_forecasts.groupBy(
            unix_seconds(hour_end).alias("hour"),
            (hour_end == col("predicted_for")).alias("on_the_hour"),
        ).agg(*_count_aggregates())
    )
    step = lit(to_seconds(HOUR))
    max_offset = when(col("on_the_hour"), hours).otherwise(hours - 1) * step
    window_counts = counts.select(
        explode(sequence("hour", max_offset + col("hour"), step)), *COUNT_COLUMNS
    )
    hour_spine = (
        counts.agg(
            sequence(F.min("hour"), F.max("hour"), lit(to_seconds(DAY))).alias("days")
        )
        .select(explode("days").alias("day"))
        .select(explode(sequence("day", col("day") + to_seconds(DAY - HOUR), step)))
        .withColumns({name: lit(0) for name in COUNT_COLUMNS})
    )
    return (
        window_counts.unionByName(hour_spine)
        .filter(col("col") <= counts.select(F.max("hour")).scalar())
        .groupBy(timestamp_seconds("col").alias("as_of"))
        .agg(*map(summed, COUNT_COLUMNS))
    )


def build_forecast_history(
    forecasts: DataFrame,
    timeline: DataFrame,
    line_name: str | None = None,
    zone: str = defaults.TIME_ZONE,
) -> DataFrame:
    """Return forecasts with local times and actual disruption flags, optionally for one line name."""
    if line_name is not None:
        forecasts = forecasts.filter(col("line_name") == line_name)
    return with_outcomes(forecasts, timeline).select(
        "line_id",
        "line_name",
        "predicted_for",
        to_local_timestamp("predicted_for", zone).alias("local_time"),
        "disruption_prob",
        "predicted_disrupted",
        "scored_at",
        "actual_disrupted",
        col("actual_disrupted").eqNullSafe(1).alias("is_hit"),
    )


def count_onset_warnings(
    forecasts: DataFrame,
    timeline: DataFrame,
    normal_period: timedelta = defaults.HORIZON,
    slot: timedelta = defaults.SLOT_DURATION,
) -> DataFrame:
    """Count disruptions preceded by ``normal_period`` of normal service, by line and risk band."""
    onset_mask = CURRENT_MASKS.disrupted
    for lag in range(1, count_slots(normal_period, slot) + 1):
        onset_mask &= ahead(CURRENT_MASKS.exactly(0), -lag)
    onsets = explode_slots(
        timeline.withColumn("onsets", onset_mask.column()), SlotSet("onsets"), slot
    ).select("line_id", col("time_bucket").alias("predicted_for"))
    risk_band = coalesce(band(col("disruption_prob")), lit("unscored"))
    band_names = ("likely", "watch", "clear", "unscored")
    return (
        onsets.join(forecasts, ["line_id", "predicted_for"], "left")
        .groupBy("line_id")
        .agg(
            count("*").alias("onsets"),
            *[count_if(risk_band == name).alias(name) for name in band_names],
        )
    )


def _count_aggregates() -> list[Column]:
    predicted = col("predicted_disrupted") == 1
    actual = col("actual_disrupted") == 1
    return [
        count_if(predicted & actual).alias("caught"),
        count_if(actual).alias("total"),
        count_if(predicted & ~actual).alias("false_alarms"),
        count("*").alias("checked"),
    ]
