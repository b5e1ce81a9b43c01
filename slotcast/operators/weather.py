"""Deduplicate weather polls to one reading per observation time and join the readings to slots."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, struct, unix_seconds

from slotcast import defaults
from slotcast.functions.clock import (
    HOUR,
    ceil_timestamp,
    floor_timestamp,
    parse_utc,
    shift_timestamp,
)
from slotcast.operators.joins import broadcast_if_small
from slotcast.operators.quality import WEATHER_RULES, enforce_rules

# Maps each measure column to its field in the weather service's response.
MEASURES = {
    "temp_c": "temperature_2m",
    "precip_mm": "precipitation",
    "rain_mm": "rain",
    "wind_kmh": "wind_speed_10m",
    "weather_code": "weather_code",
}

_READING_COLUMNS = ("observed_at", *MEASURES)


def polled_readings(polls: DataFrame, poll_key: Column | None = None) -> DataFrame:
    """Extract each poll's reading and sort keys: ``ingested_at``, then ``poll_key`` or ``poll_id``."""
    return polls.select(
        parse_utc("payload.current.time").alias("observed_at"),
        *[
            col(f"payload.current.{field}").alias(name)
            for name, field in MEASURES.items()
        ],
        "ingested_at",
        (col("poll_id") if poll_key is None else poll_key).alias("poll_key"),
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the earliest ingested reading per observation time, taking all values from that row.

    Null ``ingested_at`` values sort last, and ties are broken by the smallest ``poll_key``.
    """
    missing_timestamp = isnull("ingested_at").alias("undated")
    sort_struct = struct(missing_timestamp, "ingested_at", "poll_key", *MEASURES)
    earliest_readings = readings.groupBy("observed_at").agg(
        F.min(sort_struct).alias("first")
    )
    return earliest_readings.select("observed_at", "first.*").select(readings.columns)


def clean_readings(
    readings: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Deduplicate readings and drop those without an observation time."""
    return enforce_rules(deduplicate_readings(readings), WEATHER_RULES, observation)


def combine_readings(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union and deduplicate two results of ``clean_readings``."""
    return clean_readings(left.unionByName(right))


def align_weather_exact(
    readings: DataFrame, slot: timedelta = defaults.SLOT_DURATION
) -> DataFrame:
    """Build a ``with_weather`` lookup of the readings observed exactly at each slot's start."""
    slot_readings = readings.withColumn(
        "time_bucket", floor_timestamp("observed_at", slot)
    )
    return _broadcast_weather_if_small(
        slot_readings.filter("time_bucket = observed_at")
    )


def align_weather_asof(
    readings: DataFrame,
    max_age: timedelta = HOUR,
    slot: timedelta = defaults.SLOT_DURATION,
) -> DataFrame:
    """Build a ``with_weather`` lookup of the latest reading as of each slot start, within ``max_age``.

    Each reading can match only a few slots, so the as-of match is resolved once per slot on the
    readings side. The much larger per-line data then needs only an equi-join.
    """
    first_slot = ceil_timestamp("observed_at", slot)
    candidate_slots = [
        shift_timestamp(first_slot, step * slot) for step in range(max_age // slot + 1)
    ]
    return _broadcast_weather_if_small(
        readings.withColumn("time_bucket", explode(array(candidate_slots)))
        .filter(col("time_bucket") <= shift_timestamp("observed_at", max_age))
        .groupBy("time_bucket")
        .agg(F.max(struct(*_READING_COLUMNS)).alias("latest"))
        .select("time_bucket", "latest.*")
    )


def with_weather(slots: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join ``observed_at`` and the weather measures to each slot; unmatched slots get nulls."""
    join_condition = unix_seconds("time_bucket") == col("tick")
    return slots.join(weather, join_condition, "left").drop("tick")


def _broadcast_weather_if_small(slot_readings: DataFrame) -> DataFrame:
    """Broadcast the per-slot lookup if small. At 2 MB a year, decades fit under the threshold."""
    # Spark looks up integer join keys about five times faster than timestamps.
    join_key = unix_seconds("time_bucket").alias("tick")
    return broadcast_if_small(slot_readings.select(join_key, *_READING_COLUMNS))
