"""DDL schemas for the feeds and for tables shared between jobs."""

from collections.abc import Collection

from pyspark.sql.types import StructType

# Optional line and status fields. The line id and status severity are always read.
_LINE_FIELDS = {"name": "string", "modeName": "string"}
_STATUS_FIELDS = {
    "statusSeverityDescription": "string",
    "reason": "string",
    "disruption": "struct<category: string>",
}
ALL_OPTIONAL_FIELDS = (*_LINE_FIELDS, *_STATUS_FIELDS)
SLOT_FIELDS = ("name", "modeName", "disruption")


def names(schema: str) -> list[str]:
    """Return the column names of a DDL schema."""
    return StructType.fromDDL(schema).names


def build_status_payload_schema(details: Collection[str] = ALL_OPTIONAL_FIELDS) -> str:
    """Build the status payload schema with line ids, severities and the fields in ``details``.

    Spark does not prune nested fields through two explodes. A narrower read schema lets the scan
    skip the notice texts, which account for most of a poll's size.
    """
    if unknown := set(details) - set(ALL_OPTIONAL_FIELDS):
        raise ValueError(f"Not fields of a status payload: {sorted(unknown)}")
    line_fields_ddl, status_fields_ddl = (
        "".join(
            f", {name}: {data_type}"
            for name, data_type in fields.items()
            if name in details
        )
        for fields in (_LINE_FIELDS, _STATUS_FIELDS)
    )
    statuses_schema = f"array<struct<statusSeverity: int{status_fields_ddl}>>"
    return (
        f"array<struct<id: string{line_fields_ddl}, lineStatuses: {statuses_schema}>>"
    )


WEATHER_PAYLOAD_SCHEMA = (
    "struct<current: struct<time: string, temperature_2m: double, precipitation: double,"
    " rain: double, wind_speed_10m: double, weather_code: int>>"
)

LINE_STATUS = "line_status"
WEATHER = "weather"
PAYLOAD_SCHEMAS = {
    LINE_STATUS: build_status_payload_schema(),
    WEATHER: WEATHER_PAYLOAD_SCHEMA,
}


def build_envelope_schema(payload_schema: str) -> str:
    """Build the schema of the JSON envelope that wraps a response in the landing area."""
    return f"struct<ingested_at: string, source: string, payload: {payload_schema}>"


MEASURES = (
    "temp_c double, precip_mm double, rain_mm double, wind_kmh double, weather_code int"
)

SLOT_LEVELS = "line_id string, time_bucket timestamp, delay_level int"

SLOT_ACTIVITY = (
    f"{SLOT_LEVELS}, has_planned_work int, is_disrupted int, last_polled timestamp"
)

HISTORY = "prev_delay_level int, disrupted_buckets_2h bigint, max_delay_level_2h int"

TARGET = "delay_level_next_1h int, is_disrupted_next_1h int"

SLOT_STATES = (
    "line_id string, time_bucket timestamp, line_name string, mode string, delay_level int,"
    " has_planned_work int, is_disrupted int"
)

FEATURES = (
    f"{SLOT_STATES}, {HISTORY}, hour_local int, day_of_week int, is_weekend int, is_peak int,"
    f" {MEASURES}, {TARGET}"
)

PREDICTIONS = (
    "line_id string, line_name string, mode string, time_bucket timestamp,"
    " predicted_for timestamp, current_delay_level double, disruption_prob double,"
    " predicted_disrupted int, model_version bigint, scored_at timestamp"
)
