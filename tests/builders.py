"""Test data builders for input rows, tables and landing files."""

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from slotcast.operators.timelines import pack_timeline
from slotcast.sources import schemas

SLOT = timedelta(minutes=15)
HOUR = timedelta(hours=1)

# A severity code for each delay level, plus one that maps to no level.
SEVERITY_BY_LEVEL = {0: 10, 1: 9, 2: 6, 3: 2, None: 5}

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_STATUS_TYPE = pa.struct(
    {
        "statusSeverity": pa.int32(),
        "statusSeverityDescription": pa.string(),
        "reason": pa.string(),
        "disruption": pa.struct({"category": pa.string()}),
    }
)
_LINE_STRUCT = pa.struct(
    dict.fromkeys(["id", "name", "modeName"], pa.string())
    | {"lineStatuses": pa.list_(_STATUS_TYPE)}
)
_WEATHER_READING_STRUCT = pa.struct(
    {"time": pa.string()}
    | dict.fromkeys(
        ["temperature_2m", "precipitation", "rain", "wind_speed_10m"], pa.float64()
    )
    | {"weather_code": pa.int32()}
)
_POLL_COLUMNS = {
    "poll_id": "int64",
    "ingested_at": "string",
    "source": "string",
    "landed_at": _TIMESTAMP_TYPE,
}
_SCORE_COLUMNS = {
    **dict.fromkeys(["line_id", "line_name", "mode"], "string"),
    "time_bucket": _TIMESTAMP_TYPE,
}
_SCORING_METADATA_COLUMNS = {"model_version": "int64", "scored_at": _TIMESTAMP_TYPE}
TABLE_SCHEMAS = {
    "status_polls": _POLL_COLUMNS
    | {"feed": "string", "payload": pa.list_(_LINE_STRUCT)},
    "weather_polls": _POLL_COLUMNS
    | {"payload": pa.struct({"current": _WEATHER_READING_STRUCT})},
    "landing_files": {
        **dict.fromkeys(["file_path", "source", "content"], "string"),
        "landed_at": _TIMESTAMP_TYPE,
    },
    "prediction_history": {
        **_SCORE_COLUMNS,
        "predicted_for": _TIMESTAMP_TYPE,
        "current_delay_level": "double",
        "disruption_prob": "double",
        "predicted_disrupted": "int32",
        **_SCORING_METADATA_COLUMNS,
    },
    "score_batches": {
        "batch_id": "int64",
        **_SCORE_COLUMNS,
        "delay_level": "double",
        "disruption_prob": "double",
        **_SCORING_METADATA_COLUMNS,
    },
    "model_runs": {
        **dict.fromkeys(["model_version", "n_train", "n_test"], "int64"),
        **dict.fromkeys(["trained_at", "cutoff"], _TIMESTAMP_TYPE),
        **dict.fromkeys(["f1", "baseline_f1"], "double"),
    },
    "billing_usage": {
        "record_id": "int64",
        "usage_date": "date32",
        "billing_origin_product": "string",
        "usage_quantity": pa.decimal128(18, 6),
        "usage_metadata": pa.struct({"job_id": pa.string(), "app_name": pa.string()}),
        "recorded_at": _TIMESTAMP_TYPE,
    },
}

_poll_ids = count(1)


def at(text: str) -> datetime:
    """The instant of a UTC time such as ``2026-10-20 08:15``."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def status(
    severity: int | None, category: str | None = None, reason: str | None = None
) -> dict:
    """Build one ``lineStatuses`` entry."""
    return {
        "statusSeverity": severity,
        "statusSeverityDescription": f"Code {severity}",
        "reason": reason,
        "disruption": {"category": category} if category else None,
    }


def line(line_id: str | None, *statuses: dict | None, **overrides) -> dict:
    """Build one line entry of a status payload."""
    return {
        "id": line_id,
        "name": line_id,
        "modeName": "tube",
        "lineStatuses": statuses,
    } | overrides


def make_status_poll(polled_at: datetime, *lines: dict | None, **overrides) -> dict:
    """Build a ``status_polls`` row."""
    return (
        _make_envelope(polled_at, "line_status")
        | {"feed": "main", "payload": lines}
        | overrides
    )


def make_weather_poll(
    polled_at: datetime, observed_at: str | None, temperature: float | None, **overrides
) -> dict:
    """Build a ``weather_polls`` row."""
    measures = {
        "precipitation": 0.5,
        "rain": 0.0,
        "wind_speed_10m": 12.5,
        "weather_code": 3,
    }
    current = {"time": observed_at, "temperature_2m": temperature, **measures}
    return (
        _make_envelope(polled_at, "weather")
        | {"payload": {"current": current}}
        | overrides
    )


def make_forecast(
    line_id: str, slot: datetime, probability: float, **overrides
) -> dict:
    """Build a ``prediction_history`` row, or a ``score_batches`` row if given a ``batch_id``."""
    return {
        "line_id": line_id,
        "line_name": line_id,
        "mode": "tube",
        "time_bucket": slot,
        "predicted_for": slot + HOUR,
        "disruption_prob": probability,
        "predicted_disrupted": int(probability >= 0.5),
        "model_version": 1,
        "scored_at": slot + SLOT,
    } | overrides


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named input table's schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table_name]))
    )


def timeline(spark: SparkSession, start: datetime, **line_patterns: str) -> DataFrame:
    """Build a timeline from one character per slot: a level, ``?`` (null) or ``.`` (not polled)."""
    slots = [
        (line_id, start + index * SLOT, None if char == "?" else int(char))
        for line_id, pattern in line_patterns.items()
        for index, char in enumerate(pattern)
        if char != "."
    ]
    return pack_timeline(spark.createDataFrame(slots, schemas.SLOT_LEVELS))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named input table and return the folder path."""
    for name, rows in tables.items():
        path = folder / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[name])), path)
    return str(folder)


def to_landing_files(polls: Iterable[dict]) -> dict[str, str]:
    """Map each poll's landing file path to the JSON that a poller would write."""
    return {
        f"{row['source']}/{row['landed_at']:%Y/%m/%d}/{row['poll_id']:06d}.json": json.dumps(
            {name: row[name] for name in ("ingested_at", "source", "payload")}
        )
        for row in polls
    }


def land(root: Path | str, files: Mapping[str, str]) -> None:
    """Write files into a landing area."""
    for name, text in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")


def _make_envelope(polled_at: datetime, source: str) -> dict:
    return {
        "poll_id": next(_poll_ids),
        "ingested_at": polled_at.isoformat(),
        "source": source,
        "landed_at": polled_at + timedelta(seconds=20),
    }
