"""Synthetic input tables for tests, covering every known data quality issue in the feeds.

The data spans the night daylight saving time ends in London, plus a few much older slots.
"""

import math
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from functools import cache
from random import Random

from slotcast.plans.inputs import AS_OF
from tests.builders import (
    HOUR,
    SEVERITY_BY_LEVEL,
    SLOT,
    to_landing_files,
    at,
    make_forecast,
    line,
    make_status_poll,
    status,
    make_weather_poll,
)

FEEDS = {
    "north": ("hub", "alder", "Alder", "alder ", "birch"),
    "south": ("hub", "cedar", "", "érable", None),
    "retired": ("hub", "birch", "dormant"),
}
SLOTS = [
    *(at("1969-12-31 23:00") + step * SLOT for step in range(8)),
    *(at("2026-10-18 22:00") + step * SLOT for step in range(16)),
    *(AS_OF - step * SLOT for step in reversed(range(110))),
]

_LINE_NAMES = (None, "Shared", "Shared", "shared", "Zed ", "Été", "\U0001f687", "Ａ")
_MODES = (
    None,
    "tube",
    "dlr",
    "overground",
    "elizabeth-line",
    "Tube",
    "river-ferry",
    "4x4 BUS",
)
_REASONS = (
    None,
    "",
    "Signal failure",
    "signal failure",
    'Said "wait"\nthen \\ left',
    "雪" * 9_000,
)
_INVALID_TIMESTAMPS = (None, "", "clock unset", "2026-13-41T27:61:00+00:00")


@cache
def awkward_tables() -> dict[str, list[dict]]:
    """Return deterministic rows for each input table."""
    rng = Random(7)
    status_polls = _generate_status_polls(rng)
    weather_polls = _generate_weather_polls(rng)
    return {
        "status_polls": status_polls,
        "weather_polls": weather_polls,
        "landing_files": _build_landing_files(status_polls + weather_polls),
        "prediction_history": _generate_forecasts(rng, share=0.8),
        "score_batches": _generate_score_batches(rng),
        "model_runs": _build_model_runs(),
        "billing_usage": _generate_billing_usage(rng),
    }


def _maybe_edge_case(rng: Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _generate_status_polls(rng: Random) -> list[dict]:
    levels = {line_id: 0 for lines in FEEDS.values() for line_id in lines}
    polls = [make_status_poll(AS_OF, feed="mute")]
    for slot in SLOTS:
        for line_id in levels:
            if rng.random() < 0.15:
                levels[line_id] = rng.choice((0, 0, 0, 1, 2, 3, None))
        levels["Alder"] = levels["alder"]
        for feed, line_ids in FEEDS.items():
            poll_count = 0 if feed == "retired" and slot > AS_OF - 20 * HOUR else 1
            for _ in range(_maybe_edge_case(rng, poll_count, 0, 2 * poll_count)):
                lines = [
                    _generate_line(rng, line_id, levels[line_id])
                    for line_id in line_ids
                ]
                row = make_status_poll(
                    _generate_poll_time(rng, slot), *lines, feed=feed
                )
                row["payload"] = _maybe_edge_case(
                    rng, lines, None, [], [None], lines + lines[:1]
                )
                polls += _simulate_delivery(rng, row)
    return polls


def _generate_line(rng: Random, line_id: str | None, level: int | None) -> dict:
    category = _maybe_edge_case(
        rng, "RealTime" if level else None, "PlannedWork", "plannedwork"
    )
    primary = status(
        SEVERITY_BY_LEVEL[level], category, rng.choice(_REASONS) if level else None
    )
    planned = status(rng.choice((None, *range(21))), "PlannedWork")
    return line(
        line_id,
        name=_maybe_edge_case(rng, line_id, *_LINE_NAMES),
        modeName=_maybe_edge_case(rng, "tube" if line_id == "hub" else "dlr", *_MODES),
        lineStatuses=_maybe_edge_case(
            rng, [primary], None, [], [None, primary], [planned, primary], [planned]
        ),
    )


def _generate_weather_polls(rng: Random) -> list[dict]:
    polls = []
    for slot in SLOTS:
        for _ in range(rng.choice((0, 1, 1, 3))):
            observed_at = _maybe_edge_case(
                rng, slot, slot - HOUR, slot + timedelta(minutes=7)
            )
            observed_text = _maybe_edge_case(
                rng, f"{observed_at:%Y-%m-%dT%H:%M}", None, "", "pending"
            )
            temperature = _maybe_edge_case(rng, round(rng.uniform(-5, 20), 1), None, 11)
            row = make_weather_poll(
                _generate_poll_time(rng, slot), observed_text, temperature
            )
            row["payload"]["current"]["weather_code"] = rng.choice((None, 0, 3, 61))
            row["payload"] = _maybe_edge_case(
                rng, row["payload"], None, {"current": None}
            )
            polls += _simulate_delivery(rng, row)
    return polls


def _generate_poll_time(rng: Random, slot: datetime) -> datetime:
    offset_micros = rng.choice((0, 1, 30_000_000, 899_999_999))
    tz = timezone(timedelta(hours=_maybe_edge_case(rng, 0, 1, -4, 13)))
    return (slot + timedelta(microseconds=offset_micros)).astimezone(tz)


def _simulate_delivery(rng: Random, row: dict) -> list[dict]:
    valid_timestamp = row["ingested_at"]
    row["ingested_at"] = _maybe_edge_case(
        rng,
        valid_timestamp,
        valid_timestamp.replace("+00:00", "Z"),
        *_INVALID_TIMESTAMPS,
    )
    row["landed_at"] += _maybe_edge_case(rng, 0, -1, 5, 70, 200) * HOUR
    return [row] * _maybe_edge_case(rng, 1, 2)


def _build_landing_files(polls: list[dict]) -> list[dict]:
    files = {
        path: (text, row["landed_at"])
        for row in polls
        for path, text in to_landing_files([row]).items()
    }
    for source in ("line_status", "weather"):
        valid_json = max(
            (text for path, (text, _) in files.items() if path.startswith(source)),
            key=len,
        )
        # Synthetic files that are deliberately malformed or unusual.
        edge_case_files = {
            "empty": "",
            "blank": "  ",
            "cut": valid_json[:-9],
            "trailing": valid_json + " x",
            "list": f"[{valid_json}]",
            "error": '{"ingested_at": "2026-10-25T10:00:00Z", "payload": {"error": true}}',
            "bare": "{}",
            "copy 100%+": valid_json,
            "indented": valid_json.replace(
                '"payload":', '\r\n "extra": [1, 2.5, "x"],\n "payload":'
            ),
        }
        for name, text in edge_case_files.items():
            files[f"{source}/2026/10/25/{name}.json"] = (text, AS_OF - HOUR)
    return [
        {
            "file_path": path,
            "source": path.split("/")[0],
            "content": text,
            "landed_at": landed_at,
        }
        for path, (text, landed_at) in files.items()
    ]


def _generate_forecasts(rng: Random, share: float) -> list[dict]:
    line_ids = sorted(
        {line_id for lines in FEEDS.values() for line_id in lines} - {None}
        | {"unpolled"}
    )
    rows = []
    for slot in SLOTS[12:]:
        for line_id in rng.sample(line_ids, math.ceil(share * len(line_ids))):
            tied_probability = rng.choice(
                (0.0, 0.0625, 0.125, 0.25, 0.29, 0.5, 0.5, 0.57, 1.0)
            )
            level = rng.choice((0.0, 0.0, 1.0, 2.0, 3.0, None, math.nan))
            overrides = {
                "line_name": rng.choice(_LINE_NAMES),
                "mode": rng.choice(_MODES),
                "current_delay_level": level,
                "delay_level": level,
                "model_version": _maybe_edge_case(rng, 3, 1, 6, 99),
                "scored_at": _generate_poll_time(rng, slot),
            }
            rows.append(
                make_forecast(
                    line_id,
                    slot,
                    rng.choice((tied_probability, rng.random())),
                    **overrides,
                )
            )
    return rows


def _generate_score_batches(rng: Random) -> list[dict]:
    rows = _generate_forecasts(rng, share=0.2) + _generate_forecasts(rng, share=0.2)
    batched_rows = [row | {"batch_id": rng.randrange(60)} for row in rows]
    return [*batched_rows, batched_rows[0], batched_rows[1] | {"disruption_prob": 0.75}]


def _build_model_runs() -> list[dict]:
    scores = [
        (0.4, 0.5),
        (None, 0.5),
        (0.7, 0.5),
        (0.5, 0.5),
        (0.6, 0.5),
        (0.9, None),
        (0.6, 0.1),
    ]
    return [
        {
            "model_version": version,
            "trained_at": AS_OF - (8 - version) * 3 * HOUR,
            "f1": f1,
            "baseline_f1": baseline_f1,
        }
        for version, (f1, baseline_f1) in enumerate(scores, start=1)
    ]


def _generate_billing_usage(rng: Random) -> list[dict]:
    metadata_values = (
        None,
        {},
        {"job_id": "1"},
        {"job_id": "2"},
        {"app_name": "board"},
        {"job_id": ""},
    )
    quantities = ("0", "0.005", "-0.005", "1.5", "1.5", "-4", "2.000001")
    return [
        {
            "record_id": record_id,
            "usage_date": AS_OF.date()
            - timedelta(days=rng.choice((-1, 0, 1, 6, 7, 8, 9, 20))),
            "billing_origin_product": rng.choice((None, "JOBS", "jobs", "APPS")),
            "usage_quantity": Decimal(rng.choice(quantities)),
            "usage_metadata": rng.choice(metadata_values),
            "recorded_at": AS_OF - rng.randrange(100) * HOUR,
        }
        for record_id in range(120)
    ]
