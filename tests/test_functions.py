"""Tests for the timestamp, delay level, risk band and metric column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from slotcast.functions import clock, levels
from slotcast.functions.scores import ConfusionCounts
from tests.builders import HOUR, at
from tests.compare import records, rows

X = "x"


@pytest.fixture
def apply(spark):
    def evaluate(expression, data_type, values):
        input_df = spark.createDataFrame(
            list(enumerate(values)), f"n int, {X} {data_type}"
        )
        return [result for _, result in rows(input_df.select("n", expression))]

    return evaluate


def test_poll_timestamps_are_parsed_with_utc_offset(apply):
    texts = [
        "2026-10-25T01:30:00+01:00",
        "2026-10-25T00:30:00Z",
        "2026-10-24T20:30:00.000-04:00",
    ]
    texts += ["2026-10-25T06:00:00+0530", "2026-10-25 02:30:00+02"]
    parsed = apply(clock.parse_instant(X), "string", texts)
    assert parsed == [datetime(2026, 10, 25, 0, 30)] * 5


@pytest.mark.parametrize("parse", [clock.parse_instant, clock.parse_utc])
def test_invalid_timestamps_parse_to_null(apply, parse):
    invalid = [
        None,
        "",
        "now",
        "2026",
        "10:15",
        "2026-02-30T10:15",
        "2026-13-41T27:61:00+00:00",
    ]
    assert apply(parse(X), "string", invalid) == [None] * len(invalid)


def test_missing_or_unexpected_timezone_parses_to_null(apply):
    assert apply(clock.parse_instant(X), "string", ["2026-10-25T10:15:00.123456"]) == [
        None
    ]
    tz_aware = [
        "2026-10-25T10:15+01:00",
        "2026-10-25T10:15:00-04:00",
        "2026-10-25T10:15:00 CET",
    ]
    assert apply(clock.parse_utc(X), "string", tz_aware) == [None] * 3


def test_observation_timestamps_are_parsed_as_utc(apply):
    parsed = apply(
        clock.parse_utc(X), "string", ["2026-10-04T02:15", "2026-10-04T02:15:09"]
    )
    assert parsed == [datetime(2026, 10, 4, 2, 15), datetime(2026, 10, 4, 2, 15, 9)]


def test_floor_and_ceil_align_to_slots_including_before_epoch(apply):
    times = [
        at("2026-10-20 08:14:59.999999"),
        at("2026-10-20 08:15"),
        at("1969-12-31 23:59:59.5"),
    ]
    floors = apply(clock.floor_timestamp(X), "timestamp", times)
    ceilings = apply(clock.ceil_timestamp(X), "timestamp", times)
    assert [f"{time:%H:%M}" for time in floors] == ["08:00", "08:15", "23:45"]
    assert [f"{time:%H:%M}" for time in ceilings] == ["08:15", "08:15", "00:00"]


def test_local_time_handles_both_dst_transitions(apply):
    spring = at("2026-03-29 00:30")
    autumn = at("2026-10-25 00:30")
    times = [spring, spring + HOUR, autumn, autumn + HOUR]
    assert apply(clock.local_hour(X), "timestamp", times) == [0, 2, 1, 1]
    assert apply(clock.format_local_time(X), "timestamp", times) == [
        "00:30",
        "02:30",
        "01:30",
        "01:30",
    ]
    assert apply(clock.local_day(X), "timestamp", [autumn - HOUR]) == [
        date(2026, 10, 25)
    ]


def test_iso_timestamp_matches_python_isoformat(apply):
    times = [
        at("2026-10-26 00:15"),
        at("2026-10-26 00:15:07.000120"),
        at("1969-12-31 23:59:59.5"),
    ]
    assert apply(clock.format_iso_timestamp(X), "timestamp", times) == [
        time.isoformat() for time in times
    ]


def test_weeks_start_on_monday_utc(apply):
    times = [at("2026-10-25 23:45"), at("2026-10-26 00:00")]
    starts = apply(clock.week_start(X), "timestamp", times)
    assert starts == [datetime(2026, 10, 19), datetime(2026, 10, 26)]


def test_severity_codes_map_to_delay_levels(apply):
    codes = [None, *range(-1, 22)]
    actual = apply(levels.STANDARD_RULE.level(col(X), lit(True)), "int", codes)
    level_by_code = {
        code: level for code, level in zip(codes, actual) if level is not None
    }
    assert level_by_code == {
        10: 0,
        18: 0,
        7: 1,
        9: 1,
        14: 1,
        17: 1,
        6: 2,
        2: 3,
        3: 3,
        16: 3,
    }


def test_ignore_planned_returns_null_level_for_planned_work(apply):
    level = levels.LabelRule(ignore_planned=True).level(lit(6), col(X))
    assert apply(level, "boolean", [False, True]) == [2, None]


def test_band_and_prediction_thresholds_are_inclusive(apply):
    probs = [0.0, math.nextafter(0.25, 0), 0.25, math.nextafter(0.5, 0), 0.5, None]
    bands = apply(levels.band(col(X)), "double", probs)
    assert bands == ["clear", "clear", "watch", "watch", "likely", None]
    assert apply(levels.predict_label(X), "double", probs) == [0, 0, 0, 0, 1, None]


def test_unknown_level_is_not_treated_as_disrupted(apply):
    is_disrupted = apply(
        levels.is_known_disrupted(X), "double", [None, math.nan, 0.0, 1.0]
    )
    assert is_disrupted == [False, False, False, True]


def test_scores_are_zero_without_positives(spark):
    counts = ConfusionCounts.tally(predicted=lit(False), actual=lit(False))
    assert records(spark.range(3).agg(*counts.scores())) == [
        {"precision": 0.0, "recall": 0.0, "f1": 0.0}
    ]
