"""End-to-end query tests on two hours of data for five lines, with hand-computed expectations."""

from datetime import date
from decimal import Decimal

import pytest

from slotcast.plans import accuracy, lines, models
from tests.builders import (
    HOUR,
    SEVERITY_BY_LEVEL,
    SLOT,
    at,
    make_forecast,
    line,
    make_status_poll,
    status,
    make_weather_poll,
    write_tables,
)
from tests.compare import to_naive_utc, rows

START = at("2026-10-20 10:00")
DAY = START.date()

# Line ID -> (mode, delay level per slot). ``?`` is a null level; ``.`` means not polled.
LINES = {
    "a": ("tube", "001102?01"),
    "b": ("dlr", "10.000.01"),
    "c": (None, "....2...1"),
    "d": ("tram", "....1...0"),
    "e": ("tube", "0........"),
}


def slot(slot_index):
    return to_naive_utc(START + slot_index * SLOT)


def status_polls():
    for slot_index in range(9):
        polled_lines = [
            line(
                line_id,
                status(
                    SEVERITY_BY_LEVEL[None if level_code == "?" else int(level_code)]
                ),
                modeName=mode,
            )
            for line_id, (mode, level_codes) in LINES.items()
            if (level_code := level_codes[slot_index]) != "."
        ]
        poll_time = START + slot_index * SLOT
        yield make_status_poll(
            poll_time, *polled_lines, landed_at=poll_time + 2 * HOUR * (slot_index == 5)
        )
    for slot_index, level in [(0, 0), (2, 0), (5, 1)]:
        yield make_status_poll(
            START + slot_index * SLOT,
            line("a", status(SEVERITY_BY_LEVEL[level])),
            feed="lagging",
        )
    yield make_status_poll(START, line(None, status(9)), line("a", status(None), None))


def make_usage_record(job_id, day, quantity):
    metadata = {"job_id": job_id} if job_id else None
    day = date(2026, 10, day)
    return {
        "usage_metadata": metadata,
        "usage_date": day,
        "usage_quantity": Decimal(quantity),
    }


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    scores = [("a", 0, 0.2, 1), ("a", 1, 0.6, 1), ("a", 2, 0.9, 1), ("b", 3, 0.62, 1)]
    forecasts = [
        make_forecast(
            line_id,
            START + slot_index * SLOT,
            probability,
            model_version=version,
            current_delay_level=0,
        )
        for line_id, slot_index, probability, version in [*scores, ("a", 4, 0.3, 2)]
    ]
    model_runs = [(1, 0.5, 1.5), (2, 0.7, 4), (3, 0.6, 8), (4, None, 12)]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        status_polls=list(status_polls()),
        weather_polls=[
            make_weather_poll(START, "2026-10-20T10:00", 10.0),
            make_weather_poll(START + SLOT, "2026-10-20T10:00", 99.0),
            make_weather_poll(START + HOUR, "2026-10-20T11:00", 14.0),
            make_weather_poll(START + HOUR, "pending", 0.0),
        ],
        prediction_history=[*forecasts, make_forecast("b", START + 2 * SLOT, 0.5)],
        model_runs=[
            {
                "model_version": version,
                "f1": f1,
                "baseline_f1": 0.5,
                "trained_at": START + slot_offset * SLOT,
            }
            for version, f1, slot_offset in model_runs
        ],
        billing_usage=[
            make_usage_record("x", 18, "7"),
            make_usage_record("x", 19, "2.005"),
            make_usage_record("x", 20, "-1"),
            make_usage_record("y", 20, "1.01"),
            make_usage_record(None, 19, "6.015"),
        ],
    )


def approx_rows(expected):
    return [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in expected
    ]


def test_category_encoding_is_fitted_on_training_rows_only(spark, example_dir):
    columns = (
        "time_bucket",
        "line_code",
        "mode_code",
        "split",
        "label",
        "delay_level",
        "temp_c",
    )
    assert rows(models.encoded_features(spark, example_dir), *columns) == [
        (slot(0), 0, 1, "train", 0, 0.0, 10.0),
        (slot(0), 1, 0, "train", 0, 1.0, 10.0),
        (slot(1), 0, 1, "train", 1, 0.0, None),
        (slot(1), 1, 0, "train", 0, 0.0, None),
        (slot(3), 0, 1, "train", 0, 1.0, None),
        (slot(3), 1, 0, "train", 0, 0.0, None),
        (slot(4), -1, -1, "test", 0, 1.0, 14.0),
        (slot(4), -1, None, "test", 1, 2.0, 14.0),
        (slot(4), 0, 1, "test", 1, 0.0, 14.0),
        (slot(4), 1, 0, "test", 1, 0.0, 14.0),
    ]


def test_feature_drift_is_ks_statistic_between_periods(spark, example_dir):
    drift_df = models.feature_drift(spark, example_dir).filter(
        "feature IN ('delay_level', 'temp_c')"
    )
    assert rows(drift_df) == approx_rows(
        [("delay_level", 0, 0, 1 / 3, 0.75, 0.25), ("temp_c", 4, 0, 10.0, 14.0, 1.0)]
    )


def test_threshold_tuning_breaks_ties_by_lowest_threshold(spark, example_dir):
    metrics_df = accuracy.threshold_tuning(spark, example_dir)
    assert rows(
        metrics_df.filter("is_best OR threshold_pct IN (20, 30, 31, 62, 63)")
    ) == approx_rows(
        [
            (20, 2, 2, 0, 0.5, 1.0, 2 / 3, False),
            (21, 2, 1, 0, 2 / 3, 1.0, 0.8, True),
            (30, 2, 1, 0, 2 / 3, 1.0, 0.8, False),
            (31, 1, 1, 1, 0.5, 0.5, 0.5, False),
            (62, 0, 1, 2, 0.0, 0.0, 0.0, False),
            (63, 0, 0, 2, 0.0, 0.0, 0.0, False),
        ]
    )
