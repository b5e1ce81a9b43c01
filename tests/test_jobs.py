"""Tests for the scheduled jobs, from landing files to the snapshot, and their CLI."""

import json

import pytest
from slotcast.functions.levels import LabelRule
from slotcast.plans import ingestion
from slotcast.plans.inputs import AS_OF
from tests.builders import (
    HOUR,
    to_landing_files,
    at,
    make_forecast,
    line,
    make_status_poll,
    status,
    make_weather_poll,
    write_tables,
)
from tests.compare import rows

TEN_AM = at("2026-10-20 10:00")


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    """Write an archive of synthetic files covering every lineage outcome.

    One file is truncated. The "used" files land later, for a second run.
    """
    polls = {
        "line_status/used": make_status_poll(
            TEN_AM, line("a", status(9), status(6)), line("b", status(5))
        ),
        "line_status/unused": make_status_poll(
            TEN_AM, line("a", status(9)), ingested_at="soon"
        ),
        "line_status/no_data": make_status_poll(TEN_AM, line("a")),
        "weather/unused": make_weather_poll(TEN_AM, "2026-10-20T09:00", 8.0),
        "weather/superseded": make_weather_poll(TEN_AM + HOUR, "2026-10-20T10:00", 1.0),
        "weather/used": make_weather_poll(TEN_AM, "2026-10-20T10:00", None),
    }
    content_by_path = {"weather/empty": " ", "weather/broken": '{"pay'}
    content_by_path |= zip(polls, to_landing_files(polls.values()).values())
    files = [
        {
            "file_path": path,
            "content": text,
            "landed_at": AS_OF if "/used" in path else TEN_AM,
        }
        for path, text in content_by_path.items()
    ]
    data_dir = tmp_path_factory.mktemp("archive")
    history = [make_forecast("a", TEN_AM, 0.5)]
    return write_tables(data_dir, landing_files=files, prediction_history=history)


def test_lineage_audit_reports_outcome_for_each_file(spark, archive_dir):
    lineage_df = ingestion.file_lineage_audit(spark, archive_dir)
    assert rows(lineage_df, "file_path", "outcome", "silver_rows", "gold_rows") == [
        ("line_status/no_data", "no_data", 0, 0),
        ("line_status/unused", "unused", 1, 0),
        ("line_status/used", "used", 3, 2),
        ("weather/broken", "broken", 0, 0),
        ("weather/empty", "empty", 0, 0),
        ("weather/superseded", "superseded", 0, 0),
        ("weather/unused", "unused", 1, 0),
        ("weather/used", "used", 1, 2),
    ]
