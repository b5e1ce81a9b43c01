"""Tests that an incremental feature refresh rebuilds only the affected daily partitions."""

from datetime import timedelta

import pytest

from slotcast.operators.features import line_features
from slotcast.operators.slots import LINE_ATTRIBUTES
from slotcast.operators.statuses import (
    filter_timestamped_polls,
    extract_valid_statuses,
    with_poll_time,
)
from slotcast.operators.weather import polled_readings
from slotcast.streaming.incremental import (
    ReadingStore,
    TimelineStore,
    open_feature_table,
    refresh_features,
)
from tests.builders import (
    SLOT,
    at,
    make_dataframe,
    line,
    make_status_poll,
    status,
    make_weather_poll,
)
from tests.compare import assert_results_equal

START = at("2026-10-01 00:00")
DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def days_rebuilt(spark, tmp_path_factory):
    """Return a function that ingests polls, refreshes features and lists the rebuilt days.

    Seeds 20 days for two lines: one polled every slot, the other only on the first and last day.
    """
    root = str(tmp_path_factory.mktemp("gold"))
    timeline = TimelineStore(spark, root, by=LINE_ATTRIBUTES)
    weather = ReadingStore(spark, root)
    table = open_feature_table(spark, root)

    def ingest_and_refresh(*polls):
        if polls[0]["source"] == "weather":
            weather.absorb(
                polled_readings(
                    with_poll_time(make_dataframe(spark, "weather_polls", polls))
                )
            )
        else:
            timeline.absorb(
                extract_valid_statuses(
                    filter_timestamped_polls(
                        make_dataframe(spark, "status_polls", polls)
                    )
                )
            )
        days = refresh_features(table, timeline, weather)
        if days:
            assert_results_equal(
                table.read(), line_features(timeline.table.read(), weather.table.read())
            )
        return sorted(day.day for day in days)

    dense_polls = [
        make_status_poll(START + step * SLOT, line("steady", status(10)))
        for step in range(20 * 96)
    ]
    sparse_polls = [
        make_status_poll(START + days * DAY, line("rare", status(9)))
        for days in (0, 19)
    ]
    assert len(ingest_and_refresh(*dense_polls, *sparse_polls)) == 20
    return ingest_and_refresh


def test_duplicate_poll_rebuilds_no_partitions(days_rebuilt):
    assert (
        days_rebuilt(make_status_poll(START + 2 * DAY, line("steady", status(10))))
        == []
    )


def test_late_poll_at_day_boundary_rebuilds_both_partitions(days_rebuilt):
    assert days_rebuilt(
        make_status_poll(START + 4 * DAY, line("steady", status(6)))
    ) == [4, 5]
    assert days_rebuilt(
        make_status_poll(START + 7 * DAY - SLOT, line("steady", status(6)))
    ) == [7, 8]


def test_late_poll_rebuilds_partition_of_next_slot_across_gap(days_rebuilt):
    assert days_rebuilt(
        make_status_poll(START + 10.5 * DAY, line("rare", status(2)))
    ) == [11, 20]


def test_weather_reading_rebuilds_its_partition_only_once(days_rebuilt):
    reading = make_weather_poll(START + 13 * DAY, "2026-10-14T00:00", 9.5)
    assert [days_rebuilt(reading), days_rebuilt(reading)] == [[14], []]
