"""Stored tables that follow streams: lateness, order, restarts and replays must not matter."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from slotcast.functions.levels import LabelRule
from slotcast.ml.dataset import split_by_time
from slotcast.operators.slots import LINE_ATTRIBUTES
from slotcast.operators.statuses import filter_timestamped_polls, extract_valid_statuses
from slotcast.plans import layers_sql, live, live_sql
from slotcast.plans.inputs import Inputs
from slotcast.sources.schemas import SLOT_FIELDS
from slotcast.sources.versioned import CommitLog
from slotcast.streaming import line_views
from slotcast.streaming.incremental import (
    ReadingStore,
    TimelineStore,
    open_feature_table,
    refresh_features,
)
from tests.awkward import awkward_tables
from tests.builders import (
    HOUR,
    at,
    make_dataframe,
    line,
    make_status_poll,
    status,
    write_tables,
)
from tests.compare import assert_results_equal, rows, run_sql

TEN, DAY = at("2026-10-10 10:00"), 24 * HOUR

VIEWS = [
    live.stream_slot_rollup,
    live.stream_status_weather,
    live.stream_recent_history,
    live.stream_horizon_labels,
    live.stream_level_changes,
    live.stream_predictions_upsert,
    live.stream_track_record,
    live.stream_feed_staleness,
    live.stream_usage_totals,
]


def write_shuffled_batches(folder, waves, at_once=()):
    """Deal the awkward tables out in shuffled waves, yielding the folder after each."""
    shuffled = {
        name: Random(2).sample(rows, len(rows))
        for name, rows in awkward_tables().items()
    }
    write_tables(folder, **{name: shuffled.pop(name) for name in at_once})
    for wave in range(waves):
        yield write_tables(
            folder, **{name: rows[wave::waves] for name, rows in shuffled.items()}
        )


@pytest.mark.parametrize("view", VIEWS, ids=lambda view: view.__name__)
def test_a_view_equals_its_sql_after_late_rows_and_a_replay(
    spark, tmp_path, monkeypatch, view
):
    root = str(tmp_path / "view")
    commit = CommitLog.write
    starts_from = (
        ["prediction_history"] if view is live.stream_predictions_upsert else []
    )
    arrivals = write_shuffled_batches(tmp_path / "tables", waves=3, at_once=starts_from)

    def stop_after_committing(*arguments):
        commit(*arguments)
        raise OSError("stopped before the checkpoint")

    view(spark, next(arrivals), root=root)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(CommitLog, "write", stop_after_committing)
        view(spark, next(arrivals), root=root)
    data_dir = next(arrivals)
    expected = run_sql(getattr(live_sql, view.__name__.upper()), data_dir)
    assert_results_equal(view(spark, data_dir, root=root), expected)

    commits = set(tmp_path.glob("**/_commits/*.json"))
    view(spark, data_dir, root=root)
    assert set(tmp_path.glob("**/_commits/*.json")) == commits


def test_each_observation_is_written_once_and_never_changes(spark, tmp_path):
    written = set()
    for data_dir in write_shuffled_batches(tmp_path / "tables", waves=3):
        stored = rows(
            live.stream_weather_dedup(spark, data_dir, root=str(tmp_path / "view"))
        )
        assert written <= set(stored)
        written = set(stored)
    times = rows(run_sql(layers_sql.SILVER_WEATHER, data_dir), "observed_at")
    assert [row[:1] for row in stored] == times
    assert written <= set(rows(run_sql(live_sql.POLLED_READINGS, data_dir)))


def test_a_late_poll_withdraws_a_change_logged_days_later(spark, tmp_path):
    def deliver(*polls):
        data_dir = write_tables(tmp_path / "tables", status_polls=polls)
        changes = live.stream_level_changes(
            spark, data_dir, root=str(tmp_path / "view")
        )
        return [
            (time.day, change)
            for time, change in rows(changes, "time_bucket", "change")
        ]

    normal, notice, severe = (line("a", status(severity)) for severity in (10, 5, 6))
    assert (
        deliver(make_status_poll(TEN, normal), make_status_poll(TEN + 3 * DAY, notice))
        == []
    )
    assert deliver(make_status_poll(TEN + 9 * DAY, severe)) == [(19, "onset")]
    assert deliver(make_status_poll(TEN + 5 * DAY, severe)) == [(15, "onset")]
    assert deliver(make_status_poll(TEN, severe)) == []


def test_a_view_can_keep_running_in_the_background(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", status_polls=[make_status_poll(TEN, line("a", status(10)))]
    )
    statuses = Inputs(spark, data_dir, streaming=True).timed_statuses()
    labels = line_views.maintain_labels(
        statuses, str(tmp_path / "view"), every="200 milliseconds"
    )
    [query] = spark.streams.active
    try:
        write_tables(
            tmp_path / "tables",
            status_polls=[make_status_poll(TEN + HOUR, line("a", status(6)))],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(labels.read(), "delay_level", "delay_level_next_1h") == [(0, 2)]


def test_a_feature_refresh_spares_earlier_days_but_reaches_a_distant_next_row(
    spark, tmp_path
):
    root = str(tmp_path)
    timeline = TimelineStore(spark, root, LINE_ATTRIBUTES)
    table = open_feature_table(spark, root)

    def refresh():
        return {
            day.day
            for day in refresh_features(table, timeline, ReadingStore(spark, root))
        }

    def absorb(severity, *days):
        polls = [
            make_status_poll(TEN + day * DAY, line("a", status(severity)))
            for day in days
        ]
        timeline.absorb(
            extract_valid_statuses(
                filter_timestamped_polls(make_dataframe(spark, "status_polls", polls))
            )
        )

    absorb(9, 0, 9)
    assert refresh() == {10, 19}
    absorb(2, 4)
    assert refresh() == {14, 19}
    assert refresh() == set()
    previous = rows(table.read(), "time_bucket", "prev_delay_level")
    assert [level for _, level in previous] == [None, 1, 3]
