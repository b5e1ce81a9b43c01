"""Tests for transforming polls into slot states and feature rows."""

from collections import defaultdict
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.operators.features import (
    filter_recent_rows,
    line_features,
    build_slot_targets,
    with_calendar_features,
)
from slotcast.operators.slots import LINE_ATTRIBUTES, build_slot_levels
from slotcast.operators.statuses import (
    filter_timestamped_polls,
    extract_valid_statuses,
    with_poll_time,
)
from slotcast.operators.timelines import combine, pack_timeline
from slotcast.operators.weather import (
    clean_readings,
    polled_readings,
    align_weather_asof,
    with_weather,
)
from tests.builders import (
    HOUR,
    SEVERITY_BY_LEVEL,
    SLOT,
    at,
    make_dataframe,
    line,
    make_status_poll,
    status,
    timeline,
    make_weather_poll,
)
from tests.compare import assert_results_equal, to_naive_utc, rows

TEN_AM = at("2026-10-20 10:00")


def readings(spark, polls=()):
    return clean_readings(
        polled_readings(with_poll_time(make_dataframe(spark, "weather_polls", polls)))
    )


def features(spark, polls, weather=(), slot=SLOT, **window_kwargs):
    statuses = extract_valid_statuses(
        filter_timestamped_polls(make_dataframe(spark, "status_polls", polls)),
        slot=slot,
    )
    blocks = pack_timeline(statuses, LINE_ATTRIBUTES, slot)
    return line_features(blocks, readings(spark, weather), slot=slot, **window_kwargs)


def test_slot_uses_most_severe_status(spark):
    polls = [
        make_status_poll(TEN_AM, line("a", status(9), status(5, "PlannedWork"))),
        make_status_poll(TEN_AM + timedelta(minutes=14), line("a", status(10))),
        make_status_poll(
            TEN_AM,
            line("b", status(5, "PlannedWork")),
            line("c"),
            line(None, status(6)),
        ),
    ]
    features_df = features(spark, polls)
    assert rows(
        features_df, "line_id", "delay_level", "has_planned_work", "is_disrupted"
    ) == [
        ("a", 1, 1, 1),
        ("b", None, 1, None),
    ]


def test_line_renamed_within_slot_produces_one_row(spark):
    polls = [
        make_status_poll(TEN_AM, line("a", status(10), name="Old", modeName="tube")),
        make_status_poll(TEN_AM, line("a", status(10), name="Young", modeName="dlr")),
        make_status_poll(
            TEN_AM + SLOT, line("a", status(10), name="Old", modeName=None)
        ),
    ]
    assert rows(features(spark, polls), "time_bucket", "line_name", "mode") == [
        (to_naive_utc(TEN_AM), "Young", "tube"),
        (to_naive_utc(TEN_AM + SLOT), "Old", None),
    ]


def test_previous_level_spans_gaps_but_rolling_features_and_target_do_not(spark):
    polls = [
        make_status_poll(TEN_AM, line("a", status(6))),
        make_status_poll(TEN_AM + 300 * HOUR, line("a", status(10))),
    ]
    columns = (
        "delay_level",
        "prev_delay_level",
        "max_delay_level_2h",
        "delay_level_next_1h",
    )
    assert rows(features(spark, polls), *columns) == [
        (0, 2, 0, None),
        (2, None, 2, None),
    ]


def test_lookback_window_covers_nine_slots(spark):
    polls = [
        make_status_poll(TEN_AM + step * SLOT, line("a", status(9)))
        for step in range(11)
    ]
    counts = rows(features(spark, polls), "disrupted_buckets_2h")
    assert [count for (count,) in counts] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 9]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    random=st.randoms(use_true_random=True),
    minutes=st.sampled_from([5, 15, 60]),
    back=st.integers(0, 47),
    forward=st.integers(1, 100),
)
def test_history_and_target_match_reference_implementation(
    spark, random, minutes, back, forward
):
    slot = timedelta(minutes=minutes)
    polls = []
    levels_by_line = defaultdict(dict)
    for line_id, density in {"dense": 0.95, "patchy": 0.4, "rare": 0.02}.items():
        for step in range(300):
            if random.random() < density:
                levels_by_line[line_id][step] = level = random.choice(
                    list(SEVERITY_BY_LEVEL)
                )
                polls.append(
                    make_status_poll(
                        TEN_AM + step * slot,
                        line(line_id, status(SEVERITY_BY_LEVEL[level])),
                    )
                )

    expected = []
    for line_id, levels in sorted(levels_by_line.items()):
        for step, prev_level in zip(levels, [None, *levels.values()]):
            window = [levels.get(i) for i in range(step - back, step + 1)]
            known_levels = [level for level in window if level is not None]
            history = (
                (sum(map(bool, known_levels)), max(known_levels))
                if known_levels
                else (None, None)
            )
            time = to_naive_utc(TEN_AM + step * slot)
            expected.append(
                (line_id, time, prev_level, *history, levels.get(step + forward))
            )

    features_df = features(
        spark, polls, slot=slot, look_back=back * slot, horizon=forward * slot
    )
    history = ("prev_delay_level", "disrupted_buckets_2h", "max_delay_level_2h")
    assert (
        rows(features_df, "line_id", "time_bucket", *history, "delay_level_next_1h")
        == expected
    )


@pytest.mark.parametrize(
    "spans", [{"look_back": 12 * HOUR}, {"horizon": timedelta(minutes=20)}]
)
def test_rejects_windows_incompatible_with_slot_size(spark, spans):
    with pytest.raises(ValueError, match="slots"):
        features(spark, [], **spans)


def test_combining_timelines_is_commutative_and_idempotent(spark):
    first = timeline(spark, TEN_AM, a="01?.....3.2")
    second = timeline(spark, TEN_AM, a="20.?....1..0")
    assert_results_equal(
        combine(second, first, second), timeline(spark, TEN_AM, a="21??....3.20")
    )


def test_target_is_null_when_future_slot_has_no_level(spark):
    targets = build_slot_targets(timeline(spark, TEN_AM, a="000.?03"))
    labels = rows(targets, "time_bucket", "is_disrupted_next_1h")
    assert [label for _, label in labels] == [None, 0, 1, None, None, None]


def test_peak_hours_use_local_time_and_exclude_weekends(spark):
    peak_at_utc = {
        "05:45": 0,
        "06:00": 1,
        "08:45": 1,
        "09:00": 0,
        "15:00": 1,
        "19:00": 0,
    }
    expected = {at(f"2026-10-23 {time}"): peak for time, peak in peak_at_utc.items()}
    expected[at("2026-10-24 07:00")] = 0
    slots = spark.createDataFrame(
        [(time,) for time in expected], "time_bucket timestamp"
    )
    actual = rows(with_calendar_features(slots), "time_bucket", "is_peak")
    assert actual == [(to_naive_utc(time), peak) for time, peak in expected.items()]


def test_weather_deduplication_keeps_all_values_from_first_poll(spark):
    observed_at = "2026-10-20T10:00"
    polls = [
        make_weather_poll(TEN_AM, observed_at, 1.0, ingested_at="clock unset"),
        make_weather_poll(TEN_AM + SLOT, observed_at, 2.0),
        make_weather_poll(TEN_AM, observed_at, None),
        make_weather_poll(TEN_AM, observed_at, 4.0),
        make_weather_poll(TEN_AM, "pending", 5.0),
    ]
    assert rows(readings(spark, polls), "observed_at", "temp_c") == [
        (to_naive_utc(TEN_AM), None)
    ]


def test_weather_joins_on_exact_time_or_asof_within_one_hour(spark):
    weather = [
        make_weather_poll(TEN_AM, "2026-10-20T10:00", 1.0),
        make_weather_poll(TEN_AM, "2026-10-20T11:22", 2.0),
    ]
    polls = [
        make_status_poll(TEN_AM + step * SLOT, line("a", status(10)))
        for step in range(-1, 7)
    ]
    exact_df = features(spark, polls, weather)
    asof_df = with_weather(
        exact_df.select("time_bucket"), align_weather_asof(readings(spark, weather))
    )

    def collect_temperatures(df):
        return [temp for _, temp in rows(df, "time_bucket", "temp_c")]

    assert collect_temperatures(exact_df) == [
        None,
        1.0,
        None,
        None,
        None,
        None,
        None,
        None,
    ]
    assert collect_temperatures(asof_df) == [None, 1.0, 1.0, 1.0, 1.0, 1.0, None, 2.0]


def test_recent_rows_cover_latest_four_slots_across_all_lines(spark):
    slots = build_slot_levels(timeline(spark, TEN_AM, a="000000", b="111", c="22"))
    assert rows(filter_recent_rows(slots), "line_id") == [("a",)] * 4 + [("b",)]
