"""Tests for versioned tables, the forecast history and the JSON snapshot."""

import json
import math
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, timestamp_seconds, when

from slotcast.jobs.hourly import export_snapshot
from slotcast.operators.forecasts import get_latest_forecasts
from slotcast.session import configured
from slotcast.sources.history import ForecastHistory
from slotcast.sources.snapshot import FILE_NAME, read_snapshot
from slotcast.sources.versioned import UNDATED, VersionedTable
from tests.builders import HOUR, at, make_forecast, make_dataframe, timeline
from tests.compare import to_naive_utc, rows

MONDAY = at("2026-10-19 10:00")
TUESDAY = at("2026-10-20 10:00")
SCHEMA = "time timestamp, value int"


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "time")
    table.append(spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2), (None, 3)], SCHEMA))
    return table


@pytest.fixture
def history(spark, tmp_path):
    history = ForecastHistory(spark, str(tmp_path))
    forecasts = [
        make_forecast("a", MONDAY, 0.1),
        make_forecast("a", TUESDAY, 0.2, current_delay_level=math.nan),
    ]
    history.restore(make_dataframe(spark, "prediction_history", forecasts))
    return history


def test_replace_days_rewrites_only_target_partitions(spark, table):
    before_df = table.read()
    table.replace_days(
        {TUESDAY.date()}, spark.createDataFrame([(TUESDAY, 4), (MONDAY, 5)], SCHEMA)
    )
    assert table.days() == {UNDATED, date(2026, 10, 19), date(2026, 10, 20)}
    assert table.days_changed_since(1) == {TUESDAY.date()}
    assert [name[-10:] for name in table.unused_folders()] == ["2026-10-20"]
    assert rows(table.read(), "value") == [(1,), (3,), (4,)]
    assert (
        rows(before_df, "value")
        == rows(table.read(version=1), "value")
        == [(1,), (2,), (3,)]
    )


def test_read_since_prunes_earlier_partitions(table):
    recent_df = table.read_since(MONDAY + 20 * HOUR)
    assert rows(recent_df) == [(to_naive_utc(TUESDAY), 2)]
    assert len(recent_df.inputFiles()) == 1


def test_failed_write_leaves_table_unchanged(table):
    failing_col = when(col("value") == 2, raise_error("stopped")).otherwise(0)
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.overwrite(table.read().withColumn("value", failing_col))
    assert rows(table.read(), "value") == [(1,), (2,), (3,)]


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    def merge_with_concurrent_append(target_df, updates_df):
        table.append(spark.createDataFrame([(MONDAY, 8)], SCHEMA))
        return target_df.union(updates_df)

    with pytest.raises(Py4JJavaError, match="already exists"):
        table.merge(
            spark.createDataFrame([(MONDAY, 9)], SCHEMA), merge_with_concurrent_append
        )
    assert rows(table.read(), "value") == [(1,), (2,), (3,), (8,)]


def test_new_history_is_empty_with_expected_schema(spark, tmp_path):
    history = ForecastHistory(spark, str(tmp_path))
    assert history.row_count() == 0
    assert (
        history.table.read().dtypes
        == make_dataframe(spark, "prediction_history", []).dtypes
    )


def test_forecast_upsert_is_idempotent(spark, history):
    updates = [make_forecast("a", MONDAY, 0.9), make_forecast("A", MONDAY, 0.8)]
    for _ in range(2):
        history.upsert(make_dataframe(spark, "prediction_history", updates))
    assert rows(
        history.table.read(), "line_id", "disruption_prob", "current_delay_level"
    ) == [
        ("A", 0.8, None),
        ("a", 0.2, None),
        ("a", 0.9, None),
    ]


def test_upsert_rejects_duplicate_keys(spark, history):
    with pytest.raises(ValueError, match="repeat a line and slot"):
        history.upsert(
            make_dataframe(
                spark, "prediction_history", [make_forecast("b", MONDAY, 0.9)] * 2
            )
        )
    assert history.row_count() == 2


def test_merge_applies_batches_in_order_and_rejects_batches_with_duplicates(
    spark, history
):
    batches = [
        make_forecast("a", MONDAY, 0.3, batch_id=1, scored_at=TUESDAY),
        make_forecast("a", MONDAY, 0.6, batch_id=2),
        make_forecast("a", MONDAY, 0.7, batch_id=3),
        *[make_forecast("b", MONDAY, 0.7, batch_id=3)] * 3,
    ]
    for _ in range(2):
        rejected_df = history.merge_batches(
            make_dataframe(spark, "score_batches", batches)
        )
        assert rows(rejected_df, "batch_id", "repeated_keys", "extra_rows") == [
            (3, 1, 2)
        ]
        assert rows(history.table.read(), "disruption_prob") == [(0.2,), (0.6,)]


def test_fill_gaps_preserves_existing_forecasts(spark, history):
    backfill_df = make_dataframe(
        spark,
        "prediction_history",
        [make_forecast(line_id, MONDAY, 0.9) for line_id in "ab"],
    )
    assert rows(history.fill_gaps(backfill_df), "line_id") == [("b",)]
    assert history.fill_gaps(backfill_df).isEmpty()
    assert rows(history.table.read(), "disruption_prob") == [(0.1,), (0.2,), (0.9,)]


def publish(spark, output_dir, forecasts):
    forecasts_df = make_dataframe(spark, "prediction_history", forecasts)
    outcomes_df = timeline(spark, TUESDAY, a="1")
    export_snapshot(
        get_latest_forecasts(forecasts_df),
        forecasts_df,
        outcomes_df,
        str(output_dir),
        TUESDAY + HOUR,
    )
    return json.loads((output_dir / FILE_NAME).read_text(encoding="utf-8"))


def test_snapshot_export_overwrites_single_json_file(spark, tmp_path):
    assert publish(spark, tmp_path, [])["lines"] == []
    forecasts = [
        make_forecast("a", TUESDAY - HOUR, 0.7),
        make_forecast(
            "a",
            TUESDAY,
            0.4999,
            line_name='Été\n"x"',
            mode=None,
            current_delay_level=2.0,
        ),
    ]
    assert publish(spark, tmp_path, forecasts) == {
        "generated_at": "2026-10-20T11:00:00+00:00",
        "scored_at": "2026-10-20T10:15:00+00:00",
        "predicted_for": "2026-10-20T11:00:00+00:00",
        "model_version": 1,
        "track_record_24h": {"caught": 1, "total": 1, "false_alarms": 0, "checked": 1},
        "lines": [
            {
                "id": "a",
                "name": 'Été\n"x"',
                "mode": None,
                "now": "Severe delays",
                "now_disrupted": True,
                "probability": 0.5,
                "band": "watch",
            }
        ],
    }
    assert [path.name for path in tmp_path.glob("[!.]*")] == [FILE_NAME]


def test_snapshot_round_trip_preserves_line_order_across_partitions(spark, tmp_path):
    line_ids = [f"{index:03d}" for index in range(300)]
    multi_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4k",
    }
    with configured(spark, multi_partition_conf):
        snapshot = publish(
            spark,
            tmp_path,
            [make_forecast(line_id, TUESDAY, 0.1) for line_id in line_ids[::-1]],
        )
        loaded_rows = rows(read_snapshot(spark, str(tmp_path)), "position", "id")
    assert [entry["id"] for entry in snapshot["lines"]] == line_ids
    assert loaded_rows == list(enumerate(line_ids, start=1))


def test_single_task_writes_many_date_partitions_without_sorting(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "time timestamp", "time", arranged=True
    )
    descending_time_col = timestamp_seconds((40 - col("id")) * 86_400).alias("time")
    with configured(spark, {"spark.sql.maxConcurrentOutputFileWriters": "0"}):
        table.append(spark.range(40, numPartitions=1).select(descending_time_col))
    mtimes = [
        partition_dir.stat().st_mtime_ns
        for partition_dir in sorted(tmp_path.glob("data/*/_day=*"))
    ]
    assert len(mtimes) == 40 and mtimes == sorted(mtimes, reverse=True)
