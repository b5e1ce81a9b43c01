"""Tests for slot activity aggregation, which shuffles by hour but must match a plain groupBy."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slotcast.operators.slots import SLOT_KEY, combine_activity, aggregate_slot_activity
from slotcast.operators.statuses import extract_valid_statuses, with_poll_time
from slotcast.plans import live
from tests.awkward import awkward_tables
from tests.builders import (
    HOUR,
    SLOT,
    at,
    make_dataframe,
    line,
    make_status_poll,
    status,
    write_tables,
)
from tests.compare import assert_results_equal, get_physical_plan

TEN = at("2026-10-20 10:00")


@pytest.mark.parametrize("slot", [SLOT, timedelta(minutes=7), 2 * HOUR])
def test_activity_matches_group_by_with_nulls_duplicates_and_gaps(spark, slot):
    edge_case_polls = [
        make_status_poll(TEN, line("a", status(5)), ingested_at=None),
        make_status_poll(
            TEN + 3 * SLOT, line("a", status(5)), line("unnamed", status(9))
        ),
        make_status_poll(
            at("1969-12-31 23:59:59"), line("a", status(6, "PlannedWork"))
        ),
    ]
    polls_df = make_dataframe(
        spark, "status_polls", awkward_tables()["status_polls"] + 2 * edge_case_polls
    )
    statuses_df = extract_valid_statuses(with_poll_time(polls_df), slot=slot).replace(
        "unnamed", None, "line_id"
    )
    expected_df = statuses_df.groupBy(SLOT_KEY).agg(
        F.max("delay_level").alias("delay_level"),
        F.max("is_planned").cast("int").alias("has_planned_work"),
        F.max(col("delay_level") > 0).cast("int").alias("is_disrupted"),
        F.max("ingested_at").alias("last_polled"),
    )
    assert_results_equal(aggregate_slot_activity(statuses_df), expected_df)
    predicates = ("status_severity < 10", "status_severity > 6", "false")
    assert_results_equal(
        combine_activity(
            *(aggregate_slot_activity(statuses_df.filter(p)) for p in predicates)
        ),
        expected_df,
    )


def test_slot_rollup_writes_one_file_per_day_without_shuffling_slots(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    for line_id in "ab":
        polls = [
            make_status_poll(TEN + slot_index * SLOT, line(line_id, status(9)))
            for slot_index in range(96)
        ]
        data_dir = write_tables(tmp_path / "tables", status_polls=polls)
        rollup_df = live.stream_slot_rollup(
            spark, data_dir, root=str(tmp_path / "view")
        )
        assert len(rollup_df.inputFiles()) == 2
        # Plans print the final operator first.
        slot_plan, stack_operator, hourly_plan = plans.pop().partition("Generate stack")
        assert stack_operator and "Exchange" not in slot_plan
        assert hourly_plan.count("REBALANCE") == 1
    assert rollup_df.count() == 2 * 96
