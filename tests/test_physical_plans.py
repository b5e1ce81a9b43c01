"""Tests for physical plan properties that determine scalability on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from slotcast.ml.dataset import labelled
from slotcast.ml.encoding import INPUT_COLUMNS, TargetRateEncoder
from slotcast.operators.timelines import kept_by_line
from slotcast.plans import accuracy, lines
from slotcast.plans.inputs import Inputs
from slotcast.scratch import new_scratch_path, get_scratch_root
from slotcast.session import configured
from tests.compare import get_physical_plan, rows


def get_scan_details(df, field_name):
    return "\n".join(
        re.findall(f"{field_name}: .*", get_physical_plan(df, "formatted"))
    )


@pytest.mark.parametrize(
    "query",
    [
        lambda spark, data_dir: Inputs(spark, data_dir).features(),
        lines.disruption_episodes,
    ],
)
def test_slots_are_not_shuffled_after_explode(spark, awkward_dir, query):
    # Plans print the final operator first, and the last generator to run explodes the slots.
    after_explode, before_explode = get_physical_plan(query(spark, awkward_dir)).split(
        "Generate", 1
    )
    assert "Exchange" not in after_explode
    assert "partial_bit_or" in before_explode


def test_sort_merge_join_on_line_id_reuses_existing_partitioning(spark, awkward_dir):
    features_df = Inputs(spark, awkward_dir).features(arrange=kept_by_line)
    codes_df = spark.createDataFrame(
        [("hub", 0.5)], "line_id string, code double"
    ).hint("merge")
    plan = get_physical_plan(features_df.join(codes_df, "line_id", "left"))
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_largest_codegen_method_is_within_jit_size_limit(spark, awkward_dir):
    train_df = labelled(Inputs(spark, awkward_dir).features(arrange=kept_by_line))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        examples_df = (
            TargetRateEncoder.fit(train_df)
            .encode(train_df)
            .groupBy(*INPUT_COLUMNS.values())
            .count()
        )
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(examples_df, "codegen")
        )
    assert max(map(int, method_sizes)) < 8_000


def test_feature_scan_prunes_notice_text_columns(spark, awkward_dir):
    read_schema = get_scan_details(Inputs(spark, awkward_dir).features(), "ReadSchema")
    assert (
        "statusSeverity" in read_schema
        and "reason" not in read_schema
        and "Description" not in read_schema
    )


def test_trailing_window_filters_are_pushed_down(spark, awkward_dir):
    pushed_filters = get_scan_details(
        accuracy.track_record_24h(spark, awkward_dir), "PushedFilters"
    )
    assert "GreaterThanOrEqual(predicted_for," in pushed_filters
    assert "GreaterThanOrEqual(ingested_at,2026-10-24)" in pushed_filters


def test_scratch_path_uses_shared_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_nested_config_overrides_are_reverted_on_error(spark):
    key = "spark.sql.files.openCostInBytes"
    original_value = spark.conf.get(key)
    with pytest.raises(OSError), configured(spark, {key: "1k"}), configured(
        spark, {key: "1k"}
    ):
        raise OSError
    assert spark.conf.get(key) == original_value
