"""Tests for operators that choose a strategy by data size, above and below each threshold."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from slotcast.operators import joins, ordering
from slotcast.operators.components import find_connected_components
from slotcast.session import configured
from tests.compare import assert_results_equal, get_physical_plan, rows


@pytest.fixture(params=[25, ordering.ROWS_PER_RANGE], ids=["many ranges", "one range"])
def values(request, monkeypatch):
    """Return skewed ``place, side, value`` rows: a third share a group, a third share a value."""
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", request.param)
    rng = Random(1)
    return [
        (
            place,
            rng.choice(("hot", None, str(place % 7))),
            rng.choice((5, place, -place)),
        )
        for place in range(300)
    ]


def table(spark, values):
    return spark.createDataFrame(values[::-1], "place int, side string, value int")


def test_running_totals_restart_in_each_group(spark, values):
    group_totals, expected = Counter(), []
    for place, side, value in values:
        group_totals[side] += value
        expected.append((place, group_totals[side], side))
    amounts = {"sum": col("value")}
    totals_df = ordering.with_running_totals(
        table(spark, values), ["place"], amounts, within=["side"]
    )
    assert rows(totals_df, "place", "sum", "sum_overall") == [
        (place, total, group_totals[side]) for place, total, side in expected
    ]


def test_running_maxima_carry_across_all_null_ranges(spark, values):
    sparse_col = when(col("place") % 100 == 0, col("value"))
    maxima_df = ordering.with_running_maxima(
        table(spark, values), ["place"], {"best": sparse_col}
    )
    expected = accumulate((values[place - place % 100][2] for place in range(300)), max)
    assert rows(maxima_df, "place", "best") == list(enumerate(expected))


def test_row_numbers_follow_sort_order(spark, values):
    numbered_df = ordering.with_row_number(
        table(spark, values), [desc("value"), "place"]
    )
    expected = sorted(values, key=lambda row: (-row[2], row[0]))
    assert [
        row[1:] for row in rows(numbered_df, "position", "place", "side", "value")
    ] == expected


def test_ties_share_a_rank(spark, values):
    ranked_df = ordering.with_rank(table(spark, values), "value", "rank")
    assert dict(ranked_df.dtypes)["rank"] == "bigint"
    assert rows(ranked_df, "place", "rank") == [
        (place, 1 + sum(other > value for *_, other in values))
        for place, _, value in values
    ]


@pytest.mark.parametrize(
    ("max_bytes", "strategy"),
    [(20_000, "BroadcastHashJoin"), (10_000, "SortMergeJoin")],
)
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, max_bytes, strategy
):
    lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), 1_000))
    joined_df = spark.range(100).join(
        joins.broadcast_if_small(lookup_df, max_bytes), "id", "left"
    )
    assert strategy in get_physical_plan(joined_df)
    assert joined_df.agg(count("*"), count("text")).first() == (100, 10)


def test_block_nested_join_matches_regular_join(spark):
    join_key = when(col("id") % 3 > 0, col("id") % 11).otherwise(-1).alias("key")
    left_df, right_df = (
        spark.range(90).select(join_key, col("id").alias(name)) for name in "ab"
    )
    assert_results_equal(
        joins.block_nested_join(left_df, right_df, ["key"], tile_rows=4),
        left_df.join(right_df, "key"),
    )


def test_upsert_matches_null_keys(spark):
    schema = "key string, value int"
    target_df = spark.createDataFrame([(None, 1), ("kept", 1), ("updated", 1)], schema)
    updates_df = spark.createDataFrame(
        [(None, 2), ("updated", None), ("added", 2)], schema
    )
    assert dict(rows(joins.upsert(target_df, updates_df, ["key"]))) == {
        None: 2,
        "kept": 1,
        "updated": None,
        "added": 2,
    }


def test_changed_rows_use_null_safe_equality(spark):
    schema = "key int, value int"
    before_df = spark.createDataFrame([(1, None), (2, None), (3, 3)], schema)
    after_df = spark.createDataFrame([(1, None), (2, 2), (3, 3), (4, None)], schema)
    changes_df = joins.get_changed_rows(before_df, after_df, ["key"])
    assert rows(changes_df) == [(2, 2, "update"), (4, None, "insert")]


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    chain = Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, spoke) for spoke in range(300, 399)),
        *[(500, 501), (501, 502), (502, 500), (500, 501), (600, 600)],
    ]
    component_by_node = dict(
        rows(find_connected_components(spark.createDataFrame(edges, "a int, b int")))
    )
    components = (range(200), range(300, 400), range(500, 503))
    assert component_by_node == {
        node: component[0] for component in components for node in component[1:]
    }


def test_connected_components_with_broadcast_disabled(spark):
    edges = [(99, spoke) for spoke in range(99)] + [(200, 201), (201, 202)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a int, b int"), max_broadcast=0
    )
    assert dict(rows(components_df)) == dict.fromkeys(range(1, 100), 0) | {
        201: 200,
        202: 200,
    }


def test_summary_join_salts_hot_key_across_partitions(spark):
    skewed_df = spark.range(900).withColumn("key", expr("if(id % 3 = 0, -1, id % 50)"))
    summary_df = skewed_df.groupBy("key").count()
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = joins.join_summary(
            skewed_df, summary_df, ["key"], max_bytes=0, salt_rows=20
        )
        key_partitions = rows(
            joined_df.select("key", spark_partition_id().alias("task"))
        )
    assert len({partition_id for key, partition_id in key_partitions if key == -1}) > 4
    assert_results_equal(joined_df, skewed_df.join(summary_df, "key"))
