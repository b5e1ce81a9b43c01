"""Approximate aggregates from mergeable sketches, each with one scan and a fixed shuffle size per group."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sign,
    spark_partition_id,
    unix_micros,
    when,
    xxhash64,
)

from slotcast.functions.clock import to_utc_date
from slotcast.operators.rollups import summed, rollup_with_totals

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
DISTINCT_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# The error in a frequent item's count is at most 3.5 / MAX_TRACKED_ITEMS of the total count.
MAX_TRACKED_ITEMS = 2_000


def estimate_daily_coverage(statuses: DataFrame) -> DataFrame:
    """Count timestamped statuses and estimate distinct lines, line slots and reasons per UTC day.

    The row with a null day is the grand total, computed from the union of the daily sketches.
    """
    # Hash the values because the HLL sketch ignores empty strings.
    hashed_columns = {
        "line_count": xxhash64("line_id"),
        "line_slots": xxhash64("line_id", "time_bucket"),
        "reasons": when(col("reason").isNotNull(), xxhash64("reason")),
    }
    daily = statuses.groupBy(to_utc_date("ingested_at").alias("day")).agg(
        count("*").alias("statuses"),
        *[
            hll_sketch_agg(column, DISTINCT_BITS).alias(name)
            for name, column in hashed_columns.items()
        ],
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hashed_columns
    ]
    return rollup_with_totals(daily, ["day"], summed("statuses"), *estimates)


def estimate_arrival_lag(polls: DataFrame) -> DataFrame:
    """Return poll-to-landing lag in seconds per source and UTC day: max and approximate p50/p90/p99."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    lag = (unix_micros("landed_at") - unix_micros("ingested_at")) / 1e6
    return (
        polls.groupBy("source", to_utc_date("ingested_at").alias("day"))
        .agg(
            count("*").alias("polls"),
            F.max(lag).alias("max_lag"),
            percentile_approx(lag, list(percentiles.values()), QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def estimate_daily_auc(
    labelled_predictions: DataFrame, num_quantiles: int = 256
) -> DataFrame:
    """Estimate ROC-AUC per UTC day from ``num_quantiles`` evenly spaced score quantiles per class.

    The error is at most ``1 / num_quantiles + 2 / QUANTILE_ACCURACY``, under 0.005 by default.
    Unlike fixed bins, quantiles keep that bound when scores are concentrated in a narrow range.
    """
    percentiles = expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    is_positive = col("actual_disrupted") == 1
    quantiles = [
        percentile_approx(
            when(in_class, col("disruption_prob")), percentiles, QUANTILE_ACCURACY
        )
        for in_class in (is_positive, ~is_positive)
    ]
    daily = labelled_predictions.groupBy(to_utc_date("predicted_for").alias("day")).agg(
        count("*").alias("judged"),
        count_if(is_positive).alias("positives"),
        quantiles[0].alias("ones"),
        quantiles[1].alias("zeros"),
    )
    net_concordant_pairs = aggregate(
        "ones",
        lit(0.0),
        lambda acc, pos_score: aggregate(
            "zeros",
            acc,
            lambda inner_acc, neg_score: inner_acc + sign(pos_score - neg_score),
        ),
    )
    roc_auc = 0.5 + net_concordant_pairs / (2 * num_quantiles**2)
    return daily.select("day", "judged", "positives", roc_auc.alias("roc_auc"))


def estimate_frequent_reasons(
    statuses: DataFrame, min_share: float = 0.01, num_merge_groups: int = 256
) -> DataFrame:
    """Return reasons given for at least ``min_share`` of disrupted statuses, with estimated counts.

    Reasons below half that share are never returned. Per-task sketches are merged in two stages,
    first into ``num_merge_groups`` groups, so that no single task receives them all.
    """
    disruptions = statuses.filter((col("delay_level") > 0) & col("reason").isNotNull())
    max_tracked = lit(max(MAX_TRACKED_ITEMS, math.ceil(20 / min_share)))
    partial_sketches = (
        disruptions.withColumn("merger", spark_partition_id() % num_merge_groups)
        .groupBy("merger")
        .agg(
            call_function("approx_top_k_accumulate", col("reason"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("statuses"),
        )
    )
    # Grouping by a constant returns no rows for empty input, which avoids merging an empty sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("statuses").alias("all_statuses"),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    candidates = merged.select(
        inline(top_k).alias("reason", "estimate"), "all_statuses"
    )
    return candidates.filter(col("estimate") >= col("all_statuses") * min_share * 0.75)
