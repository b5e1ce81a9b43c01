"""Tests for sketch error bounds, and for numerical fits against reference implementations."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from slotcast.operators import calibration, sketches
from slotcast.plans import accuracy, accuracy_sql, audits, audits_sql, lines, lines_sql
from tests.builders import at
from tests.compare import records, rows, run_sql


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pairwise_auc(scores, outcomes):
    positives = scores[outcomes == 1]
    negatives = scores[outcomes == 0]
    if not (len(positives) and len(negatives)):
        return None
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def assert_optimal_fit(fit, probs, outcomes):
    clipped = np.clip(probs, *calibration.PROBABILITY_RANGE)
    x = np.log(clipped / (1 - clipped))
    logits = fit["slope"] * x + fit["intercept"]
    residuals = (1 + np.tanh(logits / 2)) / 2 - outcomes
    gradient = (residuals @ x + fit["slope"] - 1, residuals.sum() + fit["intercept"])
    assert fit["judged"] == len(x)
    assert gradient == pytest.approx((0, 0), abs=1e-7)
    assert fit["loss_before"] == pytest.approx(
        np.mean(np.logaddexp(0, x) - outcomes * x)
    )
    assert fit["loss_after"] == pytest.approx(
        np.mean(np.logaddexp(0, logits) - outcomes * logits)
    )
    assert fit["loss_after"] <= fit["loss_before"]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = rows(run_sql(audits_sql.EXACT_DAILY_COVERAGE, data_dir))
    estimated = rows(audits.approx_daily_coverage(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimate, expected in zip(estimated, exact):
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = rows(run_sql(audits_sql.SORTED_ARRIVAL_LAGS, data_dir))
    estimated = rows(audits.approx_arrival_lag(spark, data_dir))
    for estimate, (source, day, lags) in zip(estimated, exact, strict=True):
        assert estimate[:4] == (source, day, len(lags), lags[-1])
        for prob, quantile in zip((0.5, 0.9, 0.99), estimate[4:]):
            min_rank = max(math.floor((prob - 0.005) * len(lags)), 1)
            max_rank = min(math.ceil((prob + 0.005) * len(lags) + 1), len(lags))
            assert lags[min_rank - 1] <= quantile <= lags[max_rank - 1]


def test_frequent_reasons_include_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    exact = dict(rows(run_sql(audits_sql.EXACT_REASON_COUNTS, data_dir)))
    total = sum(exact.values())
    estimated = rows(audits.frequent_reasons(spark, data_dir))
    frequent = {reason for reason, count in exact.items() if count >= 0.01 * total}
    assert frequent <= {reason for reason, *_ in estimated}
    for reason, estimate, status_count in estimated:
        assert status_count == total
        assert exact[reason] >= 0.005 * total
        assert abs(estimate - exact[reason]) <= 0.005 * total


def test_frequent_reasons_handle_cardinality_above_sketch_capacity(spark):
    row_id = col("id")
    reason = (
        when(row_id % 100 == 0, "one in a hundred")
        .when(row_id % 250 == 1, "one in 250")
        .otherwise(row_id.cast("string"))
    )
    statuses = spark.range(100_000).select(
        reason.alias("reason"), lit(1).alias("delay_level")
    )
    [(top_reason, estimate, total)] = rows(sketches.estimate_frequent_reasons(statuses))
    assert (top_reason, total) == ("one in a hundred", 100_000)
    assert estimate == pytest.approx(1_000, abs=500)


def test_daily_auc_is_within_error_bound(spark, data_dir):
    evaluated = run_sql(accuracy_sql.EVALUATED_FORECASTS, data_dir).to_pandas()
    by_day = evaluated.groupby(evaluated.predicted_for.dt.date)
    estimated = rows(accuracy.approx_daily_auc(spark, data_dir))
    for estimate, (day, group) in zip(estimated, by_day, strict=True):
        exact = pairwise_auc(group.disruption_prob.to_numpy(), group.outcome.to_numpy())
        assert estimate == (
            day,
            len(group),
            group.outcome.sum(),
            pytest.approx(exact, abs=0.005),
        )


def test_daily_auc_is_within_error_bound_for_clustered_scores(spark):
    rng = np.random.default_rng(5)
    outcomes = rng.integers(0, 2, 4_000)
    scores = 0.5 + 1e-9 * (rng.normal(size=4_000) + outcomes)
    evaluated = spark.createDataFrame(
        pd.DataFrame({"disruption_prob": scores, "actual_disrupted": outcomes})
    ).withColumn("predicted_for", lit(at("2026-10-20 10:00")))
    [row] = records(sketches.estimate_daily_auc(evaluated))
    assert row["roc_auc"] == pytest.approx(pairwise_auc(scores, outcomes), abs=0.005)


def test_recalibration_converges_for_each_model_version(spark, data_dir):
    evaluated = run_sql(accuracy_sql.EVALUATED_FORECASTS, data_dir).to_pandas()
    fits = records(accuracy.probability_recalibration(spark, data_dir))
    assert sorted(fit["model_version"] for fit in fits) == sorted(
        set(evaluated.model_version)
    )
    for fit in fits:
        group = evaluated[evaluated.model_version == fit["model_version"]]
        assert_optimal_fit(
            fit, group.disruption_prob.to_numpy(), group.outcome.to_numpy()
        )


def test_recalibration_handles_single_class_and_confidently_wrong_predictions(spark):
    cases = {
        1: [(0.3, 0)] * 50,
        2: [(1.0, 0), (0.0, 1)] * 500,
        3: [(0.5, 1)],
        4: [(0.0, 1)] * 900,
    }
    evaluated = spark.createDataFrame(
        [(version, *pair) for version, pairs in cases.items() for pair in pairs],
        "model_version bigint, disruption_prob double, actual_disrupted int",
    )
    fits = records(calibration.fit_platt_scaling(evaluated))
    assert len(fits) == len(cases)
    for fit in fits:
        assert_optimal_fit(fit, *np.array(cases[fit["model_version"]]).T)


def test_markov_chain_forecast_matches_transition_matrix_powers(spark, data_dir):
    counts = defaultdict(lambda: np.zeros((4, 4)))
    for line_id, from_level, to_level, count in rows(
        run_sql(lines_sql.LEVEL_TRANSITIONS, data_dir)
    ):
        counts[line_id][from_level, to_level] = count
    actual = rows(lines.level_chain_forecast(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (line, n) for line in sorted(counts) for n in range(4)
    ]
    for line_id, level, *metrics in actual:
        row_totals = counts[line_id].sum(axis=1, keepdims=True)
        transition = (counts[line_id] + 1) / (row_totals + 4)
        disruption_prob_1h = (transition @ transition @ transition @ transition)[
            level, 1:
        ].sum()
        stationary_prob = np.linalg.matrix_power(transition, 100_000)[0, level]
        assert metrics == pytest.approx(
            [row_totals[level, 0], disruption_prob_1h, stationary_prob]
        )
