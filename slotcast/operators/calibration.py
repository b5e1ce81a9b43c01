"""Calibration metrics and Platt scaling for forecast probabilities."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
)

from slotcast.functions.levels import band

# Probabilities are clipped to this range before conversion to log-odds.
PROBABILITY_RANGE = (0.001, 0.999)
# Width of the bins (cells) used to aggregate log-odds; the range above spans 13,814 of them.
CELL_WIDTH = 0.001


def compute_calibration_bins(
    labelled_forecasts: DataFrame, num_bins: int = 20
) -> DataFrame:
    """Compute the mean forecast, observed rate and Brier score per equal-width probability bin."""
    probability = col("disruption_prob")
    label = col("actual_disrupted")
    binned = labelled_forecasts.withColumn(
        "bin", least(floor(probability * num_bins), lit(num_bins - 1))
    )
    return binned.groupBy(
        col("bin").cast("int").alias("bin"), band(col("bin") / num_bins).alias("band")
    ).agg(
        count("*").alias("judged"),
        avg(probability).alias("mean_prob"),
        avg(label).alias("observed_rate"),
        avg(F.pow(probability - label, 2)).alias("brier"),
    )


def fit_platt_scaling(labelled_forecasts: DataFrame) -> DataFrame:
    """Fit ``slope`` and ``intercept`` on the log-odds of each model version (Platt scaling).

    The objective is log loss plus an L2 penalty of half the squared distance from the identity
    transform, so it has a unique minimum even when a version has only one class.

    A single pass aggregates the log-odds into narrow bins with a count, mean and standard
    deviation. Each bin is approximated by two points with the same three moments, giving an error
    of about the bin width cubed. Newton's method then runs on at most 13,814 bins per version.
    """

    def fit_version(bins: pd.DataFrame) -> pd.DataFrame:
        log_odds = np.concatenate(
            [bins.centre - bins.spread, bins.centre + bins.spread]
        )
        design = np.column_stack([log_odds, np.ones_like(log_odds)])
        weights = np.tile(bins.judged / 2, 2)
        sufficient_stats = np.array([bins.positive_x.sum(), bins.positives.sum()])
        identity = np.array([1.0, 0.0])

        def log_loss(params: np.ndarray) -> float:
            return (
                weights @ np.logaddexp(0, design @ params) - sufficient_stats @ params
            )

        def gradient(params: np.ndarray) -> np.ndarray:
            probability = (1 + np.tanh(design @ params / 2)) / 2
            return (
                (weights * probability) @ design - sufficient_stats + params - identity
            )

        def hessian(params: np.ndarray) -> np.ndarray:
            variance = (1 - np.tanh(design @ params / 2) ** 2) / 4
            return (design.T * weights * variance) @ design + np.eye(2)

        params, step, norm = identity, np.ones(2), np.linalg.norm
        while norm(step) > 1e-12:
            grad = gradient(params)
            step = np.linalg.solve(hessian(params), grad)
            while norm(step) > 1e-12 and norm(gradient(params - step)) >= norm(grad):
                step /= 2
            params = params - step

        num_rows = bins.judged.sum()
        version = bins.model_version.iloc[0]
        return pd.DataFrame(
            [
                (
                    version,
                    num_rows,
                    *params,
                    log_loss(identity) / num_rows,
                    log_loss(params) / num_rows,
                )
            ]
        )

    min_prob, max_prob = PROBABILITY_RANGE
    clipped_prob = greatest(least("disruption_prob", lit(max_prob)), lit(min_prob))
    log_odds = col("x")
    label = col("actual_disrupted")
    bin_stats = (
        labelled_forecasts.withColumn("x", log(clipped_prob / (1 - clipped_prob)))
        .groupBy("model_version", floor(log_odds / CELL_WIDTH).alias("cell"))
        .agg(
            count("*").alias("judged"),
            avg(log_odds).alias("centre"),
            stddev_pop(log_odds).alias("spread"),
            F.sum(label).alias("positives"),
            F.sum(label * log_odds).alias("positive_x"),
        )
    )
    return bin_stats.groupBy("model_version").applyInPandas(
        fit_version,
        "model_version bigint, judged bigint, slope double, intercept double,"
        " loss_before double, loss_after double",
    )
