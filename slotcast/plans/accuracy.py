"""Accuracy queries for issued forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slotcast import defaults
from slotcast.operators import audits, calibration, evaluation, sketches, track_record
from slotcast.plans.inputs import AS_OF, Inputs


def track_record_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count detected disruptions, false alarms and evaluated forecasts over the last 24 hours."""
    inputs = Inputs(spark, data_dir)
    forecasts = track_record.filter_recent_forecasts(inputs.forecasts(), as_of)
    timeline = inputs.timeline(since=as_of - defaults.TRACK_WINDOW)
    return track_record.compute_track_record(track_record.judged(forecasts, timeline))


def track_record_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full track record by line and local day, with totals."""
    return track_record.compute_track_record_by_line(Inputs(spark, data_dir).judged())


def rolling_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour track record at every hour of the history."""
    return track_record.compute_rolling_track_record(Inputs(spark, data_dir).judged())


def onset_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disruption onsets predicted an hour ahead, which the persistence baseline always misses."""
    inputs = Inputs(spark, data_dir)
    return track_record.count_onset_warnings(inputs.forecasts(), inputs.timeline())


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored and missed slots, orphaned forecasts and levels revised since scoring, per hour."""
    inputs = Inputs(spark, data_dir)
    return audits.compute_forecast_coverage(inputs.forecasts(), inputs.timeline())


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live precision, recall and F1 per model version against the persistence baseline."""
    return evaluation.compute_metrics_by_version(Inputs(spark, data_dir).judged())


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC and average precision, per model version and overall."""
    return evaluation.compute_auc_by_version(Inputs(spark, data_dir).judged())


def approx_daily_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ROC-AUC to within 0.005."""
    return sketches.estimate_daily_auc(Inputs(spark, data_dir).judged())


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at decision thresholds in 1% steps, flagging the best."""
    return evaluation.sweep_thresholds(Inputs(spark, data_dir).judged())


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published probabilities and risk bands with observed disruption rates."""
    return calibration.compute_calibration_bins(Inputs(spark, data_dir).judged())


def probability_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling per model version to convert scores into calibrated probabilities."""
    return calibration.fit_platt_scaling(Inputs(spark, data_dir).judged())


def persistence_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence baseline at five horizons to show where a model could improve on it."""
    return evaluation.evaluate_persistence_by_horizon(
        Inputs(spark, data_dir).timeline()
    )


def forecast_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure slot-to-slot forecast volatility per model version while a line's level is unchanged."""
    return evaluation.compute_forecast_volatility(Inputs(spark, data_dir).forecasts())
