"""Streaming queries that process all available input and return their output tables.

Given the ``root`` of an earlier run, a query resumes from its checkpoint and reads only new files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.levels import predict_label
from slotcast.operators.statuses import with_poll_time
from slotcast.plans.inputs import AS_OF, Inputs
from slotcast.scratch import new_scratch_path
from slotcast.streaming import line_views, monitors


def stream_slot_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate each line's state per slot, including late-arriving polls."""
    streams, root = _init_streaming_inputs(spark, data_dir, root)
    return line_views.maintain_slot_activity(
        streams.timed_statuses(["disruption"]), root
    ).read()


def stream_weather_dedup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate weather observations across repeated polls."""
    streams, root = _init_streaming_inputs(spark, data_dir, root)
    return monitors.maintain_observations(streams.polled_readings(), root).read()


def stream_status_weather(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join each line slot to the weather reading for the same slot."""
    streams, root = _init_streaming_inputs(spark, data_dir, root)
    statuses = streams.timed_statuses()
    readings = streams.polled_readings()
    return line_views.maintain_slots_with_weather(statuses, readings, root).read()


def stream_recent_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain each line's latest state and two-hour rolling features for on-demand scoring."""
    streams, root = _init_streaming_inputs(spark, data_dir, root)
    return line_views.maintain_recent_history(streams.timed_statuses(), root).read()


def stream_horizon_labels(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Label each line slot as soon as the state one hour later is known."""
    streams, root = _init_streaming_inputs(spark, data_dir, root)
    return line_views.maintain_labels(streams.timed_statuses(), root).read()


def stream_level_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Log each line's delay level changes: onset, worsening, improvement and recovery."""
    streams, root = _init_streaming_inputs(spark, data_dir, root)
    return line_views.maintain_level_changes(streams.timed_statuses(), root).read()


def stream_predictions_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert streamed predictions into the forecast history, keeping the latest score per line and slot."""
    streams, root = _init_streaming_inputs(spark, data_dir, root)
    history = Inputs(spark, data_dir).copy_of_history(root)
    monitors.maintain_forecast_history(streams.score_batches(), history, root)
    forecasts = history.table.read().drop("line_name", "mode", "current_delay_level")
    return forecasts.withColumn("predicted_disrupted", predict_label("disruption_prob"))


def stream_track_record(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count true and false positives per hour as forecasts and outcomes arrive."""
    streams, root = _init_streaming_inputs(spark, data_dir, root)
    return monitors.maintain_track_record(
        streams.forecasts(), streams.timed_statuses(), root
    ).read()


def stream_feed_staleness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, root: str | None = None
) -> DataFrame:
    """Track each feed's latest usable poll, flagging feeds with none in the last three hours as stale."""
    streams, root = _init_streaming_inputs(spark, data_dir, root)
    feed_activity = monitors.maintain_feed_activity(
        with_poll_time(streams.status_polls(details=())), root
    )
    return monitors.with_staleness(feed_activity.read(), as_of)


def stream_usage_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate daily usage per product, including late-arriving corrections."""
    streams, root = _init_streaming_inputs(spark, data_dir, root)
    return monitors.maintain_usage_totals(streams.billing_usage(), root).read()


def _init_streaming_inputs(
    spark: SparkSession, data_dir: str, root: str | None
) -> tuple[Inputs, str]:
    return Inputs(spark, data_dir, streaming=True), root or new_scratch_path(
        spark, "live"
    )
