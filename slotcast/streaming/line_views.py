"""Per-line materialized views over a stream of timestamped statuses that may be late or duplicated.

Each function stores its tables and checkpoints under ``root`` and returns the output table. By
default it processes the available data and returns. If ``every`` is set, the queries keep running
in the background; see ``runner.run_streams``.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from slotcast.functions.levels import band
from slotcast.ml.classifier import DisruptionModel
from slotcast.ml.dataset import labelled
from slotcast.operators import timelines
from slotcast.operators.features import get_latest_slot_history, build_slot_targets
from slotcast.operators.forecasts import scores_to_forecasts
from slotcast.operators.reliability import level_changes
from slotcast.operators.slots import (
    LINE_ATTRIBUTES,
    combine_activity,
    hours_by_day,
    aggregate_slot_activity,
    build_slot_levels,
)
from slotcast.operators.weather import align_weather_exact, with_weather
from slotcast.sources import schemas
from slotcast.sources.versioned import VersionedTable, get_partition_day
from slotcast.streaming.incremental import (
    Days,
    ReadingStore,
    TimelineStore,
    expand_days,
    daily_partition_strategy,
    refresh_days,
    refresh_features,
)
from slotcast.streaming.runner import StreamHandler, run_streams


def maintain_slot_activity(
    statuses_df: DataFrame, root: str, every: str | None = None
) -> VersionedTable:
    """Maintain the state and last poll time of each line and slot."""
    spark = statuses_df.sparkSession
    schema = schemas.SLOT_ACTIVITY
    table = VersionedTable(spark, f"{root}/slots", schema, "time_bucket", arranged=True)

    def process_batch(batch_df: DataFrame) -> None:
        # A batch is written directly only if the table is empty. Later batches are partitioned
        # after they are combined with the existing rows.
        activity_df = aggregate_slot_activity(
            batch_df, timelines.as_they_are if table.days() else hours_by_day
        )
        table.merge(activity_df, partial(combine_activity, arrange=hours_by_day))

    run_streams(
        root, StreamHandler("statuses", statuses_df, process_batch), every=every
    )
    return table


def maintain_slots_with_weather(
    statuses_df: DataFrame, readings_df: DataFrame, root: str, every: str | None = None
) -> VersionedTable:
    """Maintain slot levels joined to the weather at slot start, regardless of arrival order."""
    spark = statuses_df.sparkSession
    timeline = TimelineStore(spark, root)
    weather = ReadingStore(spark, root)
    schema = f"{schemas.SLOT_LEVELS}, has_weather boolean, {schemas.MEASURES}"
    table = VersionedTable(
        spark, f"{root}/enriched_slots", schema, "time_bucket", arranged=True
    )

    def build_partitions(days: Days) -> DataFrame:
        slots_df = build_slot_levels(timeline.table.read(days), timelines.by_time)
        joined_df = with_weather(
            slots_df, align_weather_exact(weather.table.read(days))
        )
        return joined_df.withColumn("has_weather", isnotnull("observed_at"))

    run_streams(
        root,
        StreamHandler("statuses", statuses_df, timeline.absorb),
        StreamHandler("readings", readings_df, weather.absorb),
        then=lambda: refresh_days(
            table, [timeline.table, weather.table], build_partitions
        ),
        every=every,
    )
    return table


def maintain_labels(
    statuses_df: DataFrame, root: str, every: str | None = None
) -> VersionedTable:
    """Maintain labels for slots with a known level one horizon later, revised by late polls."""
    spark = statuses_df.sparkSession
    timeline = TimelineStore(spark, root)
    schema = f"{schemas.SLOT_LEVELS}, {schemas.TARGET}"
    table = VersionedTable(
        spark, f"{root}/labels", schema, "time_bucket", arranged=True
    )

    def build_partitions(days: Days) -> DataFrame:
        return labelled(
            build_slot_targets(
                timeline.table.read(expand_days(days, ahead=1)),
                daily_partition_strategy(days),
            )
        )

    def refresh() -> None:
        refresh_days(
            table,
            [timeline.table],
            build_partitions,
            reach=lambda days: expand_days(days, back=1),
        )

    run_streams(
        root,
        StreamHandler("statuses", statuses_df, timeline.absorb),
        then=refresh,
        every=every,
    )
    return table


def maintain_level_changes(
    statuses_df: DataFrame, root: str, every: str | None = None
) -> VersionedTable:
    """Maintain the level change log, deleting or updating entries invalidated by late polls."""
    timeline = TimelineStore(statuses_df.sparkSession, root)
    schema = (
        "line_id string, time_bucket timestamp, previous_slot timestamp, from_level int,"
        " to_level int, change string"
    )
    table = VersionedTable(
        statuses_df.sparkSession, f"{root}/level_changes", schema, "time_bucket"
    )

    def build_partitions(days: Days) -> DataFrame:
        return level_changes(
            timeline.with_lead_in(days, timelines.CURRENT_MASKS.levelled)
        )

    def get_changed_days(_table: VersionedTable, version: int) -> Days:
        return timeline.days_reached_since(version, timelines.CURRENT_MASKS.levelled)

    def refresh() -> None:
        refresh_days(
            table, [timeline.table], build_partitions, changed_since=get_changed_days
        )

    run_streams(
        root,
        StreamHandler("statuses", statuses_df, timeline.absorb),
        then=refresh,
        every=every,
    )
    return table


def maintain_recent_history(
    statuses_df: DataFrame, root: str, every: str | None = None
) -> VersionedTable:
    """Maintain one row per line with its latest slot and that slot's history.

    The only other state is each line's two latest blocks. Older slots cannot affect the result,
    no matter how late their polls arrive.
    """
    spark = statuses_df.sparkSession
    blocks_table = VersionedTable(spark, f"{root}/recent_blocks", timelines.schema())
    lines_table = VersionedTable(
        spark, f"{root}/lines", f"{schemas.SLOT_LEVELS}, {schemas.HISTORY}"
    )

    def process_batch(batch_df: DataFrame) -> None:
        blocks_df = timelines.combine(
            timelines.pack_timeline(batch_df), blocks_table.read()
        )
        blocks_table.overwrite(timelines.get_latest_blocks(blocks_df, count=2))

    def refresh() -> None:
        refresh_days(
            lines_table,
            [blocks_table],
            lambda _days: get_latest_slot_history(blocks_table.read()),
        )

    run_streams(
        root,
        StreamHandler("statuses", statuses_df, process_batch),
        then=refresh,
        every=every,
    )
    return lines_table


def maintain_forecasts(
    statuses_df: DataFrame,
    readings_df: DataFrame,
    model: DisruptionModel,
    since: datetime,
    root: str,
    every: str | None = None,
) -> VersionedTable:
    """Maintain a forecast per slot from ``since``, rescoring when late polls change its inputs."""
    spark = statuses_df.sparkSession
    timeline = TimelineStore(spark, root, by=LINE_ATTRIBUTES)
    weather = ReadingStore(spark, root)
    schema = (
        "line_id string, time_bucket timestamp, predicted_for timestamp,"
        " current_delay_level double, disruption_prob double, band string"
    )
    table = VersionedTable(
        spark, f"{root}/forecasts", schema, "time_bucket", arranged=True
    )

    def score(features_df: DataFrame) -> DataFrame:
        scored_df = model.predict(features_df.filter(col("time_bucket") >= since))
        return scores_to_forecasts(scored_df).withColumn(
            "band", band(col("disruption_prob"))
        )

    run_streams(
        root,
        StreamHandler("statuses", statuses_df, timeline.absorb),
        StreamHandler("readings", readings_df, weather.absorb),
        then=lambda: refresh_features(
            table, timeline, weather, score, get_partition_day(since)
        ),
        every=every,
    )
    return table
