"""Streaming tables for monitoring weather, feed health, forecast accuracy and usage.

See ``line_views`` for the ``root`` and ``every`` parameters.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, lit, when

from slotcast import defaults
from slotcast.functions.clock import DAY, floor_timestamp
from slotcast.operators.forecasts import newest_scoring
from slotcast.operators.joins import upsert
from slotcast.operators.track_record import COUNT_COLUMNS, hourly_track_record, judged
from slotcast.operators.usage import DAY_AND_PRODUCT, compute_daily_totals
from slotcast.operators.weather import clean_readings
from slotcast.sources import schemas
from slotcast.sources.history import ForecastHistory
from slotcast.sources.versioned import UNDATED, VersionedTable
from slotcast.streaming.incremental import Days, TimelineStore, refresh_days
from slotcast.streaming.runner import StreamHandler, run_streams


def maintain_observations(
    readings_df: DataFrame, root: str, every: str | None = None
) -> VersionedTable:
    """Maintain an insert-only table of weather observations, keeping the first delivery of each."""
    schema = f"observed_at timestamp, {schemas.MEASURES}"
    table = VersionedTable(
        readings_df.sparkSession, f"{root}/observations", schema, "observed_at"
    )

    def process_batch(batch_df: DataFrame) -> None:
        table.insert_missing(clean_readings(batch_df), ["observed_at"])

    run_streams(
        root, StreamHandler("readings", readings_df, process_batch), every=every
    )
    return table


def maintain_feed_activity(
    polls_df: DataFrame, root: str, every: str | None = None
) -> VersionedTable:
    """Maintain each feed's distinct poll count, unusable poll count and last usable poll time.

    Poll IDs are partitioned by poll date, so deduplicating a redelivery reads only that partition.
    """
    spark = polls_df.sparkSession
    counts_schema = "feed string, polls bigint, unusable bigint, last_polled timestamp"
    polls_schema = "poll_id bigint, feed string, ingested_at timestamp, usable boolean"
    polls_table = VersionedTable(spark, f"{root}/polls", polls_schema, "ingested_at")
    daily_table = VersionedTable(
        spark, f"{root}/feed_days", f"day timestamp, {counts_schema}", "day"
    )
    feeds_table = VersionedTable(spark, f"{root}/feeds", counts_schema)

    def process_batch(batch_df: DataFrame) -> None:
        polls_table.insert_missing(batch_df.distinct(), ["poll_id"])

    def count_daily_polls(days: Days) -> DataFrame:
        day = floor_timestamp("ingested_at", DAY).alias("day")
        return (
            polls_table.read(days)
            .groupBy(day, "feed")
            .agg(
                count("*").alias("polls"),
                count_if(~col("usable")).alias("unusable"),
                F.max(when(col("usable"), col("ingested_at"))).alias("last_polled"),
            )
        )

    def compute_feed_totals(_days: Days) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("polls", "unusable")]
        return (
            daily_table.read()
            .groupBy("feed")
            .agg(*sums, F.max("last_polled").alias("last_polled"))
        )

    def refresh() -> None:
        refresh_days(daily_table, [polls_table], count_daily_polls)
        refresh_days(
            feeds_table,
            [daily_table],
            compute_feed_totals,
            reach=lambda _changed_days: {UNDATED},
        )

    is_usable = col("ingested_at").isNotNull() & (array_size("payload") > 0).eqNullSafe(
        True
    )
    flagged_df = polls_df.select(
        "poll_id", "feed", "ingested_at", is_usable.alias("usable")
    )
    run_streams(
        root,
        StreamHandler("polls", flagged_df, process_batch),
        then=refresh,
        every=every,
    )
    return feeds_table


def with_staleness(
    feeds_df: DataFrame, as_of: datetime, stale_after: timedelta = defaults.STALE_AFTER
) -> DataFrame:
    """Flag stale feeds at read time, since an inactive feed sends nothing to trigger an update."""
    is_fresh = col("last_polled") >= lit(as_of - stale_after)
    return feeds_df.withColumn("is_stale", ~is_fresh.eqNullSafe(True))


def maintain_forecast_history(
    scores_df: DataFrame, history: ForecastHistory, root: str, every: str | None = None
) -> None:
    """Upsert streamed scores into ``history``, keeping the latest regardless of arrival order."""
    run_streams(
        root, StreamHandler("scores", scores_df, history.merge_newest), every=every
    )


def maintain_track_record(
    forecasts_df: DataFrame, statuses_df: DataFrame, root: str, every: str | None = None
) -> VersionedTable:
    """Maintain hits and false alarms per target hour, revised when late polls change outcomes."""
    spark = statuses_df.sparkSession
    timeline = TimelineStore(spark, root)
    forecasts_table = VersionedTable(
        spark, f"{root}/issued", schemas.PREDICTIONS, "predicted_for"
    )
    schema = ", ".join(
        ["hour_start timestamp", *(f"{name} bigint" for name in COUNT_COLUMNS)]
    )
    hourly_table = VersionedTable(
        spark, f"{root}/hourly_track_record", schema, "hour_start"
    )

    def process_batch(batch_df: DataFrame) -> None:
        forecasts_table.merge(newest_scoring(batch_df), newest_scoring)

    def build_partitions(days: Days) -> DataFrame:
        return hourly_track_record(
            judged(forecasts_table.read(days), timeline.table.read(days))
        )

    run_streams(
        root,
        StreamHandler("forecasts", forecasts_df, process_batch),
        StreamHandler("statuses", statuses_df, timeline.absorb),
        then=lambda: refresh_days(
            hourly_table, [forecasts_table, timeline.table], build_partitions
        ),
        every=every,
    )
    return hourly_table


def maintain_usage_totals(
    usage_df: DataFrame, root: str, every: str | None = None
) -> VersionedTable:
    """Maintain usage per day and product, applying corrections to the original usage date.

    Unlike maxima, sums are not idempotent under replay. There are few of them, though, so Spark's
    state store holds them and emits full totals, which can be upserted idempotently.
    """
    totals_df = compute_daily_totals(usage_df)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in totals_df.dtypes)
    table = VersionedTable(usage_df.sparkSession, f"{root}/usage_totals", schema)

    def process_batch(batch_df: DataFrame) -> None:
        table.merge(
            batch_df,
            lambda existing_df, updates_df: upsert(
                existing_df, updates_df, DAY_AND_PRODUCT
            ),
        )

    run_streams(
        root,
        StreamHandler("records", totals_df, process_batch, output_mode="update"),
        every=every,
    )
    return table
