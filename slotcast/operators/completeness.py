"""Completeness metrics that compare a single feed, or only the on-time polls, with all polls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, least, lit, unix_micros, when

from slotcast.operators.joins import BROADCAST_BYTES, join_summary
from slotcast.operators.timelines import (
    BLOCK_KEY,
    CURRENT_MASKS,
    StatusMasks,
    combine,
    pack_timeline,
    prefix_masks,
    mask_union_aggregates,
)
from slotcast.scratch import checkpoint_rows

WAIT_MINUTES = (15, 60, 360, 1440, 4320)


def compute_feed_disagreement(
    feed_timeline: DataFrame, max_broadcast: int = BROADCAST_BYTES
) -> DataFrame:
    """Count, per feed, the ``slots`` with a delay level, those it ``understated`` relative to
    another feed for the same line, and the subset of those where it ``missed`` a disruption.
    """
    all_feed_masks = StatusMasks.named("all_")
    merged_blocks = feed_timeline.groupBy(BLOCK_KEY).agg(
        *mask_union_aggregates(), count("*").alias("count")
    )
    return (
        join_summary(
            feed_timeline, prefix_masks(merged_blocks, "all_"), BLOCK_KEY, max_broadcast
        )
        .groupBy("feed")
        .agg(
            CURRENT_MASKS.levelled.total().alias("slots"),
            (CURRENT_MASKS.levelled & all_feed_masks.worse_than(CURRENT_MASKS))
            .total()
            .alias("understated"),
            (CURRENT_MASKS.exactly(0) & all_feed_masks.disrupted)
            .total()
            .alias("missed"),
        )
    )


def compute_late_poll_impact(
    statuses: DataFrame, wait_minutes: Sequence[int] = WAIT_MINUTES
) -> DataFrame:
    """Measure the impact of late-arriving polls for each wait time after a slot's start.

    Counts all ``slots``, those still ``unseen`` after the wait, and those whose level was
    ``revised`` by a later poll. Requires the poll's ``landed_at`` on each status.
    """
    lag_minutes = (unix_micros("landed_at") - unix_micros("time_bucket")) / 60e6
    first_wait = least(
        *[when(lag_minutes <= wait, wait) for wait in wait_minutes],
        lit(max(wait_minutes) + 1)
    )
    arrivals = checkpoint_rows(
        pack_timeline(statuses.withColumn("first_wait", first_wait), ["first_wait"])
    )

    exploded_waits = explode(lit(list(wait_minutes)))
    on_time_arrivals = arrivals.withColumn("wait_minutes", exploded_waits).filter(
        "first_wait <= wait_minutes"
    )
    on_time_timeline = prefix_masks(
        combine(on_time_arrivals.drop("first_wait")), "known_"
    )
    final_timeline = combine(arrivals.drop("first_wait")).withColumn(
        "wait_minutes", exploded_waits
    )

    on_time_masks = StatusMasks._make(
        mask.or_empty() for mask in StatusMasks.named("known_")
    )
    return (
        final_timeline.join(on_time_timeline, [*BLOCK_KEY, "wait_minutes"], "left")
        .groupBy("wait_minutes")
        .agg(
            CURRENT_MASKS.polled.total().alias("slots"),
            (CURRENT_MASKS.polled - on_time_masks.polled).total().alias("unseen"),
            (on_time_masks.polled & CURRENT_MASKS.worse_than(on_time_masks))
            .total()
            .alias("revised"),
        )
    )
