"""Data quality checks for gaps, anomalies and inconsistencies in feeds, labels and forecasts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    lead,
    min_by,
    struct,
    unix_seconds,
    when,
)

from slotcast import defaults
from slotcast.functions.clock import (
    HOUR,
    floor_timestamp,
    to_seconds,
    shift_timestamp,
    to_utc_date,
)
from slotcast.functions.levels import LabelRule, nan_to_null
from slotcast.functions.slot_sets import SlotSet, count_slots
from slotcast.operators.joins import broadcast_if_small
from slotcast.operators.slots import LINE_ATTRIBUTES, SLOT_KEY, line_slot_window
from slotcast.operators.timelines import (
    BLOCK_KEY,
    CURRENT_MASKS,
    StatusMasks,
    ahead,
    by_line,
    combine,
    pack_timeline,
    previously_polled_slots,
    prefix_masks,
    explode_slots,
    with_level_at,
)
from slotcast.scratch import checkpoint_rows


def find_polling_gaps(
    timeline: DataFrame, slot: timedelta = defaults.SLOT_DURATION
) -> DataFrame:
    """Return each gap between a line's polled slots, with the delay levels before and after it.

    Only slots adjacent to a missing slot are exploded.
    """
    blocks = by_line(timeline).withColumns(
        {
            "before_gap": (
                CURRENT_MASKS.polled - ahead(CURRENT_MASKS.polled, 1)
            ).column(),
            "after_gap": (
                CURRENT_MASKS.polled - ahead(CURRENT_MASKS.polled, -1)
            ).column(),
        }
    )
    boundary_slots = explode_slots(
        blocks, SlotSet("before_gap") | SlotSet("after_gap"), slot
    )
    gaps = boundary_slots.withColumn("level_before", CURRENT_MASKS.level()).withColumns(
        {
            "gap_start": shift_timestamp("time_bucket", slot),
            "gap_end": lead("time_bucket").over(line_slot_window()),
            "level_after": lead("level_before").over(line_slot_window()),
        }
    )
    num_missing = floor(
        (unix_seconds("gap_end") - unix_seconds("gap_start")) / to_seconds(slot)
    )
    return (
        gaps.filter(SlotSet("before_gap").holds() & isnotnull("gap_end"))
        .withColumn("missing_slots", num_missing)
        .select(
            "line_id",
            "gap_start",
            "gap_end",
            "missing_slots",
            "level_before",
            "level_after",
        )
    )


def find_grain_conflicts(statuses: DataFrame) -> DataFrame:
    """Return the slots in which a line id has multiple names or modes. Requires ``poll_id``.

    Counting distinct polls makes map-side aggregation ineffective, so it is deferred to a second
    scan filtered to the conflicting slots.
    """
    conflict_mask = CURRENT_MASKS.polled & previously_polled_slots(
        ", ".join(LINE_ATTRIBUTES)
    )
    blocks = pack_timeline(statuses, LINE_ATTRIBUTES).withColumn(
        "contested", conflict_mask.column()
    )
    conflicts = explode_slots(blocks, SlotSet("contested")).select(SLOT_KEY)
    distinct_columns = {
        "variants": list(LINE_ATTRIBUTES),
        "names": ["line_name"],
        "modes": ["mode"],
    }
    return (
        statuses.join(broadcast_if_small(conflicts), SLOT_KEY, "left_semi")
        .groupBy(SLOT_KEY)
        .agg(
            # Wrap the columns in a struct so that null counts as a distinct value.
            *[
                count_distinct(struct(columns)).alias(name)
                for name, columns in distinct_columns.items()
            ],
            count_distinct("poll_id").alias("polls"),
        )
    )


def summarize_severity_codes(statuses: DataFrame) -> DataFrame:
    """Return each severity code's level, frequency, line count and most common description."""
    counts = checkpoint_rows(
        statuses.groupBy(
            "status_severity", "delay_level", "line_id", "status_description"
        ).agg(count("*").alias("statuses"), count_if("is_planned").alias("planned"))
    )
    frequency_sort_key = struct(-col("statuses"), "status_description")
    descriptions = (
        counts.filter(col("status_description").isNotNull())
        .groupBy("status_severity", "status_description")
        .agg(F.sum("statuses").alias("statuses"))
        .groupBy("status_severity")
        .agg(min_by("status_description", frequency_sort_key).alias("description"))
    )
    codes = counts.groupBy("status_severity", "delay_level").agg(
        F.sum("statuses").alias("statuses"),
        count_distinct("line_id").alias("line_count"),
        F.sum("planned").alias("planned"),
    )
    share = col("statuses") / counts.select(F.sum("statuses")).scalar()
    return codes.select(
        "status_severity",
        "delay_level",
        "statuses",
        share.alias("share"),
        "line_count",
        "planned",
    ).join(descriptions, "status_severity", "left")


def compute_label_coverage(
    timeline: DataFrame, horizon: timedelta = defaults.HORIZON
) -> DataFrame:
    """Count labelled slots, and unlabelled slots by reason, for each line and UTC day."""
    timeline = checkpoint_rows(timeline)
    polled_slots = explode_slots(
        combine(timeline.drop("line_id")), CURRENT_MASKS.polled
    )
    latest_slot = polled_slots.select(F.max("time_bucket")).scalar()
    blocks = by_line(timeline).withColumns(
        CURRENT_MASKS.ahead(count_slots(horizon)).columns("later_")
    )
    future_masks = StatusMasks.named("later_")
    label_status = (
        when(future_masks.levelled.holds(), "labelled")
        .when(future_masks.polled.holds(), "no_level")
        .when(shift_timestamp("time_bucket", horizon) > latest_slot, "pending")
        .otherwise("not_polled")
    )
    label_statuses = ("labelled", "no_level", "pending", "not_polled")
    return (
        explode_slots(blocks, CURRENT_MASKS.polled)
        .withColumn("fate", label_status)
        .groupBy("line_id", to_utc_date("time_bucket").alias("day"))
        .agg(
            count("*").alias("slots"),
            *[count_if(col("fate") == name).alias(name) for name in label_statuses],
        )
    )


def compute_forecast_coverage(forecasts: DataFrame, timeline: DataFrame) -> DataFrame:
    """Reconcile observed slots with stored forecasts for each UTC hour.

    The delay levels at scoring time are also packed into a timeline, so the join is at block level.
    """
    forecast_timeline = pack_timeline(
        forecasts.withColumn("delay_level", nan_to_null("current_delay_level"))
    )
    live_since = forecasts.groupBy("line_id").agg(
        F.min("time_bucket").alias("live_since")
    )
    blocks = by_line(
        timeline.join(prefix_masks(forecast_timeline, "seen_"), BLOCK_KEY, "full")
    )
    blocks = blocks.join(live_since, "line_id", "left")

    forecast_masks = StatusMasks.named("seen_")
    observed = CURRENT_MASKS.polled.or_empty()
    predicted = forecast_masks.polled.or_empty()
    is_scored = (observed & predicted).holds()
    is_unscored = (observed - predicted).holds()
    is_live = (col("live_since") < col("time_bucket")).eqNullSafe(True)
    is_same_level = CURRENT_MASKS.level().eqNullSafe(forecast_masks.level())
    slots = explode_slots(blocks, observed | predicted)
    return slots.groupBy(floor_timestamp("time_bucket", HOUR).alias("hour_start")).agg(
        count_if(is_scored).alias("scored"),
        count_if(is_unscored & is_live).alias("missed"),
        count_if(is_unscored & ~is_live).alias("not_live"),
        count_if((predicted - observed).holds()).alias("orphaned"),
        count_if(is_scored & ~is_same_level).alias("level_changed"),
    )


def find_relabelled_slots(
    old_statuses: DataFrame, new_statuses: DataFrame, rule: LabelRule
) -> DataFrame:
    """Return the slots whose delay level changed when the statuses were rebuilt with ``rule``.

    A slot can only change if the rule relabels one of its statuses, so only those are looked up.
    """
    new_level = rule.level(col("status_severity"), col("is_planned"))
    candidate_slots = (
        old_statuses.filter(~new_level.eqNullSafe(col("delay_level")))
        .groupBy(SLOT_KEY)
        .agg(count("*").alias("relabelled"))
    )
    for name, statuses in (("old_level", old_statuses), ("new_level", new_statuses)):
        candidate_slots = with_level_at(
            candidate_slots, pack_timeline(statuses), "time_bucket", name
        )
    has_changed = ~col("old_level").eqNullSafe(col("new_level"))
    return candidate_slots.filter(has_changed).select(
        *SLOT_KEY, "old_level", "new_level", "relabelled"
    )
