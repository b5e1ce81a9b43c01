"""Training dataset definition: features, label and time-based train/test split."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    unix_seconds,
    when,
)

from slotcast import defaults
from slotcast.functions.clock import shift_timestamp
from slotcast.functions.levels import is_known_disrupted
from slotcast.functions.scores import ConfusionCounts
from slotcast.operators.ordering import with_running_totals
from slotcast.operators.rollups import summed
from slotcast.scratch import checkpoint_rows

LABEL = "is_disrupted_next_1h"

# Model input columns from the feature table, grouped by category.
FEATURE_GROUPS = {
    "line": ("line_id", "mode"),
    "state": (
        "delay_level",
        "is_disrupted",
        "prev_delay_level",
        "has_planned_work",
        "disrupted_buckets_2h",
        "max_delay_level_2h",
    ),
    "calendar": ("hour_local", "day_of_week", "is_weekend", "is_peak"),
    "weather": ("temp_c", "precip_mm", "rain_mm", "wind_kmh", "weather_code"),
}
FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)
CATEGORICAL_FEATURES = FEATURE_GROUPS["line"]
NUMERIC_FEATURES = FEATURES[len(CATEGORICAL_FEATURES) :]


class InsufficientDataError(ValueError):
    """Raised when there is not yet enough data to train a model."""


@dataclass(frozen=True)
class TrainTestSplit:
    """Labelled rows split at ``cutoff``, where the final ``test_share`` of time slots begins."""

    cutoff: datetime
    train: DataFrame
    test: DataFrame
    test_share: Fraction


def labelled(features: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return features.filter(col(LABEL).isNotNull())


def find_split_cutoff(
    df: DataFrame, train_fraction: Fraction = defaults.TRAIN_FRACTION
) -> datetime | None:
    """Return the first slot after the earliest ``train_fraction`` of distinct slots, or None if empty."""
    slots = df.select("time_bucket").distinct()
    ranked_slots = with_running_totals(slots, ["time_bucket"], {"place": lit(1)})
    num_train_slots = floor(
        col("place_overall") * train_fraction.numerator / train_fraction.denominator
    )
    cutoff_df = ranked_slots.filter(col("place") == num_train_slots + 1).select(
        unix_seconds("time_bucket")
    )
    return next(
        (
            datetime.fromtimestamp(epoch_seconds, UTC)
            for (epoch_seconds,) in cutoff_df.collect()
        ),
        None,
    )


def assign_split(cutoff: datetime | None) -> Column:
    """Return ``train`` for slots before the cutoff and ``test`` otherwise."""
    return when(col("time_bucket") < lit(cutoff), "train").otherwise("test")


def split_by_time(
    features: DataFrame,
    train_fraction: Fraction = defaults.TRAIN_FRACTION,
    embargo: timedelta = timedelta(0),
) -> TrainTestSplit:
    """Use the earliest ``train_fraction`` of labelled slots for training and the rest for testing.

    Labels in the last training hour come from the test period. To avoid this leakage, set
    ``embargo`` to the duration to drop from the end of the training period.
    """
    labelled_df = labelled(features)
    cutoff = find_split_cutoff(labelled_df, train_fraction)
    if cutoff is None:
        raise InsufficientDataError(
            "No slot has a known target yet, so there is nothing to train on."
        )
    slot = col("time_bucket")
    return TrainTestSplit(
        cutoff,
        labelled_df.filter(slot < cutoff - embargo),
        labelled_df.filter(slot >= cutoff),
        1 - train_fraction,
    )


def profile_dataset(features: DataFrame) -> DataFrame:
    """Summarize the labelled data in one row: size, time range, positive rate and class count."""
    return labelled(features).agg(
        count("*").alias("labelled_rows"),
        count_distinct("time_bucket").alias("time_slots"),
        F.min("time_bucket").alias("first_slot"),
        F.max("time_bucket").alias("last_slot"),
        avg(LABEL).alias("positive_rate"),
        coalesce(F.max(LABEL) - F.min(LABEL) + 1, lit(0)).alias("classes"),
    )


def summarize_split(
    features: DataFrame,
    train_fraction: Fraction = defaults.TRAIN_FRACTION,
    horizon: timedelta = defaults.HORIZON,
) -> DataFrame:
    """Return the row count and balanced class weight per split and label.

    ``overlap_rows`` counts the training rows whose labels come from the test period.
    """
    slot_counts = checkpoint_rows(
        labelled(features).groupBy("time_bucket", col(LABEL).alias("label")).count()
    )
    first_test_slot = find_split_cutoff(slot_counts, train_fraction)
    cutoff = lit(first_test_slot).cast("timestamp")
    overlaps_test = (col("time_bucket") < cutoff) & (
        shift_timestamp("time_bucket", horizon) >= cutoff
    )
    class_counts = slot_counts.groupBy(
        assign_split(first_test_slot).alias("split"), "label"
    ).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(overlaps_test, col("count")).otherwise(0)).alias("overlap_rows"),
    )
    is_train = col("split") == "train"
    split_row_count = F.sum("row_count").over(Window.partitionBy("split"))
    return class_counts.select(
        "split",
        "label",
        cutoff.alias("cutoff"),
        "row_count",
        when(is_train, split_row_count / (2 * col("row_count"))).alias("class_weight"),
        "overlap_rows",
        class_counts.select(count_if(is_train) == 2).scalar().alias("trainable"),
    )


def evaluate_baseline(
    slots: DataFrame, train_fraction: Fraction = defaults.TRAIN_FRACTION
) -> DataFrame:
    """Return one row of test metrics for the persistence baseline, which gates model promotion."""
    is_positive = col(LABEL) == 1
    slot_counts = checkpoint_rows(
        labelled(slots)
        .groupBy("time_bucket")
        .agg(
            count("*").alias("n_test"),
            *ConfusionCounts.tally(
                is_known_disrupted("delay_level"), is_positive
            ).counts(),
        )
    )
    totals = slot_counts.filter(
        assign_split(find_split_cutoff(slot_counts, train_fraction)) == "test"
    ).agg(
        F.min("time_bucket").alias("cutoff"),
        *map(summed, ("n_test", *ConfusionCounts._fields)),
    )
    return totals.select("cutoff", "n_test", *ConfusionCounts.counted().scores())
