"""Forecast evaluation: exact classification and ranking metrics for datasets of any size."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lag,
    lit,
    rint,
    row_number,
    struct,
    when,
)

from slotcast import defaults
from slotcast.functions.clock import shift_timestamp
from slotcast.functions.levels import band, nan_to_null, is_known_disrupted
from slotcast.functions.scores import ConfusionCounts
from slotcast.functions.slot_sets import SlotSet, count_slots
from slotcast.operators.ordering import with_running_totals
from slotcast.operators.promotion import beats_baseline
from slotcast.operators.slots import line_slot_window
from slotcast.operators.timelines import CURRENT_MASKS

HORIZON_MINUTES = (15, 30, 60, 120, 1440)


def count_labels_by_score(
    df: DataFrame, group_columns: Sequence[str], label: str
) -> DataFrame:
    """Count positive (``ones``) and negative (``zeros``) labels per group and ``disruption_prob``."""
    return df.groupBy(*group_columns, "disruption_prob").agg(
        count_if(col(label) == 1).alias("ones"),
        count_if(col(label) == 0).alias("zeros"),
    )


def compute_classification_metrics(
    counts: DataFrame,
    group_columns: Sequence[str],
    threshold: float = defaults.LIKELY_THRESHOLD,
) -> DataFrame:
    """Compute precision, recall and F1 at ``threshold``, plus ROC-AUC and ``pr_auc``.

    ``counts`` is the output of ``count_labels_by_score``. ``pr_auc`` is average precision, without
    interpolation. Both AUCs are exact, unlike those of Spark's binned evaluator, and are null
    unless both classes are present.
    """
    positives = col("ones")
    negatives = col("zeros")
    cumulative_counts = with_running_totals(
        counts,
        [desc("disruption_prob")],
        {"tp": positives, "fp": negatives},
        group_columns,
    )
    tp, fp = col("tp"), col("fp")

    is_flagged = col("disruption_prob") >= threshold
    confusion = ConfusionCounts(
        _sum_if(is_flagged, positives),
        _sum_if(is_flagged, negatives),
        _sum_if(~is_flagged, positives),
    )
    total_positives = F.sum(positives)
    total_negatives = F.sum(negatives)
    has_both_classes = (total_positives > 0) & (total_negatives > 0)
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    return cumulative_counts.groupBy(*group_columns).agg(
        (total_positives + total_negatives).alias("judged"),
        total_positives.alias("positives"),
        *confusion.scores(),
        when(
            has_both_classes, concordant_pairs / total_positives / total_negatives
        ).alias("roc_auc"),
        when(
            has_both_classes, F.sum(positives * (tp / (tp + fp))) / total_positives
        ).alias("pr_auc"),
    )


def compute_auc_by_version(labelled_forecasts: DataFrame) -> DataFrame:
    """Compute ROC-AUC and average precision per model version and overall (null version)."""
    rollup_rows = labelled_forecasts.withColumn(
        "model_version", explode(array("model_version", lit(None)))
    )
    counts = count_labels_by_score(rollup_rows, ["model_version"], "actual_disrupted")
    metrics = compute_classification_metrics(counts, ["model_version"])
    return metrics.select("model_version", "judged", "positives", "roc_auc", "pr_auc")


def compute_metrics_by_version(labelled_forecasts: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics per model version.

    Each version is compared with the persistence baseline on the same rows.
    """
    is_flagged = col("predicted_disrupted") == 1
    is_positive = col("actual_disrupted") == 1
    model_confusion = ConfusionCounts.tally(is_flagged, is_positive)
    baseline_confusion = ConfusionCounts.tally(
        is_known_disrupted("current_delay_level"), is_positive
    )
    counts = labelled_forecasts.groupBy("model_version").agg(
        *model_confusion.counts(),
        count_if(~is_flagged & ~is_positive).alias("tn"),
        baseline_confusion.f1.alias("baseline_f1"),
    )
    metrics = counts.select(
        *counts.columns[:-1], *ConfusionCounts.counted().scores(), "baseline_f1"
    )
    return metrics.withColumn("beats_baseline", beats_baseline())


def sweep_thresholds(labelled_forecasts: DataFrame) -> DataFrame:
    """Compute metrics at each threshold from 1 to 99 percent and mark the lowest with the best F1.

    Each row is counted once, at the highest threshold it meets, so the window functions process at
    most 101 rows.
    """
    probability = col("disruption_prob")
    label = col("actual_disrupted")
    # Floating-point error can push the product across an integer, so round and verify by division.
    nearest_pct = rint(probability * 100).cast("int")
    floor_pct = nearest_pct - (probability < nearest_pct / 100).cast("int")
    thresholds = labelled_forecasts.sparkSession.range(1, 100, numPartitions=1).select(
        col("id").cast("int").alias("threshold_pct")
    )
    counts = (
        labelled_forecasts.select(floor_pct.alias("threshold_pct"), label)
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(count_if(label == 1).alias("ones"), count_if(label == 0).alias("zeros"))
    )
    threshold_window = Window.orderBy("threshold_pct")
    at_or_above_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    confusion = ConfusionCounts(
        tp=F.sum("ones").over(at_or_above_window),
        fp=F.sum("zeros").over(at_or_above_window),
        fn=F.sum("ones").over(threshold_window) - col("ones"),
    )
    rank_window = Window.orderBy(desc("f1"), "threshold_pct")
    return (
        counts.select("threshold_pct", *confusion.counts(), *confusion.scores())
        .filter(col("threshold_pct").between(1, 99))
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def compute_forecast_volatility(
    forecasts: DataFrame, slot: timedelta = defaults.SLOT_DURATION
) -> DataFrame:
    """Measure, per model version, how much a line's forecast changes between consecutive slots
    with the same delay level. Volatile forecasts reduce users' trust in a model.
    """
    lag_columns = ("time_bucket", "model_version", "level", "disruption_prob")
    lagged = forecasts.withColumn(
        "level", nan_to_null("current_delay_level")
    ).withColumns(
        {f"last_{name}": lag(name).over(line_slot_window()) for name in lag_columns}
    )
    current_prob = col("disruption_prob")
    previous_prob = col("last_disruption_prob")
    return (
        lagged.filter(col("time_bucket") == shift_timestamp("last_time_bucket", slot))
        .filter("model_version = last_model_version AND level <=> last_level")
        .groupBy("model_version")
        .agg(
            count("*").alias("steps"),
            avg(F.abs(current_prob - previous_prob)).alias("mean_change"),
            count_if(band(current_prob) != band(previous_prob)).alias("band_changes"),
        )
    )


def evaluate_persistence_by_horizon(
    timeline: DataFrame,
    horizon_minutes: Sequence[int] = HORIZON_MINUTES,
    slot: timedelta = defaults.SLOT_DURATION,
) -> DataFrame:
    """Evaluate the persistence (no-change) baseline at each horizon without exploding blocks."""
    outcome_columns, horizon_structs = {}, []
    for minutes in horizon_minutes:
        future_masks = CURRENT_MASKS.ahead(
            count_slots(timedelta(minutes=minutes), slot)
        )
        undisrupted = SlotSet(f"calm_after_{minutes}")
        disrupted = SlotSet(f"disrupted_after_{minutes}")
        outcome_columns[undisrupted.sql] = (
            CURRENT_MASKS.polled & future_masks.exactly(0)
        ).column()
        outcome_columns[disrupted.sql] = (
            CURRENT_MASKS.polled & future_masks.disrupted
        ).column()
        confusion = ConfusionCounts(
            tp=(CURRENT_MASKS.disrupted & disrupted).total(),
            fp=(CURRENT_MASKS.disrupted & undisrupted).total(),
            fn=(disrupted - CURRENT_MASKS.disrupted).total(),
        )
        num_pairs = (undisrupted | disrupted).total().alias("pairs")
        horizon_structs.append(
            struct(
                lit(minutes).alias("horizon_minutes"), num_pairs, *confusion.counts()
            )
        )
    totals = timeline.withColumns(outcome_columns).agg(
        array(horizon_structs).alias("horizons")
    )
    counts = totals.select(inline("horizons"))
    return counts.select(
        "horizon_minutes", "pairs", *ConfusionCounts.counted().scores()
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))
