"""Convert scores to the stored forecast schema and deduplicate forecasts by key."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from slotcast import defaults
from slotcast.functions.clock import shift_timestamp
from slotcast.functions.levels import predict_label, nan_to_null
from slotcast.operators.joins import repeated_keys
from slotcast.operators.slots import SLOT_KEY


def scores_to_forecasts(
    scores: DataFrame,
    horizon: timedelta = defaults.HORIZON,
    threshold: float = defaults.LIKELY_THRESHOLD,
) -> DataFrame:
    """Add the target slot and predicted label to scorer output, and convert NaN levels to null."""
    return scores.withColumnRenamed("delay_level", "current_delay_level").withColumns(
        {
            "current_delay_level": nan_to_null("current_delay_level").cast("double"),
            "predicted_for": shift_timestamp("time_bucket", horizon),
            "predicted_disrupted": predict_label("disruption_prob", threshold),
        }
    )


def rejected_batches(batches: DataFrame) -> DataFrame:
    """Return the batches with duplicate (line, slot) keys, which would make a merge ambiguous.

    ``repeated_keys`` counts those keys, and ``extra_rows`` counts the rows beyond the first per key.
    """
    return (
        repeated_keys(batches, ["batch_id", *SLOT_KEY])
        .groupBy("batch_id")
        .agg(
            count("*").alias("repeated_keys"),
            F.sum(col("copies") - 1).alias("extra_rows"),
        )
    )


def deduplicate_batches(batches: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the row from the latest accepted batch for each key, as if upserted in batch order.

    Merging the result rewrites each affected day once, regardless of how many batches are pending.
    """
    return _deduplicate_by_slot(
        batches.join(rejected, "batch_id", "left_anti"), ["batch_id"]
    )


def newest_scoring(*forecasts: DataFrame) -> DataFrame:
    """Return each key's latest forecast, breaking ties by newer model, then higher probability."""
    all_forecasts = reduce(DataFrame.unionByName, forecasts)
    return _deduplicate_by_slot(
        all_forecasts, ["scored_at", "model_version", "disruption_prob"]
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts made from the latest slot."""
    latest_slot = forecasts.select(F.max("time_bucket"))
    return forecasts.filter(col("time_bucket") == latest_slot.scalar())


def _deduplicate_by_slot(df: DataFrame, order_columns: list[str]) -> DataFrame:
    # Break ties on the remaining columns so that the result does not depend on row order.
    tiebreak_columns = [
        name for name in df.columns if name not in SLOT_KEY + order_columns
    ]
    deduplicated = df.groupBy(SLOT_KEY).agg(
        F.max(struct(*order_columns, *tiebreak_columns)).alias("best")
    )
    return deduplicated.select(*SLOT_KEY, "best.*").select(df.columns)
