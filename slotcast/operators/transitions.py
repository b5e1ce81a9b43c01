"""A per-line baseline forecast: a Markov chain over delay levels."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from slotcast import defaults
from slotcast.functions.levels import LEVELS
from slotcast.functions.slot_sets import count_slots
from slotcast.operators.timelines import CURRENT_MASKS, StatusMasks


def count_transitions(timeline: DataFrame) -> DataFrame:
    """Count adjacent-slot level transitions as a row-major ``steps`` matrix, per line that has any."""
    next_masks = StatusMasks.named("next_")
    counts = [
        (CURRENT_MASKS.exactly(i) & next_masks.exactly(j)).total()
        for i in LEVELS
        for j in LEVELS
    ]
    return (
        timeline.withColumns(CURRENT_MASKS.ahead(1).columns("next_"))
        .filter((CURRENT_MASKS.levelled & next_masks.levelled).any())
        .groupBy("line_id")
        .agg(array(counts).alias("steps"))
    )


def compute_markov_forecast(
    timeline: DataFrame,
    horizon: timedelta = defaults.HORIZON,
    slot: timedelta = defaults.SLOT_DURATION,
) -> DataFrame:
    """Compute disruption probability at ``horizon`` and stationary probability per line and level.

    Transition counts use add-one smoothing, which makes the chain irreducible and its stationary
    distribution unique. The small matrix operations are vectorized across each batch of lines.
    """
    num_levels = len(LEVELS)
    horizon_steps = count_slots(horizon, slot)

    def forecast_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                batch["steps"].flatten().to_numpy().reshape(-1, num_levels, num_levels)
            )
            row_totals = counts.sum(axis=2, keepdims=True)
            transition_probs = (counts + 1) / (row_totals + num_levels)
            disruption_probs = np.linalg.matrix_power(transition_probs, horizon_steps)[
                :, :, 1:
            ].sum(axis=2)
            # The stationary distribution pi of transition matrix P solves pi @ (I - P + 1) = 1.
            stationary_probs = np.linalg.inv(
                np.eye(num_levels) - transition_probs + 1
            ).sum(axis=1)
            line_indices, levels = np.divmod(
                np.arange(stationary_probs.size, dtype=np.int32), num_levels
            )
            yield pa.record_batch(
                {
                    "line_id": batch["line_id"].take(line_indices),
                    "delay_level": levels,
                    "transitions": row_totals.ravel(),
                    "next_hour_prob": disruption_probs.ravel(),
                    "long_run_share": stationary_probs.ravel(),
                }
            )

    return count_transitions(timeline).mapInArrow(
        forecast_batches,
        "line_id string, delay_level int, transitions bigint, next_hour_prob double,"
        " long_run_share double",
    )
