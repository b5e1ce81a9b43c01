"""The forecast history table: one row per line and slot, for evaluation against outcomes."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.levels import nan_to_null
from slotcast.operators.forecasts import (
    scores_to_forecasts,
    deduplicate_batches,
    newest_scoring,
    rejected_batches,
)
from slotcast.operators.joins import broadcast_if_small, repeated_keys, upsert
from slotcast.operators.slots import SLOT_KEY
from slotcast.scratch import checkpoint_rows
from slotcast.sources import schemas
from slotcast.sources.versioned import VersionedTable

_REJECTED_SCHEMA = "batch_id bigint, repeated_keys bigint, extra_rows bigint"


class ForecastHistory:
    """The predictions table under ``root``, created if it does not exist.

    Writes are atomic and rewrite only the affected day partitions. Score batches that could not
    be merged are recorded in a separate table, ``rejected``.
    """

    def __init__(self, spark: SparkSession, root: str):
        table_path = f"{root}/predictions"
        self.table = VersionedTable(
            spark, table_path, schemas.PREDICTIONS, "time_bucket"
        )
        self.table.create()
        self.rejected = VersionedTable(
            spark, f"{root}/rejected_batches", _REJECTED_SCHEMA
        )

    def restore(self, forecasts_df: DataFrame) -> None:
        """Overwrite the history with externally stored forecasts."""
        self.table.overwrite(_nullify_nan_levels(forecasts_df))

    def row_count(self) -> int:
        """Return the number of stored forecasts."""
        return self.table.read().count()

    def upsert(self, forecasts_df: DataFrame) -> None:
        """Upsert by line and slot. Like SQL ``MERGE``, this fails on duplicate source keys."""
        forecasts_df = checkpoint_rows(_nullify_nan_levels(forecasts_df))
        if duplicate := repeated_keys(forecasts_df, SLOT_KEY).first():
            raise ValueError(
                f"Cannot merge forecasts that repeat a line and slot: {duplicate}"
            )
        self._merge(forecasts_df)

    def merge_batches(self, batches_df: DataFrame) -> DataFrame:
        """Merge batches in ascending ``batch_id`` and return those rejected for duplicate keys."""
        rejected_df = broadcast_if_small(rejected_batches(batches_df))
        self.rejected.merge(
            rejected_df, lambda target, source: upsert(target, source, ["batch_id"])
        )
        self._merge(scores_to_forecasts(deduplicate_batches(batches_df, rejected_df)))
        return rejected_df

    def merge_newest(self, scores_df: DataFrame) -> None:
        """Merge scorer output, keeping the most recently scored row per key, existing or new."""
        self.table.merge(newest_scoring(scores_to_forecasts(scores_df)), newest_scoring)

    def fill_gaps(self, forecasts_df: DataFrame) -> DataFrame:
        """Insert and return the forecasts whose line and slot are not yet in the table."""
        return self.table.insert_missing(forecasts_df, SLOT_KEY)

    def _merge(self, forecasts_df: DataFrame) -> None:
        self.table.merge(
            forecasts_df, lambda target, source: upsert(target, source, SLOT_KEY)
        )


def _nullify_nan_levels(forecasts_df: DataFrame) -> DataFrame:
    return forecasts_df.withColumn(
        "current_delay_level", nan_to_null("current_delay_level")
    )
