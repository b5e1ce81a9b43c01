"""Shared views over a directory of input tables, used by most queries."""

from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame

from slotcast.operators.features import line_features
from slotcast.operators.slots import LINE_ATTRIBUTES
from slotcast.operators.statuses import (
    filter_timestamped_polls,
    extract_valid_statuses,
    with_poll_time,
)
from slotcast.operators.timelines import PartitionStrategy, as_they_are, pack_timeline
from slotcast.operators.track_record import judged
from slotcast.operators.weather import clean_readings, polled_readings
from slotcast.scratch import checkpoint_rows, new_scratch_path
from slotcast.session import run_concurrently
from slotcast.sources import schemas
from slotcast.sources.datasets import Datasets
from slotcast.sources.history import ForecastHistory
from slotcast.sources.versioned import VersionedTable
from slotcast.streaming.incremental import (
    Days,
    ReadingStore,
    TimelineStore,
    refresh_features,
)

# Default ``as_of`` timestamp for queries. It is fixed so that results are reproducible.
AS_OF = datetime(2026, 10, 26, 0, 15, tzinfo=UTC)


class Inputs(Datasets):
    """Reader for the input tables and the views derived from them on demand."""

    def statuses(self, details: Collection[str] = ()) -> DataFrame:
        """Return valid statuses, timestamped or not, read with the payload fields in ``details``."""
        return extract_valid_statuses(with_poll_time(self.status_polls(details)))

    def timed_statuses(
        self,
        details: Collection[str] = (),
        carry: Sequence[str] = (),
        since: datetime | None = None,
    ) -> DataFrame:
        """Return valid statuses with a parseable timestamp, passing through the poll columns in ``carry``."""
        return extract_valid_statuses(
            filter_timestamped_polls(self.status_polls(details), since), carry
        )

    def timeline(self, since: datetime | None = None) -> DataFrame:
        """Return each line's delay levels, packed into timeline blocks."""
        return pack_timeline(self.timed_statuses(since=since))

    def detailed_timeline(self) -> DataFrame:
        """Return each line's delay levels and planned work, packed into blocks by line name and mode."""
        return pack_timeline(
            self.timed_statuses(schemas.SLOT_FIELDS), by=LINE_ATTRIBUTES
        )

    def feed_timeline(self) -> DataFrame:
        """Return timeline blocks per line and feed, checkpointed to avoid recomputation."""
        return checkpoint_rows(
            pack_timeline(self.timed_statuses(carry=["feed"]), by=["feed"])
        )

    def polled_readings(self) -> DataFrame:
        """Extract the reading from each weather poll."""
        return polled_readings(with_poll_time(self.weather_polls()))

    def readings(self) -> DataFrame:
        """Return weather readings deduplicated by observation time."""
        return clean_readings(self.polled_readings())

    def features(self, arrange: PartitionStrategy = as_they_are) -> DataFrame:
        """Build one feature row per line and slot."""
        return line_features(self.detailed_timeline(), self.readings(), arrange)

    def add_to_features(self, table: VersionedTable, poll_filter: Column) -> Days:
        """Incrementally refresh a feature table from the matching polls and return the days rebuilt."""
        timeline_store = TimelineStore(self.spark, table.root, by=LINE_ATTRIBUTES)
        reading_store = ReadingStore(self.spark, table.root)
        polls = filter_timestamped_polls(
            self.status_polls(schemas.SLOT_FIELDS).filter(poll_filter)
        )
        readings = polled_readings(
            with_poll_time(self.weather_polls().filter(poll_filter))
        )
        tasks = [
            lambda: timeline_store.absorb(extract_valid_statuses(polls)),
            lambda: reading_store.absorb(readings),
        ]
        run_concurrently(self.spark, tasks)
        return refresh_features(table, timeline_store, reading_store)

    def judged(self) -> DataFrame:
        """Join issued forecasts to their actual outcomes, excluding those with no known outcome."""
        return judged(self.forecasts(), self.timeline())

    def copy_of_history(self, root: str | None = None) -> ForecastHistory:
        """Open the forecast history under ``root``, seeding it with the issued forecasts if it is empty."""
        history = ForecastHistory(
            self.spark, root or new_scratch_path(self.spark, "history")
        )
        if not history.table.days():
            history.restore(self.forecasts())
        return history
