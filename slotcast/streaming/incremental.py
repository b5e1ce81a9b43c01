"""Incrementally refresh slot-level tables by recomputing only the days that new polls can affect.

Polls can arrive days late and must not be dropped, so a watermark could never evict entries from
Spark's state store. State is kept in day-partitioned tables instead. Each derived table records
the input versions it was built from, so the next refresh can resume after any interruption.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, isnull

from slotcast import defaults
from slotcast.functions.clock import DAY, is_in_dates, date_literal, to_utc_date
from slotcast.functions.slot_sets import SLOTS_PER_BLOCK, SlotSet, slot_start
from slotcast.operators import timelines
from slotcast.operators.features import line_features
from slotcast.operators.joins import broadcast_if_small
from slotcast.operators.timelines import BLOCK_KEY, CURRENT_MASKS
from slotcast.operators.weather import combine_readings, clean_readings
from slotcast.scratch import checkpoint_rows
from slotcast.sources import schemas
from slotcast.sources.versioned import VersionedTable

Days = set[date]

BLOCKS_PER_DAY = DAY // defaults.SLOT_DURATION // SLOTS_PER_BLOCK


def expand_days(days: Days, back: int = 0, ahead: int = 0) -> Days:
    """Return ``days`` plus the ``back`` days before and ``ahead`` days after each one."""
    ordinals = {
        day.toordinal() + offset for day in days for offset in range(-back, ahead + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 0 < ordinal <= date.max.toordinal()
    }


def daily_partition_strategy(days: Days) -> timelines.PartitionStrategy:
    """Return a strategy that filters blocks to ``days`` and partitions them for writing by day."""
    return lambda blocks_df: timelines.by_time(
        blocks_df.filter(is_in_dates(_block_day(), days))
    )


def refresh_days(
    target: VersionedTable,
    inputs: Sequence[VersionedTable],
    build_partitions: Callable[[Days], DataFrame],
    reach: Callable[[Days], Days] = set,
    changed_since: Callable[
        [VersionedTable, int], Days
    ] = VersionedTable.days_changed_since,
) -> Days:
    """Rebuild the partitions of ``target`` affected by input changes and return their days.

    ``reach`` maps the changed input days to the target days that depend on them.
    """
    previous_versions = target.commit().notes.get("built_from", {})
    current_versions = {table.root: table.commit().version for table in inputs}
    changed_days = set().union(
        *(changed_since(t, previous_versions.get(t.root, 0)) for t in inputs)
    )
    affected_days = reach(changed_days) if changed_days else set()
    if affected_days:
        target.replace_days(
            affected_days, build_partitions(affected_days), built_from=current_versions
        )
    return affected_days


class TimelineStore:
    """Persistent timeline of all ingested statuses, also grouped by the string columns ``by``."""

    def __init__(self, spark: SparkSession, root: str, by: Sequence[str] = ()):
        self.table = VersionedTable(
            spark, f"{root}/timeline", timelines.schema(by), slot_start(0)
        )
        self._by = by

    def absorb(self, statuses_df: DataFrame) -> None:
        """Idempotently merge valid statuses into their blocks."""
        self.table.merge_changes(
            timelines.pack_timeline(statuses_df, self._by), timelines.combine
        )

    def catch_up(self, status_table: VersionedTable) -> None:
        """Merge the folders added to ``status_table`` since the last call."""
        latest_commit = status_table.commit()
        if new_folders := set(latest_commit.names()) - set(
            status_table.commit(self._absorbed()).names()
        ):
            self.absorb(status_table.read_folders(latest_commit, new_folders))
            self.table.annotate(absorbed=latest_commit.version)

    def skip_rewrite(self, old_version: int, new_version: int) -> None:
        """Let ``catch_up`` skip a rewrite of the status table that did not change its rows."""
        if self._absorbed() == old_version != new_version:
            self.table.annotate(absorbed=new_version)

    def days_reached_since(
        self, version: int, slot_mask: SlotSet = CURRENT_MASKS.polled
    ) -> Days:
        """Return the days containing blocks changed since ``version`` or their dependents.

        Dependents are the preceding block and the line's next block with a slot in ``slot_mask``.
        """
        changed_days = self.table.days_changed_since(version)
        if changed_days in (set(), self.table.days()):
            return changed_days
        diff_df = self.table.read(changed_days).exceptAll(
            self.table.read(changed_days, version)
        )
        changed_df = checkpoint_rows(diff_df.select(BLOCK_KEY).distinct())
        candidates_df = self._with_nearest(
            changed_df, changed_days, slot_mask, ahead=True
        ).filter(slot_mask.any())
        line_window = Window.partitionBy("line_id").orderBy(desc("block"))
        next_block = F.min("other").over(
            line_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        dependents_df = (
            candidates_df.select(*BLOCK_KEY, col("block").alias("other"))
            .unionByName(changed_df, allowMissingColumns=True)
            .withColumn("following", next_block)
            .filter(isnull("other"))
            .select(explode(array(col("block") - 1, "following")).alias("block"))
        )
        dependent_days = {
            day for (day,) in dependents_df.select(_block_day()).distinct().collect()
        }
        return changed_days | (dependent_days & self.table.days())

    def with_lead_in(
        self, days: Days, slot_mask: SlotSet = CURRENT_MASKS.polled
    ) -> DataFrame:
        """Return the blocks for ``days`` along with their lookback blocks.

        For each block, this includes its line's latest earlier block with a slot in ``slot_mask``.
        """
        return self._with_nearest(self.table.read(days), days, slot_mask, ahead=False)

    def _absorbed(self) -> int:
        return self.table.commit().notes.get("absorbed", 0)

    def _with_nearest(
        self, anchors_df: DataFrame, days: Days, slot_mask: SlotSet, ahead: bool
    ) -> DataFrame:
        """Return blocks that include each anchor block's nearest match in the given direction.

        A match is a block on the same line with a slot in ``slot_mask``. It is almost always
        within the adjacent days, so other partitions are read only for lines with a gap.
        """
        nearby_days = expand_days(days, back=int(not ahead), ahead=int(ahead))
        blocks_df = self.table.read(nearby_days)
        stored_days = self.table.days()
        distant_days = {
            day
            for day in stored_days - nearby_days
            if (day > min(days) if ahead else day < max(days))
        }
        if not distant_days:
            return blocks_df
        day = _block_day()
        has_days_to_search = (
            day < date_literal(max(distant_days))
            if ahead
            else day > date_literal(min(distant_days))
        )
        offsets = [
            -offset if ahead else offset for offset in range(1, BLOCKS_PER_DAY + 1)
        ]
        covered_df = blocks_df.filter(slot_mask.any()).select(
            "line_id",
            explode(array([col("block") + offset for offset in offsets])).alias(
                "block"
            ),
        )
        unmatched_df = anchors_df.filter(has_days_to_search).join(
            covered_df, BLOCK_KEY, "left_anti"
        )
        gap_lines_df = broadcast_if_small(unmatched_df.select("line_id").distinct())
        if gap_lines_df.isEmpty():
            return blocks_df
        return blocks_df.unionByName(
            self.table.read(distant_days).join(gap_lines_df, "line_id", "left_semi")
        )


class ReadingStore:
    """Persistent weather readings, deduplicated to the earliest poll per observation time."""

    def __init__(self, spark: SparkSession, root: str, key_type: str = "bigint"):
        ordering_schema = f"ingested_at timestamp, poll_key {key_type}"
        schema = f"observed_at timestamp, {schemas.MEASURES}, {ordering_schema}"
        self.table = VersionedTable(spark, f"{root}/weather", schema, "observed_at")

    def absorb(self, readings_df: DataFrame) -> dict[str, int]:
        """Merge readings, keeping the earliest polled, and return dropped row counts per rule."""
        drop_metrics = Observation()
        self.table.merge_changes(
            clean_readings(readings_df, drop_metrics), combine_readings
        )
        return drop_metrics.get

    def replace(self, readings_df: DataFrame) -> dict[str, int]:
        """Rebuild the table from all polled readings and return dropped row counts per rule."""
        drop_metrics = Observation()
        self.table.overwrite(clean_readings(readings_df, drop_metrics))
        return drop_metrics.get


def open_feature_table(spark: SparkSession, root: str) -> VersionedTable:
    """Open the feature table under ``root``. Writes expect rows already partitioned ``by_time``."""
    path = f"{root}/line_features"
    return VersionedTable(spark, path, schemas.FEATURES, "time_bucket", arranged=True)


def refresh_features(
    target: VersionedTable,
    timeline: TimelineStore,
    readings: ReadingStore,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    since: date = date.min,
) -> Days:
    """Refresh ``target`` from day ``since`` onwards, applying ``transform`` to the feature rows.

    A slot affects the prediction target one hour earlier, which may fall on the previous day, and
    the history features of its line's later rows, the next of which may be arbitrarily far ahead.
    A reading affects only its own day.
    """

    def get_changed_days(table: VersionedTable, version: int) -> Days:
        if table is timeline.table:
            return timeline.days_reached_since(version)
        return table.days_changed_since(version)

    def get_affected_days(changed_days: Days) -> Days:
        return {day for day in changed_days & timeline.table.days() if day >= since}

    def build_partitions(days: Days) -> DataFrame:
        blocks_df = timeline.with_lead_in(expand_days(days, ahead=1))
        weather_df = readings.table.read(days)
        return transform(
            line_features(blocks_df, weather_df, daily_partition_strategy(days))
        )

    return refresh_days(
        target,
        [timeline.table, readings.table],
        build_partitions,
        get_affected_days,
        get_changed_days,
    )


def _block_day() -> Column:
    return to_utc_date(slot_start(0))
