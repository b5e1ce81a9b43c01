"""Timelines: a bitmask representation of slots for joins, windows and state persisted between runs.

A timeline has one row per line and block of 48 slots, with one bitmask for each field of
``StatusMasks``. Masks are merged with bitwise OR, so out-of-order, duplicate and late records don't
affect the result, and each task aggregates its rows before the shuffle. This partial aggregation
removes skew: a task emits at most two rows per line per day, even for a line in a third of all polls.

Downstream steps operate on blocks. ``explode_slots`` expands them to one row per slot at the end.
"""

import operator
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    when,
)

from slotcast import defaults
from slotcast.functions.levels import LEVELS
from slotcast.functions.slot_sets import (
    SLOTS_PER_BLOCK,
    SlotSet,
    locate_slot,
    slot_start,
)
from slotcast.scratch import checkpoint_rows
from slotcast.session import configured, get_shuffle_partitions

BLOCK_KEY = ["line_id", "block"]

# Partitions blocks just before they are exploded, while the row count is still small.
PartitionStrategy = Callable[[DataFrame], DataFrame]


class StatusMasks(NamedTuple):
    """Bitmasks of the slots in a block where a line had any status, a planned-work status, and a
    delay level of at least 0, 1, 2 and 3.
    """

    polled: SlotSet
    planned: SlotSet
    levelled: SlotSet
    disrupted: SlotSet
    severe: SlotSet
    suspended: SlotSet

    @classmethod
    def named(cls, prefix: str = "") -> Self:
        """Reference the mask columns by name, optionally with a prefix applied by ``columns``."""
        return cls._make(SlotSet(prefix + name) for name in cls._fields)

    def columns(self, prefix: str) -> dict[str, Column]:
        """Return the masks as columns whose names start with ``prefix``."""
        return {prefix + name: slots.column() for name, slots in self._asdict().items()}

    def ahead(self, steps: int) -> Self:
        """Return the line's masks ``steps`` slots later; see the module-level ``ahead``."""
        return self._make(ahead(slots, steps) for slots in self)

    def at_least(self, level: int) -> SlotSet:
        """Return the slots whose maximum delay level is ``level`` or higher."""
        return (self.levelled, self.disrupted, self.severe, self.suspended)[level]

    def exactly(self, level: int) -> SlotSet:
        """Return the slots whose maximum delay level equals ``level``."""
        slots = self.at_least(level)
        return slots - self.at_least(level + 1) if level + 1 in LEVELS else slots

    def worse_than(self, other: Self) -> SlotSet:
        """Return the slots with a higher level than in ``other``, or a level where it has none."""
        return reduce(
            operator.or_, (self.at_least(n) - other.at_least(n) for n in LEVELS)
        )

    def level(self) -> Column:
        """Return the maximum delay level of the slot at index ``place``, or null if it has none."""
        return self._highest(SlotSet.holds)

    def worst_level(self, slots: SlotSet) -> Column:
        """Return the maximum delay level across ``slots``, or null if none has a level."""
        return self._highest(lambda mask: (mask & slots).any())

    def last_level(self, slots: SlotSet) -> Column:
        """Return the maximum delay level of the latest of ``slots``, or null if it has none."""
        return self._highest(lambda mask: (slots & mask).outlasts(slots - mask))

    def _highest(self, predicate: Callable[[SlotSet], Column]) -> Column:
        return (
            when(predicate(self.suspended), 3)
            .when(predicate(self.severe), 2)
            .when(predicate(self.disrupted), 1)
            .when(predicate(self.levelled), 0)
        )


# The unprefixed mask columns of a timeline row.
CURRENT_MASKS = StatusMasks.named()


def schema(by: Sequence[str] = ()) -> str:
    """Return the DDL schema of a timeline with the additional string grouping columns ``by``."""
    group_fields = [f"{name} string" for name in by]
    mask_fields = [f"{name} bigint" for name in StatusMasks._fields]
    return ", ".join(["line_id string", "block bigint", *group_fields, *mask_fields])


def pack_timeline(
    statuses: DataFrame,
    by: Sequence[str] = (),
    slot: timedelta = defaults.SLOT_DURATION,
) -> DataFrame:
    """Build a timeline from rows with ``line_id``, ``time_bucket`` and ``delay_level``.

    ``by`` lists additional grouping columns. Rows with a null ``time_bucket`` are dropped. If there
    is no ``is_planned`` column, no slot is marked as planned.
    """
    planned_condition = "is_planned" if "is_planned" in statuses.columns else "false"
    conditions = (
        "true",
        planned_condition,
        *(f"delay_level >= {level}" for level in LEVELS),
    )
    masks = [
        _bit_or_aggregate(f"if({condition}, shiftleft(1L, place), 0L)", name)
        for name, condition in zip(StatusMasks._fields, conditions, strict=True)
    ]
    timestamped = statuses.filter(isnotnull("time_bucket"))
    return (
        timestamped.withColumns(locate_slot("time_bucket", slot))
        .groupBy(*BLOCK_KEY, *by)
        .agg(*masks)
    )


def combine(*timelines: DataFrame) -> DataFrame:
    """Union one or more timelines and merge their masks, grouping by all non-mask columns."""
    unioned = reduce(DataFrame.unionByName, timelines)
    return unioned.groupBy(unioned.drop(*StatusMasks._fields).columns).agg(
        *mask_union_aggregates()
    )


def prefix_masks(timeline: DataFrame, prefix: str) -> DataFrame:
    """Prefix the mask columns to avoid name collisions when joining timelines."""
    return timeline.withColumnsRenamed(
        {name: prefix + name for name in StatusMasks._fields}
    )


def mask_union_aggregates() -> list[Column]:
    """Return a bitwise OR aggregate for each mask column."""
    return [_bit_or_aggregate(name, name) for name in StatusMasks._fields]


def line_block_window() -> WindowSpec:
    """Return a per-line window ordered by block: 730 rows a year, regardless of poll frequency."""
    return Window.partitionBy("line_id").orderBy("block")


def ahead(slots: SlotSet, steps: int) -> SlotSet:
    """Shift ``slots`` so that each bit takes the value ``steps`` slots later, like SQL ``lead``.

    Negative steps act as a lag. This window expression requires one row per line and block.
    """

    def get_mask_at(offset: int) -> SlotSet:
        frame = f"RANGE BETWEEN {offset} FOLLOWING AND {offset} FOLLOWING"
        offset_mask = SlotSet(
            f"max({slots.sql}) OVER (PARTITION BY line_id ORDER BY block {frame})"
        )
        return offset_mask.or_empty() if offset else slots

    block_offset, slot_offset = divmod(steps, SLOTS_PER_BLOCK)
    if not slot_offset:
        return get_mask_at(block_offset)
    return get_mask_at(block_offset).run_into(
        get_mask_at(block_offset + 1), slot_offset
    )


def previously_polled_slots(order_by: str) -> SlotSet:
    """Return the slots polled in preceding rows of the same line and block, by SQL ``order_by``."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cumulative_mask = SlotSet(
        f"bit_or(polled) OVER (PARTITION BY line_id, block ORDER BY {order_by} {frame})"
    )
    return cumulative_mask.or_empty()


def get_latest_blocks(
    timeline: DataFrame, count: int, *partition_cols: Column
) -> DataFrame:
    """Return the rows of the latest ``count`` blocks per line and ``partition_cols``."""
    recency_window = Window.partitionBy("line_id", *partition_cols).orderBy(
        desc("block")
    )
    ranked = timeline.withColumn("recency", dense_rank().over(recency_window))
    return ranked.filter(col("recency") <= count).drop("recency")


def as_they_are(blocks: DataFrame) -> DataFrame:
    """Return blocks unchanged (the no-op partition strategy)."""
    return blocks


def by_line(blocks: DataFrame) -> DataFrame:
    """Repartition blocks by line so that per-line operations on exploded slots need no shuffle."""
    return blocks.repartition(get_shuffle_partitions(blocks.sparkSession), "line_id")


def kept_by_line(blocks: DataFrame) -> DataFrame:
    """Repartition blocks by line and checkpoint them, for slots that are read several times.
    Exploding the blocks again is cheaper than materializing the slots.
    """
    # Disable AQE so that the checkpoint retains its partitioning metadata.
    with configured(blocks.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint_rows(by_line(blocks))


def by_time(blocks: DataFrame) -> DataFrame:
    """Range-partition blocks by time so that exploded slots can be written directly by day.
    A low-volume day stays in one task, while a high-volume day is split across many.
    """
    sort_cols = ("block", "line_id")
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    # Checkpoint first because sampling the range boundaries requires an extra scan.
    return (
        checkpoint_rows(blocks)
        .repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )


def explode_slots(
    blocks: DataFrame, slots: SlotSet, slot: timedelta = defaults.SLOT_DURATION
) -> DataFrame:
    """Explode blocks into one row per slot in ``slots``, adding ``place`` and ``time_bucket``."""
    slot_index = explode(sequence(lit(0), lit(SLOTS_PER_BLOCK - 1)))
    exploded = (
        blocks.filter(slots.any()).withColumn("place", slot_index).filter(slots.holds())
    )
    return exploded.withColumn("time_bucket", slot_start(slot=slot))


def with_level_at(
    df: DataFrame,
    timeline: DataFrame,
    time_col: str,
    output_col: str,
    how: str = "left",
    slot: timedelta = defaults.SLOT_DURATION,
) -> DataFrame:
    """Add ``output_col``: the line's delay level in the slot containing ``time_col``, or null."""
    joined = df.withColumns(locate_slot(time_col, slot)).join(timeline, BLOCK_KEY, how)
    return joined.select(*df.columns, CURRENT_MASKS.level().alias(output_col))


def _bit_or_aggregate(mask_expr: str, alias: str) -> Column:
    # Non-nullable masks avoid a null check in the generated code at each of their many uses.
    return expr(f"coalesce(bit_or({mask_expr}), 0L) AS {alias}")
