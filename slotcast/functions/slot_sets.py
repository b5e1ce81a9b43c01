"""Sets of time slots, stored as bitmasks with one bit per slot.

Slots are indexed from the epoch and grouped into blocks of 48 (half a UTC day by default). A slot
is identified by its ``block`` and bit offset (``place``). Each block's bitmask fits in a ``bigint``.
"""

from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import expr

from slotcast import defaults
from slotcast.functions.clock import to_seconds

SLOTS_PER_BLOCK = 48


def count_slots(duration: timedelta, slot: timedelta = defaults.SLOT_DURATION) -> int:
    """Return the number of slots in ``duration``, which must be an exact multiple of ``slot``."""
    num_slots, remainder = divmod(duration, slot)
    if remainder:
        raise ValueError(f"{duration} is not a whole number of slots of {slot}.")
    return num_slots


def locate_slot(
    timestamp_col: str, slot: timedelta = defaults.SLOT_DURATION
) -> dict[str, Column]:
    """Return the ``block`` and ``place`` columns for the slot containing a timestamp."""
    slot_index = f"floor(unix_seconds({timestamp_col}) / {to_seconds(slot)})"
    return {
        "block": expr(f"floor({slot_index} / {SLOTS_PER_BLOCK})"),
        "place": expr(f"int(pmod({slot_index}, {SLOTS_PER_BLOCK}))"),
    }


def slot_start(
    offset: str | int = "place", slot: timedelta = defaults.SLOT_DURATION
) -> Column:
    """Return the start timestamp of the slot at ``offset`` in the row's ``block``."""
    return expr(
        f"timestamp_seconds((block * {SLOTS_PER_BLOCK} + {offset}) * {to_seconds(slot)})"
    )


@dataclass(frozen=True)
class SlotSet:
    """A bitmask of slots in one block, supporting the set operators ``&``, ``|`` and ``-``.

    ``sql`` is a column name or SQL expression. Sets are combined as SQL strings because each
    ``Column`` operation makes several JVM calls, and a feature row needs hundreds of operations.
    """

    sql: str

    @classmethod
    def first(cls, num_slots: str | int) -> Self:
        """Return the first ``num_slots`` slots of a block, from 0 up to the block size."""
        return cls(f"(shiftleft(1L, {num_slots}) - 1)")

    @classmethod
    def last(cls, num_slots: int) -> Self:
        """Return the last ``num_slots`` slots of a block."""
        if not 0 <= num_slots <= SLOTS_PER_BLOCK:
            raise ValueError(
                f"A span can cover {SLOTS_PER_BLOCK} slots at most, not {num_slots}."
            )
        return cls(f"{2**SLOTS_PER_BLOCK - 2 ** (SLOTS_PER_BLOCK - num_slots)}L")

    def __and__(self, other: Self) -> Self:
        return SlotSet(f"({self.sql} & {other.sql})")

    def __or__(self, other: Self) -> Self:
        return SlotSet(f"({self.sql} | {other.sql})")

    def __sub__(self, other: Self) -> Self:
        return SlotSet(f"({self.sql} & ~{other.sql})")

    def or_empty(self) -> Self:
        """Coalesce nulls from an outer join or window function to the empty set."""
        return SlotSet(f"coalesce({self.sql}, 0L)")

    def run_into(self, next_block: Self, offset: str | int) -> Self:
        """Shift out the first ``offset`` slots and fill the vacated bits from ``next_block``."""
        low_bits = SlotSet(f"shiftright({self.sql}, {offset})")
        high_bits = SlotSet(
            f"shiftleft({next_block.sql}, {SLOTS_PER_BLOCK} - ({offset}))"
        )
        return (low_bits | high_bits) & SlotSet.last(SLOTS_PER_BLOCK)

    def column(self) -> Column:
        """Return the bitmask as a ``bigint`` column."""
        return expr(self.sql)

    def size(self) -> Column:
        """Return the number of slots in the set."""
        return expr(f"bigint(bit_count({self.sql}))")

    def total(self) -> Column:
        """Sum the set sizes in a group, returning 0 if there are no rows."""
        return expr(f"coalesce(sum(bit_count({self.sql})), 0L)")

    def any(self) -> Column:
        """Return whether the set is non-empty."""
        return expr(f"{self.sql} != 0L")

    def holds(self) -> Column:
        """Return whether the set contains the slot at the row's ``place``."""
        return expr(f"bit_get({self.sql}, place) = 1Y")

    def outlasts(self, other: Self) -> Column:
        """Return whether any slot is later than all of ``other``. The sets must be disjoint."""
        return expr(f"{self.sql} > {other.sql}")
