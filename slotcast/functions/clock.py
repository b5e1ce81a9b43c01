"""Date and timestamp expressions that are independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    from_utc_timestamp,
    hour,
    lit,
    minute,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from slotcast import defaults

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_UTC_OFFSET_FORMATS = ("+01:00", "+0100", "+01")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_seconds(duration: timedelta) -> int:
    """Convert ``duration`` to whole seconds."""
    return duration // timedelta(seconds=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_instant(text: str) -> Column:
    """Parse a column of ISO-8601 timestamps with an offset or ``Z``; other values become null.

    A plain cast also accepts strings like "2026" or "10:15" in the session time zone. Checking a
    few characters rejects those at a third of the cost of a regex. Seconds are optional.
    """
    has_time = f"substr({text}, 5, 1) = '-' AND substr({text}, 14, 1) = ':'"
    sign_checks = [
        f"substr({text}, -{len(fmt)}, 1) IN ('+', '-')" for fmt in _UTC_OFFSET_FORMATS
    ]
    has_offset = " OR ".join([f"endswith({text}, 'Z')", *sign_checks])
    padded = f"if(substr({text}, 17, 1) = ':', {text}, overlay({text} PLACING ':00' FROM 17 FOR 0))"
    return expr(
        f"if({has_time} AND ({has_offset}), try_cast({padded} AS timestamp), NULL)"
    )


def parse_utc(text: str) -> Column:
    """Parse a column of ISO-8601 timestamps without an offset as UTC; other values become null."""
    has_time = f"substr({text}, 5, 1) = '-' AND substr({text}, 14, 1) = ':'"
    utc_text = f"concat({text}, if(substr({text}, 17, 1) = '', ':00Z', 'Z'))"
    return expr(f"CASE WHEN {has_time} THEN try_cast({utc_text} AS timestamp) END")


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def floor_timestamp(
    timestamp: Column | str, interval: timedelta = defaults.SLOT_DURATION
) -> Column:
    """Round a timestamp down to an epoch-aligned multiple of ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(interval)))


def ceil_timestamp(
    timestamp: Column | str, interval: timedelta = defaults.SLOT_DURATION
) -> Column:
    """Round a timestamp up to an epoch-aligned multiple of ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros + pmod(-epoch_micros, to_micros(interval)))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / to_seconds(DAY)).cast("int")
    )


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports years before 1000."""
    return expr(f"DATE '{day.isoformat()}'")


def is_in_dates(date_col: Column, dates: Collection[date]) -> Column:
    """Return whether ``date_col`` is one of ``dates``."""
    return date_col.isin([date_literal(day) for day in sorted(dates)])


def local_day(timestamp: Column | str, time_zone: str = defaults.TIME_ZONE) -> Column:
    """Return the date of a timestamp in ``time_zone``."""
    return to_utc_date(from_utc_timestamp(timestamp, time_zone))


def local_hour(timestamp: Column | str, time_zone: str = defaults.TIME_ZONE) -> Column:
    """Return the hour (0-23) of a timestamp in ``time_zone``."""
    second_of_day = pmod(
        unix_seconds(from_utc_timestamp(timestamp, time_zone)), to_seconds(DAY)
    )
    return floor(second_of_day / to_seconds(HOUR)).cast("int")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its week, Monday at 00:00 UTC."""
    monday = unix_date(trunc(to_utc_date(timestamp), "week"))
    return timestamp_seconds(monday.cast("bigint") * to_seconds(DAY))


def to_local_timestamp(
    timestamp: Column | str, time_zone: str = defaults.TIME_ZONE
) -> Column:
    """Convert a timestamp to local time in ``time_zone``, as a ``TIMESTAMP_NTZ``."""
    local_micros = unix_micros(from_utc_timestamp(timestamp, time_zone))
    return timestamp_add("MICROSECOND", local_micros, expr(_EPOCH))


def format_local_time(
    timestamp: Column | str, time_zone: str = defaults.TIME_ZONE
) -> Column:
    """Format a timestamp as ``HH:mm`` in ``time_zone``."""
    local_time = to_local_timestamp(timestamp, time_zone)
    return format_string("%02d:%02d", hour(local_time), minute(local_time))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, including six-digit microseconds when nonzero."""
    datetime_str = to_local_timestamp(
        floor_timestamp(timestamp, timedelta(seconds=1)), "UTC"
    ).cast("string")
    micros = pmod(unix_micros(timestamp), 1_000_000)
    return concat(
        translate(datetime_str, " ", "T"),
        when(micros > 0, format_string(".%06d", micros)).otherwise(""),
        lit("+00:00"),
    )


def elapsed_time(timestamp: Column | str, as_of: datetime, unit: timedelta) -> Column:
    """Return ``as_of - timestamp`` in fractional ``unit``s; negative if ``timestamp`` is later."""
    return (unix_micros(lit(as_of)) - unix_micros(timestamp)) / to_micros(unit)
