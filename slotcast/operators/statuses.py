"""Flatten nested status polls into one typed, labelled row per status."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    get,
    posexplode,
    row_number,
    unix_micros,
)

from slotcast import defaults
from slotcast.functions.clock import DAY, floor_timestamp, parse_instant
from slotcast.functions.levels import PLANNED_CATEGORY, STANDARD_RULE, LabelRule
from slotcast.operators.quality import STATUS_RULES, enforce_rules
from slotcast.scratch import checkpoint_and_measure

# Maps each status column to its field path in the feed payload.
FEED_FIELDS = {
    "line_id": "line.id",
    "line_name": "line.name",
    "mode": "line.modeName",
    "status_severity": "status.statusSeverity",
    "status_description": "status.statusSeverityDescription",
    "reason": "status.reason",
    "disruption_category": "status.disruption.category",
}

# This many timestamps take 64 MB as a broadcast table.
MAX_WINNING_TIMES = 4_000_000

_PRIMARY_STATUS_COLUMNS = (
    "line_name",
    "status_severity",
    "status_description",
    "reason",
)


def with_poll_time(polls: DataFrame) -> DataFrame:
    """Parse the ``ingested_at`` string of raw polls into a timestamp, or null if it is invalid."""
    return polls.withColumn("ingested_at", parse_instant("ingested_at"))


def filter_timestamped_polls(
    polls: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Parse ``ingested_at`` and keep polls with a valid timestamp, at or after ``since`` if given."""
    ingested_at = col("ingested_at")
    if since is not None:
        # UTC offsets are under a day, so the scan can skip older polls by string comparison alone.
        polls = polls.filter(
            ingested_at >= (since.astimezone(UTC) - DAY).date().isoformat()
        )
    # The generator blocks predicate pushdown, so later filters do not each re-parse the timestamp.
    parsed = polls.withColumn(
        "ingested_at", explode(array(parse_instant("ingested_at")))
    )
    return parsed.filter(
        ingested_at.isNotNull() if since is None else ingested_at >= since
    )


def flatten(
    polls: DataFrame,
    carry: Sequence[str] = (),
    rule: LabelRule = STANDARD_RULE,
    slot: timedelta = defaults.SLOT_DURATION,
) -> DataFrame:
    """Flatten batch or streaming polls to one row per poll, line and status, without validation.

    ``carry`` lists the poll columns to pass through. Fields missing from the payload schema are
    omitted from the output.
    """
    bucketed = polls.select(
        *carry,
        "ingested_at",
        floor_timestamp("ingested_at", slot).alias("time_bucket"),
        "payload",
    )
    exploded = bucketed.withColumn("line", explode("payload")).withColumn(
        "status", explode("line.lineStatuses")
    )
    columns = {}
    for name, path in FEED_FIELDS.items():
        parent, field, *_ = path.split(".")
        if field in exploded.schema[parent].dataType.names:
            columns[name] = col(path)

    is_planned = col(FEED_FIELDS["disruption_category"]).eqNullSafe(PLANNED_CATEGORY)
    columns["delay_level"] = rule.level(columns["status_severity"], is_planned)
    if "disruption_category" in columns:
        columns["is_planned"] = is_planned
    return exploded.withColumns(columns).drop("payload", "line", "status")


def extract_valid_statuses(
    polls: DataFrame,
    carry: Sequence[str] = (),
    slot: timedelta = defaults.SLOT_DURATION,
) -> DataFrame:
    """Return the statuses in ``polls`` that have a line id and a severity."""
    return enforce_rules(flatten(polls, carry, slot=slot), STATUS_RULES)


def get_latest_primary_statuses(polls: DataFrame) -> DataFrame:
    """Return each line's latest valid primary (first listed) status from timestamped polls.

    Ties are broken by highest ``poll_id``, then by earliest position in the payload. Each task
    emits one candidate per line, however often the line appears. That requires a sort, so a cheaper
    first pass filters polls to the lines' latest timestamps, unless there are too many to broadcast.
    """
    poll_micros = unix_micros("ingested_at")
    latest_per_line = (
        _extract_first_statuses(polls)
        .groupBy("line_id")
        .agg(F.max(poll_micros).alias("tick"))
    )
    latest_times, num_times = checkpoint_and_measure(
        latest_per_line.select("tick").distinct()
    )
    if num_times <= MAX_WINNING_TIMES:
        polls = polls.join(
            broadcast(latest_times), poll_micros == col("tick"), "left_semi"
        )
    recency_window = Window.partitionBy("line_id").orderBy(
        desc("ingested_at"), desc("poll_id"), "place"
    )
    ranked = _extract_first_statuses(polls).withColumn(
        "recency", row_number().over(recency_window)
    )
    return ranked.filter(col("recency") == 1).select(
        "line_id", "ingested_at", *_PRIMARY_STATUS_COLUMNS
    )


def _extract_first_statuses(polls: DataFrame) -> DataFrame:
    entries = polls.select(
        "ingested_at", "poll_id", posexplode("payload").alias("place", "line")
    )
    first_statuses = entries.withColumn(
        "status", get("line.lineStatuses", 0)
    ).withColumns(
        {name: col(FEED_FIELDS[name]) for name in ("line_id", *_PRIMARY_STATUS_COLUMNS)}
    )
    return enforce_rules(first_statuses, STATUS_RULES)
