"""Hourly job: refresh the lakehouse layers, score the latest hour and publish the snapshot."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from slotcast import defaults
from slotcast.jobs.lakehouse import Lakehouse
from slotcast.jobs.scoring import score_latest
from slotcast.jobs.training import train
from slotcast.ml.classifier import STANDARD_PARAMS, BoostingParams
from slotcast.ml.dataset import split_by_time
from slotcast.operators.forecasts import get_latest_forecasts
from slotcast.operators.serving import snapshot_header, snapshot_lines
from slotcast.operators.timelines import pack_timeline
from slotcast.operators.track_record import (
    judged,
    filter_recent_forecasts,
    compute_track_record,
)
from slotcast.scratch import checkpoint_rows
from slotcast.sources.snapshot import write_snapshot

_log = logging.getLogger(__name__)


def run_hourly(
    lake: Lakehouse, as_of: datetime, params: BoostingParams = STANDARD_PARAMS
) -> None:
    """Run the hourly tasks in order, training an initial model with ``params`` if none exists.

    All tasks are idempotent. A failed task is retried once; if it fails again, the error is
    raised and the remaining tasks are skipped.
    """
    run_with_retry("refresh", lake.refresh)
    run_with_retry("first model", lambda: _ensure_model(lake, as_of, params))
    run_with_retry("score", lambda: score_last_hour(lake, as_of))
    run_with_retry("export", lambda: publish(lake, as_of))


def run_with_retry(task_name: str, task: Callable[[], object]) -> None:
    """Run a task, retrying once on failure."""
    try:
        task()
    except Exception:
        _log.warning("Task %r failed and is tried once more", task_name, exc_info=True)
        task()


def score_last_hour(lake: Lakehouse, as_of: datetime) -> None:
    """Score the latest hour of features in the lakehouse, which may span two days."""
    score_latest(lake.features.read_last(days=2), lake.registry, lake.history, as_of)
    lake.name_tables()


def publish(lake: Lakehouse, as_of: datetime) -> None:
    """Overwrite the published snapshot, reading only the required date partitions."""
    window_start = as_of - defaults.TRACK_WINDOW
    export_snapshot(
        latest=get_latest_forecasts(lake.history.table.read_last(days=1)),
        forecasts=lake.history.table.read_since(window_start - defaults.HORIZON),
        timeline=pack_timeline(lake.features.read_since(window_start)),
        folder=lake.snapshot_folder,
        as_of=as_of,
    )


def export_snapshot(
    latest: DataFrame,
    forecasts: DataFrame,
    timeline: DataFrame,
    folder: str,
    as_of: datetime,
) -> None:
    """Write the ``latest`` forecast and the 24-hour track record of ``forecasts`` as JSON."""
    latest = checkpoint_rows(latest)
    track_record = compute_track_record(
        judged(filter_recent_forecasts(forecasts, as_of), timeline)
    )
    write_snapshot(
        snapshot_header(latest, track_record, as_of), snapshot_lines(latest), folder
    )


def _ensure_model(lake: Lakehouse, as_of: datetime, params: BoostingParams) -> None:
    if lake.registry.newest() is None:
        train(split_by_time(lake.features.read()), lake.registry, as_of, params)
