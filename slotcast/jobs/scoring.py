"""Score feature rows with a registered model and write the results to the forecast history."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from slotcast.ml.registry import ModelRegistry
from slotcast.operators.features import filter_recent_rows
from slotcast.operators.forecasts import scores_to_forecasts
from slotcast.operators.slots import SLOT_KEY
from slotcast.scratch import checkpoint_rows
from slotcast.sources import schemas
from slotcast.sources.history import ForecastHistory

_log = logging.getLogger(__name__)


def score(
    features: DataFrame, registry: ModelRegistry, version: int, as_of: datetime
) -> DataFrame:
    """Return a forecast for each feature row using the given model ``version``."""
    scored = registry.load(version).predict(features)
    with_metadata = scored.withColumns(
        {"model_version": lit(version), "scored_at": lit(as_of)}
    )
    return scores_to_forecasts(with_metadata).to(
        StructType.fromDDL(schemas.PREDICTIONS)
    )


def score_latest(
    features: DataFrame,
    registry: ModelRegistry,
    history: ForecastHistory,
    as_of: datetime,
) -> DataFrame:
    """Score the latest hour with the serving model, then upsert and return those forecasts."""
    version = registry.serving()
    forecasts = checkpoint_rows(
        score(filter_recent_rows(features), registry, version, as_of)
    )
    history.upsert(forecasts)
    _log.info(
        "Scored with version %d; the history has %d rows", version, history.row_count()
    )
    return forecasts


def backfill(
    features: DataFrame,
    registry: ModelRegistry,
    version: int,
    history: ForecastHistory,
    as_of: datetime,
) -> DataFrame:
    """Backfill missing forecasts and return the inserted rows, leaving existing ones unchanged.

    Slots before the model's cutoff are skipped to avoid leakage, since it has seen their outcomes.
    """
    cutoff = registry.cutoff(version)
    unscored = features.filter(col("time_bucket") >= cutoff).join(
        history.table.read_since(cutoff), SLOT_KEY, "left_anti"
    )
    return history.fill_gaps(score(unscored, registry, version, as_of))
