"""Training jobs. Every run is registered, but the champion alias is updated only on promotion."""

import logging
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct, unix_seconds, when

from slotcast import defaults
from slotcast.functions.clock import shift_timestamp, week_start
from slotcast.ml.classifier import (
    BASELINE,
    STANDARD_PARAMS,
    BoostingParams,
    DisruptionModel,
    assess,
)
from slotcast.ml.dataset import (
    LABEL,
    TrainTestSplit,
    labelled,
    find_split_cutoff,
    split_by_time,
)
from slotcast.ml.registry import ModelRegistry
from slotcast.session import run_concurrently

CHAMPION, CHALLENGER = "champion", "challenger"
WEEK = timedelta(days=7)

_log = logging.getLogger(__name__)


def train(
    split: TrainTestSplit,
    registry: ModelRegistry,
    as_of: datetime,
    params: BoostingParams = STANDARD_PARAMS,
    must_beat_champion: bool = False,
) -> int:
    """Fit, evaluate and register a model, and return its version.

    The model is promoted if its test F1 strictly exceeds the persistence baseline's and, with
    ``must_beat_champion``, the current champion's on the same test set.
    """
    models = {CHALLENGER: DisruptionModel.fit(split.train, params)}
    if must_beat_champion and registry.champion() is not None:
        models[CHAMPION] = registry.load(registry.champion())
    metrics = assess(models, split.test)
    return _register_challenger(
        registry, models[CHALLENGER], metrics, split.cutoff, as_of, split.test_share
    )


def run_champion_challenger(
    features: DataFrame,
    registry: ModelRegistry,
    as_of: datetime,
    champion_train_fraction: Fraction = Fraction(3, 5),
    params: BoostingParams = STANDARD_PARAMS,
) -> DataFrame:
    """Evaluate retraining: fit a champion on the earliest ``champion_train_fraction`` of slots and
    a challenger on the full training set. The challenger must beat both champion and baseline.

    Returns one row per candidate with its test metrics; ``serves`` flags the serving model.
    """
    split = split_by_time(features)
    champion_cutoff = find_split_cutoff(labelled(features), champion_train_fraction)
    train_sets = {
        CHAMPION: split.train.filter(col("time_bucket") < champion_cutoff),
        CHALLENGER: split.train,
    }
    fit_tasks = [
        partial(DisruptionModel.fit, train_df, params)
        for train_df in train_sets.values()
    ]
    models = dict(zip(train_sets, run_concurrently(features.sparkSession, fit_tasks)))
    metrics = assess(models, split.test)

    baseline_metrics = metrics[BASELINE]
    champion_version = registry.register(
        models[CHAMPION],
        metrics[CHAMPION],
        baseline_metrics,
        split.cutoff,
        as_of,
        promoted=True,
        test_share=split.test_share,
    )
    _register_challenger(
        registry, models[CHALLENGER], metrics, split.cutoff, as_of, split.test_share
    )
    serving_candidate = (
        CHAMPION if registry.champion() == champion_version else CHALLENGER
    )

    rows = [
        struct(
            lit(name).alias("candidate"),
            lit(models[name].encoder.rows if name in models else 0)
            .cast("long")
            .alias("n_train"),
            lit(candidate_metrics["judged"]).cast("long").alias("n_test"),
            lit(baseline_metrics["f1"]).alias("baseline_f1"),
            lit(candidate_metrics["f1"]).alias("f1"),
            lit(candidate_metrics["roc_auc"]).cast("double").alias("roc_auc"),
            lit(name == serving_candidate).alias("serves"),
        )
        for name, candidate_metrics in metrics.items()
    ]
    return features.sparkSession.tvf.inline(array(rows))


def retrain_weekly(
    features: DataFrame,
    registry: ModelRegistry,
    params: BoostingParams = STANDARD_PARAMS,
) -> list[int]:
    """Run walk-forward retraining: train on the data available each Monday and test on that week.

    Weeks up to the latest cutoff in the registry are skipped, so a rerun only adds new ones. Models
    are fitted concurrently, then checked for promotion in date order. Returns their versions.
    """
    labelled_df = labelled(features)
    slot = col("time_bucket")

    def fit_and_evaluate(monday: datetime) -> tuple[DisruptionModel, dict]:
        model = DisruptionModel.fit(
            labelled_df.filter(slot < monday - defaults.HORIZON), params
        )
        test_df = labelled_df.filter((slot >= monday) & (slot < monday + WEEK))
        return model, assess({CHALLENGER: model}, test_df)

    mondays = _find_untrained_weeks(labelled_df, registry)
    results = run_concurrently(
        features.sparkSession, [partial(fit_and_evaluate, monday) for monday in mondays]
    )
    return [
        _register_challenger(registry, model, metrics, cutoff=monday, as_of=monday)
        for monday, (model, metrics) in zip(mondays, results)
    ]


def _register_challenger(
    registry: ModelRegistry,
    model: DisruptionModel,
    metrics: dict,
    cutoff: datetime,
    as_of: datetime,
    test_fraction: Fraction | None = None,
) -> int:
    """Register the challenger, and promote it if its F1 is above that of every other candidate."""
    f1_scores = {
        name: candidate_metrics["f1"] for name, candidate_metrics in metrics.items()
    }
    promoted = all(
        f1_scores[CHALLENGER] > f1
        for name, f1 in f1_scores.items()
        if name != CHALLENGER
    )
    challenger_metrics = metrics[CHALLENGER]
    baseline_metrics = metrics[BASELINE]
    version = registry.register(
        model,
        challenger_metrics,
        baseline_metrics,
        cutoff,
        as_of,
        promoted,
        test_fraction,
    )
    _log.info(
        "Registered version %d; promoted: %s; test F1: %s", version, promoted, f1_scores
    )
    return version


def _find_untrained_weeks(
    labelled_df: DataFrame, registry: ModelRegistry
) -> list[datetime]:
    """Return the Mondays of new weeks with labelled rows and both classes in their training data."""
    class_first_seen = labelled_df.groupBy(LABEL).agg(
        F.min("time_bucket").alias("first")
    )
    both_classes_known_at = class_first_seen.select(
        when(count("*") == 2, shift_timestamp(F.max("first"), defaults.HORIZON))
    )
    monday = col("monday")
    is_trained = (
        monday <= registry.runs().select(F.max("cutoff")).scalar()
    ).eqNullSafe(True)
    weeks = (
        labelled_df.select(week_start("time_bucket").alias("monday"))
        .distinct()
        .filter((monday > both_classes_known_at.scalar()) & ~is_trained)
        .select(unix_seconds(monday))
    )
    return sorted(
        datetime.fromtimestamp(epoch_seconds, UTC)
        for (epoch_seconds,) in weeks.collect()
    )
