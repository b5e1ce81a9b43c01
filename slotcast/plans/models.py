"""Plans for training data preparation, model training, the model registry and scoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotcast.functions.levels import predict_label
from slotcast.jobs import scoring, training
from slotcast.ml import dataset, diagnostics
from slotcast.ml.classifier import (
    STANDARD_PARAMS,
    BoostingParams,
    DisruptionModel,
    persistence_forecast,
)
from slotcast.ml.encoding import with_ordinal_codes
from slotcast.ml.registry import ModelRegistry
from slotcast.ml.severity import forecast_levels
from slotcast.operators.features import build_slot_targets
from slotcast.operators.promotion import audit_served_versions, replay_gate
from slotcast.operators.slots import SLOT_KEY
from slotcast.operators.timelines import kept_by_line
from slotcast.plans.inputs import AS_OF, Inputs
from slotcast.scratch import new_scratch_path
from slotcast.sources.schemas import SLOT_FIELDS
from slotcast.streaming.line_views import maintain_forecasts


def training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of the labelled data: size, time range and disruption rate."""
    return dataset.profile_dataset(
        build_slot_targets(Inputs(spark, data_dir).timeline())
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and balanced class weights for the training and test periods."""
    return dataset.summarize_split(
        build_slot_targets(Inputs(spark, data_dir).timeline())
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence baseline on the test period. A model must beat it to be promoted."""
    return dataset.evaluate_baseline(
        build_slot_targets(Inputs(spark, data_dir).timeline())
    )


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the labelled rows, using category codes fitted on the training period."""
    labelled_df = dataset.labelled(_build_features(spark, data_dir))
    return with_ordinal_codes(labelled_df, dataset.find_split_cutoff(labelled_df))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric feature between the training and test periods."""
    labelled_df = dataset.labelled(_build_features(spark, data_dir))
    return diagnostics.feature_drift(
        labelled_df, dataset.find_split_cutoff(labelled_df)
    )


def train_delay_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: BoostingParams = STANDARD_PARAMS,
) -> DataFrame:
    """Train and register the next model version, and return its test metrics and promotion status."""
    registry = _build_registry_from_runs(spark, data_dir)
    split = dataset.split_by_time(_build_features(spark, data_dir))
    version = training.train(split, registry, as_of, params)
    run = registry.runs().filter(col("model_version") == version)
    return run.drop(
        "trained_at",
        "parameters",
        "trees",
        "model_folder",
        "test_fraction",
        "beats_baseline",
    )


def registry_run_log(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: BoostingParams = STANDARD_PARAMS,
) -> DataFrame:
    """Train the next model version, and list all runs with their parameters and promotion status."""
    registry = _build_registry_from_runs(spark, data_dir)
    training.train(
        dataset.split_by_time(_build_features(spark, data_dir)), registry, as_of, params
    )
    return registry.run_log()


def holdout_scores(
    spark: SparkSession, data_dir: str, params: BoostingParams = STANDARD_PARAMS
) -> DataFrame:
    """Return the label, baseline prediction and model prediction for each test row."""
    split = dataset.split_by_time(_build_features(spark, data_dir))
    predictions = DisruptionModel.fit(split.train, params).predict(split.test)
    return predictions.select(
        *SLOT_KEY,
        col(dataset.LABEL).alias("label"),
        persistence_forecast().alias("baseline_pred"),
        "disruption_prob",
        predict_label("disruption_prob").alias("predicted_disrupted"),
    )


def feature_importance(
    spark: SparkSession, data_dir: str, params: BoostingParams = STANDARD_PARAMS
) -> DataFrame:
    """Rank features by importance, measured as a trained model's drop in test ROC-AUC without each."""
    split = dataset.split_by_time(_build_features(spark, data_dir))
    return diagnostics.feature_importance(
        DisruptionModel.fit(split.train, params), split.test
    )


def delay_level_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of each delay level one hour ahead for every test row."""
    return forecast_levels(dataset.split_by_time(_build_features(spark, data_dir)))


def weekly_retrain(
    spark: SparkSession, data_dir: str, params: BoostingParams = STANDARD_PARAMS
) -> DataFrame:
    """Backtest weekly retraining, returning each week's test metrics and the resulting serving version."""
    registry = _create_registry(spark)
    training.retrain_weekly(_build_features(spark, data_dir), registry, params)
    report_cols = (
        "n_train",
        "n_test",
        "baseline_f1",
        "f1",
        "roc_auc",
        "promoted",
        "serving_version",
    )
    weekly_runs = replay_gate(registry.runs())
    return weekly_runs.select(
        col("cutoff").alias("week_start"), "model_version", *report_cols
    )


def champion_challenger(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: BoostingParams = STANDARD_PARAMS,
) -> DataFrame:
    """Evaluate the champion, a retrained challenger and the baseline on the same rows; report which is served."""
    features = _build_features(spark, data_dir)
    return training.run_champion_challenger(
        features, _create_registry(spark), as_of, params=params
    )


def registry_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the promotion gate over past runs. The registry alias is updated as a side effect."""
    return replay_gate(_build_registry_from_runs(spark, data_dir).runs()).select(
        "model_version",
        "promoted",
        "champion_version",
        "serving_version",
        "serving_source",
        "replaced_better",
    )


def served_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each scoring run used the registry's serving version at that time."""
    inputs = Inputs(spark, data_dir)
    return audit_served_versions(inputs.forecasts(), inputs.model_runs())


def score_latest_hour(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: BoostingParams = STANDARD_PARAMS,
) -> DataFrame:
    """Train an initial model, score the latest hour and merge the predictions into the forecast history."""
    features = _build_features(spark, data_dir)
    registry = _create_registry(spark)
    training.train(dataset.split_by_time(features), registry, as_of, params)
    history = Inputs(spark, data_dir).copy_of_history()
    predictions = scoring.score_latest(features, registry, history, as_of)
    return (
        history.table.read()
        .join(predictions, SLOT_KEY, "left_semi")
        .select(predictions.columns)
    )


def backfill_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: BoostingParams = STANDARD_PARAMS,
) -> DataFrame:
    """Train the next model version and backfill forecasts for recent slots that hourly runs missed."""
    features = _build_features(spark, data_dir)
    registry = _build_registry_from_runs(spark, data_dir)
    version = training.train(dataset.split_by_time(features), registry, as_of, params)
    history = Inputs(spark, data_dir).copy_of_history()
    return scoring.backfill(features, registry, version, history, as_of)


def stream_scoring(
    spark: SparkSession, data_dir: str, params: BoostingParams = STANDARD_PARAMS
) -> DataFrame:
    """Train and save a model, then score the status and weather streams from the training cutoff onwards."""
    root = new_scratch_path(spark, "live-forecasts")
    split = dataset.split_by_time(_build_features(spark, data_dir))
    DisruptionModel.fit(split.train, params).save(spark, f"{root}/model")

    streams = Inputs(spark, data_dir, streaming=True)
    statuses = streams.timed_statuses(SLOT_FIELDS)
    readings = streams.polled_readings()
    model = DisruptionModel.load(spark, f"{root}/model")
    return maintain_forecasts(statuses, readings, model, split.cutoff, root).read()


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).features(arrange=kept_by_line)


def _create_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, new_scratch_path(spark, "registry"))


def _build_registry_from_runs(spark: SparkSession, data_dir: str) -> ModelRegistry:
    registry = _create_registry(spark)
    registry.import_runs(Inputs(spark, data_dir).model_runs())
    return registry
