"""Tests for model training queries: output rows against reference SQL, and holdout quality."""

import numpy as np
import pandas as pd
import pytest
from slotcast.ml.dataset import FEATURES
from slotcast.operators.slots import SLOT_KEY
from slotcast.plans import layers_sql, models, models_sql
from tests.builders import HOUR
from tests.compare import to_arrow_table, rows, run_sql


def index_by_slot(result) -> pd.DataFrame:
    return (
        to_arrow_table(result).to_pandas().set_index(SLOT_KEY, drop=False).sort_index()
    )


def load_train_test_split(data_dir):
    labelled = index_by_slot(run_sql(models_sql.LABELLED_ROWS, data_dir))
    return labelled[labelled.split == "train"], labelled[labelled.split == "test"]


def load_all_features(data_dir):
    return index_by_slot(run_sql(layers_sql.GOLD_LINE_FEATURES, data_dir))


def compute_auc(scores, labels):
    n_positive = labels.sum()
    return (scores.rank()[labels == 1].mean() - (n_positive + 1) / 2) / (
        len(labels) - n_positive
    )


def baseline_f1(test):
    predicted = test.is_disrupted.fillna(0)
    return (
        2 * (predicted * test.label).sum() / max(predicted.sum() + test.label.sum(), 1)
    )


def assert_forecasts_for(forecasts, features):
    assert forecasts.index.equals(features.index)
    assert forecasts.current_delay_level.equals(features.delay_level.astype(float))
    assert (forecasts.predicted_for == features.time_bucket + HOUR).all()
    assert forecasts.disruption_prob.between(0, 1).all()


def test_level_probabilities_outperform_class_priors(spark, larger_sample_dir):
    train, test = load_train_test_split(larger_sample_dir)
    forecasts = index_by_slot(models.delay_level_forecast(spark, larger_sample_dir))
    assert forecasts.actual_level.equals(test.delay_level_next_1h)

    probs = forecasts.filter(like="prob_").to_numpy()
    actual = np.eye(4)[forecasts.actual_level]
    class_priors = np.eye(4)[train.delay_level_next_1h].mean(axis=0)
    assert probs.min() >= 0 and np.allclose(probs.sum(axis=1), 1)
    assert (forecasts.predicted_level == probs.argmax(axis=1)).all()
    assert ((probs - actual) ** 2).mean() < ((class_priors - actual) ** 2).mean()
