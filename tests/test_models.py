"""Tests for model training, evaluation, persistence and registration."""

from dataclasses import replace
from random import Random

import pytest
from pyspark.sql.functions import expr, lit
from slotcast.ml.dataset import FEATURES, LABEL, split_by_time
from slotcast.ml.diagnostics import feature_importance
from slotcast.ml.encoding import TargetRateEncoder, build_training_examples
from slotcast.ml.severity import forecast_levels
from slotcast.scratch import stage_to_parquet
from slotcast.sources import schemas
from tests.builders import HOUR, at
from tests.compare import records, rows

START = at("2026-10-01 00:00")


@pytest.fixture(scope="module")
def features(spark):
    """Build 300 hourly slots for six lines, with rain as the only predictor of disruption."""
    rng, feature_rows = Random(4), []
    for step in range(300):
        rain = rng.choice((0.0, 0.0, None, 4.0))
        for line_index in range(6):
            row = {
                "line_id": f"line-{line_index}",
                "time_bucket": START + step * HOUR,
                "mode": (None, "tube", "dlr")[line_index % 3],
                "is_disrupted": rng.choice((0, 1, None)),
                "temp_c": float(rng.randrange(20)),
                "rain_mm": rain,
                "delay_level_next_1h": 2 if rain else 0,
                LABEL: int(bool(rain)),
            }
            feature_rows.append(row)
    return stage_to_parquet(
        spark.createDataFrame(feature_rows, schemas.FEATURES).coalesce(1)
    )


@pytest.fixture(scope="module")
def split(features):
    return split_by_time(features)


def test_split_is_chronological_and_embargo_widens_train_test_gap(features, split):
    assert split.cutoff == START + 240 * HOUR
    assert (split.train.count(), split.test.count()) == (240 * 6, 60 * 6)
    assert split_by_time(features, embargo=HOUR).train.count() == 239 * 6


def test_partition_count_scales_with_row_count(split):
    encoder = replace(TargetRateEncoder.fit(split.train), rows=20_000_000)
    num_partitions = build_training_examples(
        split.train, encoder, LABEL
    ).rdd.getNumPartitions()
    assert encoder.rows / num_partitions <= 250_000


def test_lines_with_similar_target_rates_get_distinct_encodings(spark):
    line = expr("string(id % 5)")
    label = expr("int(id DIV 5 < 500 + id % 5)")
    train = spark.range(5000).withColumns(
        {"line_id": line, "mode": lit("tube"), LABEL: label}
    )
    assert len(set(rows(TargetRateEncoder.fit(train).codes["line_id"], "code"))) == 5


def test_levels_unseen_in_training_have_zero_probability(split):
    forecasts = records(forecast_levels(split))
    assert len(forecasts) == split.test.count()
    assert all(row["prob_1"] == row["prob_3"] == 0 for row in forecasts)
    assert all(row["predicted_level"] == row["actual_level"] for row in forecasts)
