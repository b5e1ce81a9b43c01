"""Next-hour severity forecasting with a random forest over the four delay levels."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, coalesce, col, get, lit

from slotcast.functions.levels import LEVELS
from slotcast.ml.dataset import InsufficientDataError, TrainTestSplit
from slotcast.ml.encoding import (
    VECTOR_COLUMN,
    TargetRateEncoder,
    build_training_examples,
    assemble_features,
)
from slotcast.operators.slots import SLOT_KEY

TARGET = "delay_level_next_1h"


def forecast_levels(
    split: TrainTestSplit, num_trees: int = 20, max_depth: int = 7, seed: int = 42
) -> DataFrame:
    """Fit on the training set and predict the probability of each delay level for each test row.

    Levels unseen in training have probability 0. Ties for the predicted level go to the lowest.
    """
    encoder = TargetRateEncoder.fit(split.train)
    if not encoder.rows:
        raise InsufficientDataError("No labelled slot lies before the test period.")
    model = RandomForestClassifier(
        featuresCol=VECTOR_COLUMN,
        labelCol=TARGET,
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=20,
        featureSubsetStrategy="0.5",
        seed=seed,
    ).fit(build_training_examples(split.train, encoder, TARGET))

    scored = model.transform(assemble_features(encoder.encode(split.test)))
    probabilities = col("chances")
    return scored.withColumn("chances", vector_to_array("probability")).select(
        *SLOT_KEY,
        col(TARGET).alias("actual_level"),
        *[coalesce(get(probabilities, i), lit(0.0)).alias(f"prob_{i}") for i in LEVELS],
        (array_position(probabilities, array_max(probabilities)) - 1)
        .cast("int")
        .alias("predicted_level"),
    )
