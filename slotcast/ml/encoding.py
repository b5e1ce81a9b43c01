"""Numeric feature encoding. Encodings are fitted on training data and stored as lookup tables.

Spark's ``StringIndexer`` holds every category in one process, and its trees need a bin for each.
Neither suits line ids, whose cardinality grows with the data, so encodings are applied with joins.
"""

import math
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    log,
    when,
)

from slotcast.ml.dataset import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    assign_split,
)
from slotcast.operators.joins import broadcast_if_small
from slotcast.operators.ordering import with_row_number
from slotcast.operators.slots import SLOT_KEY
from slotcast.scratch import checkpoint_rows

# Column names for the encoded features and the assembled feature vector.
INPUT_COLUMNS = {name: f"_{name}" for name in FEATURES}
VECTOR_COLUMN = "_inputs"

# Trees do not accept nulls. This sentinel is below any real value, so a split can isolate it.
MISSING_SENTINEL = -1e6
# Pseudo-count used to smooth each category's rate towards the overall rate.
SMOOTHING_ROWS = 20
# Target (min, max) rows per partition. Tree training makes many short passes, so a partition should
# be large enough to amortise task overhead but still fit in task memory.
EXAMPLES_PER_PARTITION = (50_000, 250_000)


def with_ordinal_codes(df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Ordinal-encode labelled rows for estimators with native categorical support.

    A code is the value's index among the sorted training categories, or -1 if unseen in training.
    Numeric features are cast to double.
    """
    df = df.withColumn("split", assign_split(cutoff))
    train_categories = checkpoint_rows(
        df.filter(col("split") == "train").select(*CATEGORICAL_FEATURES).distinct()
    )
    for name in CATEGORICAL_FEATURES:
        numbered = with_row_number(
            train_categories.select(name).dropna().distinct(), [name]
        )
        codes = numbered.select(name, (col("position") - 1).cast("int").alias("code"))
        df = _encode_category(df, name, broadcast_if_small(codes), unseen=-1)
    return df.select(
        "line_id",
        "time_bucket",
        "split",
        col(LABEL).alias("label"),
        col(INPUT_COLUMNS["line_id"]).alias("line_code"),
        col(INPUT_COLUMNS["mode"]).alias("mode_code"),
        *[col(name).cast("double") for name in NUMERIC_FEATURES],
    )


@dataclass(frozen=True)
class TargetRateEncoder:
    """Encodes each category as the smoothed log ratio of its disruption rate to the overall rate.

    A threshold on the encoded value approximates a tree's native categorical split. Categories
    unseen in training are encoded as 0.
    """

    codes: dict[str, DataFrame]
    rows: int
    positives: int

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the target encodings on labelled rows."""
        counts = checkpoint_rows(
            train_df.groupBy(*CATEGORICAL_FEATURES).agg(
                count("*").alias("n"), F.sum(LABEL).alias("ones")
            )
        )
        num_rows, num_positives = (
            total or 0 for total in counts.agg(F.sum("n"), F.sum("ones")).first()
        )
        scaled_positives = F.sum("ones") * (num_rows / max(num_positives, 1))
        code = log((scaled_positives + SMOOTHING_ROWS) / (F.sum("n") + SMOOTHING_ROWS))
        codes = {
            name: broadcast_if_small(counts.groupBy(name).agg(code.alias("code")))
            for name in CATEGORICAL_FEATURES
        }
        return cls(codes, num_rows, num_positives)

    def encode(self, features: DataFrame) -> DataFrame:
        """Add ``INPUT_COLUMNS``, filling nulls with ``MISSING_SENTINEL``. No rows are dropped."""
        for name, codes in self.codes.items():
            features = _encode_category(features, name, codes, unseen=0)
        source_columns = {
            name: INPUT_COLUMNS[name] if name in self.codes else name
            for name in FEATURES
        }
        return features.withColumns(
            {
                INPUT_COLUMNS[name]: expr(f"nvl({source}, {MISSING_SENTINEL}D)")
                for name, source in source_columns.items()
            }
        )


def assemble_features(encoded: DataFrame) -> DataFrame:
    """Replace ``INPUT_COLUMNS`` with the feature vector that estimators and models expect."""
    vector = array_to_vector(array(*INPUT_COLUMNS.values()))
    return encoded.withColumn(VECTOR_COLUMN, vector).drop(*INPUT_COLUMNS.values())


def build_training_examples(
    train_df: DataFrame, encoder: TargetRateEncoder, target: str
) -> DataFrame:
    """Return the feature vector and ``target`` for each row the encoder was fitted on.

    Estimators sample by partition to choose bin boundaries, so deterministic partitioning and
    ordering make training reproducible.
    """
    min_rows, max_rows = EXAMPLES_PER_PARTITION
    parallelism = train_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(encoder.rows / max_rows),
        min(math.ceil(encoder.rows / min_rows), parallelism),
    )
    encoded = encoder.encode(train_df).select(
        *SLOT_KEY, *INPUT_COLUMNS.values(), target
    )
    repartitioned = encoded.repartition(num_partitions, *SLOT_KEY).sortWithinPartitions(
        encoded.columns
    )
    return checkpoint_rows(
        assemble_features(repartitioned).select(VECTOR_COLUMN, target)
    )


def _encode_category(
    df: DataFrame, feature: str, codes: DataFrame, unseen: int
) -> DataFrame:
    """Join ``codes`` to add the feature's ``INPUT_COLUMNS`` column, preserving nulls."""
    code = when(isnotnull(feature), coalesce("code", lit(unseen)))
    return (
        df.join(codes, feature, "left")
        .withColumn(INPUT_COLUMNS[feature], code)
        .drop("code")
    )
