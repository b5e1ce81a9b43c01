"""Model diagnostics: feature drift and permutation feature importance."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    first,
    isnull,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from slotcast.functions.levels import lookup
from slotcast.ml.classifier import DisruptionModel
from slotcast.ml.dataset import (
    FEATURE_GROUPS,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    assign_split,
)
from slotcast.ml.encoding import INPUT_COLUMNS
from slotcast.operators.evaluation import (
    count_labels_by_score,
    compute_classification_metrics,
)
from slotcast.operators.ordering import with_running_totals
from slotcast.operators.slots import SLOT_KEY
from slotcast.scratch import checkpoint_rows

SHUFFLE_GROUP_ROWS = 1_000

_SPLIT_NAMES = ("train", "test")
_NO_FEATURE = "none"


def feature_drift(df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Compare the null count, mean and distribution of each numeric feature across the cutoff.

    ``distance`` is the exact two-sample Kolmogorov-Smirnov statistic.
    """
    values = array([col(name).cast("double") for name in NUMERIC_FEATURES])
    counts = (
        df.withColumn("side", assign_split(cutoff))
        .select("side", posexplode(values).alias("index", "value"))
        .groupBy("index", "value")
        .agg(*[count_if(col("side") == split).alias(split) for split in _SPLIT_NAMES])
    )
    non_null_counts = {
        split: when(isnull("value"), 0).otherwise(col(split)) for split in _SPLIT_NAMES
    }
    cumulative_counts = with_running_totals(
        counts,
        ["value"],
        {f"{split}_seen": non_null_counts[split] for split in _SPLIT_NAMES},
        within=["index"],
    )
    train_cdf, test_cdf = (
        try_divide(f"{s}_seen", f"{s}_seen_overall") for s in _SPLIT_NAMES
    )
    means = {
        s: try_divide(F.sum(col("value") * col(s)), F.sum(non_null_counts[s]))
        for s in _SPLIT_NAMES
    }
    return cumulative_counts.groupBy(
        lit(list(NUMERIC_FEATURES))[col("index")].alias("feature")
    ).agg(
        *[
            F.sum(col(split) - non_null_counts[split]).alias(f"{split}_nulls")
            for split in _SPLIT_NAMES
        ],
        *[means[split].alias(f"{split}_mean") for split in _SPLIT_NAMES],
        F.max(F.abs(train_cdf - test_cdf)).alias("distance"),
    )


def feature_importance(model: DisruptionModel, test_df: DataFrame) -> DataFrame:
    """Rank features by ``auc_drop``, the decrease in held-out ROC-AUC when a feature is permuted.

    ``gain_share`` is the feature's share of the total split gain in training. All permuted copies
    of the test set are scored in one pass.
    """
    scored = _score_permuted_features(model, test_df)
    metrics = checkpoint_rows(
        compute_classification_metrics(
            count_labels_by_score(scored, ["feature"], LABEL), ["feature"]
        )
    )
    feature = col("feature")
    baseline_auc = (
        metrics.filter(feature == _NO_FEATURE).select(F.max("roc_auc")).scalar()
    )

    group_by_feature = {
        name: group for group, names in FEATURE_GROUPS.items() for name in names
    }
    gain_by_feature = dict(zip(FEATURES, model.trees.gain_shares()))
    report = metrics.filter(feature != _NO_FEATURE).select(
        feature,
        lookup(feature, group_by_feature).alias("feature_group"),
        (baseline_auc - col("roc_auc")).alias("auc_drop"),
        lookup(feature, gain_by_feature).alias("gain_share"),
    )
    rank_window = Window.orderBy(desc("auc_drop"), desc("gain_share"), feature)
    return report.withColumn("importance_rank", row_number().over(rank_window))


def _score_permuted_features(model: DisruptionModel, test_df: DataFrame) -> DataFrame:
    """Score each row once unchanged, and once per ``feature`` with that feature permuted.

    Rows are hashed into small buckets and values are shifted cyclically within each bucket, which
    permutes all rows without a global sort. Rows are exploded only after scoring.
    """
    num_buckets = max(math.ceil(test_df.count() / SHUFFLE_GROUP_ROWS), 1)
    key_hash = xxhash64(*SLOT_KEY)
    bucket_window = Window.partitionBy(pmod(key_hash, num_buckets)).orderBy(key_hash)
    permuted_values = coalesce(
        lead("own").over(bucket_window), first("own").over(bucket_window)
    )
    encoded = model.encoder.encode(model.predict(test_df, "intact")).select(
        *SLOT_KEY, LABEL, "intact", array(*INPUT_COLUMNS.values()).alias("own")
    )
    permuted_probabilities = model.trees.swapped_probabilities("own", "donor", "intact")
    return (
        encoded.withColumn("donor", permuted_values)
        .select(LABEL, concat(array("intact"), permuted_probabilities).alias("chances"))
        .select(LABEL, posexplode("chances").alias("place", "disruption_prob"))
        .withColumn("feature", lit([_NO_FEATURE, *FEATURES])[col("place")])
    )
