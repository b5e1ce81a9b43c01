"""Chosen Path bucketing for set similarity joins with a target recall.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018). Each
run starts with all sets in one bucket. A bucket samples 1 / threshold MinHash functions on average
and, for each function, partitions its sets into child buckets by MinHash token. A pair at the
threshold therefore shares one child on average, while less similar pairs are gradually pruned.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    substring,
    when,
    xxhash64,
)

from slotcast.llm.corpus import lookup_side, materialize
from slotcast.llm.shingle_sets import SKETCH_BYTES, TOKEN_BYTES, NUM_TOKENS

# Stop splitting a bucket once its mean similarity reaches this fraction of the join threshold,
# because its children would contain just as many pairs in total.
DENSITY_THRESHOLD = 0.9
SAMPLED_PAIRS = 4


@dataclass(frozen=True)
class JoinParams:
    """Similarity join settings: match criteria, target recall and batch size limits."""

    shingle_words: int = 5
    threshold: float = 0.8
    # Probability of finding a pair at the threshold. Recall is higher for more similar pairs.
    recall: float = 0.99
    runs_at_once: int = 8
    bucket_rows: int = 1024
    # Buckets still oversized at this depth get an all-pairs comparison in tiles of ``bucket_rows``.
    max_depth: int = 24
    # Exact verification loads two chunks at a time. Each fits these limits or holds a single set.
    chunk_rows: int = 256
    chunk_shingles: int = 500_000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1], and the recall in (0, 1)."
            )

    @property
    def sketch_miss(self) -> float:
        """The part of the false negative budget allocated to sketch filtering."""
        return (1 - self.recall) / 50

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching sketch bytes for a pair to be verified exactly."""
        cdf = np.cumsum(_binomial_pmf(SKETCH_BYTES, self.threshold))
        return int(cdf.searchsorted(self.sketch_miss))

    def run_miss(self, depth: int, runs: int) -> float:
        """Return the probability that a pair at the threshold collides in no run at ``depth``."""
        collision_prob = np.arange(NUM_TOKENS + 1) / NUM_TOKENS
        extra_prob, min_branches = math.modf(1 / self.threshold)
        miss_prob = np.zeros(NUM_TOKENS + 1)
        for _ in range(depth):
            child_miss = 1 - collision_prob * (1 - miss_prob)
            miss_prob = child_miss**min_branches * (
                1 - extra_prob + extra_prob * child_miss
            )
        return float(_binomial_pmf(NUM_TOKENS, self.threshold) @ miss_prob**runs)


def build_leaf_buckets(sets: DataFrame, params: JoinParams) -> DataFrame:
    """Return one row per ``node`` and non-singleton leaf ``bucket``, with the bucket's ``count``.

    ``sets`` provides the ``tokens`` of each node. Runs are added until the target recall is met at
    the maximum depth reached by any run.
    """
    leaves, depth_reached = [], 0
    for runs in count(params.runs_at_once, params.runs_at_once):
        roots = sequence(lit(runs - params.runs_at_once), lit(runs - 1))
        members = sets.select("node", "tokens", explode(roots).alias("bucket"))
        for depth in count(1):
            children = _split_buckets(members, params, depth)
            leaves.append(children.filter(isnull("tokens")).drop("tokens"))
            members = children.filter(isnotnull("tokens")).drop("count")
            if members.isEmpty():
                break
        depth_reached = max(depth_reached, depth)
        if (
            params.run_miss(depth_reached, runs) + params.sketch_miss
            <= 1 - params.recall
        ):
            return reduce(DataFrame.unionByName, leaves)


def _split_buckets(members: DataFrame, params: JoinParams, depth: int) -> DataFrame:
    """Split buckets and return the non-singleton children with their ``count``.

    Only the few large children get their count and ``density`` from a lookup join. The rest are
    counted over window partitions of at most ``bucket_rows`` rows. ``tokens`` is retained only for
    children that need another split, so each deeper level reads only its own members.
    """
    extra_prob, min_branches = math.modf(1 / params.threshold)
    has_extra_branch = pmod(xxhash64("bucket"), lit(2**20)) < extra_prob * 2**20
    hash_index = pmod(xxhash64("bucket", "branch"), lit(NUM_TOKENS)).cast("int")
    branches = sequence(lit(1), int(min_branches) + has_extra_branch.cast("int"))
    child = xxhash64("bucket", "branch", _get_token(col("tokens"), hash_index)).alias(
        "bucket"
    )
    children = members.withColumn("branch", explode(branches)).select(
        child, "node", "tokens"
    )
    large_buckets = lookup_side(_find_large_buckets(children, params.bucket_rows))
    count_window = Window.partitionBy("bucket", when(isnotnull("count"), col("node")))
    needs_split = (col("density") < DENSITY_THRESHOLD * params.threshold) & lit(
        depth < params.max_depth
    )
    return materialize(
        children.join(large_buckets, "bucket", "left")
        .select(
            "bucket", "node", "count", when(needs_split, col("tokens")).alias("tokens")
        )
        .withColumn("count", coalesce("count", F.count("*").over(count_window)))
        .filter("count > 1")
    )


def _find_large_buckets(members: DataFrame, bucket_rows: int) -> DataFrame:
    """Return each large bucket's ``count`` and ``density`` (mean similarity of sampled pairs)."""

    def sample_by_hash(seed: int) -> Column:
        return min_by("tokens", xxhash64("tokens", "bucket", lit(seed)))

    def count_matches(left: Column, right: Column) -> Column:
        hash_indices = sequence(lit(0), lit(NUM_TOKENS - 1))
        return size(
            F.filter(
                hash_indices, lambda i: _get_token(left, i) == _get_token(right, i)
            )
        )

    counts = [
        count_matches(sample_by_hash(2 * i), sample_by_hash(2 * i + 1))
        for i in range(SAMPLED_PAIRS)
    ]
    large_buckets = members.groupBy("bucket").count().filter(col("count") > bucket_rows)
    density = sum(counts) / (SAMPLED_PAIRS * NUM_TOKENS)
    return (
        members.join(lookup_side(large_buckets), "bucket", "left_semi")
        .groupBy("bucket")
        .agg(F.count("*").alias("count"), density.alias("density"))
    )


def _get_token(tokens: Column, hash_index: Column) -> Column:
    return substring(tokens, hash_index * TOKEN_BYTES + 1, TOKEN_BYTES)


def _binomial_pmf(trials: int, prob: float) -> np.ndarray:
    return np.array(
        [
            math.comb(trials, k) * prob**k * (1 - prob) ** (trials - k)
            for k in range(trials + 1)
        ]
    )
