"""Skew handling for clusters of near-duplicates large enough to overflow a bucket in every run.

A cluster's *centroid* is the set of shingles present in most of its nodes, and its *core* is the
nodes within half the maximum Jaccard distance of the centroid. By the triangle inequality any two
core nodes are linked, so their links are counted without comparison. Only pairs that include a
*periphery* node are compared. Cluster assignment affects where a pair is resolved, not the result.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from slotcast.llm.batches import ROWS_PER_CHUNK
from slotcast.llm.chosen_paths import JoinParams
from slotcast.llm.corpus import BROADCAST_THRESHOLD_BYTES, lookup_side, materialize
from slotcast.operators.joins import join_summary

# Nodes within rounding error of the core boundary are assigned to the periphery.
_ROUNDING_TOLERANCE = 1e-9


def assign_clusters(leaf_buckets: DataFrame, params: JoinParams) -> DataFrame:
    """Group the output of ``build_leaf_buckets`` by ``node`` and assign cluster IDs.

    Returns each node's ``buckets`` and, if any is oversized, its cluster ID in ``crowd``. Each node
    votes for its largest bucket and joins the cluster with the most votes in that bucket, so a few
    shared nodes do not merge two groups into one cluster.
    """
    buckets = collect_list(struct("count", "bucket")).alias("buckets")
    nodes = materialize(leaf_buckets.groupBy("node").agg(buckets))
    largest = array_max("buckets")
    is_oversized = largest["count"] > params.bucket_rows
    clustered = nodes.filter(is_oversized)
    unclustered = nodes.filter(~is_oversized)
    dominant = _find_dominant_clusters(
        clustered.withColumn("crowd", largest["bucket"]), params
    )
    keyed_nodes = clustered.withColumn("bucket", largest["bucket"])
    joined = join_summary(keyed_nodes, dominant, ["bucket"], BROADCAST_THRESHOLD_BYTES)
    return joined.select(*nodes.columns, "main.crowd").unionByName(
        unclustered, allowMissingColumns=True
    )


def assign_bucket_cells(nodes: DataFrame, params: JoinParams) -> DataFrame:
    """Assign nodes to cells per ``bucket``, skipping pairs within its dominant cluster."""
    dominant = _find_dominant_clusters(nodes.filter(isnotnull("crowd")), params).drop(
        "count"
    )
    members = nodes.select("*", inline("buckets")).join(
        lookup_side(dominant), "bucket", "left"
    )
    n_dominant = coalesce("main.count", lit(0))
    tile_counts = (
        ceil(count / params.bucket_rows)
        for count in (n_dominant, col("count") - n_dominant)
    )
    return _replicate_to_cells(
        members, "bucket", col("crowd") == col("main.crowd"), *tile_counts
    )


def flag_core_nodes(nodes: DataFrame, params: JoinParams) -> DataFrame:
    """Add ``in_core``, true for nodes whose ``shingles`` are close to their cluster's centroid."""
    sizes = nodes.groupBy("crowd").count()
    centroids = (
        join_summary(
            _count_cluster_shingles(nodes).filter("votes > 1"),
            sizes,
            ["crowd"],
            BROADCAST_THRESHOLD_BYTES,
        )
        .filter("2 * votes > count")
        .groupBy("crowd")
        .agg(collect_list("shingle").alias("centre"))
    )
    overlap = array_size(array_intersect("shingles", "centre"))
    similarity = overlap / (array_size("shingles") + array_size("centre") - overlap)
    in_core = coalesce(
        similarity > (1 + params.threshold) / 2 + _ROUNDING_TOLERANCE, lit(False)
    )
    with_centroids = join_summary(
        nodes,
        sizes.join(centroids, "crowd", "left"),
        ["crowd"],
        BROADCAST_THRESHOLD_BYTES,
    )
    return with_centroids.select(*nodes.columns, in_core.alias("in_core"))


def build_core_links(nodes: DataFrame) -> DataFrame:
    """Return each core node's in-core link counts, with the core's minimum node ID as ``root``."""
    core = nodes.filter("in_core").select("crowd", "node", "copies")
    totals = core.groupBy("crowd").agg(
        F.min("node").alias("root"),
        F.sum("copies").alias("rows"),
        F.count("*").alias("count"),
    )
    return join_summary(core, totals, ["crowd"], BROADCAST_THRESHOLD_BYTES).selectExpr(
        "node", "root", "rows - copies AS linked_rows", "count - 1 AS linked_texts"
    )


def assign_periphery_cells(nodes: DataFrame, params: JoinParams) -> DataFrame:
    """Assign nodes to cells per cluster, skipping pairs within its core."""

    def count_tiles(condition: Column) -> Column:
        n_shingles = F.sum(when(condition, array_size("shingles")))
        n_nodes = count_if(condition)
        n_tiles = ceil(
            greatest(n_nodes / params.bucket_rows, n_shingles / params.chunk_shingles)
        )
        return least(n_tiles, n_nodes)

    in_core = col("in_core")
    clusters = nodes.groupBy("crowd").agg(
        count_tiles(in_core).alias("core"),
        count_tiles(~in_core).alias("rim"),
        F.count("*").alias("count"),
    )
    members = join_summary(nodes, clusters, ["crowd"], BROADCAST_THRESHOLD_BYTES)
    return _replicate_to_cells(members, "crowd", in_core, col("core"), col("rim"))


def _count_cluster_shingles(nodes: DataFrame) -> DataFrame:
    """Count the nodes containing each ``shingle`` per cluster, pre-aggregating each batch."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_CHUNK):
                cluster_ids, shingles = batch.slice(start, ROWS_PER_CHUNK).columns
                repeated_ids = cluster_ids.to_numpy().repeat(
                    shingles.value_lengths().to_numpy()
                )
                exploded = pa.table(
                    {"crowd": repeated_ids, "shingle": shingles.flatten()}
                )
                groups = exploded.group_by(exploded.column_names, use_threads=False)
                yield from groups.aggregate([([], "count_all")]).to_batches()

    schema = "crowd bigint, shingle bigint, count_all bigint"
    partial_counts = nodes.select("crowd", "shingles").mapInArrow(pre_aggregate, schema)
    return partial_counts.groupBy("crowd", "shingle").agg(
        F.sum("count_all").alias("votes")
    )


def _find_dominant_clusters(nodes: DataFrame, params: JoinParams) -> DataFrame:
    """Find the most frequent cluster in each oversized ``bucket``.

    ``main`` holds that cluster's ID and node count in the bucket; ``count`` is the bucket total.
    """
    return (
        nodes.select("crowd", inline("buckets"))
        .filter(col("count") > params.bucket_rows)
        .groupBy("bucket", "crowd")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "crowd")).alias("main"), F.sum("count").alias("count")
        )
    )


def _replicate_to_cells(
    members: DataFrame,
    group_col: str,
    is_resolved: Column,
    resolved_tiles: Column,
    pending_tiles: Column,
) -> DataFrame:
    """Hash groups into tiles and replicate each member to every ``cell`` (tile pair) with its tile.

    Resolved members get separate tiles, which are never paired with each other. ``side`` is 0 when
    a tile is paired with itself.
    """
    node_hash = xxhash64("sketch", "node")
    other_tile = col("other_tile")
    tile = when(is_resolved, pending_tiles + pmod(node_hash, resolved_tiles))
    tile = tile.otherwise(pmod(node_hash, pending_tiles))
    n_replicas = when(is_resolved, pending_tiles).otherwise(
        pending_tiles + resolved_tiles
    )
    return (
        members.filter(pending_tiles > 0)
        .withColumn("other_tile", explode(sequence(lit(0), n_replicas - 1)))
        .withColumn(
            "cell",
            xxhash64(group_col, least(tile, other_tile), greatest(tile, other_tile)),
        )
        .withColumn("side", signum(tile - other_tile).cast("int"))
    )
