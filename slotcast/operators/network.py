"""Co-disruption analysis: Jaccard overlap between neighbouring lines and the resulting clusters.

Both public functions take a timeline by ``feed``. Two lines are neighbours if they share a feed.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
)

from slotcast.functions.slot_sets import SlotSet
from slotcast.operators.components import find_connected_components
from slotcast.operators.joins import broadcast_if_small, join_summary, block_nested_join
from slotcast.operators.timelines import BLOCK_KEY, CURRENT_MASKS
from slotcast.scratch import checkpoint_rows

MIN_EDGE_OVERLAP = Fraction(2, 5)


def compute_co_disruption(timeline: DataFrame) -> DataFrame:
    """Return the Jaccard overlap of disrupted slots for neighbours that share at least one."""
    return _compute_pairwise_overlaps(
        _get_feed_lines(timeline), _get_disrupted_blocks(timeline)
    )


def find_clusters(
    timeline: DataFrame, min_overlap: Fraction = MIN_EDGE_OVERLAP
) -> DataFrame:
    """Cluster lines into connected components of neighbours with at least ``min_overlap``.

    Lines in a feed with identical disrupted slots are linked to one representative, and only
    representatives are compared pairwise. A feed-wide outage therefore adds one edge per line.
    """
    disrupted_blocks = _get_disrupted_blocks(timeline)
    members = _with_representative_line(_get_feed_lines(timeline), disrupted_blocks)
    representatives = members.filter("line_id = first_twin").drop("first_twin")
    overlapping = _compute_pairwise_overlaps(
        representatives, disrupted_blocks, min_overlap
    ).select("line_a", "line_b")
    edges = overlapping.union(members.select("line_id", "first_twin"))
    components = find_connected_components(edges).toDF("line_id", "leader")
    sizes = components.groupBy(col("leader").alias("cluster_id")).count()
    return (
        timeline.select("line_id")
        .distinct()
        .join(components, "line_id", "left")
        .withColumn("cluster_id", coalesce("leader", "line_id"))
        .join(broadcast_if_small(sizes), "cluster_id", "left")
        .select(
            "line_id",
            "cluster_id",
            (coalesce("count", lit(0)) + 1).alias("cluster_size"),
        )
    )


def _get_feed_lines(timeline: DataFrame) -> DataFrame:
    return timeline.select("feed", "line_id").distinct()


def _get_disrupted_blocks(timeline: DataFrame) -> DataFrame:
    """Return the ``slots`` disrupted in any feed per line and block, with the line's ``total``.

    The total is added here because joining it to the pairs later would skew on the busiest line.
    """
    return (
        timeline.filter(CURRENT_MASKS.disrupted.any())
        .groupBy(BLOCK_KEY)
        .agg(bit_or("disrupted").alias("slots"))
        .withColumn(
            "total", F.sum(SlotSet("slots").size()).over(Window.partitionBy("line_id"))
        )
    )


def _with_representative_line(
    feed_lines: DataFrame, disrupted_blocks: DataFrame
) -> DataFrame:
    """Map each feed's disrupted lines to its lowest line id with the same disruption pattern."""
    blocks = sort_array(collect_list(struct("block", "slots")))
    patterns = disrupted_blocks.groupBy("line_id").agg(
        sha2(to_json(blocks), 256).alias("pattern")
    )
    members = feed_lines.join(patterns, "line_id")
    representatives = members.groupBy("feed", "pattern").agg(
        F.min("line_id").alias("first_twin"), count("*").alias("count")
    )
    return checkpoint_rows(
        join_summary(members, representatives, ["feed", "pattern"]).drop(
            "pattern", "count"
        )
    )


def _compute_pairwise_overlaps(
    feed_lines: DataFrame,
    disrupted_blocks: DataFrame,
    min_overlap: Fraction = Fraction(0),
) -> DataFrame:
    """Compute Jaccard overlaps by self-joining on feed and block, keeping pairs that share a
    disrupted slot. Both joins are tiled to handle skew from lines in many feeds and feeds with
    many lines. Pairs whose totals alone rule out ``min_overlap`` are pruned before aggregation.
    """

    def meets_min_overlap(numerator: Column, denominator: Column) -> Column:
        return (
            numerator * min_overlap.denominator >= denominator * min_overlap.numerator
        )

    feed_blocks = checkpoint_rows(
        block_nested_join(feed_lines, disrupted_blocks, ["line_id"])
    )
    left, right = (
        feed_blocks.withColumnsRenamed(
            {
                "line_id": f"line_{side}",
                "slots": f"slots_{side}",
                "total": f"total_{side}",
            }
        )
        for side in "ab"
    )
    common_slots = SlotSet("slots_a") & SlotSet("slots_b")
    intersection_size = F.sum("common")
    union_size = F.max(col("total_a") + col("total_b")) - intersection_size
    return (
        block_nested_join(left, right, ["feed", "block"])
        .filter((col("line_a") < col("line_b")) & common_slots.any())
        .filter(
            meets_min_overlap(
                least("total_a", "total_b"), greatest("total_a", "total_b")
            )
        )
        .select(
            "line_a",
            "line_b",
            "total_a",
            "total_b",
            "block",
            common_slots.size().alias("common"),
        )
        .distinct()
        .groupBy("line_a", "line_b")
        .agg(intersection_size.alias("both_slots"), union_size.alias("either_slots"))
        .filter(meets_min_overlap(col("both_slots"), col("either_slots")))
        .withColumn("overlap", col("both_slots") / col("either_slots"))
    )
