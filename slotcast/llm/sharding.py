"""K-d tree sharding: range-partition documents on their metadata into shards of similar byte size.

A tree cell is identified by its first ``shard`` and its number of ``leaves``. All cells at a level
are split together, each along its widest dimension at the byte-weighted median. Exact medians are
found by iterative histogram refinement, so building the tree shuffles no rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    col,
    collect_list,
    count,
    crc32,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from slotcast.llm.corpus import (
    BROADCAST_THRESHOLD_BYTES,
    null_safe_join,
    lookup_side,
    sanitize_text,
)
from slotcast.operators.joins import join_summary
from slotcast.operators.ordering import with_running_totals, with_row_number
from slotcast.scratch import checkpoint_rows, checkpoint_and_measure

DIMENSIONS = ("lang", "source", "n_chars")
TARGET_BYTES = 256 * 1024 * 1024
HISTOGRAM_BINS = 1024
# Coordinates have sub-byte resolution so that collisions are rare, even for empty documents.
STEPS_PER_BYTE = 1024

_ENTRY_COLUMNS = ["doc_id", "size", "text_crc32"]


def plan_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Build a manifest that assigns each row of ``docs`` a ``shard`` and a ``slot`` within it.

    ``size`` is the text's UTF-8 byte length plus one for a separator, and ``text_crc32`` is its
    checksum. Null text is treated as empty. Cells are split until they hold about ``target_bytes``,
    or the total size divided by ``shards`` if given. Each split is within half a document of its
    ideal position, so a shard can be empty only next to a document about as large as a shard. Slots
    are numbered from 0 in ID order.

    Dimensions can be any sortable columns; nulls sort first. Ties in a dimension are broken by
    hash, so a skewed value is split like any other range. Only rows with the same ID, text and
    dimension values are guaranteed to share a shard. Other columns are ignored.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Sharding needs a dimension, and a positive size or number of shards."
        )
    dimension_cols = [
        struct(name).alias(f"value_{axis}") for axis, name in enumerate(dimensions)
    ]
    entries, total_bytes = checkpoint_and_measure(
        docs.select(*_build_entry_columns(), *dimension_cols), col("size")
    )
    num_leaves = shards or max(1, math.ceil(total_bytes / target_bytes))

    points = _compute_coordinates(entries, len(dimensions))
    points = points.withColumns({"shard": lit(0), "leaves": lit(num_leaves)})
    for _ in range((num_leaves - 1).bit_length()):
        points = _split_cells(checkpoint_rows(points), len(dimensions))

    numbered = with_row_number(
        points.select(*_ENTRY_COLUMNS, "shard"),
        _ENTRY_COLUMNS,
        ["shard"],
        always_ranged=True,
    )
    return numbered.select(
        *_ENTRY_COLUMNS, "shard", (col("position") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write a new Parquet partition ``shard=N`` per shard, with documents sorted by ``slot``."""
    unique_docs = docs.select(
        *_build_entry_columns(), struct("*").alias("document")
    ).dropDuplicates(_ENTRY_COLUMNS)
    sharded_docs = null_safe_join(manifest, unique_docs, _ENTRY_COLUMNS).select(
        "shard", "slot", "document"
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _build_entry_columns() -> list[Column]:
    return [
        col("doc_id"),
        (octet_length(sanitize_text()).cast("bigint") + 1).alias("size"),
        crc32(sanitize_text().cast("binary")).alias("text_crc32"),
    ]


def _compute_coordinates(entries: DataFrame, num_axes: int) -> DataFrame:
    """Map each dimension to cumulative corpus bytes so widths are comparable across data types.

    Each value spans a range as long as the total size of its documents. For each axis, ``middles``
    holds the midpoint of that range and ``coordinates`` holds the document's position in it.
    """
    points = entries
    for axis in range(num_axes):
        value_col = f"value_{axis}"
        value_ranges = with_running_totals(
            entries.groupBy(value_col).agg(
                F.sum("size").alias("length"), count("*").alias("count")
            ),
            [value_col],
            {"end": col("length")},
        )
        hash_offset = pmod(
            xxhash64(*_ENTRY_COLUMNS, lit(axis)), col("length") * STEPS_PER_BYTE
        )
        points = join_summary(
            points, value_ranges, [value_col], BROADCAST_THRESHOLD_BYTES
        ).select(
            *points.columns,
            (col("end") - col("length") / 2).alias(f"middle_{axis}"),
            (col("end") * STEPS_PER_BYTE - hash_offset).alias(f"coordinate_{axis}"),
        )
    return points.select(
        *_ENTRY_COLUMNS,
        array([f"middle_{axis}" for axis in range(num_axes)]).alias("middles"),
        array([f"coordinate_{axis}" for axis in range(num_axes)]).alias("coordinates"),
    )


def _split_cells(points: DataFrame, num_axes: int) -> DataFrame:
    """Assign each point in a non-leaf cell to the cell's left or right child."""
    brackets = lookup_side(_init_median_brackets(points, num_axes))
    while not brackets.filter("low < high").isEmpty():
        brackets = lookup_side(_narrow_brackets(points, brackets))

    # Assign the median point itself to the side that minimizes the size error.
    split_point = col("low") + (2 * col("wanted") >= col("bytes")).cast("bigint")
    is_left = col("coordinates")[col("axis")] < split_point
    left_leaves = shiftright("leaves", 1)
    return points.join(brackets, "shard", "left").select(
        *_ENTRY_COLUMNS,
        "middles",
        "coordinates",
        (col("shard") + when(is_left, 0).otherwise(left_leaves)).alias("shard"),
        when(is_left, left_leaves)
        .otherwise(col("leaves") - left_leaves)
        .alias("leaves"),
    )


def _init_median_brackets(points: DataFrame, num_axes: int) -> DataFrame:
    """Return each cell's widest ``axis`` and initial ``low`` and ``high`` bounds on its median.

    ``bytes`` is the bracket's total size, and ``wanted`` is how much of it the left child needs.
    """
    extents = [
        struct(
            (F.max(col("middles")[axis]) - F.min(col("middles")[axis])).alias("width"),
            lit(axis).alias("axis"),
            F.min(col("coordinates")[axis]).alias("low"),
            F.max(col("coordinates")[axis]).alias("high"),
        )
        for axis in range(num_axes)
    ]
    left_target_bytes = ceil(col("bytes") * (shiftright("leaves", 1) / col("leaves")))
    return (
        points.filter("leaves > 1")
        .groupBy("shard", "leaves")
        .agg(array_max(array(*extents)).alias("widest"), F.sum("size").alias("bytes"))
        .select("shard", "widest.*", "bytes", left_target_bytes.alias("wanted"))
        .drop("width")
    )


def _narrow_brackets(points: DataFrame, brackets: DataFrame) -> DataFrame:
    """Narrow each bracket to the histogram bin where the cumulative size reaches ``wanted``."""

    def advance_bin(acc: Column, next_bin: Column) -> Column:
        remaining_bytes = acc["wanted"] - acc["bytes"]
        return when(
            remaining_bytes > 0, next_bin.withField("wanted", remaining_bytes)
        ).otherwise(acc)

    zero_fields = [
        lit(0).cast("bigint").alias(name) for name in ("low", "high", "bytes")
    ]
    histogram = sort_array(collect_list(struct("low", "high", "bytes")))
    return (
        points.join(brackets, "shard")
        .withColumn("at", col("coordinates")[col("axis")])
        .filter("at BETWEEN low AND high")
        .withColumn(
            "bin", expr(f"(at - low) DIV ((high - low) DIV {HISTOGRAM_BINS} + 1)")
        )
        .groupBy("shard", "axis", "wanted", "bin")
        .agg(
            F.min("at").alias("low"),
            F.max("at").alias("high"),
            F.sum("size").alias("bytes"),
        )
        .groupBy("shard", "axis", "wanted")
        .agg(
            aggregate(histogram, struct(*zero_fields, "wanted"), advance_bin).alias(
                "bracket"
            )
        )
        .select("shard", "axis", "bracket.*")
    )
