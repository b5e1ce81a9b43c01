"""Running totals, row numbers and ranks over groups too large for one task.

A window over a whole table, or over a heavily skewed group, runs in a single task, so a plain
window is used only when the row count is small. Larger inputs are range-partitioned, each partition
is aggregated independently, and one summary row per partition provides the offsets between them.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    rank,
    spark_partition_id,
    struct,
)

from slotcast.scratch import checkpoint_rows, checkpoint_and_measure
from slotcast.session import get_shuffle_partitions

SortOrder = Sequence[Column | str]

# Roughly the number of rows one task can sort in a fraction of a second.
ROWS_PER_RANGE = 250_000


def with_running_totals(
    rows: DataFrame,
    order_by: SortOrder,
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``NAME`` and a group total ``NAME_overall`` for each amount.

    Totals are partitioned by ``within``. ``order_by`` must be unique within each group.
    """
    return _with_running_aggregates(rows, order_by, amounts, within, F.sum, _add_offset)


def with_running_maxima(
    rows: DataFrame, order_by: SortOrder, values: Mapping[str, Column]
) -> DataFrame:
    """Add running and overall maxima, ignoring nulls. See ``with_running_totals``."""
    return _with_running_aggregates(rows, order_by, values, (), F.max, greatest)


def with_row_number(
    rows: DataFrame,
    order_by: SortOrder,
    within: Sequence[str] = (),
    always_ranged: bool = False,
) -> DataFrame:
    """Add ``position``, the 1-based row number when sorted by ``order_by``.

    Set ``always_ranged`` to range-partition even small inputs.
    """
    numbered = _with_running_aggregates(
        rows, order_by, {"position": lit(1)}, within, F.sum, _add_offset, always_ranged
    )
    return numbered.drop("position_overall")


def with_rank(rows: DataFrame, value_col: str, name: str) -> DataFrame:
    """Add ``name``, the descending rank (with gaps) of ``value_col``, which must not be null.

    Large inputs are counted by value first, since range partitioning cannot split a skewed value.
    """
    rows, row_count = checkpoint_and_measure(rows)
    if row_count <= ROWS_PER_RANGE:
        return rows.withColumn(
            name, rank().over(Window.orderBy(desc(value_col))).cast("bigint")
        )
    value_counts = rows.groupBy(value_col).agg(count("*").alias("tied"))
    running_counts = with_running_totals(
        value_counts, [desc(value_col)], {"reached": col("tied")}
    )
    ranks = running_counts.select(
        value_col, (col("reached") - col("tied") + 1).alias(name)
    )
    return rows.join(ranks, value_col).select(*rows.columns, name)


def _with_running_aggregates(
    rows: DataFrame,
    order_by: SortOrder,
    values: Mapping[str, Column],
    within: Sequence[str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    always_ranged: bool = False,
) -> DataFrame:
    rows, row_count = checkpoint_and_measure(rows)
    if row_count <= ROWS_PER_RANGE and not always_ranged:
        group = Window.partitionBy(*within)
        return rows.withColumns(
            {
                name: aggregate(value).over(_cumulative_window(group, order_by))
                for name, value in values.items()
            }
            | {
                f"{name}_overall": aggregate(value).over(group)
                for name, value in values.items()
            }
        )

    num_partitions = max(
        math.ceil(row_count / ROWS_PER_RANGE), get_shuffle_partitions(rows.sparkSession)
    )
    # Range boundaries are sampled, so checkpoint to make both reads see the same partitions.
    partitioned = checkpoint_rows(
        rows.repartitionByRange(num_partitions, *within, *order_by).withColumns(
            {"_group": struct(lit(0), *within), "_range": spark_partition_id()}
        )
    )
    group = Window.partitionBy("_group")
    preceding_window = group.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .select(
            "_group",
            "_range",
            *[
                aggregate(name).over(preceding_window).alias(f"_before_{name}")
                for name in values
            ],
            *[aggregate(name).over(group).alias(f"{name}_overall") for name in values],
        )
    )
    partition_window = _cumulative_window(
        Window.partitionBy("_group", "_range"), order_by
    )
    return partitioned.join(offsets, ["_group", "_range"], "left").select(
        *rows.columns,
        *[
            combine(
                col(f"_before_{name}"), aggregate(value).over(partition_window)
            ).alias(name)
            for name, value in values.items()
        ],
        *[f"{name}_overall" for name in values],
    )


def _add_offset(before: Column, own: Column) -> Column:
    return coalesce(before, lit(0)) + own


def _cumulative_window(group: WindowSpec, order_by: SortOrder) -> WindowSpec:
    return group.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
