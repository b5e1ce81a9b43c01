"""Join strategies chosen from measured data size, plus upsert and change detection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from slotcast.scratch import checkpoint_and_measure
from slotcast.session import get_shuffle_partitions

BROADCAST_BYTES = 64 * 1024 * 1024
SALT_ROWS = 100_000
TILE_ROWS = 256


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its size is at most ``max_bytes``.

    Spark estimates an aggregate's size from its input, so it would shuffle the large side of a join
    before discovering that the other is small. Above the threshold, hint a sort-merge join.
    """
    df, size_bytes = checkpoint_and_measure(df, _estimate_row_bytes(df))
    return broadcast(df) if size_bytes <= max_bytes else df.hint("merge")


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_BYTES,
    salt_rows: int = SALT_ROWS,
) -> DataFrame:
    """Inner join ``df`` to its ``summary``, which has one row per key and a ``count`` column.

    Adaptive query execution does not split a skewed key when one side is an aggregate, so the
    summary is broadcast if its size is at most ``max_bytes``. Otherwise a salted join is used.
    """
    summary, size_bytes = checkpoint_and_measure(summary, _estimate_row_bytes(summary))
    if size_bytes <= max_bytes:
        return df.join(broadcast(summary), list(keys))
    return salted_join(df, summary, keys, salt_rows)


def salted_join(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], salt_rows: int = SALT_ROWS
) -> DataFrame:
    """Join like ``join_summary``, but always shuffle. ``summary`` must already be materialized.

    Each key's rows are hashed into salt buckets of about ``salt_rows`` rows, and its summary row is
    replicated once per bucket.
    """
    keys = list(keys)
    num_salts = ceil(col("count") / salt_rows)
    skewed_keys = broadcast_if_small(
        summary.filter(num_salts > 1).select(*keys, num_salts.alias("_salt"))
    )
    row_salt = coalesce(pmod(xxhash64(*df.columns), "_salt"), lit(0))
    salted = df.join(skewed_keys, keys, "left").withColumn("_salt", row_salt)
    replicated = summary.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"]).drop("_salt")


def block_nested_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on keys that have many rows on both sides.

    Adaptive query execution detects skew from input size, so it misses keys with a small input but
    a huge output. The left rows of such keys are hashed into tiles of about ``tile_rows`` rows,
    and the right rows are replicated once per tile.
    """
    keys = list(keys)
    tile_counts = left.groupBy(keys).agg(ceil(count("*") / tile_rows).alias("_tile"))
    skewed_keys = broadcast_if_small(tile_counts.filter(col("_tile") > 1))
    num_tiles = coalesce("_tile", lit(1))
    row_tile = pmod(xxhash64(*left.columns), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    left, right = (
        side.join(skewed_keys, keys, "left")
        .withColumn("_tile", tile)
        .repartition(get_shuffle_partitions(side.sparkSession), *keys, "_tile")
        for side, tile in ((left, row_tile), (right, all_tiles))
    )
    return left.join(right, [*keys, "_tile"]).drop("_tile")


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``updates`` plus the existing rows with no matching key. Key matching is null-safe."""
    update_keys = updates.select([col(key).alias(f"_{key}") for key in keys])
    join_condition = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
    return existing.join(update_keys, join_condition, "left_anti").unionByName(updates)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row counts in ``copies``."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter(col("copies") > 1)


def get_changed_rows(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return new and modified rows of ``after``, with ``change`` as ``insert`` or ``update``."""
    values = struct(*[name for name in after.columns if name not in keys])
    joined = after.join(
        before.select(*keys, values.alias("_before")), list(keys), "left"
    )
    change_type = when(col("_before").isNull(), "insert").otherwise("update")
    return joined.filter(~values.eqNullSafe(col("_before"))).select(
        *after.columns, change_type.alias("change")
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    return sum(
        (_estimate_value_bytes(col(field.name), field.dataType) for field in df.schema),
        _word_size(),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper bound on the size of a value in Spark's row format."""
    if isinstance(data_type, (StringType, BinaryType)):
        content_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            _word_size(),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            _word_size(),
        )
    else:
        return _word_size()
    return coalesce(content_bytes + 2 * _word_size(), _word_size())


def _word_size() -> Column:
    return lit(8).cast("bigint")
