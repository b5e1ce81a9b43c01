"""Subtotals and grand totals over pre-aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, grouping, isnotnull, lit


def rollup_with_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Roll up ``df`` by ``keys``. The first key must not be null.

    Spark's rollup omits the grand total for empty input, so a placeholder row of nulls is added
    and its groups are filtered out afterwards.
    """
    placeholder = df.sparkSession.range(1, numPartitions=1).select()
    return (
        df.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*keys)
        .agg(*aggregates)
        .filter(isnotnull(keys[0]) | (grouping(keys[0]) == 1))
    )


def summed(name: str) -> Column:
    """Sum a count column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(name), lit(0)).alias(name)
