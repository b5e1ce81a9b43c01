"""Compute usage reports built from billing records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators import usage
from slotcast.plans.inputs import AS_OF, Inputs


def usage_by_day_product(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate the last week's usage by day and product."""
    billing_df = Inputs(spark, data_dir).billing_usage()
    return usage.aggregate_by_day_and_product(
        usage.filter_recent_usage(billing_df, as_of.date())
    )


def usage_top_consumers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank jobs and apps by their usage in the last week."""
    billing_df = Inputs(spark, data_dir).billing_usage()
    return usage.rank_consumers(usage.filter_recent_usage(billing_df, as_of.date()))


def usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job's or app's daily usage with the preceding seven days."""
    return usage.compute_usage_trend(Inputs(spark, data_dir).billing_usage())
