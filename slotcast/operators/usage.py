"""Reports on the compute platform's billing records. Sums are exact decimals."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    unix_date,
    when,
)

from slotcast import defaults
from slotcast.operators.joins import broadcast_if_small
from slotcast.operators.ordering import with_row_number, with_rank
from slotcast.scratch import checkpoint_rows

DAY_AND_PRODUCT = ["usage_date", "billing_origin_product"]
_CONSUMER_KEY = ["job_id", "app_name"]


def filter_recent_usage(
    records: DataFrame, today: date, days: int = defaults.USAGE_DAYS
) -> DataFrame:
    """Keep records dated no earlier than ``days`` days before ``today``."""
    return records.filter(col("usage_date") >= lit(today - timedelta(days=days)))


def aggregate_by_day_and_product(records: DataFrame) -> DataFrame:
    """Sum units per day and product, numbering rows by descending date, then descending units."""
    totals = records.groupBy(DAY_AND_PRODUCT).agg(_rounded_units())
    sort_cols = [
        desc("usage_date"),
        desc("units"),
        asc_nulls_last("billing_origin_product"),
    ]
    return with_row_number(totals, sort_cols)


def rank_consumers(records: DataFrame) -> DataFrame:
    """Sum and rank units per job or app and product. Ties share the same ``usage_rank``."""
    grouped = _with_consumer(records).groupBy(*_CONSUMER_KEY, "billing_origin_product")
    return with_rank(grouped.agg(_rounded_units()), "units", "usage_rank")


def compute_usage_trend(
    records: DataFrame, days: int = defaults.USAGE_DAYS
) -> DataFrame:
    """Compare each consumer's daily units with its prior ``days``-day average and the day's total."""
    daily = checkpoint_rows(
        _with_consumer(records)
        .groupBy(*_CONSUMER_KEY, "usage_date")
        .agg(F.sum("usage_quantity").alias("units"))
    )
    # Consumer windows hold one row per day. A date window would hold all consumers, so join its total.
    consumer_window = Window.partitionBy(_CONSUMER_KEY).orderBy(unix_date("usage_date"))
    trailing_units = coalesce(
        F.sum("units").over(consumer_window.rangeBetween(-days, -1)), lit(0)
    )
    day_totals = daily.groupBy("usage_date").agg(F.sum("units").alias("day_units"))
    return (
        daily.withColumn(
            "previous_7d", trailing_units.cast(daily.schema["units"].dataType)
        )
        .join(broadcast_if_small(day_totals), "usage_date")
        .select(
            *daily.columns,
            "previous_7d",
            _safe_divide(col("units") * days, col("previous_7d")).alias("growth"),
            _safe_divide(col("units"), col("day_units")).alias("day_share"),
        )
    )


def compute_daily_totals(records: DataFrame) -> DataFrame:
    """Aggregate record counts, units and corrections per day and product, in batch or streaming."""
    return records.groupBy(DAY_AND_PRODUCT).agg(
        count("*").alias("records"),
        F.sum("usage_quantity").alias("units"),
        F.sum(least("usage_quantity", lit(0))).alias("corrected_units"),
        F.max("recorded_at").alias("last_recorded"),
    )


def _with_consumer(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {name: col("usage_metadata")[name] for name in _CONSUMER_KEY}
    )


def _rounded_units() -> Column:
    return F.round(F.sum("usage_quantity"), 2).cast("decimal(28,2)").alias("units")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
