"""Trace landed files through the lakehouse layers using bronze lineage metadata."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from slotcast.functions.clock import parse_utc
from slotcast.jobs.lakehouse import Lakehouse
from slotcast.operators.slots import SLOT_KEY
from slotcast.operators.statuses import extract_valid_statuses
from slotcast.sources.landing import poll_key
from slotcast.sources.schemas import LINE_STATUS, WEATHER


def trace_file_lineage(files: DataFrame, lake: Lakehouse) -> DataFrame:
    """Add ``silver_rows`` and ``gold_rows`` counts and a processing outcome for each ``file_path``.

    The ``outcome`` is ``empty``, ``broken``, ``no_data``, ``superseded`` by another file with the
    same weather reading, ``unused`` by any feature row, or ``used``.
    """
    status_polls, weather_polls = (
        lake.bronze[source].read() for source in (LINE_STATUS, WEATHER)
    )
    status_counts = (
        extract_valid_statuses(status_polls, carry=["source_file"])
        .groupBy("source_file", *SLOT_KEY)
        .agg(count("*").alias("silver"))
        .select(
            "source_file",
            "silver",
            isnotnull("time_bucket").cast("bigint").alias("gold"),
        )
    )
    lines_per_slot = (
        lake.features.read().groupBy(col("time_bucket").alias("observed_at")).count()
    )
    weather_counts = (
        weather_polls.select("source_file", poll_key().alias("poll_key"))
        .join(lake.weather.table.read(), "poll_key")
        .join(lines_per_slot, "observed_at", "left")
        .select("source_file", lit(1).alias("silver"), col("count").alias("gold"))
    )
    has_reading = parse_utc("payload.current.time").isNotNull().alias("has_reading")
    lineage_dfs = [
        status_polls.select("source_file", "is_broken"),
        weather_polls.select("source_file", "is_broken", has_reading),
        status_counts,
        weather_counts,
    ]
    file_stats = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), lineage_dfs)
        .groupBy(col("source_file").alias("file_path"))
        .agg(
            bool_and("is_broken").alias("is_broken"),
            bool_or("has_reading").alias("has_reading"),
            F.sum("silver").alias("silver_rows"),
            F.sum("gold").alias("gold_rows"),
        )
    )
    outcome = (
        when(isnull("is_broken"), "empty")
        .when(col("is_broken"), "broken")
        .when(col("gold_rows") > 0, "used")
        .when(col("silver_rows") > 0, "unused")
        .when(col("has_reading"), "superseded")
        .otherwise("no_data")
    )
    return (
        files.join(file_stats, "file_path", "left")
        .select(*files.columns, outcome.alias("outcome"), "silver_rows", "gold_rows")
        .fillna(0, ["silver_rows", "gold_rows"])
    )
