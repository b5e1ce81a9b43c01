"""Ingestion plans: land raw responses, load archived files into bronze and refresh downstream layers."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
)

from slotcast.functions.clock import parse_instant
from slotcast.jobs.hourly import run_hourly
from slotcast.jobs.lakehouse import Lakehouse
from slotcast.jobs.lineage import trace_file_lineage
from slotcast.ml.classifier import STANDARD_PARAMS, BoostingParams
from slotcast.operators.json_fields import field_inventory
from slotcast.plans.inputs import AS_OF, Inputs
from slotcast.scratch import new_scratch_path
from slotcast.session import run_concurrently
from slotcast.sources import landing
from slotcast.sources.catalog import data_dictionary
from slotcast.sources.schemas import (
    LINE_STATUS,
    WEATHER,
    WEATHER_PAYLOAD_SCHEMA,
    build_status_payload_schema,
)
from slotcast.sources.snapshot import read_snapshot
from slotcast.streaming.bronze import BronzeTable
from slotcast.streaming.evolution import EvolvingBronzeTable

# Default run times for replaying a job over the archive.
RUN_TIMES = (AS_OF - timedelta(minutes=30), AS_OF)
DAILY_RUN_TIMES = (AS_OF - timedelta(days=2), AS_OF - timedelta(days=1), AS_OF)

_LINEAGE = ("source_file", "loaded_at", "is_broken", "ingested_at", "source")


def land_raw_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all status and weather polls to the landing zone as JSON and return counts per folder."""
    inputs = Inputs(spark, data_dir)
    root = new_scratch_path(spark, "landing")
    run_concurrently(
        spark,
        [
            lambda: landing.land_polls(
                inputs.status_polls(), root, LINE_STATUS, packed=True
            ),
            lambda: landing.land_polls(
                inputs.weather_polls(), root, WEATHER, packed=True
            ),
        ],
    )
    statuses = landing.read_polls(
        spark, root, LINE_STATUS, build_status_payload_schema(details=())
    ).select("source_file", _status_count().alias("statuses"))
    weather = landing.read_polls(spark, root, WEATHER, WEATHER_PAYLOAD_SCHEMA).select(
        "source_file", "payload.current.time"
    )
    return (
        statuses.unionByName(weather, allowMissingColumns=True)
        .groupBy(regexp_replace("source_file", "/[^/]*$", "").alias("folder"))
        .agg(
            count("*").alias("records"),
            F.sum(coalesce("statuses", lit(0))).alias("statuses"),
            count("time").alias("readings"),
        )
    )


def bronze_status_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived line status files into bronze and return line and status counts per file."""
    return _load_bronze(spark, data_dir, LINE_STATUS).select(
        *_LINEAGE,
        array_size("payload").alias("line_count"),
        _status_count().alias("status_count"),
    )


def bronze_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived weather files into bronze and return one row per file with its raw reading."""
    readings = _load_bronze(spark, data_dir, WEATHER).select(
        *_LINEAGE, "payload.current.*"
    )
    return readings.withColumnRenamed("time", "reading_time")


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types in the archived files and report when each first appeared."""
    return field_inventory(Inputs(spark, data_dir).landing_files())


def bronze_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (AS_OF - timedelta(hours=40), AS_OF),
) -> DataFrame:
    """Load the archive incrementally with schema inference and report how each field evolved."""
    return _report_schema_evolution(Inputs(spark, data_dir).landing_files(), run_times)


def format_changes(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = DAILY_RUN_TIMES
) -> DataFrame:
    """Run daily loads of the feeds with schema drift and list the added or widened columns.

    Consumers of the raw tables must handle these changes. ``added`` flags a column that appeared
    after its source's initial load, and ``widened`` flags one whose type differs from its initial type.
    """
    field_report = _report_schema_evolution(
        Inputs(spark, data_dir).drifting_files(), run_times
    )
    return field_report.withColumns(
        {
            "added": col("first_load") > 1,
            "widened": col("data_type") != col("first_type"),
        }
    ).filter("added OR widened")


def medallion_refresh(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Refresh all layers from the files landed by each run time and return the final feature table."""
    _build_lakehouse(spark, data_dir, run_times)
    return spark.table("gold.line_features")


def lake_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers, register their tables in the catalog and return a data dictionary."""
    lake = _build_lakehouse(spark, data_dir, RUN_TIMES)
    lake.history.restore(Inputs(spark, data_dir).forecasts())
    lake.name_tables()
    metadata_cols = [name for name in _LINEAGE if name != "is_broken"]
    bronze_dictionaries = [
        data_dictionary(spark, f"bronze.{source}_raw", metadata_cols)
        for source in lake.bronze
    ]
    curated_tables = (
        "silver.line_status",
        "silver.weather",
        "gold.line_features",
        "gold.predictions",
    )
    return reduce(
        DataFrame.union,
        bronze_dictionaries + [data_dictionary(spark, name) for name in curated_tables],
    )


def file_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers and trace the lineage of each landing file through them."""
    files = Inputs(spark, data_dir).landing_files().select("file_path", "source")
    return trace_file_lineage(files, _build_lakehouse(spark, data_dir, RUN_TIMES))


def hourly_forecast_run(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = RUN_TIMES,
    params: BoostingParams = STANDARD_PARAMS,
) -> DataFrame:
    """Run the hourly job at each run time and return the forecasts, flagging those in the latest snapshot."""
    lake = Lakehouse(spark, new_scratch_path(spark, "lakehouse"))
    for run_time in _replay_archive(
        Inputs(spark, data_dir).landing_files(), lake.landing, run_times
    ):
        run_hourly(lake, run_time, params)
    snapshot = read_snapshot(spark, lake.snapshot_folder).select(
        col("id").alias("line_id"),
        parse_instant("predicted_for").alias("predicted_for"),
        "position",
    )
    forecasts = lake.history.table.read()
    return forecasts.join(snapshot, ["line_id", "predicted_for"], "left").select(
        *forecasts.columns, col("position").isNotNull().alias("in_snapshot")
    )


def _build_lakehouse(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime]
) -> Lakehouse:
    lake = Lakehouse(spark, new_scratch_path(spark, "lakehouse"))
    for _ in _replay_archive(
        Inputs(spark, data_dir).landing_files(), lake.landing, run_times
    ):
        lake.refresh(full=True)
    return lake


def _load_bronze(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    root = new_scratch_path(spark, "bronze")
    archive = Inputs(spark, data_dir).landing_files()
    landing.restore_files(archive.filter(col("source") == source), f"{root}/landing")
    table = BronzeTable(spark, f"{root}/{source}_raw", source)
    table.ingest(f"{root}/landing")
    return table.read()


def _report_schema_evolution(
    archive: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    spark = archive.sparkSession
    root = new_scratch_path(spark, "evolution")
    landing_dir = f"{root}/landing"
    sources = (LINE_STATUS, WEATHER)
    tables = [
        EvolvingBronzeTable(spark, f"{root}/{source}", source) for source in sources
    ]
    for _ in _replay_archive(archive, landing_dir, run_times):
        with landing.reading_small_files(spark):
            run_concurrently(
                spark, [partial(table.ingest, landing_dir) for table in tables]
            )
    return reduce(DataFrame.unionByName, [table.field_report() for table in tables])


def _replay_archive(
    archive: DataFrame, root: str, run_times: Sequence[datetime]
) -> Iterator[datetime]:
    """Yield each run time after restoring the files landed by then. The last run restores all the rest."""
    pending_files = archive
    for run_time in run_times:
        should_restore = lit(run_time == run_times[-1]) | (col("landed_at") <= run_time)
        landing.restore_files(pending_files.filter(should_restore), root)
        pending_files = pending_files.filter(~should_restore)
        yield run_time


def _status_count() -> Column:
    return aggregate(
        "payload.lineStatuses",
        lit(0),
        lambda acc, statuses: acc + coalesce(array_size(statuses), lit(0)),
    )
