"""Readers for the input tables, each a ``NAME.parquet`` file or folder in the data directory."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slotcast.sources import schemas
from slotcast.sources.files import Folder

FILE_STREAM_OPTIONS = {
    # Process a backlog in micro-batches, so an interruption loses at most one batch of progress.
    "maxFilesPerTrigger": "20000",
    # By default, file streams skip files over a week older than the newest, such as restored files.
    "maxFileAge": "36500d",
}

_POLL_SCHEMA = "poll_id bigint, ingested_at string, source string, landed_at timestamp"
_FILE_SCHEMA = "file_path string, source string, content string, landed_at timestamp"


@dataclass(frozen=True)
class Datasets:
    """Reads the tables in ``data_dir`` in batch mode or, with ``streaming``, as file streams."""

    spark: SparkSession
    data_dir: str
    streaming: bool = False

    def status_polls(
        self, details: Collection[str] = schemas.ALL_OPTIONAL_FIELDS
    ) -> DataFrame:
        """Read line status polls, including only the optional payload fields in ``details``."""
        payload_schema = schemas.build_status_payload_schema(details)
        return self._read(
            "status_polls", f"{_POLL_SCHEMA}, feed string, payload {payload_schema}"
        )

    def weather_polls(self) -> DataFrame:
        """Read weather service polls."""
        return self._read(
            "weather_polls", f"{_POLL_SCHEMA}, payload {schemas.WEATHER_PAYLOAD_SCHEMA}"
        )

    def landing_files(self) -> DataFrame:
        """Read the landing area archive, with one row per file."""
        return self._read("landing_files", _FILE_SCHEMA)

    def drifting_files(self) -> DataFrame:
        """Read the archive of feeds with schema drift, with one row per file."""
        return self._read("drifting_files", _FILE_SCHEMA)

    def forecasts(self) -> DataFrame:
        """Read the history of issued forecasts."""
        return self._read("prediction_history", schemas.PREDICTIONS)

    def score_batches(self) -> DataFrame:
        """Read scorer output that has not yet been merged into the forecasts."""
        return self._read(
            "score_batches",
            "batch_id bigint, line_id string, line_name string, mode string, time_bucket timestamp,"
            " delay_level double, disruption_prob double, model_version bigint,"
            " scored_at timestamp",
        )

    def model_runs(self) -> DataFrame:
        """Read the metadata of past training runs, without model artifacts."""
        return self._read(
            "model_runs",
            "model_version bigint, trained_at timestamp, f1 double, baseline_f1 double,"
            " cutoff timestamp, n_train bigint, n_test bigint",
        )

    def billing_usage(self) -> DataFrame:
        """Read the compute platform's billing records."""
        return self._read(
            "billing_usage",
            "record_id bigint, usage_date date, billing_origin_product string,"
            " usage_quantity decimal(18,6),"
            " usage_metadata struct<job_id: string, app_name: string>, recorded_at timestamp",
        )

    def _read(self, table_name: str, schema: str) -> DataFrame:
        file_name = f"{table_name}.parquet"
        path = f"{self.data_dir}/{file_name}"
        if not self.streaming:
            return self.spark.read.schema(schema).parquet(path)
        if Folder(self.spark, self.data_dir).is_file(file_name):
            # A file stream accepts a directory or a glob, but not a plain path to a single file.
            path = f"{self.data_dir}/{{{file_name}}}"
        return (
            self.spark.readStream.options(**FILE_STREAM_OPTIONS)
            .schema(schema)
            .parquet(path)
        )
