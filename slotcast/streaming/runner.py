"""Run streaming queries that append to Parquet or update stored tables through ``foreachBatch``."""

import threading
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from slotcast.session import PARQUET_SETTINGS, configured, run_concurrently
from slotcast.sources.datasets import FILE_STREAM_OPTIONS
from slotcast.sources.files import Folder


def run_available_now(
    writer: DataStreamWriter, checkpoint_path: str
) -> list[StreamingQueryProgress]:
    """Process new data since the checkpoint, stop, and return each non-empty batch's progress."""
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    progress_by_batch, finished = {}, False
    try:
        # Spark retains only recent progress updates, so collect them while the query runs.
        while not finished:
            finished = query.awaitTermination(5)
            progress_by_batch |= {
                p.batchId: p for p in query.recentProgress if p.numInputRows
            }
    finally:
        query.stop()
    return list(progress_by_batch.values())


class AppendTable:
    """An append-only table written by a single stream through Spark's exactly-once file sink."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.root = root
        self._spark = spark
        self._schema = schema
        Folder(spark, root).create("data")

    def load(self, stream_df: DataFrame) -> list[StreamingQueryProgress]:
        """Append the rows of the stream that earlier runs have not written."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", f"{self.root}/data"
        )
        with configured(self._spark, PARQUET_SETTINGS):
            return run_available_now(writer, f"{self.root}/checkpoint")

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._spark.read.schema(self._schema).parquet(f"{self.root}/data")

    def location(self) -> str:
        """Return the data directory, whose metadata log tells Spark which files are committed."""
        return Folder(self._spark, f"{self.root}/data").path

    def stream(self) -> DataFrame:
        """Read the committed rows as a stream for the downstream layer."""
        reader = self._spark.readStream.options(**FILE_STREAM_OPTIONS)
        return reader.schema(self._schema).parquet(f"{self.root}/data")


class StreamHandler(NamedTuple):
    """A stream and its micro-batch callback, which must be idempotent since batches can replay."""

    name: str
    rows: DataFrame
    absorb: Callable[[DataFrame], object]
    output_mode: str = "append"


def run_streams(
    root: str,
    *handlers: StreamHandler,
    then: Callable[[], object] = lambda: None,
    every: str | None = None,
) -> None:
    """Process the new rows of each stream and call ``then``, with checkpoints under ``root``.

    By default this uses the available-now trigger and returns once caught up. With an interval
    such as ``every="1 minute"``, it returns immediately and leaves the queries running in
    ``spark.streams``, calling ``then`` after each micro-batch.
    """
    callback_lock = threading.Lock()

    def run_callback() -> None:
        with callback_lock:
            then()

    def run_query(handler: StreamHandler) -> None:
        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            handler.absorb(batch_df)
            if every:
                run_callback()

        writer = handler.rows.writeStream.outputMode(handler.output_mode).foreachBatch(
            process_batch
        )
        checkpoint_path = f"{root}/checkpoints/{handler.name}"
        if every:
            writer.trigger(processingTime=every).start(
                checkpointLocation=checkpoint_path
            )
        else:
            run_available_now(writer, checkpoint_path)

    run_concurrently(
        handlers[0].rows.sparkSession,
        [partial(run_query, handler) for handler in handlers],
    )
    run_callback()
