"""Utilities for transferring rows between Spark and Python workers in bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.session import get_shuffle_partitions

# Rows may contain long texts, so limit how many are materialized as Python objects at once.
ROWS_PER_CHUNK = 256


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty partition, streaming its rows as tuples."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tuples = chain.from_iterable(map(_iter_tuples, batches))
        first_row = next(tuples, None)
        results = iter(() if first_row is None else func(chain([first_row], tuples)))
        while chunk := list(islice(results, ROWS_PER_CHUNK)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    positional_df = rows.toDF(
        *[f"column_{index}" for index in range(len(rows.columns))]
    )
    return positional_df.mapInArrow(process_partition, output_schema)


def _iter_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    for start in range(0, batch.num_rows, ROWS_PER_CHUNK):
        yield from zip(
            *(
                column.to_pylist()
                for column in batch.slice(start, ROWS_PER_CHUNK).columns
            )
        )


def clustered(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` and sort within partitions so that each group is contiguous."""
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), key
    ).sortWithinPartitions(key)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a ``clustered`` partition so that no group is split across batches."""
    pending_group: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending_group, batch])
            last_group_start = find_group_boundaries(combined, key)[-2]
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending_group = [combined.slice(last_group_start)]
    yield from pending_group


def find_group_boundaries(batch: pa.RecordBatch, key: str) -> list[int]:
    """Return the start index of each group in integer column ``key``, then the batch length."""
    values = batch[key].to_numpy()
    return [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]


def slice_by_size(
    values: pa.Array, target_bytes: int, boundaries: Sequence[int] | None = None
) -> Iterator[slice]:
    """Slice a text array each time ``target_bytes`` is reached, only at ``boundaries`` if given."""
    end_offsets = np.cumsum(
        pc.binary_length(values).to_numpy(), dtype=np.int64
    ).tolist()
    start, start_offset = 0, 0
    for stop in boundaries[1:] if boundaries else range(1, len(values) + 1):
        if end_offsets[stop - 1] - start_offset >= target_bytes or stop == len(values):
            yield slice(start, stop)
            start, start_offset = stop, end_offsets[stop - 1]


def concat_with_offsets(
    texts: Sequence[bytes], separator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts and return the buffer with each start offset and the final end offset."""
    offsets = np.cumsum([0, *(len(text) + len(separator) for text in texts)])
    return separator.join(texts) + separator, offsets
