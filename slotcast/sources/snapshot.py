"""The published snapshot: one JSON document with a header and an array of transport lines.

The header is on the first line of the file and each array element is on its own line, so executors
can serialise and parse the array in parallel, and no process holds all of it in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    from_json,
    lit,
    ltrim,
    monotonically_increasing_id,
    struct,
    to_json,
)

from slotcast.operators.ordering import with_row_number
from slotcast.sources.files import Folder

FILE_NAME = "latest.json"

_HEADER_SCHEMA = (
    "generated_at string, scored_at string, predicted_for string, model_version bigint,"
    " track_record_24h struct<caught: bigint, total: bigint, false_alarms: bigint, checked: bigint>"
)
_LINE_SCHEMA = (
    "id string, name string, mode string, now string, now_disrupted boolean, probability double,"
    " band string"
)
_OPEN_LIST = ',"lines":['
_CLOSE_LIST = "]}"


def write_snapshot(
    header_df: DataFrame, lines_df: DataFrame, snapshot_dir: str
) -> None:
    """Create or replace ``latest.json`` from a one-row header and the lines, ordered by name.

    Executors sort and serialise the lines into part files, which are then concatenated.
    """
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    json_prefix = header_df.select(row_json).first()[0].removesuffix("}") + _OPEN_LIST
    sorted_df = lines_df.orderBy(asc_nulls_last("name"), "id")

    target = Folder(header_df.sparkSession, snapshot_dir)
    with target.staging() as staging:
        sorted_df.select(concat(lit(","), row_json)).write.text(
            f"{target.path}/{staging}/lines"
        )
        part_files = [
            name for name in target.find(f"{staging}/lines/part-*") if target.size(name)
        ]
        with target.publishing(FILE_NAME, replace=True) as stream:
            stream.write(f"{json_prefix}\n".encode())
            # Longer names have higher part numbers. Skip the first element's leading comma.
            for index, name in enumerate(sorted(part_files, key=len)):
                target.copy_into(name, stream, skip=1 if index == 0 else 0)
            stream.write(f"{_CLOSE_LIST}\n".encode())


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read a snapshot as one row per transport line, with its ``position`` and header fields."""
    text_df = spark.read.text(f"{snapshot_dir}/{FILE_NAME}")
    value = col("value")
    header_df = text_df.filter(value.endswith(_OPEN_LIST)).select(
        from_json(concat(value, lit(_CLOSE_LIST)), _HEADER_SCHEMA)
    )
    lines_df = text_df.filter(
        ~value.endswith(_OPEN_LIST) & (value != _CLOSE_LIST)
    ).select(
        from_json(ltrim(value, lit(",")), _LINE_SCHEMA).alias("line"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
    )
    numbered_df = with_row_number(lines_df, ["block", "place"]).withColumn(
        "header", header_df.scalar()
    )
    flat_df = numbered_df.select(
        "position", "line.*", "header.*", "header.track_record_24h.*"
    )
    return flat_df.select("id", *flat_df.drop("id", "track_record_24h").columns)
