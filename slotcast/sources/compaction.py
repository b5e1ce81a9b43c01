"""Compaction of the small files that frequent appends leave in a versioned table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    input_file_name,
    regexp_extract,
    sort_array,
    substring,
    substring_index,
)

from slotcast.session import configured
from slotcast.sources.versioned import Commit, VersionedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024
# A folder is a compaction candidate if its mean file size is below this fraction of the target.
SMALL_FILE_RATIO = 0.25
# Spark would otherwise run a union of single-partition DataFrames as one task.
_TASK_PER_FILE_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}


@dataclass(frozen=True)
class _CompactionGroup:
    """Files of one day partition to compact into one file. Paths are relative to the table root."""

    day: date
    files: list[str]


def compact(table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> set[date]:
    """Compact each day's small files to about ``target_bytes`` each and return the affected days.

    Rows and commit metadata are unchanged. Large files are skipped, so a late-arriving poll does
    not trigger a full partition rewrite. Each pass commits atomically, and a pass interrupted
    before its commit changes nothing. Output files can be much smaller than their combined inputs,
    so passes repeat until nothing is left to compact. This makes the operation idempotent.

    Each task reads its own input files and writes one output file. This avoids a shuffle, which
    would store an extra copy of every row at several times its Parquet size.
    """
    compacted_days = set()
    while groups := _plan_compaction(table, base := table.commit(), target_bytes):
        folders = {path.rpartition("/")[0] for group in groups for path in group.files}
        with configured(table.spark, _TASK_PER_FILE_SETTINGS):
            group_dfs = [
                table.read_folders(base, group.files).coalesce(1) for group in groups
            ]
            table.replace_folders(base, folders, _balanced_union(group_dfs))
        compacted_days |= {group.day for group in groups}
    return compacted_days


def count_files_per_day(df: DataFrame, day_col: Column) -> DataFrame:
    """Count ``rows`` and ``files`` per day. ``df`` must be read directly from storage."""
    return (
        df.select(day_col.alias("day"), input_file_name().alias("file"))
        .groupBy("day")
        .agg(count("*").alias("rows"), count_distinct("file").alias("files"))
    )


def _plan_compaction(
    table: VersionedTable, base: Commit, target_bytes: int
) -> list[_CompactionGroup]:
    """Split each day's small files into groups of similar total size, without opening any file.

    Days where compaction would not reduce the file count are skipped.
    """
    paths = [f"{table.root}/{name}" for name in base.names()]
    if not paths:
        return []
    files_df = table.spark.read.format("binaryFile").load(
        paths, recursiveFileLookup=True
    )
    size = col("length")
    by_day = Window.partitionBy("day")
    num_groups = ceil(F.sum(size).over(by_day) / target_bytes)
    midpoint = (F.sum(size).over(by_day.orderBy("name")) - size / 2) / F.sum(size).over(
        by_day
    )
    groups_df = (
        files_df.select(
            _name_of("path").alias("name"),
            _extract_partition_day("path").alias("day"),
            size,
        )
        .withColumn("mean", avg(size).over(Window.partitionBy(_extract_folder("name"))))
        .filter(col("mean") < SMALL_FILE_RATIO * target_bytes)
        .withColumns(
            {
                "gains": num_groups < count("*").over(by_day),
                "merge": floor(midpoint * num_groups),
            }
        )
        .filter("gains")
        .groupBy("day", "merge")
        .agg(sort_array(collect_list("name")).alias("files"))
    )
    return [
        _CompactionGroup(date.fromisoformat(row.day), row.files)
        for row in groups_df.collect()
    ]


def _balanced_union(dfs: list[DataFrame]) -> DataFrame:
    """Union ``dfs`` as a balanced tree to keep the plan shallow even with years of partitions."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )


def _name_of(path_col: str) -> Column:
    return regexp_extract(path_col, "data/[^/]+/[^/]+/[^/]+$", 0)


def _extract_folder(path_col: str) -> Column:
    return regexp_extract(path_col, "(data/[^/]+/[^/]+)/[^/]+$", 1)


def _extract_partition_day(path_col: str) -> Column:
    return substring(substring_index(path_col, "/_day=", -1), 1, len("YYYY-MM-DD"))
