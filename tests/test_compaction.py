"""Tests that compaction reduces file counts and preserves rows across failures and later writes."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit, xxhash64
from slotcast.sources.compaction import compact
from slotcast.sources.versioned import VersionedTable
from tests.builders import HOUR, at
from tests.compare import rows

TEN, DAY = at("2026-10-20 10:00"), 24 * HOUR


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "a lake"), "time timestamp, n bigint", "time"
    )


def append(table, time, count=1):
    df = table.spark.range(count).select(xxhash64("id", lit(table.commit().version)))
    table.append(df.toDF("n").withColumn("time", lit(time).cast("timestamp")))


def test_compaction_is_idempotent_and_skips_single_file_partitions(table):
    for time in (TEN, TEN, None, None, TEN + DAY):
        append(table, time)
    rows_before = rows(table.read())
    skipped_files = table.read([(TEN + DAY).date()]).inputFiles()
    assert compact(table) == {TEN.date(), date.min}
    assert rows(table.read()) == rows_before
    assert len(table.read().inputFiles()) == 3 and set(skipped_files) < set(
        table.read().inputFiles()
    )

    version = table.commit().version
    assert compact(table) == set() and table.commit().version == version


def test_splits_large_partition_and_skips_large_files_after_late_appends(table):
    file_bytes = 400_000
    for _ in range(8):
        append(table, TEN, count=10_000)
    rows_before = rows(table.read())
    compact(table, file_bytes)
    large_files = set(table.read().inputFiles())
    assert len(large_files) == 2 and rows(table.read()) == rows_before

    append(table, TEN)
    append(table, TEN)
    compact(table, file_bytes)
    assert len(set(table.read().inputFiles()) - large_files) == 1
    assert table.read().count() == 80_002


def test_uses_one_task_per_output_file_without_shuffle(table, monkeypatch):
    for time in 2 * [TEN, TEN + DAY, None]:
        append(table, time, count=10)
    rows_before = rows(table.read())
    original_replace = table.replace_folders
    writes = []

    def spy_replace_folders(base, folders, merged):
        writes.append(
            (merged.rdd.getNumPartitions(), b"Shuffled" in merged.rdd.toDebugString())
        )
        original_replace(base, folders, merged)

    monkeypatch.setattr(table, "replace_folders", spy_replace_folders)
    compact(table)
    assert writes == [(3, False)]
    assert len(table.read().inputFiles()) == 3 and rows(table.read()) == rows_before


def test_concurrent_append_fails_compaction_without_data_loss(table, monkeypatch):
    append(table, TEN)
    append(table, TEN)
    original_replace = table.replace_folders

    def append_then_replace(*args):
        append(table, TEN)
        original_replace(*args)

    with monkeypatch.context() as patch, pytest.raises(Py4JJavaError, match="exists"):
        patch.setattr(table, "replace_folders", append_then_replace)
        compact(table)
    assert table.read().count() == len(table.read().inputFiles()) == 3
    assert compact(table) == {TEN.date()} and table.read().count() == 3
