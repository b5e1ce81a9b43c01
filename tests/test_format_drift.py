"""Tests that evolving bronze tables preserve every value under schema drift."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, parse_json

from slotcast.operators.json_columns import OTHER_KEYS, JsonColumn
from slotcast.plans.ingestion import DAILY_RUN_TIMES, format_changes
from slotcast.sources.schemas import LINE_STATUS, WEATHER
from slotcast.streaming.evolution import EvolvingBronzeTable
from tests.builders import land
from tests.compare import records, rows, run_sql

RUNS = 3


def try_parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def find_lost_values(stored, original, path=""):
    """Return (path, original, stored) for each value not recoverable from the stored record."""
    if isinstance(stored, str) and stored != original:
        stored = try_parse_json(stored)
    if isinstance(original, dict) and isinstance(stored, dict):
        columns = [*stored.items(), *(stored.get(OTHER_KEYS) or [])]
        lost = []
        for key, value in original.items():
            candidates = [
                field
                for name, field in columns
                if name == key or name.startswith(f"{key}__")
            ]
            diffs = [
                find_lost_values(candidate, value, f"{path}.{key}")
                for candidate in candidates or [None]
            ]
            lost += min(diffs, key=len)
        return lost
    if (
        isinstance(original, list)
        and isinstance(stored, list)
        and len(original) == len(stored)
    ):
        return [
            diff
            for pair in zip(stored, original)
            for diff in find_lost_values(*pair, f"{path}[]")
        ]
    return [] if stored == original else [(path, original, stored)]


@pytest.mark.parametrize("source", [LINE_STATUS, WEATHER])
def test_preserves_all_values_under_schema_drift(spark, sample_dir, tmp_path, source):
    archive_sql = f"FROM drifting_files WHERE source = '{source}' ORDER BY landed_at"
    files = run_sql(archive_sql, sample_dir).to_pylist()
    for run in range(RUNS):
        batch = files[run * len(files) // RUNS : (run + 1) * len(files) // RUNS]
        land(
            tmp_path / "landing", {file["file_path"]: file["content"] for file in batch}
        )
        bronze = EvolvingBronzeTable(spark, str(tmp_path / "raw"), source)
        bronze.ingest(str(tmp_path / "landing"))

    originals = {file["file_path"]: try_parse_json(file["content"]) for file in files}
    stored = records(bronze.table.read().filter("NOT is_broken"))
    valid_paths = [
        path for path, document in originals.items() if isinstance(document, dict)
    ]
    assert sorted(row["source_file"] for row in stored) == sorted(valid_paths)
    lost = [
        diff
        for row in stored
        for diff in find_lost_values(row["record"], originals[row["source_file"]])
    ]
    assert not lost, {path: values for path, *values in lost}


def test_only_added_and_widened_columns_are_listed(spark, tmp_path):
    documents = [
        {"code": 1, "rain": 0},
        {"code": 2, "rain": 0.5, "gusts": 7},
        {"code": 3, "rain": 1, "gusts": "calm", "sky": "grey"},
    ]
    files = {
        "file_path": [f"weather/{time:%Y/%m/%d}/poll.json" for time in DAILY_RUN_TIMES],
        "source": [WEATHER] * len(documents),
        "content": list(map(json.dumps, documents)),
        "landed_at": DAILY_RUN_TIMES,
    }
    pq.write_table(pa.table(files), tmp_path / "drifting_files.parquet")
    assert rows(format_changes(spark, str(tmp_path))) == [
        (WEATHER, "gusts", "string", 2, "bigint", 2, True, True),
        (WEATHER, "rain", "double", 1, "bigint", 3, False, True),
        (WEATHER, "sky", "string", 3, "string", 1, True, False),
    ]


def test_json_object_is_cast_to_map_once_for_all_fields(spark):
    json_column = JsonColumn.for_documents(
        {(key,): ["integer"] for key in ("a", "A", "b")}
    )
    column = json_column.read(parse_json(lit('{"a": 1, "A": 2}')))
    assert str(column).upper().count("MAP<STRING") == 1
    [row] = records(spark.range(1).select(column.alias("record")))
    assert row["record"] == {"a": 1, "A__2": 2, "b": None}
