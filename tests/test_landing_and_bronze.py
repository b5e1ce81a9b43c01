"""Tests for landing polls as JSON and ingesting the files into bronze tables."""

import gzip
import json
import os

import pyarrow as pa
import pytest
from pyspark.sql.functions import isnull, regexp_replace
from slotcast.plans import ingestion, ingestion_sql
from slotcast.sources.schemas import LINE_STATUS, WEATHER
from slotcast.streaming.evolution import EvolvingBronzeTable
from tests.builders import at, land
from tests.compare import assert_results_equal, records, rows, run_sql

TEN_AM = at("2026-10-20 10:00")
ENVELOPE_FIELDS = ("poll_id", "ingested_at", "source", "payload")


def read_landed_records(root):
    files = root.glob(f"{LINE_STATUS}/**/*.jsonl")
    landed_records = [
        json.loads(text) for file in files for text in file.read_bytes().splitlines()
    ]
    return sorted(landed_records, key=lambda record: record["poll_id"])


def deduplicate_envelopes(polls):
    by_id = {
        row["poll_id"]: {name: row[name] for name in ENVELOPE_FIELDS} for row in polls
    }
    return json.loads(json.dumps([by_id[poll_id] for poll_id in sorted(by_id)]))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (ingestion.bronze_status_ingest, ingestion_sql.BRONZE_STATUS_FILES),
        (ingestion.bronze_weather_ingest, ingestion_sql.BRONZE_WEATHER_FILES),
    ],
    ids=[LINE_STATUS, WEATHER],
)
def test_bronze_has_one_row_per_non_blank_file(spark, request, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    bronze_df = query(spark, data_dir)
    assert bronze_df.filter(isnull("loaded_at")).isEmpty()
    assert_results_equal(bronze_df.drop("loaded_at"), run_sql(sql, data_dir))


@pytest.mark.parametrize("kind", [EvolvingBronzeTable])
def test_stream_checkpoint_does_not_track_every_landed_file(spark, tmp_path, kind):
    files = {
        f"weather/2026/10/{20 + n % 3}/a b+%{n}.json": '{"rain": 1}' for n in range(600)
    }
    hidden_paths = [
        "weather/.draft",
        "weather/_staging/x.json",
        "weather/2026/x.json._COPYING_",
    ]
    land(tmp_path / "landing", files | dict.fromkeys(hidden_paths, "{}"))
    bronze = kind(spark, str(tmp_path / "raw"), WEATHER)
    bronze.ingest(str(tmp_path / "landing"))
    bronze_df = getattr(bronze, "table", bronze).read()
    assert rows(bronze_df, "source_file", "raw_text") == sorted(files.items())
    entry_count = (tmp_path / "raw/checkpoint/sources/0/0").read_text().count('"path"')
    assert 0 < entry_count <= spark.sparkContext.defaultParallelism


def test_inferred_types_widen_across_restarts_without_losing_values(spark, tmp_path):
    def ingest_file(name, text):
        land(tmp_path / "landing", {f"weather/{name}.json": text})
        bronze = EvolvingBronzeTable(spark, str(tmp_path / "raw"), WEATHER)
        bronze.ingest(str(tmp_path / "landing"))
        return bronze

    def read_records(bronze):
        return [
            row["record"] for row in records(bronze.table.read().orderBy("source_file"))
        ]

    assert read_records(ingest_file("1", '{"rain": 1, "sky": 3}')) == [
        {"rain": 1, "sky": 3}
    ]
    assert read_records(ingest_file("2", '{"gusts": [{"kmh": 60}]}')) == [
        {"rain": 1, "sky": 3, "gusts": None},
        {"rain": None, "sky": None, "gusts": [{"kmh": 60}]},
    ]
    # This synthetic file is intentionally truncated.
    ingest_file("3", '{"rain": ')
    bronze = ingest_file("4", '{"rain": 0.5, "sky": "grey"}')
    assert read_records(bronze) == [
        {"rain": 1.0, "sky": "3", "gusts": None},
        {"rain": None, "sky": None, "gusts": [{"kmh": 60}]},
        None,
        {"rain": 0.5, "sky": "grey", "gusts": None},
    ]
    assert [row[1:] for row in rows(bronze.field_report())] == [
        ("gusts", "array", 2, "array", 1),
        ("gusts[]", "struct", 2, "struct", 1),
        ("gusts[].kmh", "bigint", 2, "bigint", 1),
        ("rain", "double", 1, "bigint", 2),
        ("sky", "string", 1, "bigint", 2),
    ]


def test_incompatible_types_are_stored_in_separate_columns(spark, tmp_path):
    documents = [
        {"payload": [{"load": 1}, {"load": {"max": 2}}], "mixed": [1, {"a": 2}]},
        {"payload": [{"load": "n/a"}], "cased": {"a": 1, "A": 2}},
        {"payload": {"error": True}},
    ]
    land(
        tmp_path,
        {f"weather/{n}.json": json.dumps(doc) for n, doc in enumerate(documents)},
    )
    bronze = EvolvingBronzeTable(spark, str(tmp_path / "raw"), WEATHER)
    bronze.ingest(str(tmp_path))
    stored = records(bronze.table.read().orderBy("source_file").select("record.*"))
    assert [
        {name: value for name, value in row.items() if value} for row in stored
    ] == [
        {
            "payload": [
                {"load": "1", "load__object": None},
                {"load": None, "load__object": {"max": 2}},
            ],
            "mixed": ["1", '{"a":2}'],
        },
        {
            "payload": [{"load": "n/a", "load__object": None}],
            "cased": {"A": 2, "a__2": 1},
        },
        {"payload__object": {"error": True}},
    ]


def load_into_bronze(spark, root, **documents):
    land(
        root / "landing",
        {f"weather/{name}": json.dumps(doc) for name, doc in documents.items()},
    )
    bronze = EvolvingBronzeTable(spark, str(root / "raw"), WEATHER)
    bronze.ingest(str(root / "landing"))
    return bronze, [
        row["record"] for row in records(bronze.table.read().orderBy("source_file"))
    ]


def test_high_cardinality_keys_overflow_to_map_without_blocking_schema_evolution(
    spark, tmp_path
):
    stops = {f"stop {i}": i for i in range(10_001)}
    load_into_bronze(spark, tmp_path, a=stops | {"rain": 1}, b={"rain": 2})
    bronze, (first, second, third) = load_into_bronze(
        spark, tmp_path, c={"rain": 3, "sky": "grey"}
    )
    assert {key: json.loads(text) for key, text in first.pop("__other_keys")} == stops
    assert first == {"rain": 1, "sky": None}
    assert second == {"rain": 2, "sky": None, "__other_keys": None}
    assert third == {"rain": 3, "sky": "grey", "__other_keys": None}
    assert bronze.inventory.read().count() == 10_001 + 1 + 2


def test_preserves_case_colliding_keys_and_oversized_integers(spark, tmp_path):
    load_into_bronze(spark, tmp_path, a={"source": "x", "rain": 1})
    bronze, stored = load_into_bronze(
        spark, tmp_path, b={"source": "y", "Source": 10**22}
    )
    assert stored == [
        {"rain": 1, "source": "x", "Source__2": None},
        {"rain": None, "source": "y", "Source__2": str(10**22)},
    ]
    assert rows(bronze.field_report(), "path", "data_type", "files") == [
        ("Source__2", "string", 1),
        ("rain", "bigint", 1),
        ("source", "string", 2),
    ]


@pytest.mark.parametrize("tables", ["larger_sample_dir", "awkward_dir", "empty_dir"])
def test_evolved_tables_match_source_file_count_per_field(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(ingestion_sql.FILES_PER_FIELD, data_dir)
    report = ingestion.bronze_schema_evolution(spark, data_dir)
    json_path = regexp_replace("path", "__(object|array|value)", "").alias("path")
    assert_results_equal(report.select("source", json_path, "files"), expected)
