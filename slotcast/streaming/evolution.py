"""A bronze table whose schema is inferred from landed files and evolves as the feeds change."""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    current_timestamp,
    desc,
    exists,
    inline,
    isnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from slotcast.operators.json_columns import OTHER_KEYS, JsonColumn
from slotcast.operators.json_fields import Steps, fields_of, with_document
from slotcast.scratch import checkpoint_rows
from slotcast.sources import landing
from slotcast.sources.versioned import VersionedTable
from slotcast.streaming.runner import run_available_now

# Limits on how many JSON paths become columns: per table, and per object in a single load. The
# remaining values are stored in maps, since a feed with that many keys is using data as keys.
MAX_COLUMNS = 2_000
MAX_NEW_KEYS = 200

_INVENTORY_SCHEMA = "load int, steps array<string>, kind string, files bigint"
_LINEAGE_SCHEMA = "source_file string, loaded_at timestamp, raw_text string"


class EvolvingBronzeTable:
    """Bronze table that parses one source's files into a ``record`` struct with schema evolution.

    New columns are added without rewriting existing rows. When a column's type widens (see
    ``json_columns``), existing rows are reparsed from ``raw_text``. A column can widen at most
    twice, so these rewrites are rare. ``inventory`` lists the fields observed in each load.
    """

    def __init__(self, spark: SparkSession, root: str, source: str):
        self.table = VersionedTable(
            spark, f"{root}/table", _LINEAGE_SCHEMA, "loaded_at"
        )
        self.inventory = VersionedTable(spark, f"{root}/inventory", _INVENTORY_SCHEMA)
        self._spark = spark
        self._root = root
        self._source = source

    def ingest(self, landing_root: str) -> None:
        """Load the files that have landed since the last run."""
        manifest_path = f"{self._root}/manifest"
        loaded_df = self.table.read()
        with landing.reading_small_files(self._spark):
            raw_df = landing.stream_texts(
                self._spark, landing_root, self._source, manifest_path, loaded_df
            )
            run_available_now(
                raw_df.writeStream.foreachBatch(self._absorb),
                f"{self._root}/checkpoint",
            )

    def field_report(self) -> DataFrame:
        """Return each field's current type, first load, initial type and non-null file count."""
        metadata = self.table.commit().notes
        field_stats = [
            struct(
                *map(
                    lit,
                    (self._source, _format_field_path(path_parts), column.type_name),
                ),
                *map(lit, metadata["arrivals"][_format_field_path(path_parts)]),
                count_if(_has_value(col("record"), path_parts)),
            )
            for path_parts, column in _build_record_column(
                metadata.get("kinds", {})
            ).nested()
        ]
        report = array(field_stats).cast(
            "array<struct<source: string, path: string, data_type: string, first_load: int,"
            " first_type: string, files: bigint>>"
        )
        return self.table.read().agg(report.alias("fields")).select(inline("fields"))

    def _absorb(self, raw_df: DataFrame, batch_id: int) -> None:
        metadata = self.table.commit().notes
        load_id = batch_id + 1
        if load_id <= metadata.get("load", 0):
            return
        raw_df = checkpoint_rows(raw_df.withColumn("loaded_at", current_timestamp()))
        known_json_types = metadata.get("kinds", {})
        fields_df = fields_of(raw_df, "raw_text", carry=["source_file"])
        counts_df = checkpoint_rows(
            fields_df.groupBy("steps", "kind").agg(count("*").alias("files"))
        )
        if load_id > self.inventory.commit().notes.get("load", 0):
            self.inventory.append(
                counts_df.withColumn("load", lit(load_id)), load=load_id
            )
        json_types = _merge_observed_types(known_json_types, counts_df)
        record = _build_record_column(json_types)

        new_types = _get_types_by_path(record)
        old_types = _get_types_by_path(_build_record_column(known_json_types))
        needs_rewrite = not old_types or not old_types.items() <= new_types.items()
        if needs_rewrite:
            raw_df = raw_df.unionByName(self.table.read().select(raw_df.columns))
        parsed_df = with_document(raw_df, "raw_text").withColumns(
            {"is_broken": isnull("document"), "record": record.read(col("document"))}
        )
        schema = StructType.fromDDL(
            f"{_LINEAGE_SCHEMA}, is_broken boolean, record {record.ddl()}"
        )
        first_seen = {
            path: [load_id, dtype] for path, dtype in new_types.items()
        } | metadata.get("arrivals", {})
        write = self.table.overwrite if needs_rewrite else self.table.append
        write(parsed_df, schema, load=load_id, kinds=json_types, arrivals=first_seen)


def _merge_observed_types(
    known_json_types: dict[str, list[str]], counts_df: DataFrame
) -> dict[str, list[str]]:
    """Return the JSON types per column path, appending new ones in descending order of frequency.

    If an object has more than ``MAX_NEW_KEYS`` new keys, only those strictly more frequent than
    the first key past that limit become columns.
    """
    paths_df = counts_df.groupBy("steps").agg(
        F.sum("files").alias("files"),
        sort_array(collect_list(struct(-col("files"), "kind")))["kind"].alias("kinds"),
        to_json("steps").alias("path"),
        to_json(F.slice("steps", 1, size("steps") - 1)).alias("parent"),
    )
    parent_window = Window.partitionBy("parent")
    cutoff_count = F.max(when(col("rank") > MAX_NEW_KEYS, col("files"))).over(
        parent_window
    )
    new_paths_df = (
        paths_df.filter(~col("path").isin(*known_json_types))
        .withColumn(
            "rank", row_number().over(parent_window.orderBy(desc("files"), "path"))
        )
        .filter(col("rank") <= MAX_NEW_KEYS + 1)
        .withColumn("bar", coalesce(cutoff_count, lit(0)))
        .filter("files > bar")
        .orderBy(desc("files"), size("steps"), "path")
        .limit(MAX_COLUMNS)
    )

    json_types = {"[]": [], **known_json_types}
    for row in paths_df.filter(col("path").isin(*known_json_types)).collect():
        json_types[row.path] = list(dict.fromkeys([*json_types[row.path], *row.kinds]))
    for row in sorted(new_paths_df.collect(), key=lambda row: len(row.steps)):
        if row.parent in json_types and len(json_types) <= MAX_COLUMNS:
            json_types[row.path] = row.kinds
    overflow_df = paths_df.filter(
        col("parent").isin(*json_types) & ~col("path").isin(*json_types)
    )
    for (parent,) in overflow_df.select("parent").distinct().collect():
        json_types[parent] = list(dict.fromkeys([*json_types[parent], OTHER_KEYS]))
    return json_types


def _build_record_column(json_types: dict[str, list[str]]) -> JsonColumn:
    return JsonColumn.for_documents(
        {tuple(json.loads(path)): types for path, types in json_types.items()}
    )


def _get_types_by_path(record: JsonColumn) -> dict[str, str]:
    return {
        _format_field_path(path_parts): column.type_name
        for path_parts, column in record.nested()
    }


def _format_field_path(path_parts: Steps) -> str:
    return "".join("[]" if part is None else f".{part}" for part in path_parts)[1:]


def _has_value(value: Column, path_parts: Steps) -> Column:
    if not path_parts:
        return value.isNotNull()
    if path_parts[0] is None:
        return exists(value, lambda element: _has_value(element, path_parts[1:]))
    return _has_value(value[path_parts[0]], path_parts[1:])
