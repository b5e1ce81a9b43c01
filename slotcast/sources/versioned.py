"""Versioned, day-partitioned Parquet tables with atomic commits.

Plain Parquet has no ``MERGE``, and an interrupted overwrite leaves a partial table. Here every
write goes to new folders and then adds a small numbered commit file listing each partition's
folders. Readers use the latest commit, so writes are atomic and only rewrite the affected
partitions. Files are never deleted.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit
from pyspark.sql.types import StructType

from slotcast.functions.clock import is_in_dates, date_literal, to_utc_date
from slotcast.scratch import checkpoint_rows
from slotcast.session import PARQUET_SETTINGS, configured
from slotcast.sources.files import Folder

# Default partition for rows without a timestamp.
UNDATED = date.min


def get_partition_day(time: datetime) -> date:
    """Return the UTC partition date for a timestamp."""
    return time.astimezone(UTC).date()


class CommitLog:
    """A log of numbered JSON commit files. If two writers commit one version, the second fails."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, f"{root}/_commits")

    def newest(self) -> int:
        """Return the latest committed version, or 0 if the log is empty."""
        file_name = self._folder.find_last("*.json")
        return int(file_name.removesuffix(".json")) if file_name else 0

    def read(self, version: int) -> dict:
        """Read the log entry for ``version``."""
        return json.loads(self._folder.read_text(f"{version:010d}.json"))

    def write(self, version: int, entry: Mapping) -> None:
        """Write the log entry for ``version``, which must not already exist."""
        self._folder.write_text(f"{version:010d}.json", json.dumps(entry))


@dataclass(frozen=True)
class Commit:
    """A table version: its schema, each partition's folders and caller metadata (``notes``)."""

    version: int
    schema: StructType
    folders: dict[date, list[str]]
    notes: dict

    def names(self, days: Collection[date] | None = None) -> list[str]:
        """Return the relative folder paths for ``days``, or for all partitions by default."""
        selected_days = [day for day in self.folders if days is None or day in days]
        return [name for day in selected_days for name in self.folders[day]]


class VersionedTable:
    """A table under ``root``, partitioned by the UTC date of ``time`` if given.

    The table reads as empty until its first write. Columns are matched to the schema by name and
    cast as in a SQL ``INSERT``. Rows are rebalanced into well-sized files, unless ``arranged``
    marks them as already range-partitioned by time. Extra keyword arguments to a write are stored
    as commit metadata in ``Commit.notes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        time: Column | str | None = None,
        arranged: bool = False,
    ):
        self.spark = spark
        self.root = root
        self._first_schema = StructType.fromDDL(schema)
        self._time = col(time) if isinstance(time, str) else time
        self._arranged = arranged
        self._folder = Folder(spark, root)
        self._log = CommitLog(spark, root)

    def commit(self, version: int | None = None) -> Commit:
        """Load the commit for ``version``, by default the latest. Version 0 is the empty table."""
        version = self._log.newest() if version is None else version
        if version == 0:
            return Commit(0, self._first_schema, {}, {})
        entry = self._log.read(version)
        folders = {
            date.fromisoformat(day): names for day, names in entry["folders"].items()
        }
        return Commit(
            version, StructType.fromJson(entry["schema"]), folders, entry["notes"]
        )

    def days(self) -> set[date]:
        """Return the dates of all non-empty partitions."""
        return set(self.commit().folders)

    def days_changed_since(self, version: int) -> set[date]:
        """Return the dates of partitions written or emptied after ``version``."""
        before = self.commit(version).folders
        after = self.commit().folders
        return {
            day
            for day in before.keys() | after.keys()
            if before.get(day) != after.get(day)
        }

    def read(
        self, days: Collection[date] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the partitions for ``days``, by default all. Later writes don't affect the result."""
        commit = self.commit(version)
        return self.read_folders(commit, commit.names(days))

    def read_folders(self, commit: Commit, names: Collection[str]) -> DataFrame:
        """Read the given paths, relative to the table root, with the commit's schema."""
        paths = [f"{self.root}/{name}" for name in names]
        if not paths:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in commit.schema
            ]
            return self.spark.range(1).select(nulls).filter(lit(False))
        return self.spark.read.schema(commit.schema).parquet(*paths)

    def location(self) -> str:
        """Return a glob pattern matching the latest version's data folders."""
        names = self.commit().names()
        if not names:
            self._folder.create("empty")
        return f"{self._folder.path}/{{{','.join(names or ['empty'])}}}"

    def read_since(self, time: datetime) -> DataFrame:
        """Read the rows at or after ``time``."""
        days = {day for day in self.days() if day >= get_partition_day(time)}
        return self.read(days).filter(self._time >= time)

    def read_last(self, days: int) -> DataFrame:
        """Read the latest ``days`` non-empty partitions."""
        return self.read(sorted(self.days())[-days:])

    def create(self) -> None:
        """Create an empty table with the initial schema if the table does not exist."""
        if self._log.newest() == 0:
            self.annotate()

    def annotate(self, **notes) -> None:
        """Update ``notes`` in a metadata-only commit."""
        base = self.commit()
        self._publish(base, base.schema, base.folders, notes)

    def append(self, df: DataFrame, schema: StructType | None = None, **notes) -> None:
        """Append rows. A new ``schema`` may add fields, which read as null in existing rows."""
        self._write(self.commit(), df, (), schema, notes)

    def overwrite(
        self, df: DataFrame, schema: StructType | None = None, **notes
    ) -> None:
        """Replace all rows."""
        base = self.commit()
        self._write(base, df, base.folders, schema, notes)

    def replace_days(self, days: Collection[date], df: DataFrame, **notes) -> None:
        """Overwrite the partitions for ``days``, ignoring rows of ``df`` outside them."""
        self._write(
            self.commit(), df.filter(is_in_dates(self._day(), days)), days, None, notes
        )

    def replace_folders(
        self, base: Commit, names: Collection[str], df: DataFrame
    ) -> None:
        """Replace folders with ``df`` without rebalancing. Fails unless ``base`` is the latest."""
        removed = set(names)
        retained = {
            day: [p for p in paths if p not in removed]
            for day, paths in base.folders.items()
        }
        pruned_base = replace(
            base, folders={day: paths for day, paths in retained.items() if paths}
        )
        self._write(pruned_base, df, (), None, {}, arranged=True)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions that ``df`` affects with ``merge_fn(their existing rows, df)``.

        If the table is empty, ``df`` is written as is, so it must not contain duplicate keys.
        """
        base = self.commit()
        days = set()
        if base.folders:
            df = checkpoint_rows(df.to(base.schema))
            days = self._days_of(df)
            df = merge_fn(self.read(days, base.version), df)
        self._write(base, df, days, None, {})

    def merge_changes(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Like ``merge``, but skip unchanged partitions. ``merge_fn`` must not drop any keys."""
        base = self.commit()
        if not base.folders:
            return self.merge(df, merge_fn)
        df = checkpoint_rows(df.to(base.schema))
        existing_df = self.read(self._days_of(df), base.version)
        merged_df = checkpoint_rows(merge_fn(existing_df, df).to(base.schema))
        if days := self._days_of(merged_df.exceptAll(existing_df)):
            self._write(
                base, merged_df.filter(is_in_dates(self._day(), days)), days, None, {}
            )

    def insert_missing(self, df: DataFrame, keys: Collection[str]) -> DataFrame:
        """Append and return the rows whose key does not yet exist in the affected partitions."""
        base = self.commit()
        df = checkpoint_rows(df.to(base.schema))
        if base.folders:
            existing_df = self.read(self._days_of(df), base.version)
            df = checkpoint_rows(
                df.join(existing_df, list(keys), "left_anti").to(base.schema)
            )
        self._write(base, df, (), None, {})
        return df

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest commit, for a retention job to expire."""
        referenced = set(self.commit().names())
        all_folders = self._folder.find("data/*/_day=*")
        return [f"{self.root}/{name}" for name in all_folders if name not in referenced]

    def _day(self) -> Column:
        min_day = date_literal(UNDATED)
        max_day = date_literal(date.max)
        if self._time is None:
            return min_day
        return least(greatest(to_utc_date(self._time), min_day), max_day)

    def _days_of(self, df: DataFrame) -> set[date]:
        return {day for (day,) in df.select(self._day()).distinct().collect()}

    def _write(
        self,
        base: Commit,
        df: DataFrame,
        replaced_days: Collection[date],
        schema: StructType | None,
        notes: dict,
        arranged: bool = False,
    ) -> None:
        schema = schema or base.schema
        output_dir = f"data/{uuid.uuid4().hex}"
        output_df = df.to(schema).withColumn("_day", self._day())
        if not (arranged or self._arranged):
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            output_df = output_df.hint(
                "rebalance", *([] if self._time is None else ["_day"])
            )
        with configured(output_df.sparkSession, PARQUET_SETTINGS):
            output_df.write.partitionBy("_day").parquet(f"{self.root}/{output_dir}")

        folders = {
            day: names
            for day, names in base.folders.items()
            if day not in replaced_days
        }
        for name in self._folder.find(f"{output_dir}/_day=*"):
            day = date.fromisoformat(name.rpartition("=")[2])
            folders[day] = [*folders.get(day, []), name]
        self._publish(base, schema, folders, notes)

    def _publish(
        self, base: Commit, schema: StructType, folders: dict, notes: dict
    ) -> None:
        entry = {
            "schema": schema.jsonValue(),
            "folders": {day.isoformat(): folders[day] for day in sorted(folders)},
            "notes": base.notes | notes,
        }
        self._log.write(base.version + 1, entry)
