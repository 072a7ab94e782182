"""Parquet tables with atomic commits.

Spark's overwrite mode deletes a folder before writing to it, so a failure loses data and a job
cannot read the table that it writes. Here Spark always writes into new ``write=<id>`` folders, and
the job then commits a small versioned manifest that lists the active folders. The manifest also
stores the job's progress metadata, so data and progress are always consistent.

A table supports one writer at a time. Folders dropped from the manifest are left in place for
in-flight readers; ``unused_folders`` lists them for a retention job. Only a long-running writer,
such as a stream, deletes its own superseded folders, once the reader grace period has expired.
"""

import json
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from hashlib import sha256
from itertools import groupby
from time import monotonic
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from forecourt.functions.dates import is_in_dates, month_start, utc_date, in_date_range
from forecourt.operators.dedupe import merge_by_key
from forecourt.operators.sets import compare_relations, distinct_dates
from forecourt.periods import DayRange, months_of
from forecourt.session import settings_changed
from forecourt.sources.files import Folder, OwnFolder
from forecourt.sources.scratch import ScratchSpace, cached

Progress = Mapping[str, Any] | None

#: How long in-flight readers may keep reading superseded data.
READER_GRACE_SECONDS = 12 * 3600

#: A task writes up to this many month partitions concurrently before it falls back to sorting.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class UnboundedScanError(ValueError):
    """A date-partitioned table was read without a date range or an explicit full scan."""


def resolve_scan_window(window: DayRange | None, full: bool) -> DayRange:
    """Return the date range to scan. A full scan must be requested explicitly."""
    if full:
        return DayRange(date.min, date.max)
    if window is None:
        raise UnboundedScanError(
            "Give a window of months, or pass full=True to read all history"
        )
    return window


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)


class _PublishedTable:
    """Base class for partitioned and unpartitioned manifest-backed tables."""

    _folder_pattern: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path
        # Folders written by this instance, mapped to when each was superseded (None while active).
        self._own: dict[str, float | None] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._manifest().version > 0

    def progress(self, key: str, default: Any = None) -> Any:
        """Return the last committed progress value for the key."""
        return self._manifest().progress.get(key, default)

    def note(self, progress: Progress) -> None:
        """Update the progress metadata without changing any data."""
        base = self._manifest()
        self._publish(base, self._schema(base), base.folders, progress)

    def add_column(self, column: StructField) -> None:
        """Append a column if it is missing. Existing files are unchanged and read it as null."""
        base = self._manifest()
        schema = self._schema(base)
        if column in schema.fields:
            return
        if column.name.lower() in map(str.lower, schema.names):
            raise ValueError(f"{self.path} has another column named {column.name}")
        self._publish(
            replace(base, schema=None), schema.add(column), base.folders, None
        )

    def overwrite(self, df: DataFrame, progress: Progress = None) -> None:
        """Replace all rows and all progress metadata."""
        empty_manifest = _Manifest(self._manifest().version)
        self._publish(empty_manifest, df.schema, self._write(df), progress)

    def unused_folders(self) -> list[str]:
        """List the folders that are superseded or belong to an uncommitted write."""
        active_folders = set(self._manifest().folders)
        all_folders = self._root.glob(self._folder_pattern.format(write="*"))
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _write_files(self, df: DataFrame, write_id: str) -> None:
        raise NotImplementedError

    def _write(self, df: DataFrame) -> list[str]:
        write_id = uuid4().hex
        self._write_files(df, write_id)
        folders = self._root.glob(self._folder_pattern.format(write=write_id))
        self._own |= dict.fromkeys(folders)
        return folders

    def _schema(self, manifest: _Manifest) -> StructType:
        if manifest.schema is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return StructType.fromJson(manifest.schema)

    def _read(self, manifest: _Manifest, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema(manifest))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _manifest(self) -> _Manifest:
        latest = self._root.last_match("_manifests/*.json")
        return (
            _Manifest(**json.loads(self._root.read_text(latest)))
            if latest
            else _Manifest()
        )

    def _publish(
        self,
        base: _Manifest,
        schema: StructType,
        folders: list[str],
        progress: Progress,
    ) -> _Manifest:
        """Commit a manifest by atomic rename, which fails if another writer committed first."""
        if base.schema and self._schema(base).simpleString() != schema.simpleString():
            raise ValueError(f"The new rows do not have the columns of {self.path}")
        metadata = {**base.progress, **(progress or {})}
        manifest = _Manifest(
            base.version + 1, base.schema or schema.jsonValue(), folders, metadata
        )
        temp_path = f"_manifests/{uuid4().hex}.draft"
        self._root.write_text(temp_path, json.dumps(asdict(manifest)))
        self._root.rename(temp_path, f"_manifests/{manifest.version:010d}.json")
        self._release_own(set(folders))
        return manifest

    def _release_own(self, active_folders: set[str]) -> None:
        for folder in self._own.keys() - active_folders:
            if self._own[folder] is None:
                self._own[folder] = monotonic()
            elif monotonic() - self._own[folder] >= READER_GRACE_SECONDS:
                OwnFolder(self.spark, f"{self.path}/{folder}").remove()
                del self._own[folder]


class Table(_PublishedTable):
    """An unpartitioned table, such as a lookup or dimension table."""

    _folder_pattern = "write={write}"

    def version(self) -> str:
        """Return a version hash that changes whenever rows are written."""
        return _version(self._manifest().folders)

    def read(self) -> DataFrame:
        """Read all rows."""
        manifest = self._manifest()
        return self._read(manifest, manifest.folders)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[Column] = (),
        progress: Progress = None,
    ) -> None:
        """Upsert by key, keeping the first row by ``precedence``. Incoming rows win ties."""
        base = self._manifest()
        existing = self._read(base, base.folders) if base.folders else None
        merged = merge_by_key(existing, df, keys, precedence)
        self._publish(base, merged.schema, self._write(merged), progress)

    def _write_files(self, df: DataFrame, write_id: str) -> None:
        df.write.parquet(f"{self.path}/write={write_id}", compression="zstd")


class MonthlyTable(_PublishedTable):
    """A table partitioned by the month of a date or timestamp column.

    Writes do not shuffle, so each task writes a file for every month in its data. To avoid small
    files, pass shuffled data through :meth:`regrouped` first. ``options`` go to the Parquet writer.
    """

    _folder_pattern = "month=*/write={write}"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str = "date",
        sort_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.time_column = time_column
        self.sort_by = sort_by
        self.options = options or {}

    def months(self) -> list[date]:
        """List the non-empty month partitions, oldest first."""
        return sorted(
            {_parse_partition_month(folder) for folder in self._manifest().folders}
        )

    def month_versions(self) -> dict[date, str]:
        """Map each of :meth:`months` to a version hash that changes on every write to it."""
        by_month = groupby(sorted(self._manifest().folders), _parse_partition_month)
        return {month: _version(folders) for month, folders in by_month}

    def scan(self, window: DayRange | None = None, *, full: bool = False) -> DataFrame:
        """Read the months that start in the window. Others are pruned before file listing."""
        return self.read_months(resolve_scan_window(window, full))

    def read_months(self, months: Container[date]) -> DataFrame:
        """Read the given month partitions."""
        manifest = self._manifest()
        folders = [
            folder
            for folder in manifest.folders
            if _parse_partition_month(folder) in months
        ]
        return self._read(manifest, folders)

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Repartition for writing, coalescing small months and splitting large ones across tasks.

        Sorted tables are range-partitioned by month and sort key to keep related rows in one file.
        """
        with_month = df.withColumn("month", month_start(self._day(df)))
        if self.sort_by:
            return with_month.repartitionByRange("month", *self.sort_by).drop("month")
        return with_month.hint("rebalance", "month").drop("month")

    def append(self, df: DataFrame, progress: Progress = None) -> DataFrame:
        """Append the rows and return them as read back from storage."""
        base = self._manifest()
        added = self._write(df)
        return self._read(
            self._publish(base, df.schema, base.folders + added, progress), added
        )

    def replace_months(
        self, months: Container[date], df: DataFrame, progress: Progress = None
    ) -> None:
        """Overwrite the given month partitions, clearing any that have no rows in ``df``."""
        base = self._manifest()
        added = self._write(df)
        if unexpected := [
            month for month in map(_parse_partition_month, added) if month not in months
        ]:
            raise ValueError(
                f"Some rows are from {min(unexpected):%Y-%m}, which is not being replaced"
            )
        retained = [
            folder
            for folder in base.folders
            if _parse_partition_month(folder) not in months
        ]
        self._publish(base, df.schema, retained + added, progress)

    def replace_days(
        self, days: DayRange, df: DataFrame, progress: Progress = None
    ) -> None:
        """Overwrite a date range with the rows of ``df`` in it, rewriting only affected months."""
        months = days.whole_months().dates("month")
        in_range = in_date_range(self._day(df), days)
        df = df.filter(in_range)
        if days != days.whole_months() and self.exists():
            df = df.unionByName(
                self.read_months({months[0], months[-1]}).filter(~in_range)
            )
        self.replace_months(months, df, progress)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], precedence: Sequence[Column] = ()
    ) -> list[date]:
        """Upsert like :meth:`Table.upsert`, limited to the dates in ``df``, and return those dates.

        New dates are appended. A month is rewritten only if it already contains one of the dates,
        and its other dates are copied without a shuffle.
        """
        if self.time_column not in keys:
            raise ValueError(
                f"The key must include {self.time_column}, which fixes a row's month"
            )
        base, day = self._manifest(), self._day(df)
        with cached(df):
            days = distinct_dates(df, day)
            months = months_of(days)
            existing = (
                self.read_months(months).filter(is_in_dates(day, days))
                if base.folders
                else None
            )
            rewrite_months = (
                distinct_dates(existing, month_start(day)) if base.folders else []
            )
            merged = self.regrouped(merge_by_key(existing, df, keys, precedence))
            if rewrite_months:
                merged = merged.unionByName(
                    self.read_months(rewrite_months).filter(~is_in_dates(day, days))
                )
            retained = [
                folder
                for folder in base.folders
                if _parse_partition_month(folder) not in rewrite_months
            ]
            self._publish(base, merged.schema, retained + self._write(merged), None)
        return days

    def amend(
        self,
        before: DataFrame | None,
        after: DataFrame,
        keys: Sequence[str],
        progress: Progress = None,
    ) -> None:
        """Replace the existing rows ``before`` with ``after``. Keys must be unique and non-null.

        Unchanged rows stay in place and new rows are appended. Only months with deletes are
        rewritten, and if the deletes are few, the remaining rows are copied without a shuffle.
        """
        base = self._manifest()
        before = after.limit(0) if before is None else before
        with ScratchSpace(self.spark) as scratch:
            changes = scratch.store(
                compare_relations(before, after).filter("in_left != in_right")
            )
            deletes = changes.filter("in_left")
            inserts = changes.filter("in_right").select(after.columns)
            rewrite_months = distinct_dates(deletes, month_start(self._day(deletes)))
            df = self.regrouped(inserts)
            if rewrite_months:
                deleted_keys = scratch.store(deletes.select(*keys))
                df = df.unionByName(
                    self.read_months(rewrite_months).join(deleted_keys, [*keys], "anti")
                )
            retained = [
                folder
                for folder in base.folders
                if _parse_partition_month(folder) not in rewrite_months
            ]
            self._publish(base, df.schema, retained + self._write(df), progress)

    def _day(self, df: DataFrame) -> Column:
        is_timestamp = isinstance(df.schema[self.time_column].dataType, TimestampType)
        return utc_date(self.time_column) if is_timestamp else F.col(self.time_column)

    def _write_files(self, df: DataFrame, write_id: str) -> None:
        partition_columns = {
            "month": month_start(self._day(df)),
            "write": F.lit(write_id),
        }
        df = df.withColumns(partition_columns)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *self.sort_by)
        with settings_changed(df.sparkSession, CONCURRENT_WRITERS_CONF):
            writer = df.write.options(**self.options).partitionBy(*partition_columns)
            writer.parquet(self.path, mode="append", compression="zstd")


def _parse_partition_month(folder: str) -> date:
    return date.fromisoformat(folder.split("/")[0].removeprefix("month="))


def _version(folders: Iterable[str]) -> str:
    return sha256(" ".join(folders).encode()).hexdigest()[:16]
