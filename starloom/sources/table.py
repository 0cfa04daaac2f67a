"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new directory. A small versioned manifest then lists the directories
that make up the table, and readers use the latest manifest::

    cst_dim/data/write=5f0c.../end_dt=9999-12-31/part-....parquet
    cst_dim/commits/0000000007/manifest.json

A job that stops before committing its manifest leaves the table unchanged. Files are never modified
or deleted, so a job can read the version that it replaces, and earlier versions stay readable.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from starloom.errors import ConcurrentChange, SchemaMismatch
from starloom.sources.files import HadoopFileSystem
from starloom.sources.schemas import check_schema

MAX_COMMIT_ATTEMPTS = 8

_WRITE_COLUMN = "write"


@dataclass(frozen=True)
class Table:
    """An immutable version of a stored table. Each commit returns a new version.

    ``partition_by`` names a date or integer column whose partitions can be read and replaced
    independently. ``properties`` hold small metadata values, such as the last loaded date, that are
    committed atomically with the data. Writes use optimistic concurrency control: a commit fails
    if another writer has since changed the rows that it replaces, or any property.
    """

    spark: SparkSession = field(repr=False, compare=False)
    path: str
    schema: StructType = field(default_factory=StructType)
    partition_by: str | None = None
    version: int = 0
    folders: tuple[str, ...] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)
    guarded: bool = field(default=True, compare=False)

    @classmethod
    def declare(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> Self:
        """Load the latest version, validating its schema and partitioning; empty if unwritten."""
        declared = cls(spark, path, StructType.fromDDL(schema), partition_by)
        table = declared.latest()
        if (table.schema, table.partition_by) != (declared.schema, partition_by):
            raise SchemaMismatch(
                f"{path} is stored as {table.schema.simpleString()} by {table.partition_by}, "
                f"not as {declared.schema.simpleString()} by {partition_by}"
            )
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest version of an existing table with its stored schema and partitioning."""
        table = cls(spark, path).latest()
        if not table.version:
            raise FileNotFoundError(f"no table is stored at {path}")
        return table

    def latest(self) -> Self:
        """Return the latest version, found by exponential search since versions are contiguous."""
        fs = self._files()
        latest_version = self.version
        step = 1
        while step:
            if fs.is_folder(self._commit_folder(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return self if latest_version == self.version else self.at(latest_version)

    def at(self, version: int) -> Self:
        """Time travel to ``version``. Versions before ``readable_from`` are unavailable."""
        if version < self.properties.get("readable_from", 0):
            raise FileNotFoundError(
                f"version {version} of {self.path} has been withdrawn"
            )
        manifest = json.loads(self._files().read_text(self._manifest_path(version)))
        return replace(
            self,
            schema=StructType.fromJson(manifest["schema"]),
            partition_by=manifest["partition_by"],
            version=version,
            folders=tuple(manifest["folders"]),
            properties=manifest["properties"],
        )

    def unguarded(self) -> Self:
        """Return a last-writer-wins copy, for writes that do not depend on the existing data."""
        return replace(self, guarded=False)

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted({_parse_partition_value(folder) for folder in self.folders})

    def partitions_from(self, start_date: date) -> list[str]:
        """Return the partitions on or after ``start_date`` in a date-partitioned table."""
        return [
            partition
            for partition in self.partitions()
            if partition >= start_date.isoformat()
        ]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read this version, optionally restricted to the given partition values."""
        folders = list(filter(self._holds_any(partitions), self.folders))
        if not folders:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(
                StructType([*self.schema, StructField(_WRITE_COLUMN, StringType())])
            )
            .option("basePath", f"{self.path}/data")
            .parquet(*(f"{self.path}/data/{folder}" for folder in folders))
            .select(self.schema.names)
        )

    def append(self, df: DataFrame, **properties: Any) -> Self:
        """Append rows, matching columns by name and dropping any that are not in the schema."""
        return self._commit(self._write(df), lambda folder: False, properties)

    def overwrite(self, df: DataFrame, **properties: Any) -> Self:
        """Replace all rows, even if ``df`` is empty."""
        return self.replace_partitions(df, None, **properties)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[object] | None, **properties: Any
    ) -> Self:
        """Drop the rows of ``read(partitions)`` and append ``df``, which may span any partitions.

        Unlike Spark's dynamic overwrite, this also clears a partition that gets no new rows.
        """
        should_drop = self._holds_any(partitions)
        return self._commit(self._write(df), should_drop, properties)

    def compact(self, max_writes: int = 1) -> Self:
        """Compact partitions spread over more than ``max_writes`` writes into well-sized files."""
        if self.partition_by is None:
            fragmented = self.folders[max_writes:]
            return self.overwrite(self.read().hint("rebalance")) if fragmented else self
        write_counts = Counter(map(_parse_partition_value, self.folders))
        fragmented = [
            partition for partition, count in write_counts.items() if count > max_writes
        ]
        if not fragmented:
            return self
        df = self.read(fragmented).hint("rebalance", self.partition_by)
        return self.replace_partitions(df, fragmented)

    def annotate(self, **properties: Any) -> Self:
        """Update table properties in a metadata-only commit."""
        return self._commit([], lambda folder: False, properties)

    def widen(self, schema: str) -> Self:
        """Add columns to the schema without rewriting files. Existing rows read them as null."""
        new_schema = StructType.fromDDL(schema)
        check_schema(f"the new schema of {self.path}", new_schema, self.schema.toDDL())
        if new_schema == self.schema:
            return self
        candidate = replace(self, schema=new_schema, version=self.version + 1)
        if not candidate._claim_version():
            raise ConcurrentChange(f"{self.path} changed after version {self.version}")
        return candidate

    def unused_folders(self) -> list[str]:
        """List data directories unreferenced by this version: replaced data and aborted writes.

        Directories of in-progress writes are included, so call this only when no job is running.
        """
        fs, data_path = self._files(), f"{self.path}/data"
        all_folders = [
            folder
            for write_folder in fs.names(f"{data_path}/*")
            for folder in self._data_folders(write_folder) or [write_folder]
        ]
        return [
            f"{data_path}/{folder}"
            for folder in sorted(set(all_folders) - set(self.folders))
        ]

    def _write(self, df: DataFrame) -> list[str]:
        write_folder = f"{_WRITE_COLUMN}={uuid.uuid4().hex}"
        df.select(self.schema.names).to(self.schema).write.parquet(
            f"{self.path}/data/{write_folder}",
            partitionBy=self.partition_by,
            compression="zstd",
        )
        return self._data_folders(write_folder)

    def _data_folders(self, write_folder: str) -> list[str]:
        if self.partition_by is None:
            return [write_folder]
        names = self._files().names(
            f"{self.path}/data/{write_folder}/{self.partition_by}=*"
        )
        return [f"{write_folder}/{name}" for name in names]

    def _commit(
        self,
        added_folders: list[str],
        should_drop: Callable[[str], bool],
        properties: Mapping[str, Any],
    ) -> Self:
        """Commit a change, rebasing it onto concurrent commits that do not conflict with it."""

        def get_conflict_state(table: Table) -> tuple:
            content = table.properties, set(filter(should_drop, table.folders))
            return table.schema, content if self.guarded else None

        base = self
        while get_conflict_state(base) == get_conflict_state(self):
            candidate = replace(
                base,
                version=base.version + 1,
                folders=(
                    *(folder for folder in base.folders if not should_drop(folder)),
                    *added_folders,
                ),
                properties={**base.properties, **properties},
                guarded=True,
            )
            if candidate._claim_version():
                return candidate
            base = base.latest()
        raise ConcurrentChange(f"{self.path} changed after version {self.version}")

    def _claim_version(self) -> bool:
        """Publish this version's manifest. Return False if another writer took the version first.

        A directory rename is atomic and never replaces a non-empty directory. Some file systems
        report success after moving the source inside the target, so the manifest is read back.
        """
        fs, commit_id = self._files(), uuid.uuid4().hex
        manifest = json.dumps(
            {
                "claim": commit_id,
                "schema": self.schema.jsonValue(),
                "partition_by": self.partition_by,
                "folders": self.folders,
                "properties": self.properties,
            }
        )
        staging_path = f"{self.path}/drafts/{commit_id}"
        manifest_path = self._manifest_path(self.version)
        fs.write_text(f"{staging_path}/manifest.json", manifest)
        fs.make_folder(f"{self.path}/commits")
        fs.rename(staging_path, self._commit_folder(self.version))
        return fs.read_text(manifest_path) == manifest

    def _holds_any(self, partitions: Iterable[object] | None) -> Callable[[str], bool]:
        if partitions is None:
            return lambda folder: True
        if self.partition_by is None:
            raise ValueError(f"{self.path} has no partition column")
        partition_values = {str(value) for value in partitions}
        return lambda folder: _parse_partition_value(folder) in partition_values

    def _commit_folder(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}"

    def _manifest_path(self, version: int) -> str:
        return f"{self._commit_folder(version)}/manifest.json"

    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)


def retry_on_conflict(operation: Callable[[], Table]) -> Table:
    """Run ``operation``, retrying on write conflicts for up to ``MAX_COMMIT_ATTEMPTS`` attempts."""
    for _ in range(MAX_COMMIT_ATTEMPTS - 1):
        with suppress(ConcurrentChange):
            return operation()
    return operation()


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
