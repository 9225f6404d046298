"""Versioned job outputs with atomic commits.

Overwriting files in place exposes partial writes to readers, and loses data if the job fails or
reads the table it is overwriting. Instead, every write goes to a new directory, and a run commits
by adding one small manifest that lists the current directories of every table::

    ROOT/bands/00000002-6f1c09aa/part-*.parquet
    ROOT/_manifests/00000002.json

An interrupted run leaves only orphaned directories. This module never deletes data;
``TableStore.unused_folders`` lists what is safe to clean up. A single writer is assumed.
"""

import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from linernotes.operators.rows import empty_table
from linernotes.session import run_concurrently
from linernotes.sources.filesystem import SharedPath

_log = logging.getLogger(__name__)

_MANIFEST_NAME_PATTERN = re.compile(r"([0-9]+)\.json")
_DIVISION = "table"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its read and write options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


@dataclass(frozen=True)
class TableStore:
    """The tables of one job, stored under ``root``, which is created on the first write.

    Tables use ``file_format`` unless it is overridden in ``other_formats``.
    """

    spark: SparkSession
    root: str
    schemas: Mapping[str, StructType]
    file_format: FileFormat = PARQUET
    other_formats: Mapping[str, FileFormat] = field(default_factory=dict)

    def format_of(self, name: str) -> FileFormat:
        return self.other_formats.get(name, self.file_format)

    def current(self) -> "Snapshot":
        """Return the latest published snapshot, or an empty one if nothing has been published."""
        names = SharedPath(self.spark, f"{self.root}/_manifests").child_names()
        versions = [
            int(match[1])
            for match in map(_MANIFEST_NAME_PATTERN.fullmatch, names)
            if match
        ]
        if not versions:
            return Snapshot(self, version=0, folders={})
        version = max(versions)
        return Snapshot(
            self, version, **json.loads(self._manifest(version).read_text())
        )

    @contextmanager
    def publish(self, base: "Snapshot | None" = None) -> Iterator["Draft"]:
        """Yield a draft of the next version, and publish it if the block exits without error.

        A writer that has already loaded the current snapshot may pass it as ``base``.
        """
        base = base or self.current()
        draft = Draft(
            self,
            base.version + 1,
            dict(base.folders),
            base.last_batch,
            dict(base.notes),
        )
        yield draft
        manifest = {
            "folders": draft.folders,
            "last_batch": draft.last_batch,
            "notes": draft.notes,
        }
        self._manifest(draft.version).create_text(json.dumps(manifest, indent=2))
        _log.info("published version %d of %s", draft.version, self.root)

    def unused_folders(self) -> list[str]:
        """List superseded or unpublished directories. Call this only while no job is writing."""
        snapshot = self.current()
        paths = (path for name in self.schemas for path in snapshot.paths(name))
        referenced_paths = {re.sub(rf"/{_DIVISION}=\w+$", "", path) for path in paths}
        return [
            folder
            for name in self.schemas
            for child in sorted(
                SharedPath(self.spark, f"{self.root}/{name}").child_names()
            )
            if (folder := f"{self.root}/{name}/{child}") not in referenced_paths
        ]

    def _manifest(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_manifests/{version:08d}.json")


@dataclass
class Snapshot:
    """One version of all tables in a store, isolated from later writes.

    For streaming writes, ``last_batch`` is the ID of the latest micro-batch included. ``notes``
    holds small JSON metadata values that a job publishes with its tables for use in its next run.
    """

    store: TableStore
    version: int
    folders: dict[str, list[str]]
    last_batch: int = -1
    notes: dict[str, Any] = field(default_factory=dict)

    def paths(self, name: str) -> list[str]:
        """Return the paths of the table's data directories."""
        return [f"{self.store.root}/{folder}" for folder in self.folders.get(name, [])]

    def has(self, name: str) -> bool:
        """Check whether the table has ever been written or cleared."""
        return name in self.folders

    def read(self, name: str, seed: DataFrame | None = None) -> DataFrame:
        """Read the table with its declared schema. If never written, return ``seed`` or no rows."""
        if seed is not None and not self.has(name):
            return seed
        if not self.paths(name):
            return empty_table(self.store.spark, self.store.schemas[name])
        return self._load(name, self.paths(name))

    def pieces(self, name: str) -> list[DataFrame]:
        """Return one DataFrame per data directory: the last overwrite and each later append."""
        return [self._load(name, [path]) for path in self.paths(name)]

    def _load(self, name: str, paths: list[str]) -> DataFrame:
        schema = self.store.schemas[name]
        file_format = self.store.format_of(name)
        options = {**file_format.options, **file_format.read_options}
        df = self.store.spark.read.load(paths, file_format.name, schema, **options)
        return df.select(*schema.names)


class Draft(Snapshot):
    """An unpublished snapshot that reads its own writes. Threads may write to different tables."""

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with ``df``."""
        self.folders[name] = [self._write(name, df, partition_by)]

    def replace_all(self, **dfs: DataFrame) -> None:
        """Overwrite multiple tables concurrently."""
        run_concurrently(
            self.store.spark, *(partial(self.replace, *item) for item in dfs.items())
        )

    def replace_divided(
        self, names: Sequence[str], df: DataFrame, target_table: Column
    ) -> None:
        """Overwrite multiple Parquet tables in one pass, routing each row by ``target_table``.

        ``df`` has the columns of all the tables. Files go under the first table's directory.
        """
        folder = self._new_folder(names[0])
        path = f"{self.store.root}/{folder}"
        df.withColumn(_DIVISION, target_table).write.parquet(
            path, partitionBy=_DIVISION
        )
        written_partitions = SharedPath(self.store.spark, path).child_names()
        for name in names:
            partition = f"{_DIVISION}={name}"
            self.folders[name] = (
                [f"{folder}/{partition}"] if partition in written_partitions else []
            )

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to the table without rewriting existing data."""
        self.folders[name] = [*self.folders.get(name, []), self._write(name, df)]

    def append_all(self, **dfs: DataFrame) -> None:
        """Append to multiple tables concurrently."""
        run_concurrently(
            self.store.spark, *(partial(self.append, *item) for item in dfs.items())
        )

    def compact(
        self, name: str, merge: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the table's latest directories into one, applying ``merge`` to the rows if given.

        An older directory is included only once the newer ones span at least as many versions as
        it does, so a table is fully rewritten only when its version history has doubled.
        """
        folders = self.folders[name]
        versions = [
            0,
            *(
                int(folder.removeprefix(f"{name}/").partition("-")[0])
                for folder in folders
            ),
        ]
        start = max(len(folders) - 2, 0)
        while (
            start
            and versions[start] - versions[start - 1] <= versions[-1] - versions[start]
        ):
            start -= 1
        df = self._load(name, self.paths(name)[start:])
        self.folders[name] = [
            *folders[:start],
            self._write(name, merge(df) if merge else df),
        ]

    def clear(self, *names: str) -> None:
        """Truncate the tables as a metadata-only operation."""
        for name in names:
            self.folders[name] = []

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.version:08d}-{uuid4().hex[:8]}"

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        store = self.store
        folder = self._new_folder(name)
        df.to(store.schemas[name]).write.save(
            f"{store.root}/{folder}",
            format=store.format_of(name).name,
            partitionBy=partition_by,
            **store.format_of(name).options,
        )
        _log.info("wrote %s/%s", store.root, folder)
        return folder


def replace_table(
    df: DataFrame,
    root: str,
    name: str,
    file_format: FileFormat = PARQUET,
    partition_by: str | None = None,
) -> DataFrame:
    """Atomically overwrite a single table with ``df`` and return the published table."""
    with TableStore(
        df.sparkSession, root, {name: df.schema}, file_format
    ).publish() as draft:
        draft.replace(name, df, partition_by)
    return draft.read(name)
