"""Publish Parquet tables atomically, so readers see all of a run's output or none of it.

Overwriting a directory deletes the old table before the new one exists. Instead, each write goes to a
new directory, and a small JSON manifest, written last, lists each table's current directories::

    <output>/board/0000000002-5f3a9c1e/part-*.parquet
    <output>/_commits/0000000002.json

An interrupted run leaves only orphaned directories that no manifest references. This module never
deletes data; :meth:`OutputFolder.superseded` lists what a retention policy may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sandglass.sources.files import SharedFiles
from sandglass.sources.scratch import new_scratch_path

CONCURRENT_WRITES = 8

# Appending to a table that has reached this many directories compacts the newer ones.
MAX_FOLDERS = 16

# Partition column for bucketed tables.
BUCKET = "bucket"

_Result = TypeVar("_Result")


@dataclass
class Manifest:
    """Snapshot metadata: each table's directories and schema, plus the job's progress."""

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class OutputFolder:
    """A job's published tables. Supports concurrent readers, but only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Open ``path``, or a new directory under ``spark.checkpoint.dir`` if none is given."""
        self.spark = spark
        self.path = str(path) if path else new_scratch_path(spark, "output")
        self._files = SharedFiles(spark, self.path)

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty one with version 0 before the first commit."""
        # Versions are contiguous, so an exponential search finds the latest without listing them all.
        version, step = 0, 1
        while self._files.exists(_manifest_name(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._files.exists(_manifest_name(version + step))
        return (
            Manifest(**json.loads(self._files.read_text(_manifest_name(version))))
            if version
            else Manifest()
        )

    def read(self, table: str, manifest: Manifest | None = None) -> DataFrame:
        """Read a table's latest version, or pass ``manifest`` to read several tables from the same snapshot."""
        manifest = manifest or self.manifest()
        paths = self.locate(table, manifest)
        return self.spark.read.schema(
            StructType.fromJson(manifest.schemas[table])
        ).parquet(*paths)

    def locate(self, name: str, manifest: Manifest | None = None) -> list[str]:
        """Return a published table's data directories, for tools that read them directly."""
        manifest = manifest or self.manifest()
        if name not in manifest.folders:
            raise LookupError(f"Nothing named {name!r} is published in {self.path}.")
        return [f"{self.path}/{folder}" for folder in manifest.folders[name]]

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Commit the block's writes atomically. Nothing is committed if it fails or writes no table."""
        with ThreadPoolExecutor(CONCURRENT_WRITES) as thread_pool:
            commit = Commit(self, self._files, thread_pool)
            yield commit
            commit.wait()
        if commit.has_writes:
            self._files.create_text(
                _manifest_name(commit.draft.version), json.dumps(asdict(commit.draft))
            )

    def superseded(self) -> list[str]:
        """List directories left by replaced tables and interrupted runs, excluding any in-progress commit."""
        manifest = self.manifest()
        active = {
            folder.partition(f"/{BUCKET}=")[0]
            for folders in manifest.folders.values()
            for folder in folders
        }
        return [
            f"{self.path}/{name}/{child}"
            for name in manifest.folders
            for child in self._files.children(name)
            if f"{name}/{child}" not in active
            and child[:10].isdigit()
            and int(child[:10]) <= manifest.version
        ]


class Commit:
    """Pending table writes that are committed atomically. Their Spark jobs run concurrently."""

    def __init__(
        self, output: OutputFolder, files: SharedFiles, thread_pool: ThreadPoolExecutor
    ):
        self._output = output
        self._files = files
        self._writers = thread_pool
        self._writes: list[Future] = []
        self._base = output.manifest()
        self.draft = Manifest(
            **{**asdict(self._base), "version": self._base.version + 1}
        )

    @property
    def notes(self) -> dict[str, Any]:
        """JSON metadata committed with the tables and inherited by the next commit."""
        return self.draft.notes

    @property
    def has_writes(self) -> bool:
        """Whether any table write has been submitted."""
        return bool(self._writes)

    def replace(
        self, table: str, rows: DataFrame, **write_options: Any
    ) -> Future[DataFrame]:
        """Overwrite a table asynchronously. The future resolves to ``rows`` read back from storage."""
        self.draft.folders[table] = []
        return self._write(table, rows, lambda folder: [folder], **write_options)

    def append(self, table: str, rows: DataFrame) -> Future[DataFrame]:
        """Append to a table asynchronously. The future resolves to ``rows`` read back for downstream use."""
        self._merge_folders(table)
        return self._write(
            table, rows, lambda folder: [] if self._is_empty(folder) else [folder]
        )

    def update_buckets(self, table: str, rows: DataFrame, replaced: set[str]) -> None:
        """Append ``rows`` asynchronously, partitioned by ``bucket``, superseding the ``replaced`` directories."""
        self.draft.folders[table] = [
            folder
            for folder in self.draft.folders.get(table, [])
            if folder not in replaced
        ]

        def list_bucket_folders(folder: str) -> list[str]:
            return [
                f"{folder}/{child}"
                for child in self._files.children(folder)
                if child.startswith(f"{BUCKET}=")
            ]

        self._write(table, rows, list_bucket_folders, partitionBy=BUCKET)
        self.draft.schemas[table] = rows.drop(BUCKET).schema.jsonValue()

    def had(self, table: str) -> bool:
        """Return whether a table existed before this commit."""
        return table in self._base.folders

    def previous(
        self, table: str, default: DataFrame, folders: list[str] | None = None
    ) -> DataFrame:
        """Read a table, or only ``folders``, from the previous snapshot. Return ``default`` if it did not exist."""
        if not self.had(table):
            return default
        return self._read(
            table, self._base.folders[table] if folders is None else folders
        )

    def buckets(self, table: str) -> dict[int, list[str]]:
        """Map each bucket of a table to its directories in the previous snapshot, oldest first."""
        folders_by_bucket: dict[int, list[str]] = {}
        for folder in self._base.folders.get(table, []):
            folders_by_bucket.setdefault(int(folder.rpartition("=")[2]), []).append(
                folder
            )
        return folders_by_bucket

    def worth_merging(self, folders: list[str]) -> list[str]:
        """Select the directories to compact.

        Start at the first one that is no larger than all newer ones combined, so old rows are rarely rewritten.
        If there is none, select the newer half.
        """
        sizes = [self._files.size(folder) for folder in folders]
        return folders[
            next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(folders) // 2,
            ) :
        ]

    def alongside(self, func: Callable[[], _Result]) -> Future[_Result]:
        """Run ``func`` in a thread so its Spark jobs run concurrently. The caller must retrieve the result."""
        return self._writers.submit(inheritable_thread_target(self._output.spark)(func))

    def wait(self) -> None:
        """Block until all tables are written, and raise the first failure."""
        for future in self._writes:
            future.result()

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        return self._output.read(
            table, Manifest(folders={table: folders}, schemas=self._base.schemas)
        )

    def _write(
        self,
        table: str,
        rows: DataFrame,
        list_folders: Callable[[str], list[str]],
        **write_options: Any,
    ) -> Future[DataFrame]:
        """Write ``rows`` to a new directory, then add the paths ``list_folders`` returns for it to the manifest."""
        folder = f"{table}/{self.draft.version:010d}-{uuid.uuid4().hex[:8]}"
        table_folders = self.draft.folders.setdefault(table, [])
        self.draft.schemas[table] = rows.schema.jsonValue()
        spark = self._output.spark
        path = f"{self._output.path}/{folder}"

        def write() -> DataFrame:
            rows.write.save(path, "parquet", **write_options)
            table_folders.extend(list_folders(folder))
            return spark.read.schema(rows.schema).parquet(path)

        self._writes.append(self.alongside(write))
        return self._writes[-1]

    def _is_empty(self, folder: str) -> bool:
        """Return whether a directory has no rows. Spark writes an empty DataFrame as one schema-only file."""
        if sum(name.startswith("part-") for name in self._files.children(folder)) > 1:
            return False
        return (
            self._output.spark.read.schema(StructType())
            .parquet(f"{self._output.path}/{folder}")
            .isEmpty()
        )

    def _merge_folders(self, table: str) -> None:
        folders = self._base.folders.get(table, [])
        if len(folders) < MAX_FOLDERS or self.draft.folders[table] != folders:
            return
        folders_to_compact = self.worth_merging(folders)
        self.draft.folders[table] = folders[: -len(folders_to_compact)]
        self._write(
            table, self._read(table, folders_to_compact), lambda folder: [folder]
        )


def _manifest_name(version: int) -> str:
    return f"_commits/{version:010d}.json"


def publish(rows: DataFrame, output_dir: str | None, table: str) -> DataFrame:
    """Overwrite one table in an output directory and return it read back from storage."""
    with OutputFolder(rows.sparkSession, output_dir).commit() as commit:
        write_future = commit.replace(table, rows)
    return write_future.result()


def read_output(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read a table published by a job."""
    return OutputFolder(spark, output_dir).read(table)
