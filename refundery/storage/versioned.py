"""Atomic writes on plain files, for clusters without a table format.

Spark writes each change to a new folder under `data/`. A small JSON manifest under `_commits/` then
lists the folders that make up the new version. Readers rely only on that manifest, so they never see
stale files from earlier versions or partial output from interrupted writes.
"""

import hashlib
import json
import logging
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from refundery.storage.files import Location, OwnFolder
from refundery.storage.table import LoadId, MissingTableError, TableExistsError

_PARTITION_COLUMN = "part"

_log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed, and the write can be retried."""


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the read and write options needed to round-trip data."""

    name: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.write_options)

    def read(
        self, spark: SparkSession, schema: StructType, paths: list[str]
    ) -> DataFrame:
        return (
            spark.read.format(self.name)
            .schema(schema)
            .options(**self.read_options)
            .load(paths)
        )


PARQUET = FileFormat()


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    # Maps each load name to its latest step and the version that step committed.
    loads: Mapping[str, Sequence[int]] = field(default_factory=dict)

    def covers(self, load: LoadId | None) -> bool:
        return (
            load is not None
            and load.name in self.loads
            and self.loads[load.name][0] >= load.step
        )


class VersionedTable:
    """A `Table` stored in a folder. Versions start at 1, and earlier versions remain readable."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = PARQUET
    ):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._commits = Location(spark, f"{path}/_commits")
        self._data = Location(spark, f"{path}/data")

    def version(self) -> int:
        """Return the current version, or 0 before the first commit.

        Versions are contiguous, so a binary search finds the latest without listing the whole commit log.
        """
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda version: not self._has_version(version),
        )

    def exists(self) -> bool:
        return self._has_version(1)

    def version_of(self, load: LoadId) -> int | None:
        """Return the version written by the load's latest step, or `None` if `load` is not committed."""
        head = self._head()
        return head.loads[load.name][1] if head.covers(load) else None

    def last_step(self, load_name: str) -> int | None:
        return self._head().loads.get(load_name, [None])[0]

    def folders(self) -> list[str]:
        """Return the current version's data folders, for tools that read the files directly."""
        return [self._resolve(folder) for folder in self._head().folders]

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the data file sizes for each folder of the current version."""
        return {
            folder: list(Location(self.spark, folder).data_files().values())
            for folder in self.folders()
        }

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """Return data folders that no retained version references. They can be deleted while no job is running."""
        return [
            self._resolve(folder)
            for folder in self._unused(self._data.names(), keep_versions)
        ]

    def remove_own_leftovers(self, keep_versions: int = 2) -> None:
        """Delete the `unused_folders` created by this run. Must not run concurrently with another write."""
        owned_folders = {
            folder.name: folder for folder in OwnFolder.made_in(self._data)
        }
        for folder in self._unused(list(owned_folders), keep_versions):
            name, _, partition = folder.partition("/")
            if partition:
                owned_folders[name].remove_entry(partition)
            else:
                owned_folders[name].remove()

    def read(self, version: int | None = None) -> DataFrame:
        """Read a committed version, by default the current one."""
        commit = self._commit_at(self.version() if version is None else version)
        return self._scan(commit, commit.folders)

    def read_parts(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        """Read the partitions written by `replace_parts` that match `partition_filter`, pruning all others."""
        head = self._commit_at(self.version())
        return self._scan(
            head,
            [
                folder
                for folder in head.folders
                if partition_filter(_parse_partition_value(folder))
            ],
        )

    def read_load(self, load: LoadId) -> DataFrame:
        """Read only the rows written by the load's latest step."""
        version = self.version_of(load)
        if version is None:
            raise MissingTableError(f"{self.path} has no commit of {load}")
        commit = self._commit_at(version)
        previous_folders = (
            set(self._commit_at(version - 1).folders) if version > 1 else set()
        )
        return self._scan(
            commit,
            [folder for folder in commit.folders if folder not in previous_folders],
        )

    def create(self, df: DataFrame, load: LoadId | None = None) -> None:
        head = self._head()
        if head.version and not head.covers(load):
            raise TableExistsError(self.path)
        self._write(head, df, kept=(), load=load)

    def create_from_files(self, path: str, schema: StructType) -> None:
        """Create the table from existing files, which are never copied or modified."""
        if self.exists():
            raise TableExistsError(self.path)
        self._publish(
            _Commit(1, schema.jsonValue(), [Location(self.spark, path).uri()])
        )

    def overwrite(self, df: DataFrame, load: LoadId | None = None) -> None:
        self._write(self._head(), df, kept=(), load=load)

    def append(self, df: DataFrame, load: LoadId | None = None) -> None:
        head = self._head()
        self._write(head, df, kept=head.folders, load=load)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with `transform` applied to its rows. Fails if another writer commits first."""
        head = self._commit_at(self.version())
        self._write(head, transform(self._scan(head, head.folders)), kept=())

    def replace_parts(
        self,
        df: DataFrame,
        part: Column,
        is_replaced: Callable[[str], bool],
        load: LoadId | None = None,
    ) -> None:
        """Write `df` partitioned by `part`, overwriting the partitions that match `is_replaced`.

        Files in other partitions are neither read nor rewritten.
        """
        head = self._head()
        if not all(map(_parse_partition_value, head.folders)):
            raise ValueError(f"{self.path} was not written in parts")
        self._write(
            head,
            df,
            [
                folder
                for folder in head.folders
                if not is_replaced(_parse_partition_value(folder))
            ],
            load,
            part,
        )

    def merge_folders(
        self, sizes_by_folder: Mapping[str, Sequence[int]], file_bytes: int
    ) -> None:
        """Compact the given `file_sizes` entries into files of about `file_bytes`, preserving rows and partitioning."""
        head = self._head()
        retained_folders = [
            folder
            for folder in head.folders
            if self._resolve(folder) not in sizes_by_folder
        ]
        folders_by_partition = defaultdict(list)
        for folder in sorted({*head.folders} - {*retained_folders}):
            folders_by_partition[_parse_partition_value(folder)].append(folder)

        def write_compacted(target: OwnFolder) -> list[str]:
            for partition, folders in folders_by_partition.items():
                num_files = math.ceil(
                    sum(
                        sum(sizes_by_folder[self._resolve(folder)])
                        for folder in folders
                    )
                    / file_bytes
                )
                destination = (
                    target / f"{_PARTITION_COLUMN}={partition}" if partition else target
                )
                self._format.writer(
                    self._scan(head, folders).coalesce(max(num_files, 1))
                ).save(destination.path)
            return [
                (
                    f"{target.name}/{_PARTITION_COLUMN}={partition}"
                    if partition
                    else target.name
                )
                for partition in folders_by_partition
            ]

        self._commit(
            replace(head, version=head.version + 1, folders=retained_folders),
            f"v{head.version + 1}-",
            write_compacted,
        )

    def write_files(
        self, df: DataFrame, folder: OwnFolder, part: Column | None = None
    ) -> list[str]:
        """Stage the data files for a write. They are invisible to readers until a commit references them."""
        if part is None:
            self._format.writer(df).save(folder.path)
            return [folder.name]
        # Rebalance to split skewed partitions and stop each task from writing a small file to every partition.
        self._format.writer(
            df.withColumn(_PARTITION_COLUMN, part).hint("rebalance", _PARTITION_COLUMN)
        ).partitionBy(_PARTITION_COLUMN).save(folder.path)
        return [
            f"{folder.name}/{name}" for name in folder.names(f"{_PARTITION_COLUMN}=*")
        ]

    def _write(
        self,
        head: _Commit,
        df: DataFrame,
        kept: Sequence[str],
        load: LoadId | None = None,
        part: Column | None = None,
    ) -> None:
        if head.covers(load):
            return
        if kept:
            table_schema = StructType.fromJson(head.schema).simpleString()
            incoming_schema = df.schema.simpleString()
            if table_schema != incoming_schema:
                raise ValueError(
                    f"{self.path} holds {table_schema} and cannot take {incoming_schema}"
                )
        version = head.version + 1
        loads = {**head.loads, load.name: (load.step, version)} if load else head.loads
        commit = _Commit(version, df.schema.jsonValue(), kept, loads)
        prefix = f"v{version}-"
        if load is not None and part is None:
            prefix = f"load-{hashlib.sha256(json.dumps([load, commit.schema]).encode()).hexdigest()[:24]}-"
            if staged_folder := self._finished_attempt(prefix):
                self._publish(replace(commit, folders=[*kept, staged_folder]))
                return
        self._commit(commit, prefix, lambda folder: self.write_files(df, folder, part))

    def _finished_attempt(self, prefix: str) -> str | None:
        """Return the folder of an earlier load attempt that wrote all its files but did not commit, if any."""
        for name in self._data.names(f"{prefix}*"):
            if (self._data / name / "_SUCCESS").exists():
                return name
            _log.warning(
                "%s was left half-written by another run; it is never read",
                self._resolve(name),
            )
        return None

    def _commit(
        self, commit: _Commit, prefix: str, write_data: Callable[[OwnFolder], list[str]]
    ) -> None:
        """Run `write_data`, then publish `commit` with the newly written folders added."""
        folder = OwnFolder(self._data, prefix)
        try:
            new_folders = write_data(folder)
        except BaseException:
            folder.remove()
            raise
        try:
            self._publish(replace(commit, folders=[*commit.folders, *new_folders]))
        except ConcurrentWriteError:
            # Keep the files if another attempt at the same load may commit them, and after any other publish error.
            if not prefix.startswith("load-"):
                folder.remove()
            raise

    def _unused(self, folder_names: Sequence[str], keep_versions: int) -> Iterator[str]:
        """Yield the folders in `folder_names`, or partitions within them, that no retained version references."""
        current_version = self.version()
        retained_versions = range(
            max(current_version - max(keep_versions, 1), 0) + 1, current_version + 1
        )
        referenced = {
            folder
            for version in retained_versions
            for folder in self._commit_at(version).folders
        }
        referenced_parents = {folder.partition("/")[0] for folder in referenced}
        for name in sorted({*folder_names} - referenced):
            if name in referenced_parents:
                yield from sorted(
                    {
                        f"{name}/{partition}"
                        for partition in (self._data / name).names(
                            f"{_PARTITION_COLUMN}=*"
                        )
                    }
                    - referenced
                )
            else:
                yield name

    def _publish(self, commit: _Commit) -> None:
        try:
            self._commits.create_file(
                _commit_file_name(commit.version), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} already has a version {commit.version}"
            ) from error

    def _head(self) -> _Commit:
        version = self.version()
        return self._commit_at(version) if version else _Commit()

    def _has_version(self, version: int) -> bool:
        return (self._commits / _commit_file_name(version)).exists()

    def _commit_at(self, version: int) -> _Commit:
        commit_file = self._commits / _commit_file_name(version)
        if not commit_file.exists():
            raise MissingTableError(
                f"{self.path} has no committed version {version or 'at all'}"
            )
        return _Commit(**json.loads(commit_file.read_text()))

    def _scan(self, commit: _Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        return self._format.read(
            self.spark, schema, [self._resolve(folder) for folder in folders]
        )

    def _resolve(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self._data.path}/{folder}"


def _parse_partition_value(folder: str) -> str:
    """Return a folder's partition value, or an empty string if it is unpartitioned."""
    return "" if ":/" in folder else folder.partition(f"/{_PARTITION_COLUMN}=")[2]


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
