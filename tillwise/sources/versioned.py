"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place deletes the old data before the new data is complete, and
the job cannot read from the directory it is overwriting. Instead, each write goes to a new
directory, and a small commit file lists the directories that make up the table::

    <root>/data/write-<id>/[<column>=<value>/]part-*.parquet
    <root>/_commits/00000007.json

Each ``write-<id>`` directory is a standard Parquet dataset. An interrupted job commits nothing,
and readers continue to see the previous version. Only :meth:`VersionedTable.expire` deletes data.
Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.scratch import hadoop_path
from tillwise.sources.partitioned import (
    HIVE_DEFAULT_PARTITION,
    filter_partition_dirs,
    read_partition_dirs,
    list_subdirs,
    write_dataset,
)

_WRITE_PREFIX = "write-"

# Identifies the directories written by this process, which are the only ones it may delete.
_OWN_WRITE_PREFIX = f"{_WRITE_PREFIX}{uuid.uuid4().hex}-"

# Pre-commit hook that validates newly written rows and raises to abort the commit.
WriteValidator = Callable[[DataFrame], None]


class VerificationFailed(RuntimeError):
    """Raised when the data read back from storage differs from the data written."""


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``notes`` is job progress metadata, committed with the data."""

    number: int
    schema: dict[str, Any]
    folders: list[str]
    notes: dict[str, Any]


_EMPTY_VERSION = Version(number=0, schema={}, folders=[], notes={})


class VersionedTable:
    """A versioned Parquet table under ``root``, optionally partitioned by ``partition_by``.

    Partition paths cannot distinguish empty strings from nulls, so both are read back as null.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by
        self._data = f"{self.root}/data"
        self._latest: Version | None = None

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if the table has no commits."""
        cached_number = number = self._latest.number if self._latest else 0
        # Versions are contiguous, so search exponentially: double on a hit, halve on a miss.
        step = 1
        while step:
            if self._exists(self._commit_file(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        if number > cached_number:
            self._latest = self.version(number)
        return self._latest

    def version(self, number: int) -> Version:
        """Load a version from its commit file. Version numbers start at 1."""
        fs, path = hadoop_path(self.spark, self._commit_file(number))
        stream = fs.open(path)
        try:
            return Version(**json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value from the latest version. Values persist until overwritten."""
        version = self.latest()
        return version.notes.get(key, default) if version else default

    def read(
        self, partitions: Collection[Any] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a version (default: latest). ``partitions`` prunes directories before file listing."""
        version = version or self._required()
        return self._scan(
            filter_partition_dirs(version.folders, partitions), version.schema
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given directories, which may belong to the latest or an earlier version."""
        return self._scan(folders, self._required().schema)

    def read_newest(self, count: int) -> DataFrame:
        """Read the ``count`` most recently appended directories."""
        return self.read_folders(self._required().folders[-count:])

    def locations(self) -> list[str]:
        """Return the full paths of the latest version's data directories."""
        return [f"{self._data}/{folder}" for folder in self._required().folders]

    def plain_path(self) -> str:
        """Return a path any Parquet reader can load. The table must consist of a single write."""
        write_ids = set(map(_parse_write_id, self._required().folders))
        if len(write_ids) != 1 or set(self._folders_in(*write_ids)) != set(
            self._required().folders
        ):
            raise ValueError(
                f"{self.root} was changed piecemeal; replace it to get a single path"
            )
        return f"{self._data}/{write_ids.pop()}"

    def unused_folders(self) -> list[str]:
        """Return unreferenced directories left by earlier versions and uncommitted writes."""
        active_dirs = set(self._required().folders)
        active_write_ids = set(map(_parse_write_id, active_dirs))
        return [
            f"{self._data}/{folder}"
            for write_id in list_subdirs(self.spark, self._data, _WRITE_PREFIX)
            for folder in (
                self._folders_in(write_id)
                if write_id in active_write_ids
                else [write_id]
            )
            if folder not in active_dirs
        ]

    def expire(self) -> list[str]:
        """Delete unreferenced directories written by this process; return those from other runs.

        Only call this when no reader still needs an earlier version.
        """
        unused_dirs = self.unused_folders()
        own_prefix = f"{self._data}/{_OWN_WRITE_PREFIX}"
        for folder in unused_dirs:
            if folder.startswith(own_prefix):
                fs, path = hadoop_path(self.spark, folder)
                fs.delete(path, True)
        return [folder for folder in unused_dirs if not folder.startswith(own_prefix)]

    def replace(
        self, rows: DataFrame, check: WriteValidator | None = None, **notes: Any
    ) -> None:
        """Overwrite the entire table with ``rows``."""
        base = self.latest() or _EMPTY_VERSION
        new_dirs = self._write(rows)
        if not new_dirs:
            # An empty partitioned write produces no files, but readers need one to infer the schema.
            new_dirs = [
                f"{_new_write_id()}/{self.partition_by}={HIVE_DEFAULT_PARTITION}"
            ]
            rows.drop(self.partition_by).limit(0).write.parquet(
                f"{self._data}/{new_dirs[0]}"
            )
        if check:
            check(self._scan(new_dirs, rows.schema.jsonValue()))
        self._commit(base, rows.schema, new_dirs, notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` to the table."""
        base = self.latest() or _EMPTY_VERSION
        self._commit(base, rows.schema, base.folders + self._write(rows), notes)

    def rewrite_newest(
        self, count: int, transform: Callable[[DataFrame], DataFrame], **notes: Any
    ) -> None:
        """Compact the last ``count`` appended directories into one, applying ``transform``."""
        base = self._required()
        rows = transform(self.read_newest(count))
        self._commit(
            base, rows.schema, base.folders[:-count] + self._write(rows), notes
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Any],
        check: WriteValidator | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite only the given partitions with ``rows``, dropping any that end up empty."""
        base = self.latest() or _EMPTY_VERSION
        new_dirs = self._write(rows) if partitions else []
        if unexpected_dirs := set(new_dirs) - set(
            filter_partition_dirs(new_dirs, partitions)
        ):
            raise ValueError(
                f"Rows lie outside the partitions being replaced: {sorted(unexpected_dirs)}"
            )
        if check:
            check(self._scan(new_dirs, rows.schema.jsonValue()))
        unchanged_dirs = sorted(
            set(base.folders) - set(filter_partition_dirs(base.folders, partitions))
        )
        self._commit(base, rows.schema, unchanged_dirs + new_dirs, notes)

    def _write(self, rows: DataFrame) -> list[str]:
        write_id = _new_write_id()
        write_dataset(rows, f"{self._data}/{write_id}", self.partition_by)
        return self._folders_in(write_id) if self.partition_by else [write_id]

    def _commit(
        self,
        base: Version,
        schema: StructType,
        folders: list[str],
        notes: dict[str, Any],
    ) -> None:
        """Commit the version after ``base``, raising if another writer has already committed it."""
        version = Version(
            base.number + 1, schema.jsonValue(), folders, base.notes | notes
        )
        fs, temp_path = hadoop_path(
            self.spark, f"{self.root}/_commits/draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(version)).encode())
        finally:
            stream.close()
        _, commit_path = hadoop_path(self.spark, self._commit_file(version.number))
        if fs.exists(commit_path) or not fs.rename(temp_path, commit_path):
            raise RuntimeError(
                f"Another writer committed version {version.number} of {self.root}"
            )
        self._latest = version

    def _scan(self, folders: Sequence[str], schema_json: dict[str, Any]) -> DataFrame:
        """Read directories, using one scan per partitioned write as Spark allows one ``basePath``."""
        schema = StructType.fromJson(schema_json)
        if not any("/" in folder for folder in folders):
            return read_partition_dirs(self.spark, self._data, folders, schema)
        scans = [
            read_partition_dirs(
                self.spark,
                f"{self._data}/{write_id}",
                [f.partition("/")[2] for f in write_dirs],
                schema,
            )
            for write_id, write_dirs in groupby(sorted(folders), _parse_write_id)
        ]
        return reduce(DataFrame.union, scans)

    def _required(self) -> Version:
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No table has been committed under {self.root}")
        return version

    def _folders_in(self, write_id: str) -> list[str]:
        names = list_subdirs(self.spark, f"{self._data}/{write_id}", prefix="")
        partition_dirs = [f"{write_id}/{name}" for name in names if "=" in name]
        return partition_dirs if partition_dirs or self.partition_by else [write_id]

    def _exists(self, location: str) -> bool:
        fs, path = hadoop_path(self.spark, location)
        return fs.exists(path)

    def _commit_file(self, number: int) -> str:
        return f"{self.root}/_commits/{number:08d}.json"


def _new_write_id() -> str:
    return _OWN_WRITE_PREFIX + uuid.uuid4().hex[:16]


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]
