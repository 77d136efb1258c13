"""Versioned Parquet tables with atomic writes.

Overwriting Parquet in place deletes the old files before the new ones exist, so an interrupted
job loses data and concurrent readers fail. Here Spark writes each batch to a new folder, which is
committed once the marker ``_commits/<n>`` exists. The latest marker lists all live folders, so
readers need only that one. Nothing is ever deleted: :meth:`VersionedTable.superseded` lists the
folders that a retention job may remove.
"""

from __future__ import annotations

import bisect
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isotach.sizing import get_max_rows_per_file
from isotach.workspace import Folder, create_parquet_writer

COMMITS_DIR = "_commits"
MAX_WRITE_HISTORY = 16

_APPEND = "append"
_REPLACE = "replace"
_REPLACE_PARTITIONS = "partitions"
_TAG_PATTERN = re.compile(r"[\w.-]*", re.ASCII)


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table while this write was being prepared."""


class _TableSnapshot(NamedTuple):
    """The live folders of each partition, and the tag and folder of each recent commit."""

    version: int
    live: dict[str, list[str]]
    recent: list[tuple[str, str]]


class VersionedTable:
    """A table with any number of readers, where only one of two concurrent writes succeeds.

    Writes return the written rows, read back from the files. An optional ``tag`` is the batch's
    idempotency key: if a recent commit has the same tag, the write is skipped and returns that
    commit's rows, so a retried batch is applied once. A write fails if ``based_on`` is given and
    is no longer the current version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._schema = parsed_schema and parsed_schema.toNullable()
        self._partition_by = tuple(partition_by)
        self._seen = _TableSnapshot(0, {}, [])
        self.path = self._folder.path

    @classmethod
    def for_reading(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table, inferring the schema and partitioning from its files."""
        return cls(spark, path, None)

    def version(self) -> int:
        """Return the number of commits."""
        return self._state().version

    def last_tag(self) -> str:
        """Return the latest commit's tag, or an empty string if there is no commit or no tag."""
        history = self._state().recent
        return history[-1][0] if history else ""

    def partition_values(self, key: str) -> list[str]:
        """Return the sorted distinct values of a partition column, as strings."""
        levels = (
            level.partition("=")
            for name in self._state().live
            for level in name.split("/")
        )
        return sorted({value for name, _, value in levels if name == key})

    def read(self, **filters: Iterable[object]) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned rows.

        Filters such as ``read(day=[...])`` prune partitions before any files are listed.
        """
        allowed = [
            {f"{key}={value}" for value in values} for key, values in filters.items()
        ]
        return self._scan(
            self._folders(lambda levels: all(names & levels for names in allowed))
        )

    def tagged(self, tag: str) -> DataFrame | None:
        """Return the rows of the recent commit with this ``tag``, or None if there is none."""
        folder = dict(self._state().recent).get(tag)
        return self._scan([folder]) if folder else None

    def append(
        self, rows: DataFrame, tag: str = "", based_on: int | None = None
    ) -> DataFrame:
        """Append ``rows`` to the table."""
        return self._write(rows, _APPEND, tag, based_on)

    def replace(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the whole table with ``rows``."""
        return self._write(rows, _REPLACE, tag)

    def replace_partitions(
        self,
        rows: DataFrame,
        tag: str = "",
        based_on: int | None = None,
        even_if_empty: Iterable[object] = (),
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        For a table with one partition column, ``even_if_empty`` lists partition values to clear
        even if ``rows`` has no data for them.
        """
        partitions_to_clear = [
            f"{self._partition_by[0]}={value}" for value in even_if_empty
        ]
        return self._write(
            rows, _REPLACE_PARTITIONS, tag, based_on, partitions_to_clear
        )

    def superseded(self) -> list[str]:
        """List folders the current snapshot does not reference, including aborted writes."""
        snapshot, stale, live = self._state(), [], defaultdict(set)
        for partition, folders in snapshot.live.items():
            for folder in folders:
                live[folder].add(partition)
        for folder in self._folder.glob("version=*"):
            if folder not in live and _parse_version_number(folder) <= snapshot.version:
                stale.append(folder)
            elif depth := min(live[folder], default="").count("="):
                paths = self._folder.glob(folder + "/*=*" * depth)
                stale += [
                    path for path in paths if path.partition("/")[2] not in live[folder]
                ]
        return [self._folder / folder for folder in stale]

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        tag: str,
        based_on: int | None = None,
        cleared: Sequence[str] = (),
    ) -> DataFrame:
        if not _TAG_PATTERN.fullmatch(tag):
            raise ValueError(
                f"tag {tag!r} may only hold letters, digits, '_', '.' and '-'"
            )
        snapshot = self._state()
        if tag and (folder := dict(snapshot.recent).get(tag)):
            return self._scan([folder])
        if based_on not in (None, snapshot.version):
            raise ConcurrentWriteError(
                f"{self.path} is no longer at version {based_on}"
            )

        folder = f"version={snapshot.version + 1}-{uuid.uuid4().hex[:8]}"
        writer = create_parquet_writer(rows.to(self._schema))
        writer.option("maxRecordsPerFile", get_max_rows_per_file(self._spark))
        writer.partitionBy(*self._partition_by).save(self._folder / folder)
        paths = self._folder.glob(folder + "/*=*" * len(self._partition_by))
        written = [path.partition("/")[2] for path in paths]

        replaced = {
            _APPEND: (),
            _REPLACE: snapshot.live,
            _REPLACE_PARTITIONS: {*written, *cleared},
        }[mode]
        live = {
            key: folders
            for key, folders in snapshot.live.items()
            if key not in replaced
        }
        live |= {partition: [*live.get(partition, ()), folder] for partition in written}
        commit = _TableSnapshot(
            snapshot.version + 1,
            live,
            [*snapshot.recent, (tag, folder)][-MAX_WRITE_HISTORY:],
        )
        if not self._folder.put_once(
            f"{COMMITS_DIR}/{commit.version}", json.dumps(commit._asdict())
        ):
            raise ConcurrentWriteError(
                f"{self.path} is no longer at version {snapshot.version}"
            )
        self._seen = commit
        return self._scan([folder])

    def _state(self) -> _TableSnapshot:
        """Return the latest snapshot.

        Commit markers are numbered consecutively, so an exponential search avoids a listing.
        """
        snapshot, bound = self._seen, 1

        def is_uncommitted(offset: int) -> bool:
            return not self._folder.holds(f"{COMMITS_DIR}/{snapshot.version + offset}")

        while not is_uncommitted(bound):
            bound *= 2
        if (
            new_commits := bisect.bisect(
                range(bound), False, bound // 2 + 1, key=is_uncommitted
            )
            - 1
        ):
            snapshot = _TableSnapshot(
                **json.loads(
                    self._folder.get(f"{COMMITS_DIR}/{snapshot.version + new_commits}")
                )
            )
        elif not snapshot.version and self._folder.holds("version=1"):
            raise ValueError(f"{self.path} has the layout of release 0.1; load it anew")
        self._seen = snapshot
        return snapshot

    def _folders(self, partition_filter: Callable[[set[str]], bool]) -> list[str]:
        return [
            f"{folder}/{partition}"
            for partition, folders in self._state().live.items()
            if partition_filter(set(partition.split("/")))
            for folder in folders
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if folders:
            paths = [self._folder / folder for folder in folders]
            df = self._spark.read.load(
                paths, "parquet", self._schema, basePath=self.path
            )
            return (
                df.selectExpr(*self._schema.names)
                if self._schema
                else df.drop("version")
            )
        if self._schema:
            return self._spark.range(0).drop("id").to(self._schema).limit(0)
        raise FileNotFoundError(f"no rows have been written to {self.path}")


def _parse_version_number(version_folder: str) -> int:
    return int(version_folder.removeprefix("version=").partition("-")[0])
