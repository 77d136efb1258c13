"""Data sources for the monthly load: the publisher's raw files or previously decoded slices."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from isotach.loading.staging import stage_month_files, stage_slices
from isotach.model import Box, FileMonth
from isotach.sinks.warehouse import Warehouse
from isotach.sources import listing
from isotach.workspace import Folder


class Publisher(Protocol):
    """A source of complete monthly data for the eight variables."""

    def require_published(self, month: FileMonth) -> None:
        """Raise ``MonthUnavailableError`` if the month's marker is missing. No data is read."""

    def stage(self, warehouse: Warehouse, month: FileMonth, box: Box, tag: str) -> None:
        """Overwrite the staging table with the month's cells in a single write tagged ``tag``."""


class FileStore:
    """The publisher's store, or a mirror of it. Files are read in place, with no download."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = Folder(spark, root)

    def require_published(self, month: FileMonth) -> None:
        if not self._root.holds(listing.marker_key(month)):
            raise listing.MonthUnavailableError(month)

    def stage(self, warehouse: Warehouse, month: FileMonth, box: Box, tag: str) -> None:
        # A variable with no file is staged empty, so the quality gates fail and report it by name.
        stage_month_files(warehouse, self.folder(month), box, tag)

    def folder(self, month: FileMonth) -> str:
        """Return the path of the month's data folder."""
        return self._root / listing.data_folder(month)


@dataclass(frozen=True)
class SliceArchive:
    """A listing of the store's ``objects``, and a table of the ``slices`` decoded from them."""

    objects: DataFrame
    slices: DataFrame

    def require_published(self, month: FileMonth) -> None:
        listing.require_published(self.objects, month)

    def stage(self, warehouse: Warehouse, month: FileMonth, box: Box, tag: str) -> None:
        stage_slices(warehouse, self.slices, month, box=box, tag=tag)
