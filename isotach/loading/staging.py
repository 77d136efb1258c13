"""Load staging tables from grid slices, grid files or bulk-load text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.model import LOAD_BOX, VARIABLES, Box, FileMonth
from isotach.operators.grid import flatten, is_well_formed, filter_by_file_month
from isotach.operators.readings import is_variable
from isotach.quality.slice_audits import with_verdict
from isotach.session import SMALL_FILES_CONF
from isotach.sinks.warehouse import Warehouse
from isotach.sources import bulk_text
from isotach.sources.grid_files import GridFiles
from isotach.workspace import Folder, cached, session_settings, run_concurrently

MAX_REPORTED_FILES = 20


class StagingResult(NamedTuple):
    """The output of a staging job: staged cells and quarantined records."""

    cells: DataFrame
    refused: DataFrame


def stage_slices(
    warehouse: Warehouse,
    slices_df: DataFrame,
    month: FileMonth,
    *,
    box: Box = LOAD_BOX,
    variables: Sequence[str] = VARIABLES,
    tag: str = "",
) -> StagingResult:
    """Overwrite the staging partitions of ``variables`` with a file month's cells, without a shuffle.

    A variable with no slices in that month ends up empty. Malformed slices are quarantined.
    """
    month_df = filter_by_file_month(slices_df, month)
    cells_df = flatten(month_df.filter(is_variable(variables)), box)
    malformed_df = with_verdict(month_df.filter(is_variable() & ~is_well_formed()))
    with session_settings(warehouse.spark, SMALL_FILES_CONF):
        staged_df, quarantined_df = run_concurrently(
            warehouse.spark,
            lambda: warehouse.staging.replace_partitions(
                cells_df, tag, even_if_empty=variables
            ),
            lambda: warehouse.quarantine("slices", malformed_df, f"staging {month}"),
        )
    return StagingResult(staged_df, quarantined_df)


def stage_grid_files(
    warehouse: Warehouse, folder: str, box: Box = LOAD_BOX
) -> StagingResult:
    """Stage every NetCDF file under ``folder``, keeping each cell's source file ``path``."""

    def write_cells(cells_df: DataFrame) -> DataFrame:
        return warehouse.publish("staging/file_cells", cells_df, ["var_name"])

    return _stage_files(
        warehouse, GridFiles(warehouse.spark, [folder]), box, write_cells, folder
    )


def stage_month_files(
    warehouse: Warehouse, folder: str, box: Box = LOAD_BOX, tag: str = ""
) -> StagingResult:
    """Overwrite the staged cells of all variables with those from one month's NetCDF files.

    Each variable is read from ``<variable>.nc`` and its part files ``<variable>.*.nc``, at the top
    level of the folder. All other files are ignored.
    """
    root = Folder(warehouse.spark, folder)
    path_pattern = rf"^(?:[^/]*/){{{root.path.count('/') + 1}}}({'|'.join(VARIABLES)})(\.[^/]*)?\.nc\z"
    files = GridFiles(warehouse.spark, [folder] if root.holds("") else [], path_pattern)

    def write_cells(cells_df: DataFrame) -> DataFrame:
        return warehouse.staging.replace(cells_df, tag)

    variable_col = F.regexp_extract("path", path_pattern, 1)
    return _stage_files(warehouse, files, box, write_cells, folder, tag, variable_col)


def get_unreadable_file_errors(warehouse: Warehouse, tag: str) -> list[str]:
    """Return error messages for up to ``MAX_REPORTED_FILES`` files quarantined under ``tag``."""
    table = warehouse.table("quarantine/grid_files", "path string, problem string")
    quarantined_df = table.tagged(tag)
    rows = (
        []
        if quarantined_df is None
        else quarantined_df.orderBy("path").take(MAX_REPORTED_FILES)
    )
    return [f"{path} is unreadable: {error}" for path, error in rows]


def stage_bulk_text(warehouse: Warehouse, folder: str) -> StagingResult:
    """Stage the lines of the bulk-load files under ``folder``, reading each file once.

    Staged rows and quarantined lines both keep their ``path`` and ``line_no``.
    """
    lines_df = bulk_text.parse_lines(bulk_text.read_lines(warehouse.spark, folder))
    with session_settings(warehouse.spark, SMALL_FILES_CONF), cached(lines_df):
        numbered_df = bulk_text.with_line_numbers(lines_df)
        valid_df = numbered_df.filter("problem IS NULL").drop("line_text", "problem")
        invalid_df = numbered_df.filter("problem IS NOT NULL").drop(
            *bulk_text.FIELD_TYPES
        )
        staged_df, quarantined_df = run_concurrently(
            warehouse.spark,
            lambda: warehouse.publish("staging/text_cells", valid_df, ["var_name"]),
            lambda: warehouse.quarantine("lines", invalid_df, folder),
        )
    return StagingResult(staged_df, quarantined_df)


def _stage_files(
    warehouse: Warehouse,
    files: GridFiles,
    box: Box,
    write_cells: Callable[[DataFrame], DataFrame],
    source: str,
    tag: str = "",
    variable_col: Column | None = None,
) -> StagingResult:
    """Decode each file once, quarantining unreadable files before calling ``write_cells``."""
    with session_settings(warehouse.spark, SMALL_FILES_CONF), cached(
        files.slices(box)
    ) as slices_df:
        unreadable_df = slices_df.filter("problem IS NOT NULL").select(
            "path", "problem"
        )
        quarantined_df = warehouse.quarantine(
            "grid_files", unreadable_df.union(files.empty()), source, tag
        )
        labelled_df = (
            slices_df
            if variable_col is None
            else slices_df.withColumn("var_name", variable_col)
        )
        return StagingResult(
            write_cells(flatten(labelled_df, box, keep=["path"])), quarantined_df
        )
