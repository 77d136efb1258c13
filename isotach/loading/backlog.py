"""Split a backlog of deliveries into batches by date, for jobs that ingest them oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.operators.periods import split_into_balanced_spans
from isotach.session import SMALL_FILES_CONF
from isotach.workspace import (
    Folder,
    create_parquet_writer,
    create_scratch_folder,
    session_settings,
)

BATCH_DIR_GLOB = "first_day=*"

_MIN_ROWS_PER_FILE = 20_000


def split_into_batches(
    backlog: DataFrame, order_by: str, max_batches: int
) -> list[DataFrame]:
    """Run :func:`write_batches` in a scratch directory and return the batches, oldest first."""
    spark = backlog.sparkSession
    batches_dir = Folder(spark, f"{create_scratch_folder(spark, 'backlog')}/batches")
    write_batches(backlog, order_by, max_batches, batches_dir.path)
    reader = spark.read.schema(backlog.schema)
    return [
        reader.parquet(batches_dir / batch)
        for batch in batches_dir.glob(BATCH_DIR_GLOB)
    ]


def write_batches(
    backlog: DataFrame, order_by: str, max_batches: int, path: str
) -> None:
    """Write up to ``max_batches`` batches of roughly equal size to a new ``path``, in one pass.

    Rows with the same ``order_by`` date stay in one batch. Each batch is a partition directory
    whose name sorts by date, with enough files for all cores to read it in parallel.
    """
    spans = split_into_balanced_spans(backlog, order_by, max_batches)
    first_day_exprs = [
        F.when(span.holds(order_by), span.first.isoformat()) for span in spans
    ]
    parallelism = backlog.sparkSession.sparkContext.defaultParallelism
    rows_per_file = max(
        [_MIN_ROWS_PER_FILE, *(span.row_count // parallelism + 1 for span in spans)]
    )
    writer = create_parquet_writer(
        backlog.withColumn("first_day", F.coalesce(*first_day_exprs, F.lit("none")))
    )
    with session_settings(backlog.sparkSession, SMALL_FILES_CONF):
        writer.partitionBy("first_day").option("maxRecordsPerFile", rows_per_file).save(
            path
        )
