"""Backfill a streaming job's tables by replaying archived rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from isotach.loading.backlog import BATCH_DIR_GLOB, write_batches
from isotach.streaming.job import StreamJob
from isotach.workspace import Folder


def replay(
    job: StreamJob, archive_df: DataFrame, order_by: str, num_batches: int = 3
) -> DataFrame:
    """Replay ``archive_df`` through a job, oldest first, and return the job's result.

    Rows are split by the date of ``order_by`` into batches of roughly equal size. Each batch is
    moved into the job's input directory as a unit, and the job resumes from its checkpoint as it
    would on a daily schedule. Calling this again resumes an interrupted replay, then processes
    any rows added to the archive since.
    """
    replay_dir = Folder(job.warehouse.spark, job.path("replay"))
    replay_dir.make("inbox")
    if replay_dir.glob("inbox/*"):
        job.drain(replay_dir / "inbox")
    _deliver_pending_batches(job, replay_dir)
    if replay_dir.glob("inbox/*"):
        reader = job.warehouse.spark.read.schema(archive_df.schema).option(
            "recursiveFileLookup", True
        )
        archive_df = archive_df.exceptAll(reader.parquet(replay_dir / "inbox"))

    run_id = len(replay_dir.glob("*-*"))
    write_batches(archive_df, order_by, num_batches, replay_dir / f"cutting-{run_id}")
    replay_dir.move(f"cutting-{run_id}", f"waiting-{run_id}")
    _deliver_pending_batches(job, replay_dir)
    return job.result()


def _deliver_pending_batches(job: StreamJob, replay_dir: Folder) -> None:
    for batch_dir in replay_dir.glob(f"waiting-*/{BATCH_DIR_GLOB}"):
        replay_dir.move(batch_dir, f"inbox/{len(replay_dir.glob('inbox/*'))}")
        job.drain(replay_dir / "inbox")
