"""Measure a job's task parallelism on tables far smaller than a production partition."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from isotach import sizing


def count_parallel_stages(
    spark: SparkSession, job: Callable[[SparkSession], DataFrame]
) -> int:
    """Count stages with at least four tasks, in a session that defaults to one task per stage."""
    serial_session = spark.newSession()
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    for setting in (
        "shuffle.partitions",
        "leafNodeDefaultParallelism",
        "files.openCostInBytes",
    ):
        serial_session.conf.set(f"spark.sql.{setting}", 1)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with patch.object(sizing, "READ_BYTES", 64 * 2**10):
            job(serial_session).write.format("noop").mode("append").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo,
        {stage_id for job_info in job_infos for stage_id in job_info.stageIds},
    )
    return sum(stage.numCompletedTasks >= 4 for stage in stages if stage)
