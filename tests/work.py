"""Collect Spark input and shuffle metrics for a code block from the driver's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from floorwise.session import temporary_setting
from tests.plans import counted_jobs


@dataclass
class WorkMetrics:
    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Measure the block with auto-broadcast off, so only hinted joins broadcast, as on large tables."""
    metrics, sc = WorkMetrics(), spark.sparkContext
    with (
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        counted_jobs(spark) as job_ids,
    ):
        yield metrics
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session Spark evicts skipped stages immediately; they processed no rows.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    attempts = list(
        map(sc._jsc.sc().statusStore().lastStageAttempt, retained_stage_ids)
    )
    metrics.read_rows = sum(attempt.inputRecords() for attempt in attempts)
    metrics.shuffled_rows = sum(attempt.shuffleWriteRecords() for attempt in attempts)
    metrics.shuffled_bytes = sum(attempt.shuffleWriteBytes() for attempt in attempts)
