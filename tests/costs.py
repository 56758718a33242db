"""Shuffle, output and memory metrics for the Spark jobs triggered by an action."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    shuffled_rows: int
    shuffled_bytes: int
    written_bytes: int
    writers_memory: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> StageMetrics:
    """Run `action` and sum its stage metrics, excluding stages from concurrent tests."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty(120_000)
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    assert stages
    return StageMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
        sum(stage.outputBytes() for stage in stages),
        sum(stage.peakExecutionMemory() for stage in stages if stage.outputRecords()),
    )
