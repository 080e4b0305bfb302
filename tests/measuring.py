"""Collect Spark stage metrics in tests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    stages = []
    jvm_context.addJobTag(job_tag)
    try:
        yield stages
    finally:
        jvm_context.removeJobTag(job_tag)
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(job_tag),
    )
    attempts = map(
        jvm_context.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages += [stage for stage in attempts if stage.numCompleteTasks()]
