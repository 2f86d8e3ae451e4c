"""Helpers for collecting Spark input metrics."""

import uuid

from py4j.protocol import Py4JJavaError


def count_input_rows(spark, action):
    """Run ``action`` and return the number of rows its tasks read from files."""
    context = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    context.addJobTag(job_tag)
    try:
        action()
    finally:
        context.removeJobTag(job_tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        context.statusTracker().getJobIdsForTag(job_tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        _get_stage_input_rows(context.statusStore(), stage_id) for stage_id in stage_ids
    )


def _get_stage_input_rows(status_store, stage_id):
    """Return a stage's input row count, or 0 if it was evicted from the status store.

    Long-running sessions evict skipped stages first, and those read no input.
    """
    try:
        return status_store.lastStageAttempt(stage_id).inputRecords()
    except Py4JJavaError as error:
        if "No stage with id" not in str(error):
            raise
        return 0
