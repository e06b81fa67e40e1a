"""Collect task metrics for a block of code from Spark's in-memory status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple


class TaskMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    rows_written: int


def _iter_task_metrics(status_store, stage_id: int) -> Iterator[TaskMetrics]:
    tasks = status_store.taskList(stage_id, 0, 10_000)
    for index in range(tasks.size()):
        if (metrics_option := tasks.apply(index).taskMetrics()).isDefined():
            metrics = metrics_option.get()
            yield TaskMetrics(
                metrics.inputMetrics().recordsRead()
                + metrics.shuffleReadMetrics().recordsRead(),
                metrics.shuffleWriteMetrics().recordsWritten(),
                metrics.outputMetrics().recordsWritten(),
            )


@contextmanager
def recorded_tasks(spark) -> Iterator[list[TaskMetrics]]:
    """Yield a list that is populated with the block's task metrics when the block exits."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    tasks = []
    sc.addJobTag(tag)
    try:
        yield tasks
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks.extend(_iter_task_metrics(scala_sc.statusStore(), stage_id))
