"""Helpers to inspect the plans that produce materialised tables, which downstream query plans do not include."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle records written by its Spark jobs."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    jobs = (
        sc.statusTracker().getJobInfo(job_id).get()
        for job_id in sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@contextmanager
def recorded_writes() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written as Parquet within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
