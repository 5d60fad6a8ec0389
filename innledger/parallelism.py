"""Parallelism helpers for cases where size-based partitioning and sequential jobs leave cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that precedes expensive work and should not be coalesced by AQE."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if it has fewer partitions than cores.

    Spark splits a scan by its compressed size, so a file of a few megabytes goes to a single task.
    Call this before any shuffle or join, because checking the partition count would execute them.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores)
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
