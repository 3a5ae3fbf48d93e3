"""Helpers for controlling expression evaluation, parallelism and the execution of actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import array, count, explode

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

_FILES_PER_TASK = 100


def evaluate_once(df: DataFrame, column_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``expr`` only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would
    re-split a line for each of its fields. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(column_name, explode(array(expr)))


def use_all_cores(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan that is too small for Spark to split across all cores.

    Large inputs are returned unchanged, so only small ones incur a shuffle before expensive parsing.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        scan_df.repartition(num_cores)
        if estimated_bytes < num_cores * _MIN_SPLIT_BYTES
        else scan_df
    )


def estimate_task_count(spark: SparkSession, num_files: int | None = None) -> int:
    """Estimate the task count for per-file work whose cost isn't reflected in the size of its input rows.

    Uses one task per batch of files, capped at the session's shuffle partition count, or that
    count itself if ``num_files`` is None. Always returns at least one task per core.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = (
        shuffle_partitions
        if num_files is None
        else min(shuffle_partitions, num_files // _FILES_PER_TASK)
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def write_counted(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Call ``write_fn`` with the writer of ``df`` and return the row count observed in the same pass."""
    observation = Observation()
    write_fn(df.observe(observation, count("*").alias("rows")).write)
    return observation.get["rows"]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results, or raise the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
