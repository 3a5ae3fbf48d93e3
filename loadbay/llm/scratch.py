"""Materialize intermediate tables in shared storage so that a job can recover from executor loss."""

import math
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from loadbay import storage
from loadbay.plans.staging import new_staging_path

_LOW_FOOTPRINT_SETTINGS = {
    # Spark otherwise keeps the shuffle files of a finished write until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each Arrow batch are held outside the JVM heap, where executor memory is limited.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(6 << 20),
}


def store(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet and return a DataFrame that reads it back."""
    path = new_staging_path(rows.sparkSession, "corpus")
    with lean_settings(rows.sparkSession):
        rows.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        storage.literal_path(path)
    )


def store_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`store`, but also return the row count."""
    observation = Observation()
    stored_df = store(rows.observe(observation, count("*").alias("rows")))
    return stored_df, observation.get["rows"]


def store_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like :func:`store`, but bucket by ``key`` so that a later join on it doesn't shuffle these rows."""
    spark = rows.sparkSession
    path = new_staging_path(spark, "corpus")
    table_name = posixpath.basename(path).replace("-", "_")
    with lean_settings(spark):
        rows.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=path, compression="zstd"
        )
    stored_df = spark.table(table_name)
    # The table is external, so its files and the resolved plan outlive the catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    return stored_df


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of ``rows`` from plan statistics, ignoring those of unknown size."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    ]
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return sum(size for size in sizes if size < default_size)


def estimate_partition_count(rows: DataFrame, bytes_per_partition: int) -> int:
    """Return the partition count for ``bytes_per_partition`` of stored input, at least the shuffle partition count."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, math.ceil(estimate_size_bytes(rows) / bytes_per_partition)
    )


def hint_shuffle_hash_if_small(
    df: DataFrame, bytes_per_partition: int = 4 << 20
) -> DataFrame:
    """Hint a shuffle hash join instead of a sort-merge join if the stored ``df`` is small per shuffle partition."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.hint("shuffle_hash")
        if estimate_size_bytes(df) <= shuffle_partitions * bytes_per_partition
        else df
    )


@contextmanager
def lean_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce the disk and memory usage of writes without changing results."""
    original_settings = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_SETTINGS}
    try:
        for key, value in _LOW_FOOTPRINT_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
