"""Queries that run each streaming job over all available input and read back its output."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.plans.staging import new_staging_path
from loadbay.sources.tables import ATTRIBUTE_COLUMNS, read_table, stream_table
from loadbay.streaming.archives import ArchiveStream
from loadbay.streaming.exports import ExportStream
from loadbay.streaming.objects import ObjectStream
from loadbay.streaming.replies import HourlyResponseCounts, LatestTaskStatuses
from loadbay.streaming.stalled_loads import StalledLoadMonitor


def stream_load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load export lines into the attribute table as they arrive."""
    files_df = read_table(spark, data_dir, "export_files")
    job = ExportStream(
        spark, new_staging_path(spark, "stream"), files_df, ATTRIBUTE_COLUMNS
    )
    job.start(stream_table(spark, data_dir, "export_lines")).awaitTermination()
    return job.read()


def stream_convert_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each object as it arrives and convert it to Parquet."""
    job = ObjectStream(spark, new_staging_path(spark, "stream"))
    job.start(stream_table(spark, data_dir, "bucket_objects")).awaitTermination()
    return job.read()


def stream_load_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archive into its own table as it is downloaded."""
    job = ArchiveStream(spark, new_staging_path(spark, "stream"))
    job.start(stream_table(spark, data_dir, "export_archives")).awaitTermination()
    return job.read().drop("damage")


def stream_task_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest status of each run's export task."""
    job = LatestTaskStatuses(spark, new_staging_path(spark, "stream"))
    job.start(stream_table(spark, data_dir, "api_responses")).awaitTermination()
    return job.read()


def stream_api_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API responses and failures by hour and kind."""
    job = HourlyResponseCounts(spark, new_staging_path(spark, "stream"))
    job.start(stream_table(spark, data_dir, "api_responses")).awaitTermination()
    return job.read()


def stream_stalled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each file load that doesn't commit or fail within ten minutes."""
    job = StalledLoadMonitor(spark, new_staging_path(spark, "stream"))
    job.start(stream_table(spark, data_dir, "load_log")).awaitTermination()
    return job.read()
