"""Readers for the converter's landing bucket: ``object_key``, ``modified_at``, ``size_bytes``, ``content``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from loadbay.functions.object_keys import validate_object
from loadbay.plans.staging import checkpoint
from loadbay.sources.listing import list_files
from loadbay.sources.tables import read_table


def with_size(objects_df: DataFrame) -> DataFrame:
    """Add ``size_bytes`` to captured objects, matching what a bucket listing would report."""
    return objects_df.withColumn("size_bytes", octet_length("content").cast("bigint"))


def bucket_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_size(read_table(spark, data_dir, "bucket_objects"))


def requested_files(
    spark: SparkSession, directory: str, requests_df: DataFrame
) -> DataFrame:
    """List and validate the requested objects in a bucket or directory without reading their content.

    Returns ``path``, ``size_bytes`` and the validation result as ``verdict``.
    """
    requested_paths_df = requests_df.select(col("object_key").alias("path")).distinct()
    listing_df = list_files(spark, directory).join(
        requested_paths_df, "path", "left_semi"
    )
    return checkpoint(
        listing_df.withColumn(
            "verdict", validate_object(col("path"), col("size_bytes"))
        )
    )
