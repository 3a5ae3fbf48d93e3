"""Read export service API responses that the client saved as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from loadbay import storage
from loadbay.sources.tables import SCHEMAS


def read_api_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line using the ``api_responses`` schema.

    A malformed ``body`` is kept as data, but a malformed line indicates a client failure and raises an error.
    """
    return spark.read.json(
        storage.literal_path(path), SCHEMAS["api_responses"], mode="FAILFAST"
    )
