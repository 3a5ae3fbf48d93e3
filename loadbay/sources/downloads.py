"""Read a download folder of ZIP files using the index in which the service client records each file's origin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadbay import storage
from loadbay.sources.listing import list_files

# ``path`` is relative to the download folder.
INDEX_COLUMNS = (
    "archive_id bigint, path string, href string, downloaded_at timestamp_ntz"
)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines index with one line per download. A malformed line raises an error."""
    return spark.read.json(storage.literal_path(path), INDEX_COLUMNS, mode="FAILFAST")


def resolve_downloads(directory: str, index: DataFrame) -> DataFrame:
    """Resolve index entries to archives that can be opened in place; ``directory`` is null for missing files.

    Only files in the folder's listing are ever opened, which prevents path traversal through the index.
    """
    uri = storage.qualify(index.sparkSession, directory)
    existing_files = list_files(index.sparkSession, uri).select(
        "path", lit(uri).alias("directory")
    )
    return (
        index.select("archive_id", "path", "href", "downloaded_at")
        .distinct()
        .join(existing_files, "path", "left")
    )
