"""Schemas and readers for landing tables, which store incoming data as Parquet, one table per dataset.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession

from loadbay import storage

ATTRIBUTE_COLUMNS = (
    "model string, attrgroup string, partnumber string, qty int, label string, "
    "unitprice decimal(38,18), active boolean, validfrom date, replacedby string, "
    "weight double, updatedat timestamp_ntz, rulestring string"
)

# Lookup columns of the attribute table; together they form the composite key of a part's row.
LOOKUP_COLUMNS = ("model", "attrgroup", "partnumber")

SCHEMAS = {
    "export_files": "file_id bigint, run_id bigint, path string, modified_at timestamp_ntz",
    "export_lines": "file_id bigint, line_no bigint, line string",
    "nightly_files": "file_id bigint, path string, modified_at timestamp_ntz",
    "nightly_lines": "file_id bigint, line_no bigint, line string",
    "export_archives": "archive_id bigint, href string, downloaded_at timestamp_ntz, content binary",
    "api_responses": (
        "response_id bigint, run_id bigint, kind string, status_code int, task_status string, "
        "received_at timestamp_ntz, body string"
    ),
    "load_log": "entry_id bigint, file_id bigint, outcome string, logged_at timestamp_ntz",
    "bucket_objects": "object_key string, modified_at timestamp_ntz, content string",
    "convert_requests": (
        "request_id bigint, object_key string, column_name string, filetype string, "
        "requested_at timestamp_ntz"
    ),
    "feed_lines": "line_no bigint, line string",
    "attr_stage": ATTRIBUTE_COLUMNS,
    "attr_lookups": (
        "lookup_id bigint, model string, attrgroup string, partnumber string, asked_at timestamp_ntz"
    ),
    "quote_lists": (
        "list_id bigint, title string, units int, unit_price double, prices array<double>, "
        "tags array<string>, extra_tags array<string>, grid array<array<int>>, "
        "choices array<struct<name:string,setting:string>>, mixed string, "
        "pos smallint, lo smallint, hi smallint, wanted string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{storage.literal_path(data_dir)}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a stream that processes each file once."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(f"{storage.literal_path(data_dir)}/{{{name}.parquet}}")
