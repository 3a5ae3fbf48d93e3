"""CSV conversion jobs and reports on the source bucket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.functions.values import conform_to_schema
from loadbay.jobs import convert_bucket
from loadbay.jobs.convert_file import CsvFile, convert_records
from loadbay.operators import bucket_reports, csv_records, table_checks
from loadbay.plans.evaluation import use_all_cores
from loadbay.plans.staging import new_staging_path
from loadbay.sinks.tables import ParquetTable
from loadbay.sources.bucket import bucket_from_table
from loadbay.sources.tables import read_table

FEED_SCHEMA = (
    "order_id bigint, ordered_at timestamp_ntz, ship_date date, model string, partnumber string, "
    "qty int, unit_price double, express boolean, depot int, serial decimal(21,0), "
    "`ship.note` string, spare string"
)


def convert_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each requested object, and report each request's verdict and output."""
    requests = read_table(spark, data_dir, "convert_requests")
    objects = bucket_from_table(spark, data_dir)
    report = convert_bucket.convert_requests(
        requests, objects, new_staging_path(spark, "converted")
    )
    return report.select(
        "request_id", "verdict", "out_name", "out_format", "column_count", "row_count"
    )


def convert_output_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests into one empty output directory, and report which request owns each output."""
    requests = read_table(spark, data_dir, "convert_requests")
    objects = bucket_from_table(spark, data_dir)
    return convert_bucket.replay_requests(
        requests, objects, new_staging_path(spark, "replayed")
    )


def convert_feed_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the order feed to Parquet with inferred types, and read it back."""
    return _convert_feed(spark, data_dir, "parquet")


def convert_feed_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the order feed as normalized CSV, and read it back."""
    return _convert_feed(spark, data_dir, "csv")


def convert_feed_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert only the feed's shipping note to Parquet, as a string even if it looks numeric, and read it back."""
    return _convert_feed(spark, data_dir, "parquet", {"ship.note": "string"}).select(
        "ship_note"
    )


def feed_unknown_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find part numbers in the order feed that are missing from the attribute table."""
    column_types = {"partnumber": "string", "qty": "int", "ordered_at": "timestamp_ntz"}
    orders = read_feed(spark, data_dir).typed(column_types)
    return table_checks.unknown_parts(orders, read_table(spark, data_dir, "attr_stage"))


def bucket_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object with its size, verdict and output name."""
    return bucket_reports.build_manifest(bucket_from_table(spark, data_dir))


def bucket_folder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file count and total bytes under every folder."""
    return bucket_reports.compute_folder_totals(bucket_from_table(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type and null count of each column in every valid object."""
    inferred_columns = csv_records.infer_object_columns(
        use_all_cores(bucket_from_table(spark, data_dir))
    )
    return inferred_columns.drop("spark_type")


def conversion_value_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric columns whose conversion would drop leading zeros or map distinct strings to one value."""
    return csv_records.find_lossy_columns(
        use_all_cores(bucket_from_table(spark, data_dir))
    )


def csv_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header and first three records of every valid object."""
    return csv_records.preview_records(bucket_from_table(spark, data_dir))


def csv_ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that a conversion would pad or truncate."""
    return csv_records.find_ragged_records(bucket_from_table(spark, data_dir))


def csv_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records of all objects to one table as maps keyed by column name, and read it back."""
    combined_table = ParquetTable(spark, new_staging_path(spark, "combined"))
    combined_table.replace(
        csv_records.records_to_maps(use_all_cores(bucket_from_table(spark, data_dir)))
    )
    return combined_table.read()


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads whose header differs from that of the previous upload in the same folder."""
    return bucket_reports.detect_header_drift(bucket_from_table(spark, data_dir))


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that are byte-for-byte duplicates of an earlier upload."""
    return bucket_reports.find_duplicate_uploads(bucket_from_table(spark, data_dir))


def read_feed(spark: SparkSession, data_dir: str) -> CsvFile:
    return CsvFile.from_lines(
        read_table(spark, data_dir, "feed_lines"), f"{data_dir}/feed_lines.parquet"
    )


def _convert_feed(
    spark: SparkSession,
    data_dir: str,
    output_format: str,
    column_types: dict[str, str] | None = None,
) -> DataFrame:
    conversion = convert_records(
        read_feed(spark, data_dir),
        new_staging_path(spark, "feed"),
        output_format,
        types=column_types,
    )
    output_df = conform_to_schema(
        conversion.read(spark), StructType.fromDDL(FEED_SCHEMA)
    )
    return output_df.withColumnRenamed("ship.note", "ship_note")
