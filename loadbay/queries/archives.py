"""Jobs and reports for loading, extracting and auditing downloaded ZIP archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from loadbay.functions.values import conform_to_schema
from loadbay.jobs import archives, extract
from loadbay.operators import reconcile
from loadbay.plans.staging import new_staging_path
from loadbay.sinks.table_set import TableSet
from loadbay.sinks.tables import ParquetTable
from loadbay.sources.tables import ATTRIBUTE_COLUMNS, LOOKUP_COLUMNS, read_table

# Archived exports contain the attribute table's columns up to replacedby.
_ARCHIVE_COLUMN_COUNT = 9

# Characters that the extract command removes from archived lines.
UNWANTED_CHARACTERS = "$%^*\\"


def load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild one table from the members of all archives, and read it back."""
    output_dir = new_staging_path(spark, "archives")
    target_table = ParquetTable(spark, f"{output_dir}/table")
    archives.load_archives(
        read_table(spark, data_dir, "export_archives"), target_table, output_dir
    )
    return conform_to_schema(
        target_table.read(),
        StructType.fromDDL(ATTRIBUTE_COLUMNS)[:_ARCHIVE_COLUMN_COUNT],
    )


def extract_archives_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the linked archive of each ready run into its own table, and read all the tables back."""
    output_dir = new_staging_path(spark, "extracted")
    responses, downloads = (
        read_table(spark, data_dir, name)
        for name in ("api_responses", "export_archives")
    )
    written_tables = extract.extract_archives(
        responses, downloads, output_dir, LOOKUP_COLUMNS, UNWANTED_CHARACTERS
    )
    column_names = [*LOOKUP_COLUMNS, "label"]
    run_id = substring_index("table", "_", -1).cast("bigint").alias("run_id")
    loaded_df = TableSet(spark, output_dir).read_text_columns(
        written_tables, column_names
    )
    return loaded_df.select(
        run_id, col("origin").cast("bigint").alias("archive_id"), *column_names
    )


def zip_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of every member of the readable archives."""
    unreadable_table = ParquetTable(spark, new_staging_path(spark, "unreadable"))
    return archives.scan_lines(
        read_table(spark, data_dir, "export_archives"), unreadable_table
    )


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the integrity, members and sizes of every archive."""
    return archives.summarize_archives(read_table(spark, data_dir, "export_archives"))


def archive_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack each archive into its own directory, rejecting member names that allow path traversal."""
    output_dir = new_staging_path(spark, "unpacked")
    error_tables = (
        ParquetTable(spark, f"{output_dir}/{name}")
        for name in ("unreadable", "refused")
    )
    return archives.unpack(
        read_table(spark, data_dir, "export_archives"),
        f"{output_dir}/files",
        *error_tables,
    ).drop("reason")


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the download links returned by the API with the archives on disk."""
    responses = read_table(spark, data_dir, "api_responses")
    return reconcile.audit_downloads(
        responses, read_table(spark, data_dir, "export_archives")
    )
