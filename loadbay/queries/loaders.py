"""Queries for each load mode of the directory loader. Jobs that modify a table operate on a copy."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadbay.functions.values import select_matching_columns, conform_to_schema
from loadbay.jobs import clean_text, extract, load, merge, publish, runs
from loadbay.jobs.table_versions import VersionedTables
from loadbay.operators import table_checks
from loadbay.plans.staging import new_staging_path
from loadbay.sinks.database import DatabaseTable, embedded_database
from loadbay.sinks.table_set import TableSet
from loadbay.sinks.tables import ParquetTable
from loadbay.sources.exports import Exports
from loadbay.sources.tables import ATTRIBUTE_COLUMNS, LOOKUP_COLUMNS, read_table

# Spark session config key for the JDBC URL used by load_exports_to_database.
DATABASE_URL_SETTING = "spark.loadbay.database.url"

VERSION_RETENTION = timedelta(days=7)

# Roll back a rebuild whose row count falls below this percentage of the previous version's.
MIN_RETAINED_PERCENT = 90


def load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the attribute table from all export files and read it back."""
    target, quarantine = _create_target_and_quarantine(spark)
    load.rebuild_table(Exports.from_tables(spark, data_dir), target, quarantine)
    return conform_to_schema(target.read(), StructType.fromDDL(ATTRIBUTE_COLUMNS))


def load_exports_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the attribute table, matching columns by name instead of position, and read it back."""
    target, quarantine = _create_target_and_quarantine(spark)
    schema = StructType.fromDDL(ATTRIBUTE_COLUMNS)
    load.rebuild_table_by_name(
        Exports.from_tables(spark, data_dir), schema, target, quarantine
    )
    return target.read()


def load_exports_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the indexed database table ``attr_stage`` and return its totals per ``attrgroup``.

    If ``spark.loadbay.database.url`` is not set, a new embedded database is used, which only
    works in local mode.
    """
    root = new_staging_path(spark, "database")
    url = spark.conf.get(DATABASE_URL_SETTING, None) or embedded_database(
        spark, f"{root}/derby"
    )
    target = DatabaseTable(spark, url, "attr_stage", LOOKUP_COLUMNS)
    load.rebuild_table(
        Exports.from_tables(spark, data_dir),
        target,
        ParquetTable(spark, f"{root}/rejected"),
    )
    return table_checks.label_totals(
        conform_to_schema(target.read(), StructType.fromDDL(ATTRIBUTE_COLUMNS))
    )


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines a rebuild would reject, with their rejection reasons, and read them back."""
    _, quarantine = _create_target_and_quarantine(spark)
    quarantine.replace(load.rejected_lines(Exports.from_tables(spark, data_dir)))
    return quarantine.read().drop("path")


def append_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all export files to the attribute table and return before and after row counts per model."""
    target, quarantine = _create_target_and_quarantine(spark)
    before_df = read_table(spark, data_dir, "attr_stage")
    target.replace(before_df)
    load.append_to_table(Exports.from_tables(spark, data_dir), target, quarantine)
    return table_checks.growth(before_df, target.read(), "model")


def upsert_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all export files into the attribute table by key and read it back."""
    target, quarantine = _create_target_and_quarantine(spark)
    target.replace(read_table(spark, data_dir, "attr_stage"))
    return merge.merge_exports(
        Exports.from_tables(spark, data_dir), target, LOOKUP_COLUMNS, quarantine
    )


def extract_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's API responses and load each ready run into its own table."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return runs.extract_and_load(
        responses_df,
        Exports.from_tables(spark, data_dir),
        new_staging_path(spark, "runs"),
    )


def extract_into_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the attribute table from the latest exports of the ready runs and read it back."""
    root = new_staging_path(spark, "extract")
    target = ParquetTable(spark, f"{root}/table", LOOKUP_COLUMNS)
    responses_df = read_table(spark, data_dir, "api_responses")
    extract.extract_into_target(
        responses_df, Exports.from_tables(spark, data_dir), target, root
    )
    return select_matching_columns(target.read(), StructType.fromDDL(ATTRIBUTE_COLUMNS))


def load_exports_file_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run with one commit per file, stopping the run at its first invalid file."""
    return runs.commit_files(
        Exports.from_tables(spark, data_dir), new_staging_path(spark, "runs")
    )


def publish_last_good_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each source table from its latest export with no invalid lines."""
    tables = TableSet(spark, new_staging_path(spark, "published"))
    return publish.publish_latest_valid(Exports.from_tables(spark, data_dir), tables)


def keep_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load nightly exports as source table versions with 7-day retention and count stored rows per version."""
    tables = VersionedTables(spark, new_staging_path(spark, "versions"))
    tables.load(Exports.from_nightly_tables(spark, data_dir), VERSION_RETENTION)
    counts_df = tables.row_counts()
    return counts_df.select(
        "source_table",
        "version_no",
        "file_id",
        "valid_from",
        "valid_to",
        "state",
        "row_count",
    )


def undo_shrunken_rebuilds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back source tables whose latest export lost too many rows and return each table's current row count."""
    tables = VersionedTables(spark, new_staging_path(spark, "versions"))
    tables.load(Exports.from_nightly_tables(spark, data_dir), VERSION_RETENTION)
    tables.restore_all(tables.shrunken(MIN_RETAINED_PERCENT))
    current_df = tables.row_counts().where("state = 'current'")
    is_restored = col("restore_no") > 0
    return current_df.select(
        "source_table",
        "version_no",
        "file_id",
        is_restored.alias("restored"),
        "row_count",
    )


def cleaned_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned text copy of each export file and read the copies back."""
    root = new_staging_path(spark, "cleaned")
    clean_text.save_cleaned_text(Exports.from_tables(spark, data_dir), root)
    return clean_text.read_cleaned_text(spark, root)


def _create_target_and_quarantine(
    spark: SparkSession,
) -> tuple[ParquetTable, ParquetTable]:
    """Create a target table optimized for lookups and a quarantine table for its rejected lines."""
    root = new_staging_path(spark, "load")
    return ParquetTable(spark, f"{root}/table", LOOKUP_COLUMNS), ParquetTable(
        spark, f"{root}/rejected"
    )
