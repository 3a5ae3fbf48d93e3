"""The extract step and reports on the export service's stored API responses."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs import runs
from loadbay.operators import reconcile, replies
from loadbay.plans.staging import new_staging_path
from loadbay.sinks.tables import ParquetTable
from loadbay.sources.tables import read_table


def extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every run and write the download list for the runs that are ready."""
    downloads_table = ParquetTable(spark, new_staging_path(spark, "downloads"))
    return runs.extract(read_table(spark, data_dir, "api_responses"), downloads_table)


def catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of all successful catalog responses, deduplicating responses by ID."""
    catalogs_df = replies.filter_successful_catalogs(
        read_table(spark, data_dir, "api_responses")
    )
    items_df = replies.explode_catalog_items(
        catalogs_df.dropDuplicates(["response_id"])
    )
    return items_df.select("response_id", "item_no", "run_id", "table_name")


def catalog_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every table name listed in a catalog, ranked by first appearance."""
    return replies.summarize_catalog_tables(
        read_table(spark, data_dir, "api_responses")
    )


def catalog_vs_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's requested tables with the files delivered to its directory."""
    return reconcile.reconcile_deliveries(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "export_files"),
    )


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's duration and whether its load finished."""
    table_names = ("api_responses", "export_files", "load_log")
    return reconcile.compute_run_durations(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
