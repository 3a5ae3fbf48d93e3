"""Lookups, data quality checks and graph queries on the loaded attribute table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import graphs, lookups, table_checks
from loadbay.operators.lookups import Page
from loadbay.plans.staging import new_staging_path
from loadbay.sinks.tables import ParquetTable
from loadbay.sources.tables import LOOKUP_COLUMNS, read_table

SAMPLE_PAGES = (Page(100), Page(100, offset=500), Page(1000, offset=50_000))


def keyed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the table optimized for key lookups, and run all saved lookups against it."""
    table = ParquetTable(spark, new_staging_path(spark, "lookups"), LOOKUP_COLUMNS)
    table.replace(read_table(spark, data_dir, "attr_stage"))
    lookup_requests = read_table(spark, data_dir, "attr_lookups")
    return lookups.aggregate_lookup_matches(
        table.read(), lookup_requests, LOOKUP_COLUMNS
    )


def page_rows(
    spark: SparkSession, data_dir: str, pages: Sequence[Page] = SAMPLE_PAGES
) -> DataFrame:
    """Return the requested pages of the table, ordered by key and quantity."""
    return lookups.fetch_pages(
        read_table(spark, data_dir, "attr_stage"), [*LOOKUP_COLUMNS, "qty"], pages
    )


def stage_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and the columns in which their rows differ."""
    return table_checks.repeated_keys(
        read_table(spark, data_dir, "attr_stage"), LOOKUP_COLUMNS
    )


def stage_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, nulls, empty strings and distinct values per column."""
    return table_checks.column_profile(read_table(spark, data_dir, "attr_stage"))


def model_part_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of models that share parts and so must be reloaded together."""
    return graphs.find_model_components(read_table(spark, data_dir, "attr_stage"))


def part_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each replaced part to its final successor, or flag that its chain contains a cycle."""
    return graphs.resolve_replacement_chains(read_table(spark, data_dir, "attr_stage"))
