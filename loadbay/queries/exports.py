"""Reports on export file headers, field profiles and change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.operators import field_profiles, headers, history
from loadbay.plans.staging import new_staging_path
from loadbay.sinks.tables import ParquetTable
from loadbay.sources.exports import Exports
from loadbay.sources.tables import read_table


def export_header_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's declared column names and types, header error (if any) and data line count."""
    headers_df = Exports.from_tables(spark, data_dir).headers_with_sizes()
    return headers_df.selectExpr(
        "file_id",
        "names AS column_names",
        "types AS column_types",
        "width",
        "problem",
        "body_lines",
    )


def column_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each distinct header as a DDL column list."""
    return headers.summarize_distinct_ddl(
        Exports.from_tables(spark, data_dir).headers()
    )


def run_target_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's widest valid header with its first valid header."""
    return headers.compare_run_schemas(Exports.from_tables(spark, data_dir).headers())


def width_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each file's header and the widest header."""
    staged = headers.stage_headers(Exports.from_tables(spark, data_dir).headers())
    widest = staged.metrics["widest"]
    return headers.detect_width_drift(
        staged.rows, headers.header_to_schema(widest) if widest else StructType()
    )


def declared_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns declared with conflicting types across files."""
    return headers.find_type_conflicts(Exports.from_tables(spark, data_dir).headers())


def export_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema changes between consecutive exports of each source table."""
    return history.detect_schema_changes(Exports.from_tables(spark, data_dir).headers())


def export_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's unchanged, added and removed lines relative to the previous export."""
    return history.diff_snapshots(Exports.from_tables(spark, data_dir))


def part_qty_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each part's quantity history as validity periods (SCD Type 2) and read it back."""
    history_table = ParquetTable(spark, new_staging_path(spark, "history"))
    history_table.replace(
        history.compute_quantity_periods(Exports.from_tables(spark, data_dir))
    )
    return history_table.read()


def replace_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose row counts would change if the attribute table were rebuilt from the latest exports."""
    attributes_df = read_table(spark, data_dir, "attr_stage")
    return history.compute_replace_impact(
        attributes_df, Exports.from_tables(spark, data_dir)
    )


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, invalid and distinct values per file and column."""
    return field_profiles.profile_columns(Exports.from_tables(spark, data_dir))


def backslash_rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields where the directory loader and the archive loader handle backslashes differently."""
    return field_profiles.compare_backslash_handling(
        Exports.from_tables(spark, data_dir)
    )
