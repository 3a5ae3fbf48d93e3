"""Write-audit-publish job: an invalid export leaves its source table's last valid export in place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from loadbay.functions.export_format import source_table
from loadbay.operators import rows
from loadbay.operators.headers import is_valid_header
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import checkpoint, stage
from loadbay.sinks.table_set import TableSet
from loadbay.sources.exports import Exports


def publish_latest_valid(exports: Exports, tables: TableSet) -> DataFrame:
    """Publish each source table, under its own name, from its latest file with no invalid lines.

    Every file is fully validated against its own header before anything is written. Files that
    are already published are not rewritten. Returns, per source table, the published file, its
    row count, the number of files rejected since, and whether the table is current.
    """
    headers = stage(
        exports.headers().withColumn("source_table", source_table(col("path")))
    )
    file_schemas = headers.where(is_valid_header()).select(
        "file_id", "width", "problem", target_names="names", target_types="spark_types"
    )
    outcomes = rows.summarize_file_outcomes(
        rows.validate_against_row_target(exports.body(file_schemas))
    )
    files = checkpoint(
        headers.rows.join(outcomes, "file_id", "left")
        .fillna(0, ["body_lines"])
        .withColumn("is_good", is_valid_header() & isnull("bad_line_no"))
    )
    version = struct(
        "modified_at", "path", "file_id", "body_lines", "names", "spark_types"
    )
    latest_valid = stage(
        files.where("is_good")
        .groupBy("source_table")
        .agg(F.max(version).alias("file"))
        .select("source_table", "file.*")
    )
    _write_new_tables(exports, latest_valid.rows, tables)

    published = latest_valid.select(
        "source_table",
        published_file_id="file_id",
        row_count="body_lines",
        good_at="modified_at",
        good_path="path",
    )
    is_newer = isnull("good_at") | expr("(modified_at, path) > (good_at, good_path)")
    state = (
        when(isnull("published_file_id"), "never_loaded")
        .when(col("refused_since") == 0, "current")
        .otherwise("stale")
    )
    return (
        lookup_join(files, published, ["source_table"], "left", ["file_id"])
        .groupBy("source_table", "published_file_id", "row_count")
        .agg(count_if(is_newer).alias("refused_since"))
        .fillna(0, ["row_count"])
        .withColumn("state", state)
    )


def _write_new_tables(
    exports: Exports, latest_valid: DataFrame, tables: TableSet
) -> None:
    table_metadata = latest_valid.select(
        col("source_table").alias("table"),
        lit("parquet").alias("format"),
        concat_ws(" ", "modified_at", "path").alias("origin"),
        "names",
        "spark_types",
        "file_id",
        col("body_lines").alias("table_lines"),
    )
    new_tables = stage(
        table_metadata.join(tables.catalog(), ["table", "origin"], "left_anti")
    )
    if new_tables.count:
        lines = exports.body(new_tables.select("file_id", "table", "table_lines"))
        tables.write_rows(
            new_tables.rows,
            rows.with_fields(lines).select(rows.table_set_columns("file_id")),
        )
