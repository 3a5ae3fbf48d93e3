"""Jobs that load each extract run into its own table, named ``run_<run_id>``.

A run's table takes its schema from the widest valid header among its files. All runs are loaded
in the same Spark jobs, into a :class:`~loadbay.sinks.table_set.TableSet`.
"""

import logging
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from loadbay.operators import rows
from loadbay.operators.headers import is_valid_header, widest_header
from loadbay.operators.replies import classify_runs
from loadbay.plans.evaluation import run_concurrently
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import Staged, checkpoint, stage
from loadbay.sinks.table_set import TableSet
from loadbay.sinks.tables import ParquetTable, Table
from loadbay.sources.exports import Exports

log = logging.getLogger(__name__)

_VALIDATION_COLUMNS = (
    *rows.FILE_CONTEXT_COLUMNS,
    "run_id",
    "table_lines",
    "target_names",
    "target_types",
)


def run_table_name() -> Column:
    return concat(lit("run_"), "run_id")


def extract(replies: DataFrame, download_list: Table) -> DataFrame:
    """Classify each run by its replies, and write the task and link of ready runs to ``download_list``."""
    runs = checkpoint(classify_runs(replies))
    ready_count = download_list.replace(
        runs.where("verdict = 'ready'").select("run_id", "task_id", "href")
    )
    log.info("%d runs are ready to download", ready_count)
    return runs


def extract_and_load(replies: DataFrame, exports: Exports, root: str) -> DataFrame:
    """Run :func:`extract`, then overwrite the table of every ready run with the lines of its files.

    Other runs are skipped, even if their folders contain files. A ready run with no valid header
    gets a table with no columns, so a rerun leaves no stale rows. The ``downloads`` and ``rejected``
    tables are also written under ``root``. Returns each run's columns and line counts.
    """
    start_time = time.monotonic()
    spark = exports.spark
    runs, headers = run_concurrently(
        spark,
        lambda: extract(replies, ParquetTable(spark, f"{root}/downloads")),
        lambda: stage(exports.headers_with_sizes()),
    )
    runs = runs.select("run_id", (col("verdict") == "ready").alias("ready"))
    targets = _build_run_targets(headers, runs.where("ready").select("run_id"))
    validated = rows.validate_against_row_target(
        exports.body(_join_targets(headers, targets))
    )
    accepted, rejected = rows.split_accepted_rejected(
        validated,
        rows.table_set_columns("file_id", run_table_name()),
        ["run_id", "file_id"],
    )
    quarantine = ParquetTable(spark, f"{root}/rejected")
    written, _ = run_concurrently(
        spark,
        lambda: TableSet(spark, root).write_rows(targets.rows, accepted),
        lambda: quarantine.replace(rows.with_paths(rejected, headers)),
    )
    log.info("extracted and loaded in %.1f s", time.monotonic() - start_time)
    load_summary = written.selectExpr(
        "table", "names AS column_names", "row_count AS rows_loaded"
    )
    rejected_counts = (
        quarantine.read().groupBy("run_id").agg(count("*").alias("rows_rejected"))
    )
    return (
        runs.withColumn("table", run_table_name())
        .join(load_summary, "table", "left")
        .join(rejected_counts, "run_id", "left")
        .drop("table")
        .fillna(0, ["rows_loaded", "rows_rejected"])
    )


def commit_files(exports: Exports, root: str) -> DataFrame:
    """Load in strict mode: commit each run's files whole, in path order, up to the first invalid one.

    All files are validated up front and in parallel, so no row of a failed or unreached file is
    ever written. The ``stopped`` table records the file and line at which each run stopped.
    Returns each file's state, its loaded row count and, if it failed, its first invalid line.
    """
    spark = exports.spark
    headers = stage(exports.headers_with_sizes())
    targets = _build_run_targets(headers)
    files = stage(_join_targets(headers, targets, "path"))
    validated = rows.validate_against_row_target(
        exports.body(files.where(is_valid_header()).select(*_VALIDATION_COLUMNS))
    )
    is_invalid = ~is_valid_header() | isnotnull("bad_line_no")
    outcomes = checkpoint(
        files.rows.join(rows.summarize_file_outcomes(validated), "file_id", "left")
    )
    first_failures = stage(
        outcomes.where(is_invalid)
        .groupBy("run_id")
        .agg(F.min(struct("path", "file_id", "problem", "bad_line_no")).alias("stop"))
        .select("run_id", "stop.*")
    )
    state = (
        when(col("path") == col("stop_path"), "failed")
        .when(col("path") > col("stop_path"), "not_reached")
        .otherwise("committed")
    )
    with_stop_path = lookup_join(
        outcomes,
        first_failures.select("run_id", stop_path="path"),
        ["run_id"],
        "left",
        ["file_id"],
    )
    file_states = stage(with_stop_path.withColumn("state", state))
    committed = file_states.where("state = 'committed'").select(
        "file_id", "run_id", "table_lines"
    )
    accepted = rows.with_fields(exports.body(committed)).select(
        rows.table_set_columns("file_id", run_table_name())
    )
    run_concurrently(
        spark,
        lambda: TableSet(spark, root).write_rows(targets.rows, accepted),
        lambda: ParquetTable(spark, f"{root}/stopped").replace(first_failures.rows),
    )
    if first_failures.count:
        log.warning(
            "%d runs stopped at a bad file; see %s/stopped", first_failures.count, root
        )
    return file_states.rows.select(
        "file_id",
        "run_id",
        "state",
        coalesce(when(col("state") == "committed", col("body_lines")), lit(0)).alias(
            "rows_loaded"
        ),
        when(col("state") == "failed", col("bad_line_no")).alias("bad_line_no"),
    )


def _build_run_targets(headers: Staged, runs: DataFrame | None = None) -> Staged:
    """Build the target table metadata for each run that has files, or for each of ``runs`` if given."""
    targets = (
        headers.rows.groupBy("run_id")
        .agg(widest_header().alias("header"), F.sum("body_lines").alias("table_lines"))
        .select("run_id", "table_lines", "header.names", "header.spark_types")
    )
    if runs is not None:
        targets = targets.join(runs, "run_id", "right").fillna(0, ["table_lines"])
    metadata_columns = {
        "table": run_table_name(),
        "format": lit("parquet"),
        "origin": col("run_id").cast("string"),
    }
    return stage(targets.withColumns(metadata_columns))


def _join_targets(headers: Staged, targets: Staged, *extra_columns: str) -> DataFrame:
    run_schemas = targets.select(
        "run_id", "table_lines", target_names="names", target_types="spark_types"
    )
    return lookup_join(
        headers.rows, run_schemas, ["run_id"], spread_by=["file_id"]
    ).select(*_VALIDATION_COLUMNS, *extra_columns)
