"""The end-to-end extract command, from service responses to tables that are ready for lookups."""

import logging
import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from loadbay.functions.export_format import BACKSLASH, source_table
from loadbay.jobs import archives, load, runs
from loadbay.operators import rows
from loadbay.operators.headers import is_valid_header
from loadbay.plans.evaluation import run_concurrently, estimate_task_count
from loadbay.plans.joins import lookup_join, salted_join
from loadbay.plans.staging import Staged, checkpoint, stage
from loadbay.sinks.table_set import TableSet
from loadbay.sinks.tables import ParquetTable, Table
from loadbay.sources.exports import Exports

log = logging.getLogger(__name__)


def extract_into_target(
    responses: DataFrame,
    exports: Exports,
    target: Table,
    work_root: str,
    characters: str = BACKSLASH,
) -> load.LoadReport:
    """Rebuild ``target`` from the latest valid export of each source table, considering only ready runs.

    Writes the ``downloads``, ``not_ready``, ``left_out`` (skipped files and their reasons) and ``rejected``
    tables under ``work_root``. If no file qualifies, raises an error and leaves the existing table unchanged.
    """
    start_time = time.monotonic()
    spark = exports.spark
    run_status_df, headers_df = run_concurrently(
        spark,
        lambda: runs.extract(responses, ParquetTable(spark, f"{work_root}/downloads")),
        lambda: checkpoint(
            exports.headers().withColumn("source_table", source_table(col("path")))
        ),
    )
    ready_runs_df = run_status_df.where("verdict = 'ready'").select(
        "run_id", lit(True).alias("is_ready")
    )
    run_files_df = lookup_join(
        headers_df, ready_runs_df, ["run_id"], "left", ["file_id"]
    )
    latest_files_df = (
        run_files_df.where(col("is_ready") & is_valid_header())
        .groupBy("source_table")
        .agg(
            F.max(struct("modified_at", "path", "file_id"))["file_id"].alias("file_id")
        )
        .select("file_id", lit(True).alias("is_newest"))
    )
    skip_reason = (
        when(isnull("is_ready"), "run_not_ready")
        .when(~is_valid_header(), "bad_header")
        .when(isnull("is_newest"), "superseded")
    )
    files_df = checkpoint(
        run_files_df.join(latest_files_df, "file_id", "left").withColumn(
            "reason", skip_reason
        )
    )
    skipped_df = files_df.dropna(subset="reason").select(
        "file_id", "run_id", "path", "reason", "problem"
    )
    quarantine = ParquetTable(spark, f"{work_root}/rejected")
    report, *_ = run_concurrently(
        spark,
        lambda: load.rebuild_from(
            exports,
            files_df.where("reason IS NULL"),
            target,
            quarantine,
            characters=characters,
        ),
        lambda: ParquetTable(spark, f"{work_root}/left_out").replace(skipped_df),
        lambda: ParquetTable(spark, f"{work_root}/not_ready").replace(
            run_status_df.where("verdict <> 'ready'").select("run_id", "verdict")
        ),
    )
    return replace(report, elapsed_seconds=round(time.monotonic() - start_time, 3))


def extract_archives(
    responses: DataFrame,
    downloads: DataFrame,
    root: str,
    lookup_columns: Sequence[str],
    characters: str = BACKSLASH,
) -> DataFrame:
    """Load each ready run into the table ``run_<run_id>`` from the latest readable archive for its link.

    ``downloads`` contains archives with their ``href`` and ``downloaded_at``. Each table's schema comes
    from the widest valid header among its archive's members, and ``characters`` are removed from the
    lines. A rerun overwrites the table of every ready run, even if there is nothing to load.

    In addition to the table set, writes ``downloads``, ``unreadable``, ``rejected`` and ``not_loaded``
    (ready runs with no archive or header) under ``root``. Returns the new catalog entries, whose
    ``origin`` is the archive_id.
    """
    spark = responses.sparkSession
    ready_runs_df = runs.extract(
        responses, ParquetTable(spark, f"{root}/downloads")
    ).where("verdict = 'ready'")
    matched_downloads_df = lookup_join(
        downloads,
        ready_runs_df.select("href").distinct(),
        ["href"],
        spread_by=["archive_id"],
    )
    chunks = archives.unzip(matched_downloads_df).rows
    targets = _build_archive_targets(ready_runs_df, downloads, chunks)

    run_targets_df = targets.rows.dropna(subset="archive_id").select(
        "archive_id",
        "run_id",
        "table",
        "table_lines",
        coalesce("names", array()).alias("target_names"),
        coalesce("spark_types", array()).alias("target_types"),
    )
    # Many runs can reference the same archive, so salt by run to avoid skew.
    member_chunks_df = chunks.dropna(subset="text").drop("names", "spark_types")
    run_chunks_df = salted_join(
        run_targets_df,
        member_chunks_df,
        ["archive_id"],
        spread_by=["run_id"],
        tasks=estimate_task_count(spark, targets.count),
    )
    lines_df = archives.get_member_body_lines(
        run_chunks_df, *run_targets_df.drop("archive_id").columns
    )
    validated_df = rows.validate_against_row_target(lines_df, characters=characters)
    accepted_df, rejected_df = rows.split_accepted_rejected(
        validated_df,
        rows.table_set_columns("member_name"),
        ["run_id", *archives.MEMBER_KEY],
    )
    skip_reason = (
        when(isnull("archive_id"), "no_readable_archive")
        .otherwise("no_sound_header")
        .alias("reason")
    )
    written_df, not_loaded_count, *_ = run_concurrently(
        spark,
        lambda: TableSet(spark, root, lookup_columns).write_rows(
            targets.rows, accepted_df
        ),
        lambda: ParquetTable(spark, f"{root}/not_loaded").replace(
            targets.rows.where("names IS NULL").select(
                "run_id", "href", "archive_id", skip_reason
            )
        ),
        lambda: ParquetTable(spark, f"{root}/rejected").replace(rejected_df),
        lambda: archives.report_unreadable(
            chunks, ParquetTable(spark, f"{root}/unreadable")
        ),
    )
    if not_loaded_count:
        log.warning(
            "%d ready runs have nothing to load; see %s/not_loaded",
            not_loaded_count,
            root,
        )
    return written_df


def _build_archive_targets(
    ready_runs_df: DataFrame, downloads: DataFrame, chunks: DataFrame
) -> Staged:
    """Return one row per ready run with its latest readable archive, if any, and its target table metadata."""
    widest_header = F.max(
        when(is_valid_header(), struct("width", "names", "member_name", "spark_types"))
    )
    readable_df = (
        chunks.groupBy("archive_id")
        .agg(
            count("damage").alias("damage"),
            widest_header.alias("header"),
            F.sum("lines").alias("table_lines"),
        )
        .where("damage = 0")
        .join(downloads.select("archive_id", "href", "downloaded_at"), "archive_id")
    )
    archive = struct("archive_id", "table_lines", "header.names", "header.spark_types")
    latest_df = readable_df.groupBy("href").agg(
        max_by(archive, struct("downloaded_at", "archive_id")).alias("archive")
    )
    links_df = ready_runs_df.select("run_id", "href")
    targets_df = lookup_join(
        links_df, latest_df.select("href", "archive.*"), ["href"], "left", ["run_id"]
    )
    metadata_columns = {
        "table": runs.run_table_name(),
        "format": lit("parquet"),
        "origin": col("archive_id").cast("string"),
    }
    return stage(targets_df.fillna(0, ["table_lines"]).withColumns(metadata_columns))
