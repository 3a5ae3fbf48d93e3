"""Reconcile the export service's responses with what was downloaded, delivered and loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from loadbay.functions.export_format import source_table
from loadbay.functions.times import seconds_between
from loadbay.operators.replies import (
    extract_first_link,
    get_latest_responses,
    extract_table_names,
)
from loadbay.plans.joins import lookup_join
from loadbay.sources.archives import map_members


def is_current_commit() -> Column:
    """Return whether a journal entry commits the current version of its file rather than an older one."""
    return (col("outcome") == "committed") & (col("logged_at") >= col("modified_at"))


def audit_downloads(responses: DataFrame, archives: DataFrame) -> DataFrame:
    """Classify each issued or downloaded link as ``ok``, ``broken``, ``missing`` or ``stray`` (not issued)."""
    issued_links = (
        get_latest_responses(responses.where(col("kind") == "links"), "links")
        .groupBy(extract_first_link(col("links.body")).alias("href"))
        .agg(F.min("run_id").alias("run_id"))
    )
    readable_archive = when(
        col("damage").isNull(), struct("downloaded_at", "archive_id")
    )
    downloads = (
        archives.select("archive_id", "href", "downloaded_at")
        .join(map_members(archives), "archive_id")
        .groupBy("href")
        .agg(
            count("*").alias("download_count"),
            F.max(readable_archive)["archive_id"].alias("archive_id"),
        )
    )
    state = (
        when(col("run_id").isNull(), "stray")
        .when(col("download_count") == 0, "missing")
        .when(col("archive_id").isNull(), "broken")
        .otherwise("ok")
    )
    return (
        issued_links.join(downloads, "href", "full")
        .where(col("href").isNotNull())
        .fillna(0, ["download_count"])
        .withColumn("state", state)
    )


def reconcile_deliveries(responses: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each table in each run as ``delivered``, ``missing`` or ``unrequested``."""
    catalogs = get_latest_responses(
        responses.where(col("kind") == "catalog"), "catalog"
    )
    requested = catalogs.select(
        "run_id",
        explode(extract_table_names(col("catalog"))).alias("table_name"),
        lit(True).alias("requested"),
    ).where(col("table_name").isNotNull())
    delivered = files.select("run_id", source_table(col("path")), lit(False))
    file_count = count_if(~col("requested"))
    state = (
        when(file_count == 0, "missing")
        .when(bool_or("requested"), "delivered")
        .otherwise("unrequested")
    )
    return (
        requested.union(delivered)
        .groupBy("run_id", "table_name")
        .agg(state.alias("state"), file_count.alias("file_count"))
    )


def compute_run_durations(
    responses: DataFrame, files: DataFrame, journal: DataFrame
) -> DataFrame:
    """Compute each run's duration from first response to last commit; null unless all its files are committed."""
    commits = journal.where(col("outcome") == "committed")
    commit_times = (
        lookup_join(
            commits,
            files.select("file_id", "modified_at"),
            ["file_id"],
            spread_by=["entry_id"],
        )
        .where(is_current_commit())
        .groupBy("file_id")
        .agg(F.min("logged_at").alias("committed_at"))
    )
    file_count = count("*")
    committed_count = count("committed_at")
    load_stats = (
        files.join(commit_times, "file_id", "left")
        .groupBy("run_id")
        .agg(
            file_count.alias("file_count"),
            committed_count.alias("committed_count"),
            when(file_count == committed_count, F.max("committed_at")).alias(
                "finished_at"
            ),
        )
    )
    elapsed_seconds = seconds_between(col("started_at"), col("finished_at")).cast(
        "double"
    )
    return (
        responses.groupBy("run_id")
        .agg(F.min("received_at").alias("started_at"))
        .join(load_stats, "run_id", "left")
        .fillna(0, ["file_count", "committed_count"])
        .withColumn("elapsed_seconds", elapsed_seconds)
    )
