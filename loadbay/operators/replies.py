"""Parse saved export service responses: table catalogs, export tasks and download links.

A run requests the catalog, submits a task for its tables, and fetches the task's links.
Calls are retried and responses may be saved twice, so the latest per run and kind is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    count_distinct,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from loadbay.functions.json_text import has_key, parse_object
from loadbay.plans.ordering import number_rows

# Body schemas for the three kinds of response.
CATALOG_BODY_SCHEMA = "items array<struct<table_name: string>>"
TASK_BODY_SCHEMA = "taskId string"
LINKS_BODY_SCHEMA = "items array<struct<links: array<struct<href: string>>>>"

ERROR_KEY = "Error"
SUCCESS_STATUS_RANGE = (200, 399)


def has_success_status(status_code: Column) -> Column:
    """Return whether a call succeeded; false rather than null if it got no response."""
    return coalesce(status_code.between(*SUCCESS_STATUS_RANGE), lit(False))


def extract_table_names(response: Column) -> Column:
    """Extract a catalog response's table names in order; null if the call failed or the body is malformed."""
    items = parse_object(response["body"], CATALOG_BODY_SCHEMA)["items"]
    return when(has_success_status(response["status_code"]), items["table_name"])


def task_id(body: Column) -> Column:
    """Extract the ID from a task response; null if the body is malformed, has no ID or reports an error."""
    return when(
        ~has_key(body, ERROR_KEY), parse_object(body, TASK_BODY_SCHEMA)["taskId"]
    )


def task_verdict(task_id_col: Column, task_status: Column) -> Column:
    """Classify a task as ``error``, ``no_status`` or ``ready`` from its :func:`task_id` and fetched status."""
    return (
        when(task_id_col.isNull(), "error")
        .when(task_status != "", "ready")
        .otherwise("no_status")
    )


def extract_first_link(body: Column) -> Column:
    """Extract the href from the first link of the first item in a links response."""
    first_item = get(parse_object(body, LINKS_BODY_SCHEMA)["items"], 0)
    return get(first_item["links"], 0)["href"]


def get_latest_responses(responses: DataFrame, *kinds: str) -> DataFrame:
    """Return each run's latest responses as one struct column per kind, so only those need parsing."""
    response = struct(
        "received_at", "response_id", "status_code", "task_status", "body"
    )
    latest_by_kind = (
        F.max(when(col("kind") == kind, response)).alias(kind) for kind in kinds
    )
    return responses.groupBy("run_id").agg(*latest_by_kind)


def classify_runs(responses: DataFrame) -> DataFrame:
    """Return each run's verdict, distinct tables to export, task ID and download link."""
    parsed = get_latest_responses(responses, "catalog", "task", "links").select(
        "run_id",
        coalesce(array_distinct(extract_table_names(col("catalog"))), array()).alias(
            "table_names"
        ),
        task_id(col("task.body")).alias("task_id"),
        col("task.task_status"),
        extract_first_link(col("links.body")).alias("href"),
    )
    task_outcome = task_verdict(col("task_id"), col("task_status"))
    verdict = (
        when(array_size("table_names") == 0, "no_tables")
        .when(task_outcome != "ready", task_outcome)
        .when(col("href").isNull(), "no_link")
        .otherwise("ready")
    )
    return parsed.withColumn("verdict", verdict).select(
        "run_id",
        "verdict",
        "table_names",
        when(col("verdict") != "no_tables", col("task_id")).alias("task_id"),
        when(col("verdict") == "ready", col("href")).alias("href"),
    )


def filter_successful_catalogs(responses: DataFrame) -> DataFrame:
    return responses.where(
        (col("kind") == "catalog") & has_success_status(col("status_code"))
    )


def explode_catalog_items(catalogs: DataFrame) -> DataFrame:
    """Return one row per item in the given catalog responses, with its ``item_no`` and ``table_name``."""
    table_names = extract_table_names(struct("status_code", "body"))
    item = posexplode(table_names).alias("item_no", "table_name")
    return catalogs.select("response_id", "run_id", "received_at", item)


def summarize_catalog_tables(responses: DataFrame) -> DataFrame:
    """Return each distinct table name, ranked by first occurrence, with the number of runs that list it."""
    table_stats = (
        explode_catalog_items(filter_successful_catalogs(responses))
        .groupBy("table_name")
        .agg(
            F.min(struct("received_at", "response_id", "item_no")).alias("first_item"),
            count_distinct("run_id").alias("run_count"),
        )
    )
    return number_rows(table_stats, ["first_item"], "seen_rank").select(
        "seen_rank",
        "table_name",
        col("first_item.response_id").alias("first_response_id"),
        "run_count",
    )
