"""Individual steps of the converter, the extract job and the loaders, exposed as standalone queries.

Each query applies one step to the full input, which helps when debugging an unexpected result.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from loadbay.functions import export_format, object_keys, plain_csv
from loadbay.functions.export_format import DELETE_BACKSLASH, UNDERSCORE_BACKSLASH
from loadbay.functions.json_text import parse_object
from loadbay.functions.values import conform_to_schema
from loadbay.jobs.convert_file import convert_records
from loadbay.jobs.load import check_by_position
from loadbay.operators import csv_records, headers, lookups, replies, rows
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import Staged, new_staging_path
from loadbay.queries.converter import read_feed
from loadbay.sinks.table_set import TableSet
from loadbay.sinks.tables import CatalogTable, ParquetTable
from loadbay.sources.bucket import bucket_from_table
from loadbay.sources.exports import Exports
from loadbay.sources.tables import ATTRIBUTE_COLUMNS, LOOKUP_COLUMNS, read_table


def file_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's object key has an exact match in the bucket."""
    listing_df = bucket_from_table(spark, data_dir).select(
        "object_key", lit(True).alias("found")
    )
    requests_df = read_table(spark, data_dir, "convert_requests")
    joined_df = lookup_join(
        requests_df, listing_df, ["object_key"], "left", ["request_id"]
    )
    return joined_df.select(
        "request_id", "object_key", isnotnull("found").alias("found")
    )


def filter_min_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects that meet the minimum size for conversion."""
    objects_df = bucket_from_table(spark, data_dir).select("object_key", "size_bytes")
    return objects_df.where(object_keys.is_large_enough(col("size_bytes")))


def filter_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects with a file extension that the converter supports."""
    keys_df = bucket_from_table(spark, data_dir).select("object_key")
    return keys_df.where(object_keys.has_csv_extension(col("object_key")))


def flag_no_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects that have no header because all their lines are blank."""
    objects_df = bucket_from_table(spark, data_dir)
    return objects_df.where(plain_csv.header_line(col("content")).isNull()).select(
        "object_key"
    )


def output_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output name that each object would have after conversion."""
    out_name = object_keys.output_name(col("object_key")).alias("out_name")
    return bucket_from_table(spark, data_dir).select("object_key", out_name)


def select_column(
    spark: SparkSession, data_dir: str, column: str = "PartNumber"
) -> DataFrame:
    """Select one column of the order feed by case-insensitive name, cast to its inferred type."""
    feed = read_feed(spark, data_dir)
    return feed.typed(feed.infer_types(column), inferred=True)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three records of the order feed as strings."""
    feed = read_feed(spark, data_dir)
    cells = plain_csv.parse_record_fields(col("line"), lit(feed.names)).alias("cells")
    return (
        feed.records.orderBy("line_no")
        .limit(csv_records.PREVIEW_RECORDS)
        .select("line_no", cells)
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in the order feed."""
    return read_feed(spark, data_dir).records.agg(count("*").alias("row_count"))


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's models to Parquet, then overwrite that output with its part numbers."""
    feed = read_feed(spark, data_dir)
    output_path = new_staging_path(spark, "feed")
    convert_records(feed, output_path, "parquet", "model")
    return convert_records(feed, output_path, "parquet", "partnumber").read(spark)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's shipping notes as CSV with a header, preserving records with a missing note."""
    conversion = convert_records(
        read_feed(spark, data_dir), new_staging_path(spark, "feed"), "csv", "ship.note"
    )
    return conversion.read(spark).toDF("ship_note")


def filter_http_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct API responses with a successful HTTP status."""
    responses_df = read_table(spark, data_dir, "api_responses").select(
        "response_id", "kind", "status_code"
    )
    return responses_df.where(replies.has_success_status(col("status_code"))).distinct()


def json_items_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the items of every parseable catalog response, regardless of HTTP status."""
    items = parse_object(col("body"), replies.CATALOG_BODY_SCHEMA)["items"]
    exploded_df = _read_responses(spark, data_dir, "catalog").select(
        "response_id", posexplode(items)
    )
    return exploded_df.selectExpr("response_id", "pos AS item_no", "col.table_name")


def distinct_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct table names of each successful catalog response, preserving their order."""
    table_names = array_distinct(
        replies.extract_table_names(struct("status_code", "body"))
    )
    catalogs_df = _read_responses(spark, data_dir, "catalog").select(
        "response_id", table_names.alias("table_names")
    )
    return catalogs_df.where(array_size("table_names") > 0)


def classify_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the status of every task response."""
    tasks_df = _read_responses(spark, data_dir, "task").withColumn(
        "task_id", replies.task_id(col("body"))
    )
    verdict = replies.task_verdict(col("task_id"), col("task_status")).alias("verdict")
    return tasks_df.select("response_id", "task_id", verdict)


def first_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first download link from every links response."""
    href = replies.extract_first_link(col("body")).alias("href")
    return _read_responses(spark, data_dir, "links").select("response_id", href)


def file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files in each run's directory."""
    return (
        read_table(spark, data_dir, "export_files")
        .groupBy("run_id")
        .agg(count("*").alias("file_count"))
    )


def widest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the widest header across all files, as the directory loader does."""
    return _select_header(spark, data_dir, headers.widest_header())


def first_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first header by path across all files, using the archive loader's rule."""
    return _select_header(spark, data_dir, headers.first_header("path"))


def union_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the body lines of all listed files without deduplicating them."""
    exports = Exports.from_tables(spark, data_dir)
    return exports.body(exports.files.select("file_id"))


def strip_backslash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove backslashes from every export line, as the directory loader does."""
    return _select_per_line(
        spark, data_dir, line=export_format.clean_text(col("line"), DELETE_BACKSLASH)
    )


def replace_backslash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace backslashes with underscores in every export line, as the archive loader does."""
    cleaned_line = export_format.clean_text(col("line"), UNDERSCORE_BACKSLASH)
    return _select_per_line(spark, data_dir, line=cleaned_line)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every export line on commas."""
    return _select_per_line(
        spark, data_dir, fields=export_format.split_fields(col("line"))
    )


def null_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every export line on commas and replace the null token with null."""
    fields = export_format.split_fields(col("line"))
    return _select_per_line(
        spark, data_dir, fields=transform(fields, export_format.null_if_token)
    )


def pad_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned fields of the well-formed lines, padded to match the widest header."""
    exports, staged_headers = _load_and_stage_headers(spark, data_dir)
    spark_types = lit(
        [
            field.dataType.simpleString()
            for field in headers.header_to_schema(staged_headers.metrics["widest"])
        ]
    )
    lines_df = rows.well_formed(
        exports,
        staged_headers.where(headers.is_valid_header()).select("file_id", "width"),
    )
    padded_fields = zip_with("fields", spark_types, export_format.pad_field)
    return lines_df.select("file_id", "line_no", padded_fields.alias("fields"))


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines cast to the attribute table's schema, with their file ID and line number."""
    exports, staged_headers = _load_and_stage_headers(spark, data_dir)
    validated_df = check_by_position(
        exports, staged_headers, StructType.fromDDL(ATTRIBUTE_COLUMNS)
    )
    return rows.filter_accepted(validated_df).select("file_id", "line_no", "row.*")


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate a populated catalog table with the widest header's schema; return its row count (0) and columns."""
    table = _new_catalog_table(spark)
    table.replace(read_table(spark, data_dir, "attr_stage"))
    schema = headers.header_to_schema(
        _load_and_stage_headers(spark, data_dir)[1].metrics["widest"]
    )
    table.replace(conform_to_schema(spark.range(0), schema))
    recreated_df = table.read()
    return recreated_df.agg(count("*").alias("row_count")).withColumn(
        "column_names", lit(recreated_df.columns)
    )


def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid lines to a catalog copy of the attribute table and read it back."""
    table = _new_catalog_table(spark)
    table.replace(read_table(spark, data_dir, "attr_stage"))
    table.append(typed_projection(spark, data_dir).drop("file_id", "line_no"))
    return table.read()


def lookup_layout(
    spark: SparkSession, data_dir: str, attrgroup: str = "fan"
) -> DataFrame:
    """Write the attribute table clustered for lookups, then query it for one attribute group."""
    table = ParquetTable(spark, new_staging_path(spark, "lookups"), LOOKUP_COLUMNS)
    table.replace(read_table(spark, data_dir, "attr_stage"))
    return lookups.search(table.read(), attrgroup=attrgroup)


def clustered_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the attribute table in Z-order, then query each lookup column for its most requested value."""
    tables = TableSet(spark, new_staging_path(spark, "clustered"), LOOKUP_COLUMNS)
    tables.write_table("attr_stage", read_table(spark, data_dir, "attr_stage"))
    clustered_df = tables.read("attr_stage")
    matches_df = clustered_df.limit(0).withColumn("searched", lit(""))
    for column, value in lookups.get_most_frequent_filters(
        read_table(spark, data_dir, "attr_lookups"), LOOKUP_COLUMNS
    ).items():
        matches_df = matches_df.union(
            lookups.search(clustered_df, **{column: value}).withColumn(
                "searched", lit(column)
            )
        )
    return matches_df


def _read_responses(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    responses_df = read_table(spark, data_dir, "api_responses")
    return responses_df.where(col("kind") == kind).dropDuplicates(["response_id"])


def _select_per_line(spark: SparkSession, data_dir: str, **exprs: Column) -> DataFrame:
    aliased_exprs = (expr.alias(name) for name, expr in exprs.items())
    return read_table(spark, data_dir, "export_lines").select(
        "file_id", "line_no", *aliased_exprs
    )


def _load_and_stage_headers(
    spark: SparkSession, data_dir: str
) -> tuple[Exports, Staged]:
    exports = Exports.from_tables(spark, data_dir)
    return exports, headers.stage_headers(exports.headers())


def _select_header(spark: SparkSession, data_dir: str, agg_expr: Column) -> DataFrame:
    header_df = (
        Exports.from_tables(spark, data_dir).headers().agg(agg_expr.alias("header"))
    )
    return header_df.dropna().select(
        "header.path", "header.names", "header.spark_types"
    )


def _new_catalog_table(spark: SparkSession) -> CatalogTable:
    return CatalogTable(
        spark, f"attr_stage_{uuid.uuid4().hex}", path=new_staging_path(spark, "table")
    )
