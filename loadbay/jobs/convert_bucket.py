"""Process a batch of conversion requests in a fixed number of Spark jobs.

Requests have request_id, object_key, column_name and filetype. Each object is parsed and
cast once, regardless of how many requests reference it. Outputs are written as tables in a
:class:`~loadbay.sinks.table_set.TableSet`.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode_outer,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from loadbay.functions import object_keys, plain_csv
from loadbay.functions.values import canonical_text
from loadbay.operators.csv_records import PREVIEW_RECORDS, infer_columns
from loadbay.plans.evaluation import evaluate_once, estimate_task_count, use_all_cores
from loadbay.plans.joins import lookup_join, salted_join
from loadbay.plans.staging import Staged, checkpoint, materialize, stage
from loadbay.sinks.table_set import PART_ROWS, TableSet
from loadbay.sinks.tables import ParquetTable
from loadbay.sources import files
from loadbay.sources.bucket import requested_files

log = logging.getLogger(__name__)

_SELECTION_COLUMNS = ("object_key", "names", "spark_types", "column_no")


class ParsedObjects:
    """Objects split into blocks of records, with one summary row per object.

    ``summary`` has object_key, verdict, names, spark_types, row_count and preview. Only
    objects that pass size and extension validation are parsed.
    """

    def __init__(self, blocks: DataFrame):
        """Build the summary. Each object must have a block 0 with its verdict, row_count and ``first_lines``."""
        self._blocks = materialize(blocks)
        records_df = self._blocks.select(
            "object_key", "names", explode_outer("lines").alias("line")
        )
        types_df = (
            infer_columns(records_df, ["object_key"])
            .groupBy("object_key")
            .agg(
                sort_array(collect_list(struct("col_no", "spark_type"))).alias(
                    "columns"
                )
            )
            .select("object_key", col("columns.spark_type").alias("spark_types"))
        )
        preview = transform(
            "first_lines",
            lambda line: plain_csv.parse_record_fields(line, col("names")),
        )
        first_blocks_df = self._blocks.where("part = 0").withColumn("preview", preview)
        metadata_df = first_blocks_df.drop("part", "lines", "first_lines")
        self.summary: Staged = stage(metadata_df.join(types_df, "object_key", "left"))

    @classmethod
    def from_rows(cls, objects: DataFrame) -> "ParsedObjects":
        """Parse objects stored one per row, with their full text in the ``content`` column."""
        return cls(_split_record_blocks(objects))

    @classmethod
    def from_files(cls, directory: str, listing: DataFrame) -> "ParsedObjects":
        """Parse files of any size using byte-range reads; ``listing`` has their path, size_bytes and verdict."""
        return cls(_read_file_blocks(directory, listing))

    def write(self, outputs: DataFrame, tables: TableSet) -> DataFrame:
        """Write one table per row of ``outputs`` and return the catalog entries.

        ``outputs`` has table, format, object_key, names, spark_types and column_no.
        column_no is 1-based; null selects all columns.
        """
        column_no = col("column_no")

        def project_columns(values: Column) -> Column:
            return when(column_no.isNull(), values).otherwise(
                F.slice(values, column_no, 1)
            )

        table_specs = stage(
            outputs.select(
                "table",
                "format",
                "object_key",
                "column_no",
                project_columns(plain_csv.make_unique_column_names(col("names"))).alias(
                    "names"
                ),
                project_columns(col("spark_types")).alias("spark_types"),
                col("object_key").alias("origin"),
            )
        )
        types_df = self.summary.select("object_key", "spark_types")
        blocks_df = lookup_join(
            self._blocks.where("verdict = 'ok'"),
            types_df,
            ["object_key"],
            spread_by=["part"],
        )

        def normalize_record(line: Column) -> Column:
            fields = plain_csv.parse_record_fields(line, col("names"))
            return zip_with(fields, "spark_types", canonical_text)

        normalized_df = blocks_df.select(
            "object_key", "part", transform("lines", normalize_record).alias("rows")
        )
        num_tasks = estimate_task_count(tables.spark, table_specs.count)
        parts_df = salted_join(
            table_specs.rows,
            normalized_df,
            ["object_key"],
            spread_by=["table"],
            tasks=num_tasks,
        )
        return tables.write_parts(
            table_specs.rows,
            parts_df.withColumn("rows", transform("rows", project_columns)),
        )


def convert_directory(
    spark: SparkSession, bucket: str, requests: DataFrame, output_root: str
) -> DataFrame:
    """Like :func:`convert_requests`, but read objects from a bucket or directory without modifying it."""
    parsed_objects = ParsedObjects.from_files(
        bucket, requested_files(spark, bucket, requests)
    )
    return _convert(requests, parsed_objects, output_root)


def convert_requests(
    requests: DataFrame, objects: DataFrame, output_root: str
) -> DataFrame:
    """Write each valid request's output to its own table, ``<request_id>/<out_name>``.

    A rejected request does not affect the others. Returns the report, also saved as the ``report``
    table, with each request's verdict and, if ok, its output's name, format, size and preview.
    """
    return _convert(
        requests,
        ParsedObjects.from_rows(_filter_requested_objects(objects, requests)),
        output_root,
    )


def _convert(
    requests: DataFrame, parsed_objects: ParsedObjects, output_root: str
) -> DataFrame:
    spark = requests.sparkSession
    table_name = concat_ws("/", "request_id", "out_name")
    validated_df = validate_requests(requests, parsed_objects.summary).withColumn(
        "table", table_name
    )
    accepted_df = validated_df.where("verdict = 'ok'").withColumn(
        "format", col("out_format")
    )
    written_df = parsed_objects.write(accepted_df, TableSet(spark, output_root))
    outputs_df = written_df.select(
        "table", array_size("names").alias("column_count"), "row_count", "folder"
    )
    report_table = ParquetTable(spark, f"{output_root}/report")
    report_columns = [
        "request_id",
        "verdict",
        "out_name",
        "out_format",
        "preview",
        "table",
    ]
    report_table.replace(
        validated_df.select(*report_columns).join(outputs_df, "table", "left")
    )
    return report_table.read()


def replay_requests(
    requests: DataFrame, objects: DataFrame, output_root: str
) -> DataFrame:
    """Apply the requests to a shared output root, with the same result as running them in order.

    Each target is named ``<out_name>.<format>``. Parquet is overwritten, so the last request wins;
    CSV is never overwritten, so the first wins. Only winning requests are written. Requests whose
    CSV target already exists are saved to the ``refused`` table. Returns one row per target written.
    """
    spark = requests.sparkSession
    tables = TableSet(spark, output_root)
    parsed_objects = ParsedObjects.from_rows(
        _filter_requested_objects(objects, requests)
    )
    accepted_df = checkpoint(
        validate_requests(requests, parsed_objects.summary)
        .where("verdict = 'ok'")
        .drop("preview")
        .withColumn("table", concat_ws(".", "out_name", "out_format"))
    )
    request = struct("requested_at", "request_id", *_SELECTION_COLUMNS)
    winning_request = when(col("out_format") == "parquet", F.max(request)).otherwise(
        F.min(request)
    )
    existing_csv_df = tables.catalog().where("format = 'csv'").select("table")
    winning_requests = stage(
        accepted_df.groupBy("table", "out_name", "out_format")
        .agg(
            winning_request.alias("owner"),
            count("*").alias("request_count"),
            count_distinct("object_key").alias("source_count"),
        )
        .join(existing_csv_df, "table", "left_anti")
        .select("*", "owner.*")
        .drop("owner")
    )
    written_df = parsed_objects.write(
        winning_requests.rows.withColumn("format", col("out_format")), tables
    )
    csv_requests_df = accepted_df.where("out_format = 'csv'").select(
        "table", "request_id", "object_key"
    )
    joined_df = lookup_join(
        csv_requests_df,
        winning_requests.select("table", owner_id="request_id"),
        ["table"],
        "left",
        ["request_id"],
    )
    rejected_df = joined_df.where(~col("request_id").eqNullSafe(col("owner_id")))
    rejected_count = ParquetTable(spark, f"{output_root}/refused").replace(rejected_df)
    log.info("%d requests were refused because their CSV target exists", rejected_count)
    return winning_requests.rows.join(
        written_df.select("table", "row_count"), "table"
    ).select(
        "out_name",
        "out_format",
        "request_id",
        "object_key",
        "row_count",
        "request_count",
        "source_count",
    )


def validate_requests(requests: DataFrame, summary: Staged) -> DataFrame:
    """Join each request to its object's summary, then add its verdict and, if valid, its output name."""
    joined_df = lookup_join(requests, summary, ["object_key"], "left", ["request_id"])
    requested_column = col("column_name")
    column_no = when(
        requested_column != "",
        plain_csv.column_position(col("names"), requested_column),
    )
    status = (
        when(col("verdict").isNull(), "missing")
        .when((col("verdict") == "ok") & (col("column_no") == 0), "unknown_column")
        .otherwise(col("verdict"))
    )
    is_ok = col("verdict") == "ok"
    return (
        joined_df.withColumn("column_no", column_no)
        .withColumn("verdict", status)
        .withColumns(
            {
                "out_name": when(is_ok, object_keys.output_name(col("object_key"))),
                "out_format": when(is_ok, object_keys.output_format(col("filetype"))),
                "preview": when(is_ok, col("preview")),
            }
        )
    )


def _filter_requested_objects(objects: DataFrame, requests: DataFrame) -> DataFrame:
    requested_keys_df = requests.select("object_key").distinct()
    return use_all_cores(objects).join(requested_keys_df, "object_key", "left_semi")


def _split_record_blocks(objects: DataFrame) -> DataFrame:
    """Split each object into one or more rows with verdict, names, row_count and the ``lines`` of each ``part``."""
    object_status = object_keys.validate_object(col("object_key"), col("size_bytes"))
    text = when(object_status == "ok", col("content"))
    with_header_df = evaluate_once(objects, "header", plain_csv.header_line(text))
    with_records_df = evaluate_once(
        with_header_df, "records", plain_csv.record_lines(text)
    )
    status = when((object_status == "ok") & isnull("header"), "no_columns").otherwise(
        object_status
    )
    row_count = array_size("records")
    block_starts = sequence(lit(1), greatest(row_count, lit(1)), lit(PART_ROWS))
    blocks = transform(block_starts, lambda start: F.slice("records", start, PART_ROWS))
    return with_records_df.select(
        "object_key",
        status.alias("verdict"),
        plain_csv.parse_header_names(col("header")).alias("names"),
        row_count.cast("bigint").alias("row_count"),
        F.slice("records", 1, PREVIEW_RECORDS).alias("first_lines"),
        posexplode(blocks).alias("part", "lines"),
    )


def _read_file_blocks(directory: str, listing: DataFrame) -> DataFrame:
    """Read files into the same layout as :func:`_split_record_blocks`, with one ``part`` per byte range."""
    part, lines = col("part"), col("lines")
    chunks_df = materialize(
        files.read_chunks(directory, listing.where("verdict = 'ok'")).select(
            "path",
            (col("start") / files.RANGE_BYTES).cast("int").alias("part"),
            F.filter(split("text", "\n"), plain_csv.is_filled).alias("lines"),
        )
    )
    non_empty_df = chunks_df.where(array_size(lines) > 0)
    # Collect only the first few lines of each range to keep the aggregated row small.
    leading_lines = sort_array(
        collect_list(
            struct(part, F.slice(lines, 1, PREVIEW_RECORDS + 1).alias("lines"))
        )
    )
    file_summary_df = non_empty_df.groupBy("path").agg(
        F.min(part).alias("header_part"),
        (F.sum(array_size(lines)) - 1).alias("row_count"),
        F.slice(flatten(leading_lines["lines"]), 1, PREVIEW_RECORDS + 1).alias("head"),
    )
    status = when((col("verdict") == "ok") & isnull("head"), "no_columns").otherwise(
        col("verdict")
    )
    objects_df = listing.join(file_summary_df, "path", "left").select(
        "path",
        "header_part",
        status.alias("verdict"),
        plain_csv.parse_header_names(get("head", 0)).alias("names"),
        "row_count",
        F.slice("head", 2, PREVIEW_RECORDS).alias("first_lines"),
    )
    skipped_df = listing.where("verdict <> 'ok'").select(
        "path", lit(0), lit(None).cast("array<string>")
    )
    records = when(
        part == col("header_part"), F.slice(lines, 2, 2**31 - 2)
    ).otherwise(lines)
    blocks_df = lookup_join(
        chunks_df.union(skipped_df), objects_df, ["path"], spread_by=["part"]
    )
    return (
        blocks_df.withColumn("lines", records)
        .drop("header_part")
        .withColumnRenamed("path", "object_key")
    )
