"""Profile the field values of export files before loading them."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    get,
    isnull,
    length,
    octet_length,
    posexplode,
    when,
)

from loadbay.functions.export_format import (
    DELETE_BACKSLASH,
    UNDERSCORE_BACKSLASH,
    clean_text,
    null_if_token,
)
from loadbay.functions.values import is_valid
from loadbay.operators import rows
from loadbay.operators.headers import is_valid_header
from loadbay.plans.staging import Staged, stage
from loadbay.sources.exports import Exports, is_preamble

_COLUMN_KEYS = ["file_id", "col_no"]
_BLOCK_KEYS = ["file_id", "block"]
_LINES_PER_BLOCK = 4096

# Memory budget per task, assuming all fields are distinct: each costs its text plus a hash table entry.
_BYTES_PER_TASK = 128 << 20
_ENTRY_BYTES = 64

# Profile metrics that can be summed across any partitioning of a column.
_ADDITIVE_METRICS = ("row_count", "null_count", "empty_count", "invalid_count")


def stage_valid_headers(exports: Exports) -> Staged:
    valid_headers = exports.headers().where(is_valid_header())
    return stage(valid_headers.select("file_id", "width", "names", "spark_types"))


def explode_field_values(exports: Exports, headers: Staged) -> DataFrame:
    """Return one row per field of the well-formed lines in the files with the given valid ``headers``.

    The result has the columns of ``headers``, col_no and the cleaned ``value``, null for ``None``.
    """
    return _explode_values(rows.well_formed(exports, headers), *headers.rows.columns)


def explode_header_columns(headers: DataFrame) -> DataFrame:
    """Return one row per column of each header: file_id, col_no, column_name and spark_type."""
    columns = headers.select("file_id", posexplode(arrays_zip("names", "spark_types")))
    return columns.select(
        "file_id",
        col("pos").alias("col_no"),
        col("col.names").alias("column_name"),
        col("col.spark_types").alias("spark_type"),
    )


def profile_columns(exports: Exports) -> DataFrame:
    """Compute row, null, empty, invalid and distinct counts and the maximum length per file and column.

    Exact distinct counts keep every value in memory, so they are computed per block of lines, with
    the task count derived from the measured data size. Only multi-block files shuffle their values.
    """
    headers = stage_valid_headers(exports)
    lines, num_partitions = _partition_body_by_block(
        exports, headers.select("file_id", "width", "spark_types")
    )
    metric_sums = [F.sum(name).alias(name) for name in _ADDITIVE_METRICS]
    max_length = F.max("max_length").alias("max_length")
    column_stats = (
        _profile_blocks(lines)
        .repartition(num_partitions, *_COLUMN_KEYS, "value")
        .groupBy(*_COLUMN_KEYS, "value")
        # Count a value once even if it appears in several blocks.
        .agg(*metric_sums, F.max("distinct_count").alias("distinct_count"), max_length)
        .groupBy(*_COLUMN_KEYS)
        .agg(*metric_sums, F.sum("distinct_count").alias("distinct_count"), max_length)
    )
    return (
        explode_header_columns(headers.rows)
        .join(column_stats, _COLUMN_KEYS, "left")
        .fillna(0, [name for name in column_stats.columns if name.endswith("_count")])
        .drop("col_no", "spark_type")
    )


def compare_backslash_handling(exports: Exports) -> DataFrame:
    """Compare how the two loaders would clean each field that contains a backslash."""
    affected = replace(exports, lines=exports.lines.where(col("line").contains("\\")))
    lines = rows.with_fields(affected.body(stage_valid_headers(exports)), None).where(
        rows.matches_header_width()
    )
    fields = lines.select("*", posexplode("fields").alias("col_no", "raw_text"))
    raw_text = col("raw_text")
    spark_type = get("spark_types", col("col_no"))
    cleaned_columns = {
        "stripped": null_if_token(clean_text(raw_text, DELETE_BACKSLASH)),
        "underscored": null_if_token(clean_text(raw_text, UNDERSCORE_BACKSLASH)),
    }
    return (
        fields.where(raw_text.contains("\\"))
        .withColumns(cleaned_columns)
        .select(
            "file_id",
            "line_no",
            get("names", col("col_no")).alias("column_name"),
            "raw_text",
            *cleaned_columns,
            *(
                (isnull(name) | is_valid(col(name), spark_type)).alias(f"{name}_valid")
                for name in cleaned_columns
            ),
        )
    )


def _explode_values(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    exploded = lines.select(
        *passthrough_columns, posexplode("fields").alias("col_no", "field")
    )
    return exploded.withColumn("value", null_if_token(col("field"))).drop("field")


def _partition_body_by_block(
    exports: Exports, headers: Staged
) -> tuple[DataFrame, int]:
    """Return the body lines joined to ``headers`` and partitioned by block, and the partition count.

    Each line also gets its ``block`` and ``is_split``, which is true if its file has multiple blocks.
    """
    body = exports.lines.where(~is_preamble()).withColumn(
        "block", expr(f"line_no DIV {_LINES_PER_BLOCK}")
    )
    sizes = body.groupBy(*_BLOCK_KEYS).agg(
        count("*").alias("lines"), F.sum(octet_length("line")).alias("bytes")
    )
    is_split = count("*").over(Window.partitionBy("file_id")) > 1
    memory_bytes = col("bytes") + col("lines") * col("width") * _ENTRY_BYTES
    blocks = stage(
        sizes.withColumn("is_split", is_split).join(headers.rows, "file_id"),
        held=F.sum(memory_bytes),
    )
    num_tasks = max(
        exports.spark.sparkContext.defaultParallelism,
        (blocks.metrics["held"] or 0) // _BYTES_PER_TASK + 1,
    )
    block_headers = blocks.rows.drop("lines", "bytes").repartition(
        num_tasks, *_BLOCK_KEYS
    )
    return (
        body.repartition(num_tasks, *_BLOCK_KEYS).join(
            block_headers.hint("shuffle_hash"), _BLOCK_KEYS
        ),
        num_tasks,
    )


def _profile_blocks(lines: DataFrame) -> DataFrame:
    """Profile each column of each block without shuffling ``lines`` again.

    The blocks of a multi-block file may share values, so they produce one row per ``value``.
    For single-block files, ``value`` is null.
    """
    well_formed = rows.with_fields(lines).where(rows.matches_header_width())
    value, frequency = col("value"), col("count")
    spark_type = get("spark_types", col("col_no")).alias("spark_type")
    return (
        _explode_values(well_formed, *_BLOCK_KEYS, "is_split", "spark_types")
        .groupBy(*_BLOCK_KEYS, "is_split", "col_no", spark_type, "value")
        .count()
        .groupBy(*_BLOCK_KEYS, "col_no", when(col("is_split"), value).alias("value"))
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            F.sum(when(value == "", frequency)).alias("empty_count"),
            F.sum(
                when(value.isNotNull() & ~is_valid(value, col("spark_type")), frequency)
            ).alias("invalid_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
