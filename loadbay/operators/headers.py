"""Select a table schema from export headers and compare headers across files.

The functions take the DataFrame returned by :meth:`loadbay.sources.exports.Exports.headers`.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from loadbay.errors import NoValidHeaderError
from loadbay.functions import export_format
from loadbay.functions.values import string_array, build_schema
from loadbay.plans.staging import Staged, stage


def is_valid_header() -> Column:
    return col("problem").isNull()


def widest_header() -> Column:
    """Return an aggregate for the widest valid header, breaking ties by greatest names, then path."""
    return F.max(
        when(
            is_valid_header(),
            struct("width", "names", "path", "file_id", "spark_types"),
        )
    )


def first_header(*order_by: str) -> Column:
    """Return an aggregate for the first valid header when sorted by the ``order_by`` columns."""
    return F.min(when(is_valid_header(), struct(*order_by, "names", "spark_types")))


def stage_headers(headers: DataFrame, **metrics: Column) -> Staged:
    """Stage all headers in a single read. The ``widest`` metric is None if no header is valid."""
    return stage(headers, widest=widest_header(), **metrics)


def header_to_schema(header: Row | None) -> StructType:
    """Build the table schema from the selected header."""
    if header is None:
        raise NoValidHeaderError("no file has a sound header")
    return build_schema(header.names, header.spark_types)


def summarize_distinct_ddl(headers: DataFrame) -> DataFrame:
    """Return each distinct valid header as a DDL column list, with the number of files that use it."""
    distinct_headers = (
        headers.where(is_valid_header())
        .groupBy("names", "types", "width")
        .agg(count("*").alias("files"), F.min("path").alias("path"))
    )
    ddl = export_format.column_ddl(col("names"), col("types")).alias("ddl")
    return distinct_headers.groupBy(ddl, "width").agg(
        F.sum("files").alias("file_count"), F.min("path").alias("first_path")
    )


def compare_run_schemas(headers: DataFrame) -> DataFrame:
    """Return, per run, the header each loader would select (widest or first) and whether they match."""
    widest, first = col("widest"), col("first")
    return (
        headers.groupBy("run_id")
        .agg(
            count("*").alias("file_count"),
            count_if(is_valid_header()).alias("sound_count"),
            widest_header().alias("widest"),
            first_header("path", "file_id").alias("first"),
        )
        .select(
            "run_id",
            "file_count",
            "sound_count",
            widest["file_id"].alias("widest_file_id"),
            widest["names"].alias("widest_names"),
            first["file_id"].alias("first_file_id"),
            first["names"].alias("first_names"),
            (
                (widest["names"] == first["names"])
                & (widest["spark_types"] == first["spark_types"])
            ).alias("rules_agree"),
        )
    )


def detect_width_drift(headers: DataFrame, target_schema: StructType) -> DataFrame:
    """Report how each valid header differs from ``target_schema`` when columns are loaded by position."""

    def find_mismatches(column: str, expected: list[str]) -> Column:
        expected_array = string_array(expected)
        return F.filter(
            column, lambda actual, index: actual != get(expected_array, index)
        )

    name_mismatches = find_mismatches("names", target_schema.names)
    type_mismatches = find_mismatches(
        "spark_types", [field.dataType.simpleString() for field in target_schema]
    )
    return headers.where(is_valid_header()).select(
        "file_id",
        "width",
        (len(target_schema) - col("width")).alias("padded_columns"),
        name_mismatches.alias("misplaced"),
        (array_size(name_mismatches) == 0).alias("is_prefix"),
        array_size(type_mismatches).alias("retyped_count"),
    )


def find_type_conflicts(headers: DataFrame) -> DataFrame:
    """Find column names declared with more than one Spark type, with usage counts for each type."""
    declarations = headers.where(is_valid_header()).select(
        export_format.source_table(col("path")).alias("source_table"),
        inline(arrays_zip("names", "spark_types")).alias("column_name", "spark_type"),
    )
    type_usage = declarations.groupBy("column_name", "spark_type").agg(
        count("*").alias("file_count"),
        count_distinct("source_table").alias("source_tables"),
    )
    # Each column name has at most one row per Spark type, so the collected list stays small.
    ranked_types = sort_array(
        collect_list(
            struct(
                (-col("file_count")).alias("rank"),
                "spark_type",
                "file_count",
                "source_tables",
            )
        )
    )
    return (
        type_usage.groupBy("column_name")
        .agg(ranked_types.alias("ranked"))
        .where(array_size("ranked") > 1)
        .select("column_name", posexplode("ranked").alias("place", "use"))
        .select(
            "column_name",
            "use.spark_type",
            "use.file_count",
            "use.source_tables",
            (col("place") == 0).alias("is_majority"),
        )
    )
