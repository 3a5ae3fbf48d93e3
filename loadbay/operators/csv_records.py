"""Parse plain CSV objects into records: headers, previews, type inference and ragged lines.

Objects are rows with ``object_key``, ``size_bytes`` and ``content``. Objects that fail the
converter's size and extension checks, or have no header, produce no records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    bit_and,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    format_string,
    get,
    lit,
    ltrim,
    map_filter,
    map_from_arrays,
    octet_length,
    posexplode,
    rtrim,
    struct,
    transform,
    trim,
    when,
)

from loadbay.functions import lists, plain_csv
from loadbay.functions.forms import get_validation_pattern
from loadbay.functions.object_keys import validate_object
from loadbay.functions.values import compatible_types_mask, narrowest_type, parse_value
from loadbay.plans.evaluation import evaluate_once

PREVIEW_RECORDS = 3


def with_headers(objects: DataFrame) -> DataFrame:
    """Return the valid objects that have a header, adding the ``header`` line and column ``names``."""
    valid_objects = objects.where(
        validate_object(col("object_key"), col("size_bytes")) == "ok"
    )
    with_header = evaluate_once(
        valid_objects, "header", plain_csv.header_line(col("content"))
    )
    with_header = with_header.where(col("header").isNotNull())
    return evaluate_once(
        with_header, "names", plain_csv.parse_header_names(col("header"))
    )


def preview_records(
    objects: DataFrame, num_records: int = PREVIEW_RECORDS
) -> DataFrame:
    """Return the first ``num_records`` records of each object as ``cells``, with its ``column_names``."""
    first_lines = F.slice(plain_csv.record_lines(col("content")), 1, num_records)
    return (
        with_headers(objects)
        .select("object_key", "names", posexplode(first_lines).alias("place", "line"))
        .select(
            "object_key",
            (col("place") + 1).alias("record_no"),
            col("names").alias("column_names"),
            plain_csv.parse_record_fields(col("line"), col("names")).alias("cells"),
        )
    )


def find_ragged_records(objects: DataFrame) -> DataFrame:
    """Return the records whose field count differs from their header's, with their line numbers."""
    lines = with_headers(objects).select(
        "object_key",
        array_size("names").alias("expected_fields"),
        posexplode(plain_csv.split_lines(col("content"))).alias("place", "line"),
    )
    field_count = array_size(plain_csv.raw_fields(col("line")))
    return (
        lines.where(plain_csv.is_filled(col("line")))
        .withColumn("found_fields", field_count)
        .where(col("found_fields") != col("expected_fields"))
        .select(
            "object_key",
            (col("place") + 1).cast("bigint").alias("line_no"),
            "expected_fields",
            "found_fields",
            "line",
        )
    )


def records_to_maps(objects: DataFrame) -> DataFrame:
    """Convert each record to a map from trimmed, lowercased column names to non-null values.

    For duplicate column names the leftmost column is used. Unnamed columns are dropped.
    """
    normalized_names = transform("names", plain_csv.folded_name)
    normalized = evaluate_once(with_headers(objects), "folded", normalized_names)
    columns = transform(
        array_remove(array_distinct("folded"), ""),
        lambda name: struct(
            name.alias("name"), lists.index_of(col("folded"), name).alias("at")
        ),
    )
    records = evaluate_once(normalized, "columns", columns).select(
        "object_key",
        "columns",
        posexplode(plain_csv.record_lines(col("content"))).alias("place", "line"),
    )
    values = transform(
        "columns.at", lambda index: plain_csv.field_value(get("fields", index))
    )
    cells = map_filter(
        map_from_arrays("columns.name", values), lambda _, v: v.isNotNull()
    )
    return evaluate_once(records, "fields", plain_csv.raw_fields(col("line"))).select(
        "object_key",
        (col("place") + 1).cast("bigint").alias("record_no"),
        cells.alias("cells"),
    )


def infer_object_columns(objects: DataFrame) -> DataFrame:
    """Run :func:`infer_columns` separately for each object."""
    line = explode_outer(plain_csv.record_lines(col("content"))).alias("line")
    return infer_columns(
        with_headers(objects).select("object_key", "names", line), ["object_key"]
    )


def find_lossy_columns(objects: DataFrame) -> DataFrame:
    """Find each object's numeric columns that lose information when cast to their inferred type.

    ``zero_padded`` counts the values with a leading zero. ``merged_texts`` is the number of
    distinct strings minus the number of distinct parsed values, so 7, 07 and 7.0 give 2.
    """
    column_keys = ["object_key", "col_no", "column_name"]
    lines = with_headers(objects).select(
        "object_key",
        "names",
        explode(plain_csv.record_lines(col("content"))).alias("line"),
    )
    cells = evaluate_once(lines, "fields", plain_csv.raw_fields(col("line"))).select(
        "object_key", "fields", posexplode("names").alias("col_no", "column_name")
    )
    values = evaluate_once(
        cells, "value", plain_csv.field_value(get("fields", col("col_no")))
    )
    # Map all non-numeric values to one placeholder so that only numbers are shuffled.
    numeric_text = when(
        col("value").rlike(get_validation_pattern("double")), trim("value")
    ).otherwise("text")
    text_counts = (
        values.dropna(subset="value")
        .groupBy(*column_keys, numeric_text.alias("text"))
        .count()
    )

    text = col("text")
    inferred_type = col("inferred_type")
    as_decimal, as_double = (
        parse_value(text, spark_type) for spark_type in ("decimal(38,0)", "double")
    )
    merged_count = col("texts") - when(
        inferred_type == "double", col("fractions")
    ).otherwise(col("wholes"))
    return (
        text_counts.groupBy(*column_keys)
        .agg(
            narrowest_type(bit_and(compatible_types_mask(text))).alias("inferred_type"),
            F.sum("count").alias("value_count"),
            F.sum(when(text.rlike(r"\A[+-]?0[0-9]"), col("count")).otherwise(0)).alias(
                "zero_padded"
            ),
            count("*").alias("texts"),
            count_distinct(as_decimal).alias("wholes"),
            count_distinct(as_double).alias("fractions"),
        )
        .select(
            *column_keys,
            "inferred_type",
            "value_count",
            "zero_padded",
            merged_count.alias("merged_texts")
        )
        .where(
            (inferred_type != "string")
            & ((col("zero_padded") > 0) | (col("merged_texts") > 0))
        )
    )


def with_fields(records: DataFrame) -> DataFrame:
    """Add the raw ``fields`` by splitting ``line``, unless the column already exists."""
    fields = (
        col("fields")
        if "fields" in records.columns
        else plain_csv.raw_fields(col("line"))
    )
    return evaluate_once(records, "fields", fields)


def infer_columns(
    records: DataFrame, keys: Sequence[str] = (), only: int | None = None
) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column, grouped by ``keys``.

    ``records`` has ``names`` and ``line``, which is null for a header without records. Pass a
    column index as ``only`` to infer just that column. The result has col_no, column_name,
    inferred_type, spark_type and null_count. Each value is mapped to a bit mask, so inference
    is a single aggregation that combines map-side.
    """
    cells = with_fields(records).select(
        *keys, "fields", posexplode("names").alias("col_no", "column_name")
    )
    if only is not None:
        cells = cells.where(col("col_no") == only)
    value = col("value")
    digit_count = octet_length(ltrim(rtrim(value), lit(" +-0")))
    inferred_type = col("inferred_type")
    spark_type = (
        when(inferred_type == "decimal", format_string("decimal(%d,0)", "digits"))
        .when(inferred_type == "timestamp", "timestamp_ntz")
        .otherwise(inferred_type)
    )
    return (
        evaluate_once(
            cells, "value", plain_csv.field_value(get("fields", col("col_no")))
        )
        .groupBy(*keys, "col_no", "column_name")
        .agg(
            narrowest_type(bit_and(compatible_types_mask(value))).alias(
                "inferred_type"
            ),
            F.max(digit_count).alias("digits"),
            count_if(value.isNull() & col("fields").isNotNull()).alias("null_count"),
        )
        .withColumn("spark_type", spark_type)
        .drop("digits")
    )
