"""Parse body lines into typed rows: clean, split, pad, apply the null token, validate and cast.

Input lines include ``line`` and their file's ``width`` and ``problem``. Each function
preserves its input columns and adds ``reason``, which is null for an accepted line:

* ``bad_header``: the file's header is invalid.
* ``field_count``: the line has more or fewer fields than its file's header.
* ``too_wide``: the file has more columns than the table.
* ``bad_value``: the field for ``bad_column`` is invalid for the table's type.

Typed values are only meaningful where ``reason`` is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnull,
    lit,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from loadbay.functions import export_format
from loadbay.functions.export_format import (
    BACKSLASH,
    DELETE_BACKSLASH,
    NULL_TOKEN,
    null_if_token,
)
from loadbay.functions.forms import get_validation_pattern
from loadbay.functions.values import is_valid, string_array
from loadbay.operators.headers import is_valid_header
from loadbay.plans.evaluation import evaluate_once
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import Staged, materialize_structs
from loadbay.sources.exports import Exports

# Per-file columns joined onto each line for validation. Including the path would triple the size
# of that join, so it is joined later, and only onto rejected lines.
FILE_CONTEXT_COLUMNS = ("file_id", "width", "problem")

REJECTED_SCHEMA = "line_no bigint, reason string, bad_column string, line string"


def with_fields(
    lines: DataFrame,
    replacement: str | None = DELETE_BACKSLASH,
    characters: str = BACKSLASH,
) -> DataFrame:
    """Split each line into ``fields``, first replacing ``characters`` unless ``replacement`` is None."""
    line = col("line")
    if replacement is not None:
        line = export_format.clean_text(line, replacement, characters)
    return evaluate_once(lines, "fields", export_format.split_fields(line))


def matches_header_width() -> Column:
    return array_size("fields") == col("width")


def well_formed(exports: Exports, file_context: DataFrame | Staged) -> DataFrame:
    """Return lines, with cleaned ``fields``, that match the width of their valid file in ``file_context``."""
    return with_fields(exports.body(file_context)).where(matches_header_width())


def get_column_positions(column_names: Sequence[str] | Column) -> Column:
    """Return the zero-based index of each of ``column_names`` in the header, or -1 if missing."""
    names_array = (
        column_names if isinstance(column_names, Column) else string_array(column_names)
    )
    return transform(
        names_array, lambda name: array_position("names", name).cast("int") - 1
    )


def select_named_fields(
    exports: Exports, headers: DataFrame, column_names: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Select ``column_names`` as strings from the well-formed lines of files with valid ``headers``.

    A value is null if the field is ``None`` or the column is missing from the header. The result
    also includes file_id, line_no and the ``extra_cols`` of ``headers``.
    """
    positions = get_column_positions(column_names).alias("positions")
    file_context = headers.where(is_valid_header()).select(
        "file_id", "width", positions, *extra_cols
    )
    values = [
        null_if_token(_get_field_by_name(index)).alias(name)
        for index, name in enumerate(column_names)
    ]
    return well_formed(exports, file_context).select(
        "file_id", "line_no", *extra_cols, *values
    )


def cast_by_position(
    lines: DataFrame,
    target_schema: StructType,
    replacement: str = DELETE_BACKSLASH,
    pad_value: str | None = "",
    characters: str = BACKSLASH,
) -> DataFrame:
    """Add a ``row`` struct, mapping fields to the columns of ``target_schema`` by position.

    Columns beyond a file's width are filled with ``pad_value`` if they are strings, otherwise null.
    """
    fields = [get("fields", index) for index in range(len(target_schema))]
    is_too_wide = col("width") > len(target_schema)
    return _cast_fields(
        with_fields(lines, replacement, characters),
        target_schema,
        fields,
        pad_value,
        is_too_wide,
    )


def cast_by_name(lines: DataFrame, target_schema: StructType) -> DataFrame:
    """Add a ``row`` struct, mapping fields to the columns of ``target_schema`` by name.

    ``lines`` must include ``positions`` from :func:`get_column_positions` for the target column names.
    """
    fields = [_get_field_by_name(index) for index in range(len(target_schema))]
    return _cast_fields(with_fields(lines), target_schema, fields, None, lit(False))


def validate_against_row_target(
    lines: DataFrame, replacement: str = DELETE_BACKSLASH, characters: str = BACKSLASH
) -> DataFrame:
    """Validate each line against the schema in its own ``target_names`` and ``target_types`` columns."""
    valid_flags = zip_with(
        "fields",
        "target_types",
        lambda value, dtype: is_valid(value, dtype, NULL_TOKEN),
    )
    bad_column = get("target_names", array_position(valid_flags, False).cast("int") - 1)
    validated_df = evaluate_once(
        with_fields(lines, replacement, characters), "bad_column", bad_column
    )
    return _with_reject_reason(validated_df, col("width") > array_size("target_types"))


def table_set_columns(
    source_col: str, table: Column | None = None
) -> list[Column | str]:
    """Return the columns to select from accepted lines when writing a table set.

    The lines must include table_lines, fields and, unless it is passed in, ``table``.
    ``source_col`` distinguishes the files that are loaded into the same table.
    """
    table_col = "table" if table is None else table.alias("table")
    return [
        table_col,
        "table_lines",
        col(source_col).alias("source"),
        "line_no",
        concat_ws(",", "fields").alias("row"),
    ]


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(col("reason").isNull())


def rejected(validated_df: DataFrame, *source_cols: str) -> DataFrame:
    """Return the raw rejected lines with their ``source_cols`` and reject reason."""
    rejected_df = validated_df.where(col("reason").isNotNull())
    return rejected_df.select(*source_cols, "line_no", "reason", "bad_column", "line")


def with_paths(rejected_df: DataFrame, files: DataFrame | Staged) -> DataFrame:
    """Add the source file's ``path`` to rejected lines, directly after file_id."""
    joined_df = lookup_join(
        rejected_df, files.select("file_id", "path"), ["file_id"], spread_by=["line_no"]
    )
    return joined_df.select("file_id", "path", *rejected_df.drop("file_id").columns)


def split_accepted_rejected(
    validated_df: DataFrame,
    accepted_cols: Sequence[Column | str],
    source_cols: Sequence[str],
    single_pass: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``accepted_cols`` of accepted lines, and the rejected lines as in :func:`rejected`.

    With ``single_pass``, each line is validated once and both outputs are materialized together. For lines
    read directly from a scan, prefer revalidating for each output, which avoids copying the whole table.
    """
    if not single_pass:
        return filter_accepted(validated_df).select(*accepted_cols), rejected(
            validated_df, *source_cols
        )
    # The generator stops Catalyst from re-evaluating the validation at every reference to the reason.
    outcome_df = evaluate_once(validated_df, "outcome", struct("reason", "bad_column"))
    is_accepted = isnull("outcome.reason")
    rejected_row = struct(
        *source_cols, "line_no", "outcome.reason", "outcome.bad_column", "line"
    )
    combined_df = outcome_df.select(
        when(is_accepted, struct(*accepted_cols)).alias("good"),
        when(~is_accepted, rejected_row).alias("bad"),
    )
    return materialize_structs(combined_df, "good", "bad")


def summarize_file_outcomes(validated_df: DataFrame) -> DataFrame:
    """Return the ``body_lines`` count and first ``bad_line_no``, if any, for each file_id that has lines."""
    bad_line_no = F.min(when(col("reason").isNotNull(), col("line_no")))
    return validated_df.groupBy("file_id").agg(
        count("*").alias("body_lines"), bad_line_no.alias("bad_line_no")
    )


def _get_field_by_name(name_index: int) -> Column:
    return get("fields", get("positions", name_index))


def _cast_fields(
    lines: DataFrame,
    target_schema: StructType,
    fields: Sequence[Column],
    pad_value: str | None,
    is_too_wide: Column,
) -> DataFrame:
    values, type_errors = [], []
    for column, field in zip(target_schema, fields):
        spark_type = column.dataType.simpleString()
        if spark_type == "string":
            value = null_if_token(
                field if pad_value is None else coalesce(field, lit(pad_value))
            )
        else:
            value = null_if_token(field).try_cast(spark_type)
            type_errors.append(
                when(
                    ~field.rlike(get_validation_pattern(spark_type, NULL_TOKEN)),
                    column.name,
                )
            )
        values.append(value.alias(column.name))
    # Catalyst computes the struct after any filter on the reason, so only accepted lines are cast.
    bad_column = coalesce(*type_errors, lit(None).cast("string"))
    typed_df = lines.withColumns({"row": struct(*values), "bad_column": bad_column})
    return _with_reject_reason(typed_df, is_too_wide)


def _with_reject_reason(lines: DataFrame, is_too_wide: Column) -> DataFrame:
    reason = (
        when(~is_valid_header(), "bad_header")
        .when(~matches_header_width(), "field_count")
        .when(is_too_wide, "too_wide")
        .when(col("bad_column").isNotNull(), "bad_value")
    )
    return lines.withColumn("reason", reason).withColumn(
        "bad_column", when(col("reason") == "bad_value", col("bad_column"))
    )
