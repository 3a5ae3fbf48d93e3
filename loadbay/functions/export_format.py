"""Column expressions for the export format: a five-line preamble, then unquoted, comma-separated rows.

Line 2 contains the column names and line 3 their declared types. Every comma is a delimiter,
quotes are literal characters, and a field that is exactly ``None`` is null.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    expr,
    format_string,
    lit,
    lower,
    map_keys,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    trim,
    try_element_at,
    upper,
    when,
    zip_with,
)

from loadbay.functions.values import DECLARED_TYPES

PREAMBLE_LINES = 5
NAMES_LINE = 2
TYPES_LINE = 3
NULL_TOKEN = "None"

# The character that loaders clean from data lines by default, and the replacements they use.
BACKSLASH = "\\"
DELETE_BACKSLASH = ""
UNDERSCORE_BACKSLASH = "_"


def clean_text(text: Column, replacement: str, characters: str = BACKSLASH) -> Column:
    """Replace each of ``characters`` (backslash by default). None is treated as an escape character."""
    if len(characters) == 1:
        return replace(text, lit(characters), lit(replacement))
    pattern = "|".join(map(re.escape, characters)) or "(?!)"
    return regexp_replace(text, pattern, re.sub(r"[$\\]", r"\\\g<0>", replacement))


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping trailing empty fields."""
    return split(line, ",")


def null_if_token(field: Column) -> Column:
    """Convert the null token to null. Empty fields stay empty."""
    return when(field != NULL_TOKEN, field)


def pad_field(field: Column, spark_type: Column) -> Column:
    """Fill a field missing from a file narrower than its table: empty for strings, null for other types."""
    return coalesce(field, when(spark_type == "string", ""))


def header_columns(
    preamble_line_count: Column,
    names_line: Column,
    types_line: Column,
    declared_types: Mapping[str, str] = DECLARED_TYPES,
) -> dict[str, Column]:
    """Parse and validate a header, given its names line, types line and preamble line count.

    ``names`` and ``types`` are trimmed and lowercased, ``spark_types`` holds the corresponding
    Spark types, and ``problem`` is the validation error, or null if the header is valid.
    """
    names, types = (
        split(lower(trim(line)), " *, *") for line in (names_line, types_line)
    )
    map_entries = ", ".join(
        f"'{name}', '{spark_type}'" for name, spark_type in declared_types.items()
    )
    type_map = expr(f"map({map_entries})")
    width = array_size(names)
    validation_error = (
        when(coalesce(preamble_line_count, lit(0)) < PREAMBLE_LINES, "too_short")
        .when(width != array_size(types), "count_mismatch")
        .when(array_contains(names, ""), "empty_name")
        .when(width != array_size(array_distinct(names)), "repeated_name")
        .when(array_size(array_except(types, map_keys(type_map))) > 0, "unknown_type")
    )
    return {
        "names": names,
        "types": types,
        "spark_types": transform(types, lambda name: try_element_at(type_map, name)),
        "width": width,
        "problem": validation_error,
    }


def column_ddl(names: Column, types: Column) -> Column:
    """Format a header as a DDL column list with quoted identifiers."""

    def format_column(name: Column, declared_type: Column) -> Column:
        sql_type = when(declared_type == "string", "VARCHAR").otherwise(
            upper(declared_type)
        )
        return format_string(
            '"%s" %s NULL', replace(name, lit('"'), lit('""')), sql_type
        )

    return array_join(zip_with(names, types, format_column), ", ")


def source_table(path: Column) -> Column:
    """Return an export's source table name: the file's basename without ``.csv``."""
    return regexp_replace(substring_index(path, "/", -1), r"\.csv\z", "")
