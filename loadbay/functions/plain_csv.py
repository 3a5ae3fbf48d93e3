"""Column expressions for plain CSV: one header line, then one record per line, skipping blank lines.

Double-quoted fields may contain commas and backslash-escaped quotes. Empty fields are null.
Spark's built-in CSV reader supports one schema per scan, whereas these expressions can
parse files with any number of different headers in a single scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    repeat,
    replace,
    sequence,
    split,
    substring,
    transform,
    trim,
    when,
    zip_with,
)

_FIELD_AND_COMMA = r'("(?:[^"\\]++|\\"|\\)*+"|[^,]*+),'
_FIRST_NON_BLANK_LINE = r"(?<![^\r\n]) *+[^ \r\n][^\r\n]*+"


def split_lines(content: Column) -> Column:
    """Split text on LF, CRLF or CR line endings."""
    for line_ending in ("\r\n", "\r"):
        content = replace(content, lit(line_ending), lit("\n"))
    return split(content, "\n")


def is_filled(line: Column) -> Column:
    """Check whether a line contains any character other than a space."""
    return trim(line) != ""


def header_line(content: Column) -> Column:
    """Return the first non-blank line, or null if there is none."""
    return regexp_substr(content, lit(_FIRST_NON_BLANK_LINE))


def record_lines(content: Column) -> Column:
    """Return the non-blank lines after the header."""
    return F.slice(F.filter(split_lines(content), is_filled), 2, 2**31 - 2)


def raw_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def field_value(raw: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty or missing."""
    is_quoted = raw.startswith('"') & raw.endswith('"') & (raw != '"')
    unquoted = replace(substring(raw, 2, length(raw) - 2), lit('\\"'), lit('"'))
    return when(is_quoted, when(raw != '""', unquoted)).when(raw != "", raw)


def parse_header_names(line: Column) -> Column:
    """Parse the column names from a header line. Empty names become null."""
    return transform(raw_fields(line), field_value)


def parse_record_fields(line: Column, names: Column) -> Column:
    """Parse one value per column, padding short records with nulls and dropping extra fields."""
    fields = F.slice(raw_fields(line), 1, array_size(names))
    return zip_with(fields, names, lambda raw, _: field_value(raw))


def folded_name(name: Column) -> Column:
    """Normalize a column name for comparison: trim, lowercase and replace null with an empty string."""
    return coalesce(lower(trim(name)), lit(""))


def make_unique_column_names(names: Column) -> Column:
    """Make column names unique by appending the column index to empty or duplicate names.

    Underscores are then appended until the new name matches no name in the header, ignoring case.
    """
    lowercase_names = transform(names, lambda name: lower(name))

    def make_unique(name: Column, index: Column) -> Column:
        is_first = array_position(lowercase_names, lower(name)) == index + 1
        candidates = transform(
            sequence(lit(0), array_size(names)),
            lambda n: concat_ws("", name, lit("_c"), index, repeat(lit("_"), n)),
        )
        unused = F.filter(
            candidates,
            lambda candidate: array_position(lowercase_names, lower(candidate)) == 0,
        )
        return when(is_first, name).otherwise(get(unused, 0))

    return transform(names, make_unique)


def column_position(names: Column, target_name: Column) -> Column:
    """Return the 1-based position of the first case-insensitive match for ``target_name``, or 0 if none."""
    return array_position(
        transform(names, lambda name: lower(name)), lower(target_name)
    ).cast("int")


def format_record(cells: Column) -> Column:
    """Format a record as Spark's CSV writer would, trimming values and quoting them where needed."""

    def format_cell(cell: Column) -> Column:
        text = trim(cell)
        quoted = concat(lit('"'), regexp_replace(text, r'["\\]', r"\\$0"), lit('"'))
        return when(text.contains(",") | text.contains('"'), quoted).otherwise(text)

    line = array_join(transform(cells, format_cell), ",", "")
    # A record with a single null field would be written as a blank line, which every reader skips.
    return regexp_replace(line, r"\A\z", '""')
