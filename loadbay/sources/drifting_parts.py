"""Read a CSV table with schema drift, where part files add, drop and reorder columns over time.

Columns are matched by name, and partition directories such as ``day=2024-03-01`` become columns too.
Only the column names are collected to the driver. Each part gets a small array of field indexes, so a
single scan handles any number of distinct headers without growing the query plan.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    struct,
    transform,
    trim,
    try_url_decode,
    when,
)

from loadbay.errors import InvalidFileError
from loadbay.functions import plain_csv
from loadbay.functions.values import string_array
from loadbay.plans.evaluation import evaluate_once
from loadbay.plans.staging import stage
from loadbay.sinks.tables import Table
from loadbay.sources.csv_parts import Parts, build_rejection_error

log = logging.getLogger(__name__)

MAX_COLUMNS = 2000

# The placeholder that Hive and Spark write for a null partition value.
_HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_DIR_PATTERN = r"(?<![^/])([^/=]+)=([^/]*)/"


def read_by_name(
    directory: str,
    listing: DataFrame,
    quarantine_table: Table | None = None,
    max_columns: int = MAX_COLUMNS,
) -> tuple[list[str], DataFrame]:
    """Return the merged column names, and each record's ``line_no`` and raw ``fields`` aligned to them.

    Name matching ignores case and surrounding spaces. The most common header sets the initial order and
    spelling, and other headers append their new columns. Columns missing from a part are null. A partition
    key that collides with a header column is renamed to ``<key>_folder``, so both values are kept.

    Binary or corrupt files raise an error that lists them. If ``quarantine_table`` is given, it is instead
    overwritten with their ``path`` and ``problem``, and all their records are skipped. Exceeding
    ``max_columns`` also raises an error; this can happen when parts have no header row.
    """
    parts = Parts.of(directory, listing).inflate()
    problems = stage(parts.problems())
    if quarantine_table is not None:
        log.info(
            "set %d files of %s aside",
            quarantine_table.replace(problems.rows),
            directory,
        )
    elif problems.count:
        raise build_rejection_error(directory, problems.rows)

    valid_parts = parts.described.rows.where("verdict = 'ok'").join(
        problems.rows, "path", "left_anti"
    )
    part_headers = stage(
        valid_parts.select(
            "file_id",
            "path",
            "header_line_no",
            *_header_and_partition_columns(col("names"), col("path"))
        )
    )
    names = _merge_column_names(part_headers.rows, max_columns + 1)
    if not 0 < len(names) <= max_columns:
        raise InvalidFileError(directory, "too_many_columns" if names else "no_columns")

    with_keys = evaluate_once(
        part_headers.rows, "keys", transform("names", lambda name: lower(name))
    )
    field_indexes = transform(string_array(names), _field_index).alias("places")
    records = parts.records(
        with_keys.select("file_id", "header_line_no", "folder_fields", field_indexes)
    )
    with_fields = evaluate_once(
        records, "own", concat("folder_fields", plain_csv.raw_fields(col("line")))
    )
    return names, with_fields.select(
        "line_no", transform("places", lambda index: get("own", index)).alias("fields")
    )


def _header_and_partition_columns(
    header: Column, path: Column
) -> tuple[Column, Column]:
    """Return a part's ``names`` (header columns, then partition keys) and partition values as ``folder_fields``."""

    def extract_from_partition_dirs(group: int) -> Column:
        return transform(
            regexp_extract_all(path, lit(_PARTITION_DIR_PATTERN), group),
            _percent_decode,
        )

    def disambiguate_key(key: Column) -> Column:
        is_in_header = array_contains(
            transform(header, plain_csv.folded_name), plain_csv.folded_name(key)
        )
        return when(is_in_header, concat(key, lit("_folder"))).otherwise(key)

    def to_csv_field(value: Column) -> Column:
        quote = lit('"')
        return when(
            value != _HIVE_NULL_PARTITION,
            concat(quote, replace(value, quote, lit('\\"')), quote),
        )

    all_names = concat(
        header, transform(extract_from_partition_dirs(1), disambiguate_key)
    )
    trimmed = transform(
        all_names, lambda name: when(plain_csv.is_filled(name), trim(name))
    )
    return plain_csv.make_unique_column_names(trimmed).alias("names"), transform(
        extract_from_partition_dirs(2), to_csv_field
    ).alias("folder_fields")


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes. Plus signs are preserved because writers neither escape them nor use them for spaces."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _merge_column_names(parts: DataFrame, limit: int) -> list[str]:
    headers = parts.groupBy("names").agg(
        (-count("*")).alias("rarity"), F.min("path").alias("path")
    )
    columns = headers.select(
        "rarity", "path", posexplode("names").alias("place", "name")
    )
    first_occurrences = columns.groupBy(lower("name")).agg(
        F.min(struct(*columns.columns)).alias("first")
    )
    return [
        row["first"]["name"] for row in first_occurrences.orderBy("first").take(limit)
    ]


def _field_index(name: Column) -> Column:
    """Return a column's index into the partition values followed by the record's fields, or null if absent.

    Partition values come first so that a record's extra fields never map to a column.
    """
    position = array_position("keys", lower(name)).cast("int")
    return when(
        position > 0, (position - 1 + array_size("folder_fields")) % array_size("keys")
    )
