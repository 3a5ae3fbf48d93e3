"""Object key validation and safe output naming for the converter."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    call_function,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    right,
    sequence,
    sha2,
    split,
    substring,
    substring_index,
    transform,
    when,
)

# The converter accepts objects of at least this size with one of these extensions (case-insensitive).
MIN_SIZE_BYTES = 3
EXTENSIONS = ("csv", "txt")
OUTPUT_PREFIX = "out_"

_SAFE_NAME_PATTERN = r"[A-Za-z0-9][\w.-]*+"


def is_large_enough(size_bytes: Column) -> Column:
    return size_bytes >= MIN_SIZE_BYTES


def has_csv_extension(key: Column) -> Column:
    return key.rlike(rf"\.(?i:{'|'.join(EXTENSIONS)})\z")


def validate_object(key: Column, size_bytes: Column) -> Column:
    """Return an object's first validation error, or ``ok``. A null size means the object doesn't exist."""
    return (
        when(size_bytes.isNull(), "missing")
        .when(~is_large_enough(size_bytes), "too_small")
        .when(~has_csv_extension(key), "bad_extension")
        .otherwise("ok")
    )


def output_name(key: Column) -> Column:
    """Return a conversion's output name: ``OUTPUT_PREFIX`` followed by the key up to its first dot."""
    return concat(lit(OUTPUT_PREFIX), substring_index(key, ".", 1))


def output_format(filetype: Column) -> Column:
    """Return ``parquet`` if ``filetype`` is exactly ``parquet``, otherwise ``csv``."""
    return when(filetype == "parquet", "parquet").otherwise("csv")


def parent_folder(key: Column) -> Column:
    """Return the key's prefix up to and including the last slash, or an empty string at the bucket root."""
    return regexp_extract(key, r"(?s)\A(?:.*/)?", 0)


def ancestor_folders(folder: Column) -> Column:
    """Return a folder and all its ancestors, including the bucket root as an empty string."""
    depths = sequence(lit(0), array_size(split(folder, "/")) - 1)

    def get_prefix_at_depth(depth: Column) -> Column:
        prefix = call_function("substring_index", folder, lit("/"), depth)
        return when(depth == 0, "").otherwise(concat(prefix, lit("/")))

    return transform(depths, get_prefix_at_depth)


def sanitize_path(name: Column, flat: bool = False) -> Column:
    """Convert an untrusted name to a safe relative path. Distinct names map to distinct paths.

    Safe names are unchanged and may include directories unless ``flat`` is set. Any other name
    could escape the output root, be treated as hidden by Spark or be too long, so it is replaced
    with a hash followed by a sanitized suffix of the name.
    """
    path_pattern = (
        _SAFE_NAME_PATTERN
        if flat
        else rf"{_SAFE_NAME_PATTERN}(?:/{_SAFE_NAME_PATTERN})*+"
    )
    is_safe = name.rlike(rf"\A(?=.{{1,200}}\z){path_pattern}\z")
    sanitized_suffix = right(regexp_replace(name, r"[^A-Za-z0-9.-]", "_"), lit(80))
    digest = substring(sha2(name, 256), 1, 32)
    return when(is_safe, name).otherwise(concat(digest, lit("~"), sanitized_suffix))
