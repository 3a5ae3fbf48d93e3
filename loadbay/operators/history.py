"""Track schema and data changes between consecutive exports of each source table.

A source table's versions are its files with a valid header, ordered by modification time, then path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    array_size,
    col,
    count_if,
    element_at,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from loadbay.functions.export_format import source_table
from loadbay.functions.values import parse_value
from loadbay.operators.headers import is_valid_header
from loadbay.operators.rows import select_named_fields
from loadbay.plans.ordering import find_consecutive_runs, number_rows, with_adjacent_row
from loadbay.plans.staging import stage
from loadbay.sources.exports import Exports
from loadbay.sources.tables import LOOKUP_COLUMNS

SERIES_KEYS = ["source_table"]


def versions(headers: DataFrame) -> DataFrame:
    """Return the valid headers with ``source_table`` and a ``version`` that is consecutive per table."""
    valid_headers = headers.where(is_valid_header()).withColumn(
        "source_table", source_table(col("path"))
    )
    return number_rows(
        valid_headers, ["source_table", "modified_at", "path"], "version"
    )


def detect_schema_changes(headers: DataFrame) -> DataFrame:
    """Return the versions whose header differs from the previous version's, with the differences."""
    with_previous = with_adjacent_row(
        versions(headers),
        "version",
        -1,
        SERIES_KEYS,
        previous_file_id="file_id",
        old_names="names",
        old_types="spark_types",
    )
    common_names = array_intersect("names", "old_names")

    def has_type_changed(name: Column) -> Column:
        def get_declared_type(names_column: str, types_column: str) -> Column:
            return element_at(
                types_column, array_position(names_column, name).cast("int")
            )

        return get_declared_type("names", "spark_types") != get_declared_type(
            "old_names", "old_types"
        )

    return with_previous.where("names <> old_names OR spark_types <> old_types").select(
        "file_id",
        "source_table",
        "previous_file_id",
        sort_array(array_except("names", "old_names")).alias("added"),
        sort_array(array_except("old_names", "names")).alias("removed"),
        sort_array(F.filter(common_names, has_type_changed)).alias("retyped"),
        (common_names != array_intersect("old_names", "names")).alias("reordered"),
    )


def diff_snapshots(exports: Exports) -> DataFrame:
    """Count each version's unchanged, added and removed body lines relative to the previous version.

    Each line is emitted as new for its own version and as old for the next. A single aggregation
    by version and line text then compares the two, which avoids joining files to each other.
    """
    file_versions = versions(exports.headers()).select(
        "file_id", "source_table", "version"
    )
    with_adjacent = with_adjacent_row(
        file_versions, "version", -1, SERIES_KEYS, previous_file_id="file_id"
    )
    with_adjacent = stage(
        with_adjacent_row(
            with_adjacent, "version", 1, SERIES_KEYS, next_file_id="file_id"
        )
    )
    diff_sides = posexplode(array("file_id", "next_file_id")).alias("is_old", "file_id")
    new_count, old_count = col("new"), col("old")
    diff_counts = (
        exports.body(with_adjacent.select("file_id", "next_file_id"))
        .select("line", diff_sides)
        .where(col("file_id").isNotNull())
        .groupBy("file_id", "line")
        .agg(F.sum(1 - col("is_old")).alias("new"), F.sum("is_old").alias("old"))
        .groupBy("file_id")
        .agg(
            F.sum(least(new_count, old_count)).alias("kept_lines"),
            F.sum(greatest(new_count - old_count, lit(0))).alias("added_lines"),
            F.sum(greatest(old_count - new_count, lit(0))).alias("removed_lines"),
        )
    )
    files = with_adjacent.rows.select("file_id", "previous_file_id")
    return files.join(diff_counts, "file_id", "left").fillna(0, diff_counts.columns[1:])


def compute_quantity_periods(exports: Exports) -> DataFrame:
    """Return validity periods: ranges of consecutive versions where a model's part has the same quantity."""
    required_columns = ["model", "partnumber", "qty"]
    headers = exports.headers().where(
        array_size(array_except(lit(required_columns), "names")) == 0
    )
    file_versions = versions(headers)
    max_versions = (
        file_versions.groupBy(*SERIES_KEYS).count().agg(F.max("count")).first()[0]
    )
    with_valid_to = with_adjacent_row(
        file_versions, "version", 1, SERIES_KEYS, valid_to="modified_at"
    )
    version_columns = ["source_table", "version", "modified_at", "valid_to"]
    lines = select_named_fields(
        exports, with_valid_to, required_columns, *version_columns
    )
    qty = parse_value(col("qty"), "bigint")
    quantities = (
        lines.dropna(subset=["model", "partnumber"])
        .where(col("qty").isNull() | qty.isNotNull())
        .groupBy("file_id", *version_columns, "model", "partnumber")
        .agg(max_by(qty, "line_no").alias("qty"))
    )
    periods = find_consecutive_runs(
        quantities,
        [*SERIES_KEYS, *required_columns],
        "version",
        ["file_id", "modified_at"],
        ["valid_to"],
        largest_group=max_versions,
    )
    return periods.select(
        "source_table",
        "model",
        "partnumber",
        col("file_id").alias("first_file_id"),
        "qty",
        col("modified_at").alias("valid_from"),
        "valid_to",
        (col("last") - col("first") + 1).alias("version_count"),
    )


def compute_replace_impact(table: DataFrame, exports: Exports) -> DataFrame:
    """Return the keys whose row count would change if the latest versions replaced ``table``."""
    latest_headers = (
        exports.headers()
        .where(is_valid_header())
        .groupBy(source_table(col("path")))
        .agg(
            F.max(
                struct("modified_at", "path", "file_id", "names", "width", "problem")
            ).alias("file")
        )
        .select("file.*")
    )
    new_rows = select_named_fields(exports, latest_headers, LOOKUP_COLUMNS).select(
        *LOOKUP_COLUMNS, lit(True).alias("is_new")
    )
    old_rows = table.select(*LOOKUP_COLUMNS, lit(False).alias("is_new"))
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "dropped")
        .otherwise("recounted")
    )
    return (
        old_rows.union(new_rows)
        .groupBy(*LOOKUP_COLUMNS)
        .agg(
            count_if(~col("is_new")).alias("old_rows"),
            count_if("is_new").alias("new_rows"),
        )
        .where("old_rows <> new_rows")
        .withColumn("effect", change_type)
    )
