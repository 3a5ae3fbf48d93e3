"""Upsert exports into an existing table by key instead of rebuilding it."""

import logging
from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    get,
    isnull,
    max_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadbay.functions.values import column_named
from loadbay.operators import rows
from loadbay.plans.evaluation import run_concurrently
from loadbay.plans.joins import count_keys, lookup_join
from loadbay.plans.staging import Staged, materialize, stage
from loadbay.sinks.tables import ParquetTable, Table
from loadbay.sources.exports import Exports

log = logging.getLogger(__name__)


def merge_exports(
    exports: Exports,
    target: ParquetTable,
    key_columns: Sequence[str],
    quarantine: Table,
) -> DataFrame:
    """Upsert the latest record for each key into ``target``, matching columns by name.

    Records are ordered by file modification time, path and line number. The latest one updates
    the columns listed in its file's header in every matching row, or is inserted if no row matches.
    Records that are invalid or have a null in any of the ``key_columns`` go to ``quarantine``.
    The merge is idempotent, and a failure leaves the existing table intact. If another job writes
    to the table concurrently, the merge fails rather than overwrite those changes.
    Returns the merged table with each row's ``merge_action``.
    """
    existing_df = target.read()
    positions = rows.get_column_positions(existing_df.columns).alias("positions")
    files = stage(
        exports.headers().select(
            *rows.FILE_CONTEXT_COLUMNS, "modified_at", "path", positions
        )
    )
    ordering_key = struct("modified_at", "path", "line_no").alias("age")
    validated_df = _validate_keyed_lines(
        exports, files, existing_df.schema, key_columns
    )
    accepted_df, rejected_df = rows.split_accepted_rejected(
        validated_df, ["row", "positions", ordering_key], ["file_id", "path"]
    )
    # The merge inserts only new keys, one row each, so these counts can be reused for the merged table.
    existing_key_counts = count_keys(existing_df, key_columns)
    changes_df = _compute_changes(accepted_df, existing_key_counts.rows, key_columns)
    staged_changes, _ = run_concurrently(
        exports.spark,
        lambda: stage(changes_df, materialize),
        lambda: quarantine.replace(rejected_df),
    )

    def merge_column(index: int, name: str) -> Column:
        is_in_header = get("__positions", index) >= 0
        return (
            when(is_in_header, col("__row")[name])
            .otherwise(column_named(name))
            .alias(name)
        )

    joined_df = lookup_join(
        existing_df,
        staged_changes.where("__action = 'updated'"),
        key_columns,
        "left",
        key_counts=existing_key_counts,
    )
    updated_df = joined_df.select(
        *starmap(merge_column, enumerate(existing_df.columns))
    )
    target.replace(
        updated_df.union(
            staged_changes.rows.where("__action = 'inserted'").select("__row.*")
        ),
        based_on=existing_df,
    )
    log.info("merged %d keys into %s", staged_changes.count, target.path)
    merged_df = lookup_join(
        target.read(),
        staged_changes.select(*key_columns, "__action"),
        key_columns,
        "left",
        key_counts=existing_key_counts,
    )
    return merged_df.select(
        *map(column_named, existing_df.columns),
        expr("coalesce(__action, 'untouched') AS merge_action")
    )


def _compute_changes(
    accepted_df: DataFrame, existing_key_counts: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the ``__row``, ``__positions`` and ``__action`` of the latest record for each incoming key.

    The target's existing keys are unioned into the deduplication aggregate, which avoids a separate join.
    """
    keyed_df = accepted_df.withColumns({name: col("row")[name] for name in key_columns})
    action = (
        when(col("__rows").isNull(), "inserted").otherwise("updated").alias("__action")
    )
    return (
        keyed_df.unionByName(existing_key_counts, allowMissingColumns=True)
        # This is a sort-based aggregate, which is much faster when the grouping key starts with a hash.
        .groupBy(xxhash64(*key_columns), *key_columns)
        .agg(
            max_by(struct("row", "positions"), "age").alias("line"),
            F.max("__rows").alias("__rows"),
        )
        .where(col("line").isNotNull())
        .select(
            *key_columns,
            col("line.row").alias("__row"),
            col("line.positions").alias("__positions"),
            action
        )
    )


def _validate_keyed_lines(
    exports: Exports, files: Staged, schema: StructType, key_columns: Sequence[str]
) -> DataFrame:
    validated_df = rows.cast_by_name(exports.body(files), schema)
    has_null_key = array_contains(
        array(*(isnull(col("row")[name]) for name in key_columns)), True
    )
    return validated_df.withColumn(
        "reason", coalesce("reason", when(has_null_key, "no_key"))
    )
