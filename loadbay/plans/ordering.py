"""Row numbering, lag/lead and gaps-and-islands without a window over an entire group.

A window puts all rows of a group in one task, and here one folder or source table may hold
most of the data. These helpers partition by range instead, so a group may span any number of tasks.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    when,
)

from loadbay.plans.staging import checkpoint

# monotonically_increasing_id() is the partition ID, followed by this many bits of row index.
ROW_INDEX_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive row number starting at 1 in ``order_by`` order.

    Ties are broken arbitrarily, so ``order_by`` should distinguish all rows that differ.
    ``df`` is scanned twice, once to find the range partition bounds.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets, preceding_rows = [], 0
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(preceding_rows + 1 - (index << ROW_INDEX_BITS))
        preceding_rows += partition_sizes.get(index, 0)
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    return sorted_df.withColumn(output_col, col(output_col) + offset)


def with_adjacent_row(
    numbered_df: DataFrame,
    position_col: str,
    row_offset: int,
    group_cols: Sequence[str],
    **columns: str,
) -> DataFrame:
    """Add ``columns`` (new name: source column) from the row ``row_offset`` positions ahead in the group.

    ``numbered_df`` must come from :func:`number_rows` with ``group_cols`` as the leading sort keys.
    The new columns are null where the group has no such row.
    """
    shifted_df = numbered_df.select(
        *group_cols,
        (col(position_col) - row_offset).alias(position_col),
        *(col(source_col).alias(name) for name, source_col in columns.items()),
    )
    return numbered_df.join(shifted_df, [position_col, *group_cols], "left")


def find_consecutive_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    of_first: Sequence[str] = (),
    of_last: Sequence[str] = (),
    block: int = 100_000,
    largest_group: int | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive positions per group, returning their ``first`` and ``last`` position.

    Each run also includes the ``of_first`` columns from its first row and the ``of_last`` columns from
    its last. Positions must be unique within a group. Runs are first found within blocks of ``block``
    positions; only those on a block boundary, at most two per block, are then merged in a single task.
    That second shuffle is skipped if the row count ``largest_group`` is given and fits in one block.
    """
    first, last = col("first"), col("last")

    def merge_adjacent(ranges_df: DataFrame, partition_key: Column) -> DataFrame:
        running_window = Window.partitionBy(*group_cols, "__scope").orderBy(first)
        return (
            ranges_df.withColumn("__scope", partition_key)
            .withColumn("__gaps", last - F.sum(last - first + 1).over(running_window))
            .groupBy(*group_cols, "__scope", "__gaps")
            .agg(
                F.min(first).alias("first"),
                F.max(last).alias("last"),
                *(min_by(name, first).alias(name) for name in of_first),
                *(max_by(name, last).alias(name) for name in of_last),
            )
            .drop("__scope", "__gaps")
        )

    bounds = {"first": col(position_col), "last": col(position_col)}
    if largest_group is not None and largest_group <= block:
        # Repartition before adding the bounds, so each position is shuffled once rather than twice.
        return merge_adjacent(df.repartition(*group_cols).withColumns(bounds), lit(0))
    single_row_ranges = df.withColumns(bounds)
    on_block_boundary = (pmod(first, lit(block)) == 0) | (
        pmod(last + 1, lit(block)) == 0
    )
    block_runs = merge_adjacent(single_row_ranges, floor(first / block))
    return merge_adjacent(block_runs, when(~on_block_boundary, first))
