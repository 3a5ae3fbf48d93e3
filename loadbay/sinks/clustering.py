"""Z-order clustering, which enables data skipping for filters on any one of several columns.

Each column's values are mapped to quantile ranks, so skew and data types don't matter, and the bits
of the ranks are interleaved. Rows that are close on the resulting curve are close in every column,
which keeps the min/max statistics of each file, row group and page tight.

Clustering has two stages: Spark partitions a large table's rows along a coarse curve, then the task
that writes each partition sorts it along a fine-grained one.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    getbit,
    left,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loadbay.plans.evaluation import evaluate_once
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import materialize

# Bit width of the coarse curve, giving 4,096 cells per table regardless of table size.
_CELL_BITS = 12
_SAMPLED_ROWS = 4000
_MAX_BOUND_CHARS = 100


def with_z_order_position(df: DataFrame, num_columns: int) -> DataFrame:
    """Add ``place``: the fraction, in [0, 1), of a table's rows that precede each row on the Z-order curve.

    ``df`` must have a ``table`` column, its row count ``table_lines``, a ``keys`` array of ``num_columns``
    strings, and a uniformly distributed hash ``lot``. The hash acts as a salt that spreads a cell's rows
    across the cell's range, so positions stay uniform even when one key dominates a table.
    """
    bits_per_column = max(1, _CELL_BITS // num_columns)
    df = materialize(df)
    sample_df = df.where(pmod(xxhash64("lot"), "table_lines") < _SAMPLED_ROWS)
    sorted_samples = (
        sort_array(collect_list(left(col("keys")[i], lit(_MAX_BOUND_CHARS))))
        for i in range(num_columns)
    )

    def compute_quantiles(values: Column) -> Column:
        steps = sequence(lit(1), lit(2**bits_per_column - 1))
        return transform(
            steps,
            lambda step: get(
                values, shiftright(step * array_size(values), bits_per_column)
            ),
        )

    bounds_df = sample_df.groupBy("table").agg(
        transform(array(*sorted_samples), compute_quantiles).alias("bounds")
    )
    ranks = zip_with(
        "keys",
        "bounds",
        lambda key, column_bounds: _bucket_index(key, column_bounds, bits_per_column),
    )
    ranked_df = evaluate_once(
        lookup_join(df, bounds_df, ["table"], "left", ["lot"]), "ranks", ranks
    )
    bucketed_df = ranked_df.withColumn(
        "cell",
        coalesce(_interleave_bits(col("ranks"), num_columns, bits_per_column), lit(0)),
    )

    table_window = Window.partitionBy("table")
    cell_rows = col("count")
    total_rows = F.sum(cell_rows).over(table_window)
    preceding_rows = F.sum(cell_rows).over(table_window.orderBy("cell")) - cell_rows
    cell_ranges_df = (
        bucketed_df.groupBy("table", "cell")
        .count()
        .withColumns(
            {"start": preceding_rows / total_rows, "extent": cell_rows / total_rows}
        )
    )
    jitter = shiftrightunsigned("lot", 40) / 2**24
    joined_df = lookup_join(
        bucketed_df, cell_ranges_df.drop("count"), ["table", "cell"], spread_by=["lot"]
    )
    return joined_df.select(
        *df.columns, (col("start") + col("extent") * jitter).alias("place")
    )


def z_order_row_groups(
    table: pa.Table, columns: Sequence[str], max_rows: int
) -> Iterator[pa.Table]:
    """Sort the table in Z-order, nulls last, and split it into row groups of at most ``max_rows`` rows.

    The curve is discontinuous between cells, and a row group that crossed a discontinuity would span
    half of every column's range. Row groups are therefore aligned to cell boundaries.
    """
    bits_per_column = min(len(table).bit_length() + 1, 63 // len(columns))
    z_values = np.zeros(len(table), np.int64)
    ranks = [
        (pc.rank_quantile(table[name]).to_numpy() * 2.0**bits_per_column).astype(
            np.int64
        )
        for name in columns
    ]
    for bit in reversed(range(bits_per_column)):
        for rank in ranks:
            z_values = z_values << 1 | rank >> bit & 1
    sort_indices = np.argsort(z_values, kind="stable")
    table = table.take(sort_indices)
    return (
        table[start:end]
        for start, end in _split_z_order_range(
            z_values[sort_indices], 0, len(table), max_rows
        )
    )


def _split_z_order_range(
    z_values: np.ndarray, start: int, end: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    """Recursively split a range of sorted Z-values at its highest differing bit until each part fits ``max_rows``."""
    if end - start <= max_rows or z_values[start] == z_values[end - 1]:
        yield from (
            (offset, min(offset + max_rows, end))
            for offset in range(start, end, max_rows)
        )
        return
    split_bit = int(z_values[start] ^ z_values[end - 1]).bit_length() - 1
    split_index = int(
        np.searchsorted(z_values, z_values[end - 1] >> split_bit << split_bit)
    )
    yield from _split_z_order_range(z_values, start, split_index, max_rows)
    yield from _split_z_order_range(z_values, split_index, end, max_rows)


def _bucket_index(key: Column, bounds: Column, num_bits: int) -> Column:
    """Count the sorted bounds that are less than or equal to ``key``, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(num_bits))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(bounds[acc + step - 1] <= key, acc + step).otherwise(
            acc
        ),
    )


def _interleave_bits(ranks: Column, num_columns: int, bits_per_column: int) -> Column:
    bit_values = (
        getbit(ranks[i], lit(bit))
        for bit in reversed(range(bits_per_column))
        for i in range(num_columns)
    )
    return reduce(lambda acc, bit_value: acc * 2 + bit_value, bit_values, lit(0))
