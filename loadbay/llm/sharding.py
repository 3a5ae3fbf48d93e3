"""Jump consistent hashing (Lamping and Veach, 2014) as a column expression.

A key's shard depends only on the key and the number of shards, so no hash ring is needed.
Adding a shard moves 1/(n+1) of the keys, all of them to the new shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    lit,
    raise_error,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from loadbay.llm.columns import let, unique_column_name
from loadbay.llm.scratch import estimate_partition_count, store

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = (1 << 32) - 1

# A key needs about ln(n) jumps. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128

_CELL_BYTES = 32 << 20


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit ``key``, matching other jump hash implementations."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(f"shards must be a positive 32-bit number, not {num_shards}")

    def build_accumulator(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.alias("state"), shard.alias("shard"), target.alias("target")
        )

    def jump(acc: Column, _: Column) -> Column:
        def advance(state: Column) -> Column:
            stride = lit(float(1 << 31)) / (shiftrightunsigned(state, 33) + 1)
            return build_accumulator(
                state, acc["target"], ((acc["target"] + 1) * stride).cast("long")
            )

        return when(
            acc["target"] < num_shards, let(_next_lcg_state(acc["state"]), advance)
        ).otherwise(acc)

    def extract_shard(acc: Column) -> Column:
        jump_limit_error = raise_error("jump hash did not finish")
        return (
            when(acc["target"] >= num_shards, acc["shard"])
            .otherwise(jump_limit_error)
            .cast("int")
        )

    zero = lit(0).cast("long")
    jumps = sequence(lit(1), lit(min(num_shards, _MAX_JUMPS)))
    return aggregate(
        jumps, build_accumulator(key.cast("long"), zero, zero), jump, extract_shard
    )


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Keys that cast to the same string share a shard, as do all nulls."""
    key = col(key) if isinstance(key, str) else key
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", order_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, each row's consecutive zero-based index within its shard.

    Rows in a shard are ordered pseudo-randomly by a hash of ``key`` and ``order_by``, regardless of
    input partitioning. Rows that tie on these columns get adjacent slots. If a key is skewed, pass
    columns that distinguish its rows in ``order_by`` so that numbering is spread across tasks.

    No task processes a whole shard: the hash range is split into cells that are numbered independently,
    then offset by the cumulative cell sizes. Null keys count as one key, and empty input gives empty
    output. Text is only passed through, so null, empty and very long texts need no special handling.
    """
    order_cols = [key, *order_by]
    cell_col, offset_col, index_col = (
        unique_column_name(df, name) for name in ("cell", "first_slot", "place")
    )
    cell_bits = (4 * estimate_partition_count(df, _CELL_BYTES)).bit_length()
    sort_hash = xxhash64(*order_cols)
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            cell_col: shiftright(sort_hash, 64 - cell_bits),
        }
    )

    shard_window = Window.partitionBy("shard").orderBy(cell_col)
    cell_sizes_df = sharded_df.groupBy("shard", cell_col).agg(
        count("*").alias(offset_col)
    )
    offsets_df = store(
        cell_sizes_df.withColumn(
            offset_col, F.sum(offset_col).over(shard_window) - col(offset_col)
        )
    )

    cell_window = Window.partitionBy("shard", cell_col).orderBy(sort_hash, *order_cols)
    return (
        sharded_df.withColumn(index_col, row_number().over(cell_window) - 1)
        .join(offsets_df, ["shard", cell_col])
        .withColumn("slot", col(offset_col) + col(index_col))
        .drop(cell_col, offset_col, index_col)
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write ``df`` as Parquet partitioned by shard. Large shards are split into multiple files."""
    sharded_df = df.withColumn("shard", shard_for_key(key, num_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def find_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard`` added."""
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "new_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded_df.where(col("shard") != col("new_shard"))


def _next_lcg_state(state: Column) -> Column:
    """Compute ``state * multiplier + 1`` modulo 2**64 in 32-bit halves, because ANSI mode fails on overflow."""
    low = state.bitwiseAND(_LOW_32_MASK)
    high = shiftrightunsigned(state, 32)
    # Treat both halves of the multiplier as signed so that no product overflows 64 bits.
    multiplier_low = (_LCG_MULTIPLIER & _LOW_32_MASK) - (1 << 32)
    multiplier_high = (_LCG_MULTIPLIER - multiplier_low) >> 32
    low_term = low * multiplier_low + 1
    cross_terms = (high * multiplier_low).bitwiseAND(_LOW_32_MASK) + (
        low * multiplier_high
    ).bitwiseAND(_LOW_32_MASK)
    return shiftleft(shiftright(low_term, 32) + cross_terms, 32).bitwiseOR(
        low_term.bitwiseAND(_LOW_32_MASK)
    )
