"""Sketches and histograms of large deliveries, for sizing tables and predicting data skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    call_function,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loadbay import storage
from loadbay.operators.field_profiles import explode_field_values, stage_valid_headers
from loadbay.operators.rows import select_named_fields
from loadbay.plans.joins import lookup_join
from loadbay.sources.exports import Exports

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# Sketches are pre-merged in this many tasks before the final merge, regardless of input partition count.
_MERGE_TASKS = 64


def select_key_fields(exports: Exports, column_names: Sequence[str]) -> DataFrame:
    """Select ``column_names`` from all well-formed lines, with their file's ``delivery_day``."""
    headers = exports.headers().withColumn(
        "delivery_day", col("modified_at").cast("date")
    )
    return select_named_fields(exports, headers, column_names, "delivery_day")


def estimate_cardinalities(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Estimate distinct counts per column and delivery_day; a null day marks the overall total.

    The total is computed by merging the daily HyperLogLog sketches, so the input is scanned once.
    """

    def summarize_column(name: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), HLL_PRECISION)
        fields = (lit(name), count(name), sketch)
        return struct(
            *map(Column.alias, fields, ("column_name", "value_count", "sketch"))
        )

    daily_sketches = (
        lines.groupBy("delivery_day")
        .agg(array(*map(summarize_column, column_names)).alias("summaries"))
        .select("delivery_day", inline("summaries"))
        .where("value_count > 0")
    )
    daily_keys = ["column_name", "delivery_day"]
    overall_keys = ["column_name"]
    return daily_sketches.groupingSets([daily_keys, overall_keys], *daily_keys).agg(
        F.sum("value_count").alias("value_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def find_frequent_values(
    lines: DataFrame, column_names: Sequence[str], min_frequency: float = 0.01
) -> DataFrame:
    """Find each column's heavy hitters: all values that reach ``min_frequency``, and none below half of it.

    Only frequent-items sketches are shuffled. Their error is within an eighth of ``min_frequency``,
    and the cutoff is a quarter of ``min_frequency`` away from either bound.
    """
    top_k = math.ceil(2 / min_frequency)
    max_items_tracked = math.ceil(30 / min_frequency)
    values = lines.unpivot([], list(column_names), "column_name", "value").dropna()
    frequent_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        values.groupBy("column_name", spark_partition_id() % _MERGE_TASKS)
        .agg(
            count("*").alias("count"),
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(F.sum("count").alias("total_count"), frequent_items.alias("frequent"))
        .select(
            "column_name",
            "total_count",
            inline("frequent").alias("key_value", "count_estimate"),
        )
        .where(col("count_estimate") >= 0.75 * min_frequency * col("total_count"))
        .select("column_name", "key_value", "total_count", "count_estimate")
    )


def compute_length_quantiles(
    exports: Exports, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the non-null count, maximum length and length percentiles for each column name.

    Uses a histogram, which is mergeable like a quantile sketch but exact. It stays small
    because n distinct lengths require n * n / 2 characters of input.
    """
    values = explode_field_values(
        exports, stage_valid_headers(exports).select("file_id", "width", "names")
    )
    histogram = (
        values.where(col("value").isNotNull())
        .groupBy(
            get("names", col("col_no")).alias("column_name"),
            length("value").alias("length"),
        )
        .count()
    )
    column_window = Window.partitionBy("column_name")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("count").over(column_window.orderBy("length")),
            "total": F.sum("count").over(column_window),
        }
    )
    return cumulative_counts.groupBy("column_name").agg(
        F.max("total").alias("value_count"),
        F.max("length").alias("max_length"),
        *(
            F.min(when(100 * col("up_to") >= p * col("total"), col("length"))).alias(
                f"p{p}"
            )
            for p in percentiles
        ),
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A blocked Bloom filter stored as a table of 64-bit words, so that it has no size limit.

    Each value sets a few bits in one word (Putze, Sanders and Singler, 2007). The filter is built with an
    aggregation and probed with a join. It uses under 4 bytes per value for a false positive rate under 1%.
    """

    spark: SparkSession
    path: str

    VALUES_PER_WORD = 4.5
    BITS_PER_VALUE = 6
    MIN_WORDS = 2048

    def build(self, df: DataFrame, column: str) -> None:
        """Build the filter from the non-null values of a column, overwriting any existing filter."""
        values = df.select(column).dropna()
        distinct_count = values.agg(approx_count_distinct(column, 0.02)).first()[0]
        num_words = max(
            self.MIN_WORDS, math.ceil(distinct_count / self.VALUES_PER_WORD)
        )
        filter_df = values.groupBy(
            self._word_no(column, num_words).alias("word_no")
        ).agg(bit_or(self._bits(column)).alias("bits"))
        filter_df.withColumn("words", lit(num_words).cast("bigint")).write.parquet(
            self.path, "overwrite"
        )

    def screen(
        self, df: DataFrame, column: str, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Probe the filter and add ``maybe_present``, which is false only for values that are definitely absent."""
        filter_df = self.spark.read.parquet(storage.literal_path(self.path))
        metadata = filter_df.select("words").first()
        probe_df = df.withColumn(
            "word_no", self._word_no(column, metadata.words if metadata else 1)
        )
        joined_df = lookup_join(
            probe_df, filter_df.drop("words"), ["word_no"], "left", spread_by
        )
        bitmask = self._bits(column)
        maybe_present = col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return joined_df.select(*df.columns, maybe_present.alias("maybe_present"))

    @staticmethod
    def _word_no(column: str, num_words: int) -> Column:
        return pmod(xxhash64(column), lit(num_words))

    def _bits(self, column: str) -> Column:
        second_hash = xxhash64(column, lit("bits"))
        one = lit(1).cast("bigint")
        bit_offsets = (
            shiftright(second_hash, 6 * i).bitwiseAND(63)
            for i in range(self.BITS_PER_VALUE)
        )
        return reduce(
            Column.bitwiseOR,
            (
                call_function("shiftleft", one, offset.cast("int"))
                for offset in bit_offsets
            ),
        )
