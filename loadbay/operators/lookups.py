"""Search and paginate a loaded table."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from loadbay.functions.values import column_named
from loadbay.plans.joins import fits_broadcast, lookup_join
from loadbay.plans.ordering import number_rows
from loadbay.plans.staging import stage

NO_OFFSET = -1

# Expected number of sampled rows within the pagination depth. The upper bound is taken at
# 1.5 times this rank as a safety margin.
_SAMPLED_ROWS = 200


class Page(NamedTuple):
    limit: int
    offset: int = NO_OFFSET

    @property
    def skipped(self) -> int:
        return 0 if self.offset == NO_OFFSET else self.offset


def search(table: DataFrame, **filters: str | None) -> DataFrame:
    """Return the rows that match all non-null equality filters, which are pushed down to the scan."""
    for name, value in filters.items():
        if value is not None:
            table = table.where(column_named(name) == value)
    return table


def get_most_frequent_filters(
    lookups: DataFrame, columns: Sequence[str]
) -> dict[str, str]:
    """Return the most frequent value of each column that any lookup sets, breaking ties by greatest value."""
    counts = (
        lookups.unpivot([], list(columns), "column", "value")
        .dropna()
        .groupBy("column", "value")
        .count()
    )
    return dict(
        counts.groupBy("column").agg(F.max(struct("count", "value"))["value"]).collect()
    )


def aggregate_lookup_matches(
    table: DataFrame, lookups: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the count, total qty and minimum price of the matching rows for each lookup_id.

    Null lookup columns act as wildcards. Rows are aggregated once per combination of columns that
    the lookups use, so a million searches for the largest model share a single aggregation.
    """
    lookup_keys = lookups.select("lookup_id", struct(*columns).alias("search"))
    filter_mask = array(*(col("search")[name].isNotNull() for name in columns))
    searches = stage(
        lookup_keys.select("search").distinct(), patterns=collect_set(filter_mask)
    )

    def build_search_key(mask: Sequence[bool]) -> Column:
        values = {
            n: col(n) if is_used else lit(None).cast("string")
            for n, is_used in zip(columns, mask)
        }
        not_null_checks = [
            isnotnull(name) for name, is_used in zip(columns, mask) if is_used
        ]
        key = struct(*(value.alias(name) for name, value in values.items()))
        return when(reduce(Column.__and__, not_null_checks, lit(True)), key)

    filter_masks = searches.metrics["patterns"] or [[False] * len(columns)]
    matches = table.select(
        explode(array(*map(build_search_key, filter_masks))).alias("search"),
        "qty",
        "unitprice",
    ).where(col("search").isNotNull())
    if prefiltered := fits_broadcast(searches):
        matches = matches.join(broadcast(searches.rows), "search", "left_semi")
    match_stats = matches.groupBy("search").agg(
        count("*").alias("match_count"),
        F.sum("qty").alias("total_qty"),
        F.min("unitprice").alias("min_price"),
    )
    if not prefiltered:
        match_stats = match_stats.join(searches.rows, "search", "left_semi")
    results = lookup_join(lookup_keys, match_stats, ["search"], "left", ["lookup_id"])
    return results.drop("search").fillna(0, ["match_count"])


def fetch_pages(
    table: DataFrame, order: Sequence[str], pages: Sequence[Page]
) -> DataFrame:
    """Return the ``order`` columns of the rows on each page, with page_offset and a 1-based row_no."""
    if any(page.limit < 0 or page.offset < NO_OFFSET for page in pages):
        raise ValueError(
            f"limits must not be negative, nor offsets below {NO_OFFSET}: {pages}"
        )
    top_rows = _prefilter_top_rows(
        table.select(*order), max(page.skipped + page.limit for page in pages)
    )
    # Duplicate rows would all land in one range partition, so salt them with their source partition ID.
    numbered = number_rows(
        top_rows.withColumn("__origin", spark_partition_id()),
        [*order, "__origin"],
        "row_no",
    )
    offsets = [
        when(
            col("row_no").between(page.skipped + 1, page.skipped + page.limit),
            page.offset,
        )
        for page in pages
    ]
    page_offset = explode(array_compact(array(*offsets))).alias("page_offset")
    return numbered.select(page_offset, "row_no", *order)


def _prefilter_top_rows(rows: DataFrame, min_rows: int) -> DataFrame:
    """Return a superset of the first ``min_rows`` rows, ordered by all columns, without a full sort.

    Sampling only estimates an upper bound on the sort key. The rows up to that bound are counted,
    and in the rare case that there are too few, a smaller sample is used to estimate a higher bound.
    """
    sort_key = struct(*map(column_named, rows.columns))
    rank = _SAMPLED_ROWS * 3 // 2
    fraction = min(1.0, _SAMPLED_ROWS / max(min_rows, 1))
    while (
        len(sample := rows.sample(fraction, seed=0).orderBy(sort_key).take(rank))
        == rank
    ):
        bound = struct(
            *(
                lit(value).cast(c.dataType).alias(c.name)
                for value, c in zip(sample[-1], rows.schema)
            )
        )
        top_rows = stage(rows.where(sort_key <= bound))
        if top_rows.count >= min_rows:
            return top_rows.rows
        fraction /= 2
    return rows
