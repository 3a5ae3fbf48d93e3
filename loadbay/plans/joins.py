"""Joins that handle a heavily skewed join key on the left side."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from loadbay.plans.staging import Staged, stage

_SALT_BUCKETS_PER_PARTITION = 4


def fits_broadcast(staged: Staged) -> bool:
    """Return whether the measured size is within the session's broadcast threshold."""
    threshold = staged.rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return staged.size_bytes <= int(number) * 1024 ** " kmgtp".index(unit or " ")


def count_keys(df: DataFrame, on: Sequence[str]) -> Staged:
    """Count the rows per join key as ``__rows``, and stage the result so that several joins can reuse it."""
    return stage(df.groupBy(*on).agg(count("*").alias("__rows")), total=F.sum("__rows"))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Staged,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    key_counts: Staged | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has few rows per key; ``how`` is inner or left.

    The lookup is measured first. If it fits the session's broadcast threshold, it is broadcast
    and ``df`` is not shuffled. Otherwise both sides are shuffled, and hot keys are salted across
    several tasks. ``spread_by`` names the columns to derive the salt from, which should vary
    within a key; without them the salt is derived from the input partition ID.

    Passing ``key_counts`` from :func:`count_keys` avoids the scan of ``df`` that finds hot keys.
    The counts only affect salting, so they may come from an earlier version of the data.
    """
    if not isinstance(lookup, Staged):
        lookup = stage(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup.rows), list(on), how)
    return salted_join(df, lookup.rows, on, how, spread_by, key_counts=key_counts)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    tasks: int | None = None,
    key_counts: Staged | None = None,
) -> DataFrame:
    """Run a sort-merge join with salted hot keys; this is the shuffle path of :func:`lookup_join`.

    Without ``key_counts``, the keys of ``df`` are scanned twice. ``tasks`` sets the parallelism
    explicitly, for joins whose output is more expensive than the input size suggests.
    """
    # Equal keys of different types, such as int and bigint, must still get the same hash.
    key_hash = xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in on))
    hot_keys = broadcast(_find_hot_keys(df, key_hash, key_counts))

    def with_bucket_count(input_df: DataFrame) -> DataFrame:
        return (
            input_df.withColumn("__key", key_hash)
            .join(hot_keys, "__key", "left")
            .drop("__key")
        )

    # Neither salt source depends on row order, so the salt is deterministic across task retries.
    salt_source = (
        xxhash64(*spread_by) if spread_by else spark_partition_id().cast("long")
    )
    num_buckets = coalesce("__ways", lit(1))
    left = with_bucket_count(df).withColumn("__salt", pmod(salt_source, num_buckets))
    right = with_bucket_count(lookup).withColumn(
        "__salt", explode(sequence(lit(0), num_buckets - 1))
    )
    join_keys = [*on, "__salt"]
    left = left.drop("__ways")
    right = right.drop("__ways")
    if tasks:
        left = left.repartition(tasks, *join_keys)
        right = right.repartition(tasks, *join_keys)
    return left.join(right.hint("merge"), join_keys, how).drop("__salt")


def _find_hot_keys(
    df: DataFrame, key_hash: Column, key_counts: Staged | None
) -> DataFrame:
    """Return the hash and salt bucket count of each key that needs more than one bucket.

    The bucket size is a fixed fraction of the total row count, so the number of hot keys is bounded
    regardless of input size. This limits both their broadcast size and the replication of lookup rows.
    """
    counts = key_counts or count_keys(df.select(key_hash.alias("__key")), ["__key"])
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = max(
        1.0,
        (counts.metrics["total"] or 0)
        / (shuffle_partitions * _SALT_BUCKETS_PER_PARTITION),
    )
    hot_keys = counts.rows.where(col("__rows") > bucket_size)
    if key_counts:
        # Different keys can collide because the hash function skips nulls.
        hot_keys = hot_keys.groupBy(key_hash.alias("__key")).agg(
            F.sum("__rows").alias("__rows")
        )
    return hot_keys.select("__key", ceil(col("__rows") / bucket_size).alias("__ways"))
