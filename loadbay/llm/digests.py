"""SHA-256 digests of texts that are split across multiple rows.

Bytes must be hashed in order, so each text is hashed by a single task. Spark's built-in ``sha2`` needs
the text as one string, so sizes are checked first. Only if a text is too large to concatenate are the
chunks streamed through ``mapInArrow`` instead.
"""

import hashlib
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.llm.scratch import store

MAX_CONCAT_BYTES = 64 << 20


def compute_concat_digests(
    chunks: DataFrame,
    key_col: str,
    order_col: str,
    digest_cols: Mapping[str, str],
    max_concat_bytes: int = MAX_CONCAT_BYTES,
) -> DataFrame:
    """Return hex digests of the materialized ``chunks``, concatenated per ``key_col`` in ``order_col`` order.

    ``digest_cols`` maps each output column name to the text column to hash. Null keys form their own
    group, null texts are treated as empty, and an empty input returns no rows.
    """
    text_cols = (
        coalesce(text_col, lit("")).alias(name)
        for name, text_col in digest_cols.items()
    )
    chunks = chunks.select(key_col, order_col, *text_cols)
    sizes = chunks.groupBy(key_col).agg(
        F.sum(sum(map(octet_length, digest_cols))).alias("bytes")
    )
    if not sizes.where(col("bytes") > max_concat_bytes).isEmpty():
        return store(
            _compute_streaming_digests(
                chunks.repartition(key_col)
                .sortWithinPartitions(key_col, order_col)
                .drop(order_col)
            )
        )
    grouped = chunks.groupBy(key_col).agg(
        sort_array(collect_list(struct(order_col, *digest_cols))).alias("pieces")
    )
    return grouped.select(
        key_col,
        *(
            sha2(concat_ws("", col("pieces")[name]), 256).alias(name)
            for name in digest_cols
        )
    )


def _compute_streaming_digests(sorted_chunks: DataFrame) -> DataFrame:
    key_col, *digest_names = sorted_chunks.columns
    schema = to_arrow_schema(sorted_chunks.schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, chunks in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(key_col)
        ):
            hashers = {name: hashlib.sha256() for name in digest_names}
            for chunk in chunks:
                for name, hasher in hashers.items():
                    hasher.update(chunk[name].encode())
            row = {key_col: key} | {
                name: hasher.hexdigest() for name, hasher in hashers.items()
            }
            yield pa.RecordBatch.from_pylist([row], schema)

    return sorted_chunks.mapInArrow(hash_partition, sorted_chunks.schema)
