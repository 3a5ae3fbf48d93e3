"""Benchmark decontamination: find documents that contain an exact or fuzzy match of a test item.

The benchmark is the query set. It is staged in shared storage, and each task streams it in blocks of
bounded size, matching each block against its buffered texts. The corpus is therefore read once for a
benchmark of any size, no document is shuffled to find matches, and nothing is broadcast or collected.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadbay import storage
from loadbay.llm.batches import slice_batches
from loadbay.llm.columns import document_key, unique_column_name, text_or_empty
from loadbay.llm.edit_matching import PigeonholeMatcher, WholeWordMatcher
from loadbay.llm.scratch import store
from loadbay.plans.evaluation import use_all_cores
from loadbay.plans.staging import new_staging_path

_MATCHES_SCHEMA = (
    "key struct<doc_id:long,text_hash:long>, item_id long, distance int, item_chars int"
)
_SLICE_BYTES = 1 << 20
_HELD_BYTES = 32 << 20

BenchmarkItems = tuple[tuple[int | None, str], ...]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 10,
    min_item_chars: int = 0,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``distance`` and ``item_chars`` for each item found in a document.

    Both sides are lowercased and each run of whitespace is collapsed to one space. An item matches
    if its edit distance (insertions, deletions and substitutions) to some substring is at most
    ``error_percent`` of its length; ``distance`` is the minimum such edit distance.

    By default this threshold applies to items of any length. To avoid false positives on short items,
    set ``min_item_chars``: shorter items must then match exactly and on word boundaries.

    Null or blank items and texts never match, and duplicate items are ignored. Duplicate documents
    are reported once per row. A very long text is not split and is searched by a single task.
    """
    matches = _find_matches(docs, benchmark, error_percent, min_item_chars, block_chars)
    return matches.select("key.doc_id", "item_id", "distance", "item_chars")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 10,
    min_item_chars: int = 0,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return the rows of ``docs`` with no :func:`find_contamination` match, keeping the same columns."""
    join_key = unique_column_name(docs, "key")
    matches = _find_matches(docs, benchmark, error_percent, min_item_chars, block_chars)
    contaminated_keys = matches.select(col("key").alias(join_key)).distinct()
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )


def normalize(text: str) -> str:
    return " ".join(text.lower().split())


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int,
    min_item_chars: int,
    block_chars: int,
) -> DataFrame:
    if not 0 <= error_percent < 100:
        raise ValueError(f"error_percent must be from 0 to 99, not {error_percent}")
    texts = use_all_cores(
        docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    )
    stored_benchmark = _StoredBenchmark.of(benchmark)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cache the matchers so that a single-block benchmark builds them only once per task.
        get_matchers = lru_cache(1)(
            lambda items: _build_matchers(
                [text for _, text in items], error_percent, min_item_chars
            )
        )
        for buffer in _buffer_texts(batches):
            for items in stored_benchmark.blocks(block_chars):
                for keys, normalized_texts in buffer:
                    yield from _match_batch(
                        keys, normalized_texts, items, get_matchers(items)
                    )

    return store(texts.mapInArrow(search_partition, _MATCHES_SCHEMA))


@dataclass(frozen=True)
class _StoredBenchmark:
    folder: storage.Folder

    @classmethod
    def of(cls, benchmark: DataFrame) -> "_StoredBenchmark":
        path = new_staging_path(benchmark.sparkSession, "benchmark")
        benchmark.select(
            "item_id", text_or_empty().alias("text")
        ).distinct().write.parquet(path)
        return cls(storage.Folder.of(benchmark.sparkSession, path))

    def blocks(self, block_chars: int) -> Iterator[BenchmarkItems]:
        """Yield blocks of normalized items, flushing each once it reaches ``block_chars``. Runs on executors."""
        block, num_chars = [], 0
        for item in self._items():
            if pattern := normalize(item["text"]):
                block.append((item["item_id"], pattern))
                num_chars += len(pattern)
            if num_chars >= block_chars:
                yield tuple(block)
                block, num_chars = [], 0
        if block:
            yield tuple(block)

    def _items(self) -> Iterator[dict]:
        for part_file in (
            entry
            for page in self.folder.pages("")
            for entry in page
            if entry.extension == "parquet"
        ):
            with self.folder.open(part_file.base_name) as file:
                for batch in pq.ParquetFile(file).iter_batches(1000, use_threads=False):
                    yield from batch.to_pylist()


def _buffer_texts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[tuple[pa.Array, list[str]]]]:
    """Yield slices of keys and normalized texts in buffers of about ``_HELD_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        buffer.append(
            (
                pa.concat_arrays([batch["key"]]),
                [normalize(text) for text in batch["text"].to_pylist()],
            )
        )
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _HELD_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _match_batch(
    keys: pa.Array, texts: list[str], items: BenchmarkItems, matchers: Sequence
) -> Iterator[pa.RecordBatch]:
    matches = [
        (row_idx, *items[item_indices[pattern_idx]], distance)
        for item_indices, matcher in matchers
        for row_idx, pattern_idx, distance in matcher.search(texts)
    ]
    if matches:
        row_indices, item_ids, patterns, distances = zip(*matches)
        yield pa.record_batch(
            {
                "key": keys.take(pa.array(row_indices)),
                "item_id": pa.array(item_ids, pa.int64()),
                "distance": pa.array(distances, pa.int32()),
                "item_chars": pa.array(map(len, patterns), pa.int32()),
            }
        )


def _build_matchers(
    patterns: list[str], error_percent: int, min_item_chars: int
) -> list[tuple[list[int], PigeonholeMatcher | WholeWordMatcher]]:
    """Return ``(pattern indices, matcher)`` pairs: fuzzy for long patterns, whole-word for short ones."""
    matchers = []
    if long_indices := [
        idx for idx, pattern in enumerate(patterns) if len(pattern) >= min_item_chars
    ]:
        edit_budgets = [
            len(patterns[idx]) * error_percent // 100 for idx in long_indices
        ]
        matchers.append(
            (
                long_indices,
                PigeonholeMatcher(
                    [patterns[idx] for idx in long_indices], edit_budgets
                ),
            )
        )
    if short_indices := [
        idx for idx, pattern in enumerate(patterns) if len(pattern) < min_item_chars
    ]:
        matchers.append(
            (short_indices, WholeWordMatcher([patterns[idx] for idx in short_indices]))
        )
    return matchers
