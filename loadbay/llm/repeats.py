"""Exact substring deduplication using suffix sorting with bucket-pointer refinement.

A *window* is a substring of the given length. A *segment* is the bytes of consecutive windows that
share an anchor, a q-gram selected by content alone. Equal windows have equal anchors, so:

1. Segments are bucketed by anchor. Only positions are shuffled. Most segments are alone in their
   bucket, so they contain no duplicates and are dropped.
2. The remaining segments are extracted from their documents, and each task suffix-sorts whole buckets.
3. Oversized buckets are first refined across the cluster, as in a ternary quicksort. Whichever
   partition it is in, each segment is compared with the pivot, the bucket's most frequent segment.
   Windows that match the pivot are resolved. The rest, at most one run on each side, are rebucketed
   by the offset and byte value of the mismatch. This repeats until no bucket is oversized.

Hashes are only used to route segments; window equality is always decided by comparing bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from loadbay.llm.batches import get_bytes_and_offsets, expand_ranges, slice_batches
from loadbay.llm.columns import (
    document_key,
    let,
    total,
    unique_column_name,
    text_or_empty,
    with_text,
)
from loadbay.llm.scratch import estimate_partition_count, store
from loadbay.llm.suffix_sorting import (
    compute_match_lengths,
    find_anchors,
    compute_bucket_pointers,
)
from loadbay.plans.evaluation import use_all_cores
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import Staged, stage

_KEY_SCHEMA = "key struct<doc_id:long,text_hash:long>"
_ANCHOR_SCHEMA = f"{_KEY_SCHEMA}, bucket long, start int, windows int, lead int"
_SPAN_SCHEMA = f"{_KEY_SCHEMA}, start int, end int"
_SEGMENT_COLUMNS = ("key", "bucket", "start", "lead", "data")

_SCAN_BATCH_BYTES = 2 << 20
_SORT_BATCH_BYTES = 256 << 10
_STORED_BYTES_PER_SORT_TASK = 16 << 20


def mark_duplicate_spans(
    docs: DataFrame, length: int = 200, max_bucket: int = 1000
) -> DataFrame:
    """Add ``spans``, the maximal byte ranges to remove, and ``kept_bytes``, the remaining text.

    A byte is removed if it is covered by a substring of ``length`` UTF-8 bytes that also occurs elsewhere
    in the corpus, including in the same document. Every occurrence is removed, so a duplicate row loses
    all its text if that text is long enough. Matches never cross documents; null and short texts have no spans.
    Each document is scanned by a single task, however long it is, but its segments are sorted in parallel.
    ``max_bucket`` limits the number of segments that are sorted together and doesn't affect the result.
    """
    marked_df, spans_col = _with_duplicate_spans(docs, length, max_bucket)
    remaining = let(
        text_or_empty().cast("binary"),
        lambda data: _remove_spans(data, col(spans_col)).cast("binary"),
    )
    return marked_df.withColumns(
        {"spans": col(spans_col), "kept_bytes": remaining}
    ).drop(spans_col)


def remove_duplicate_spans(
    docs: DataFrame, length: int = 200, max_bucket: int = 1000
) -> DataFrame:
    """Remove the spans found by :func:`mark_duplicate_spans` from each text, keeping all rows and columns.

    Characters only partly covered by a span are kept, so the text remains valid UTF-8. Null texts stay null.
    """
    marked_df, spans_col = _with_duplicate_spans(docs, length, max_bucket)

    def remove_aligned_spans(data: Column) -> Column:
        return _remove_spans(
            data,
            transform(spans_col, lambda span: _align_to_char_boundaries(data, span)),
        )

    text = when(
        col("text").isNotNull(), let(col("text").cast("binary"), remove_aligned_spans)
    )
    return with_text(marked_df, text).drop(spans_col)


def count_removed_bytes(spans: Column | str) -> Column:
    return total(transform(spans, lambda span: span["end"] - span["start"]))


def _with_duplicate_spans(
    docs: DataFrame, length: int, max_bucket: int
) -> tuple[DataFrame, str]:
    if length < 1 or max_bucket < 2:
        raise ValueError(
            "length must be positive, and a bucket must hold two stretches"
        )
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "repeated_spans")
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    ranges_agg = collect_set(struct("start", "end")).alias("ranges")
    ranges_df = (
        _find_duplicate_spans(texts, length, max_bucket).groupBy("key").agg(ranges_agg)
    )
    merged_df = store(
        ranges_df.select("key", _merge_spans(col("ranges")).alias("spans"))
    ).toDF(key_col, spans_col)
    marked_df = (
        docs.withColumn(key_col, document_key())
        .join(merged_df, key_col, "left")
        .drop(key_col)
    )
    return marked_df.withColumn(spans_col, coalesce(spans_col, array())), spans_col


def _find_duplicate_spans(texts: DataFrame, length: int, max_bucket: int) -> DataFrame:
    """Return possibly overlapping byte ranges that together cover all duplicate windows."""
    segments = _extract_candidate_segments(texts, length, max(1, length // 3))
    is_oversized = col("size") > max_bucket
    span_dfs = []
    sortable_dfs = [segments.where(~is_oversized)]
    pending = segments.where(is_oversized).select(*_SEGMENT_COLUMNS)
    while (pivots := _select_pivots(pending, max_bucket)).count:
        joined_df = lookup_join(pending, pivots, ["bucket"], "left", ["key", "start"])
        compared = store(_with_pivot_match_lengths(joined_df))
        sortable_dfs.append(compared.where("pivot IS NULL"))
        span_dfs.append(
            _find_pivot_match_spans(compared.dropna(subset="pivot"), length)
        )
        pending = store(_departing(compared.dropna(subset="pivot"), length))
    segments_to_sort = reduce(
        DataFrame.union,
        (df.select(*_SEGMENT_COLUMNS) for df in [*sortable_dfs, pending]),
    )
    num_partitions = estimate_partition_count(segments, _STORED_BYTES_PER_SORT_TASK)
    return reduce(
        DataFrame.union,
        span_dfs,
        _suffix_sort_buckets(segments_to_sort, length, num_partitions),
    )


def _extract_candidate_segments(
    texts: DataFrame, length: int, gram_size: int
) -> DataFrame:
    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_anchor_batch(b, length, gram_size)
            for b in slice_batches(batches, "data", _SCAN_BATCH_BYTES)
        )

    def extract_segment(location: Column) -> Column:
        data = substring(
            "data", location["start"] + 1, location["windows"] + length - 1
        )
        return location.withField("data", data).dropFields("windows")

    anchors = _drop_singleton_buckets(
        store(use_all_cores(texts).mapInArrow(compute_anchors, _ANCHOR_SCHEMA))
    )
    locations = store(
        anchors.groupBy("key").agg(
            collect_set(struct(*anchors.drop("key").columns)).alias("places")
        )
    )
    return store(
        texts.join(locations, "key").select(
            "key", inline(transform("places", extract_segment))
        )
    )


def _drop_singleton_buckets(segments: DataFrame) -> DataFrame:
    """Keep segments that share a bucket and add the bucket's ``size``. AQE splits skewed buckets in the join."""
    bucket_sizes = store(
        segments.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    return segments.join(bucket_sizes, "bucket")


def _select_pivots(segments: DataFrame, max_bucket: int) -> Staged:
    """Select each oversized bucket's most frequent segment, with one of its locations and its count (``copies``)."""
    variants = segments.groupBy("bucket", "lead", "data").agg(
        count("*").alias("copies"), F.min(struct("key", "start")).alias("place")
    )
    pivot = struct(
        "copies",
        xxhash64("data").alias("lot"),
        "place.key",
        "place.start",
        "lead",
        "data",
    )
    buckets = variants.groupBy("bucket").agg(
        F.sum("copies").alias("size"), F.max(pivot).alias("pivot")
    )
    return stage(buckets.where(col("size") > max_bucket).drop("size"), store)


def _with_pivot_match_lengths(joined_df: DataFrame) -> DataFrame:
    """Add the number of bytes that match the pivot ``before`` and ``after`` the start of the anchor."""

    def compare_to_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slice_batches(batches, "data", _SORT_BATCH_BYTES):
            before, after = compute_match_lengths(
                part["data"], part["lead"], part["pivot_data"], part["pivot_lead"]
            )
            output = part.drop_columns(["pivot_data", "pivot_lead"])
            yield output.append_column("before", pa.array(before)).append_column(
                "after", pa.array(after)
            )

    passthrough_cols = [
        *_SEGMENT_COLUMNS,
        col("pivot").dropFields("data", "lot").alias("pivot"),
    ]
    schema = StructType(
        [
            *joined_df.select(*passthrough_cols).schema,
            *StructType.fromDDL("before int, after int"),
        ]
    )
    pivot_cols = col("pivot.data").alias("pivot_data"), coalesce(
        "pivot.lead", lit(0)
    ).alias("pivot_lead")
    return joined_df.select(*passthrough_cols, *pivot_cols).mapInArrow(
        compare_to_pivot, schema
    )


def _find_pivot_match_spans(compared: DataFrame, length: int) -> DataFrame:
    """Return the spans where segments match their pivot.

    A pivot that occurs only once gets its spans from the other segments that match it.
    """
    pivot = col("pivot")
    before = col("before")
    after = col("after")

    def build_span(key: Column, anchor: Column) -> Column:
        return struct(
            key.alias("key"),
            (anchor - before).alias("start"),
            (anchor + after).alias("end"),
        )

    own_span = build_span(col("key"), col("start") + col("lead"))
    pivot_span = build_span(pivot["key"], pivot["start"] + pivot["lead"])
    spans = when(pivot["copies"] > 1, array(own_span)).when(
        own_span != pivot_span, array(own_span, pivot_span)
    )
    return compared.where(before + after >= length).select(inline(spans))


def _departing(compared: DataFrame, length: int) -> DataFrame:
    """Rebucket the windows that don't match the pivot, as at most two new segments per row.

    The first holds the windows containing the nearest mismatch before the anchor, and the second the
    remaining windows containing the nearest mismatch after it. Equal windows differ from a pivot at
    the same offset and with the same byte, so they stay in the same bucket.
    """
    lead = col("lead")
    last_window = F.length("data") - length

    def rebucket(mismatch: Column, first: Column, last: Column) -> Column:
        segment = struct(
            "key",
            xxhash64(
                "bucket", mismatch - lead, substring("data", mismatch + 1, lit(1))
            ).alias("bucket"),
            (col("start") + first).alias("start"),
            (lead - first).alias("lead"),
            substring("data", first + 1, last - first + length).alias("data"),
        )
        return when(first <= last, segment)

    left = lead - col("before") - 1
    right = lead + col("after")
    sides = rebucket(left, lit(0), least(left, last_window)), rebucket(
        right, greatest(left, right - length) + 1, last_window
    )
    return compared.select(inline(array_compact(array(*sides))))


def _suffix_sort_buckets(segments: DataFrame, length: int, tasks: int) -> DataFrame:
    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_batch_duplicate_spans(part, length)
            for part in _rebatch_by_bucket(batches)
        )

    partitioned_df = segments.select("key", "bucket", "start", "data").repartition(
        tasks, "bucket"
    )
    return partitioned_df.sortWithinPartitions("bucket").mapInArrow(
        find_spans, _SPAN_SCHEMA
    )


def _compute_anchor_batch(
    part: pa.RecordBatch, length: int, gram_size: int
) -> pa.RecordBatch:
    data, offsets = get_bytes_and_offsets(part["data"])
    num_windows = np.maximum(np.diff(offsets) - length + 1, 0)
    anchors = find_anchors(data, length, gram_size)
    edges = np.union1d(
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
        np.append(offsets, offsets[:-1] + num_windows),
    )
    starts, doc_idx = edges[:-1], np.searchsorted(offsets, edges[:-1], "right") - 1
    in_bounds = starts - offsets[doc_idx] < num_windows[doc_idx]
    starts, doc_idx, sizes = (
        starts[in_bounds],
        doc_idx[in_bounds],
        np.diff(edges)[in_bounds],
    )
    raw_bytes = data.tobytes()
    buckets = [
        xxhash.xxh3_64_intdigest(raw_bytes[pos : pos + gram_size])
        for pos in anchors[starts].tolist()
    ]
    return pa.record_batch(
        {
            "key": part["key"].take(doc_idx),
            "bucket": np.array(buckets, np.uint64).view(np.int64),
            "start": (starts - offsets[doc_idx]).astype(np.int32),
            "windows": sizes.astype(np.int32),
            "lead": (anchors[starts] - starts).astype(np.int32),
        }
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into small batches without splitting a bucket. The input must be sorted by bucket."""
    carryover = None
    for part in slice_batches(batches, "data", _SORT_BATCH_BYTES):
        part = part if carryover is None else pa.concat_batches([carryover, part])
        buckets = part["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_bucket_start:
            yield part.slice(0, last_bucket_start)
        carryover = part.slice(last_bucket_start)
    if carryover is not None:
        yield carryover


def _find_batch_duplicate_spans(part: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find the duplicate spans in a batch of complete buckets.

    Identical segments are duplicates in full, so only one copy of each is suffix-sorted, and only if
    its bucket contains another distinct segment.
    """
    sizes = pc.binary_length(part["data"]).to_numpy()
    variant_ids = part["data"].dictionary_encode().indices.to_numpy()
    _, first_rows, copy_counts = np.unique(
        variant_ids, return_index=True, return_counts=True
    )
    _, bucket_idx, counts = np.unique(
        part["bucket"].to_numpy()[first_rows], return_inverse=True, return_counts=True
    )
    sort_rows = first_rows[counts[bucket_idx] > 1]

    data, offsets = get_bytes_and_offsets(part["data"].take(sort_rows))
    window_starts = expand_ranges(offsets[:-1], sizes[sort_rows] - length + 1)
    pointers = compute_bucket_pointers(data, length)[window_starts]
    is_duplicate = np.zeros(len(data) + 2, bool)
    is_duplicate[window_starts + 1] = np.bincount(pointers)[pointers] > 1
    run_starts = np.flatnonzero(is_duplicate[1:] & ~is_duplicate[:-1])
    run_starts = np.union1d(run_starts, offsets[:-1][is_duplicate[offsets[:-1] + 1]])
    run_ends = np.union1d(
        np.flatnonzero(is_duplicate[:-1] & ~is_duplicate[1:]), offsets[1:]
    )
    run_ends = run_ends[np.searchsorted(run_ends, run_starts, "right")]
    segment_idx = np.searchsorted(offsets, run_starts, "right") - 1

    duplicate_rows = np.flatnonzero(copy_counts[variant_ids] > 1)
    rows = np.concatenate([sort_rows[segment_idx], duplicate_rows])
    start = np.concatenate(
        [run_starts - offsets[segment_idx], np.zeros(len(duplicate_rows), np.int64)]
    )
    end = np.concatenate(
        [run_ends - offsets[segment_idx] + length - 1, sizes[duplicate_rows]]
    )
    base = part["start"].to_numpy()[rows]
    return pa.record_batch(
        {
            "key": part["key"].take(rows),
            "start": (base + start).astype(np.int32),
            "end": (base + end).astype(np.int32),
        }
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, _make_span)

    return let(
        sort_array(spans["start"]),
        lambda starts: let(sort_array(spans["end"]), lambda e: merge(starts, e)),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted ``spans`` into a string, without altering them."""

    def extract_gaps(spans: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return concat_ws("", let(spans, extract_gaps))


def _align_to_char_boundaries(data: Column, span: Column) -> Column:
    def find_boundary(pos: Column, step: int) -> Column:
        offsets = array(*(pos + step * distance for distance in range(4)))
        continuation = lit(b"\x80"), lit(b"\xbf")
        return coalesce(
            get(
                F.filter(
                    offsets, lambda p: ~substring(data, p + 1, 1).between(*continuation)
                ),
                0,
            ),
            pos,
        )

    start = find_boundary(span["start"], 1)
    return _make_span(start, greatest(start, find_boundary(span["end"], -1)))


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
