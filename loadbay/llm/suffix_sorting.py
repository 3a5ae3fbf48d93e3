"""Suffix selection and sorting for the in-memory bytes of a single task."""

import numpy as np
import pyarrow as pa

from loadbay.llm.batches import get_bytes_and_offsets, expand_ranges, sizes_to_offsets

_GRAM_BYTES = 8
_CACHE_BLOCK_POSITIONS = 1 << 15


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Run bucket-pointer refinement (Schuermann and Stoye, 2007) on the first ``depth`` bytes of each suffix.

    Returns the end of each suffix's bucket in the suffix array. Pointers order the suffixes by their
    first ``depth`` bytes. Suffixes at least that long share a pointer only if those bytes are equal.

    Suffixes are initially bucketed by their leading q-gram. Each pass sorts the buckets that still
    contain multiple suffixes by the pointers at later offsets. The updated pointers represent longer
    prefixes, so reusing them in the next pass multiplies the sorted prefix length.
    """
    size = len(data)
    pointer_bits = (size + 1).bit_length()
    sorted_depth = min(_GRAM_BYTES, depth)
    pointers = np.zeros(size + depth, np.int64)
    suffixes = np.arange(size)
    ranks = np.arange(1, size + 1)
    keys = _encode_ngrams(data, sorted_depth)
    while len(suffixes):
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        bucket_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        bucket_sizes = np.diff(bucket_ends, prepend=-1)
        pointers[suffixes] = np.repeat(ranks[bucket_ends], bucket_sizes)
        if sorted_depth == depth:
            break
        is_tied = np.repeat(bucket_sizes > 1, bucket_sizes)
        suffixes = suffixes[is_tied]
        ranks = ranks[is_tied]
        keys, key_depth = pointers[suffixes], sorted_depth
        while key_depth < min(depth, sorted_depth * (63 // pointer_bits)):
            offset = min(key_depth, depth - sorted_depth)
            keys = keys << pointer_bits | pointers[suffixes + offset]
            key_depth = offset + sorted_depth
        sorted_depth = key_depth
    return pointers[:size]


def find_anchors(data: np.ndarray, window_size: int, ngram_size: int) -> np.ndarray:
    """Return the start of each sliding window's anchor (minimizer), the byte n-gram with the smallest hash.

    The anchor depends only on the window's contents, so equal windows have equal anchors at equal offsets.
    """
    ngrams_per_window = window_size - ngram_size + 1
    anchors = np.empty(max(0, len(data) - window_size + 1), np.uint32)
    for start in range(0, len(anchors), _CACHE_BLOCK_POSITIONS):
        num_windows = min(_CACHE_BLOCK_POSITIONS, len(anchors) - start)
        ngrams = _encode_ngrams(
            data[start : start + num_windows + window_size - 1],
            min(_GRAM_BYTES, ngram_size),
        )[: num_windows + ngrams_per_window - 1]
        hashes = (ngrams ^ (ngrams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        min_keys = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
            start, start + len(ngrams), dtype=np.uint64
        )
        span = 1
        while span < ngrams_per_window:
            step = min(span, ngrams_per_window - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        anchors[start : start + num_windows] = min_keys
    return anchors


def compute_match_lengths(
    texts: pa.Array,
    positions: pa.Array,
    other_texts: pa.Array,
    other_positions: pa.Array,
) -> tuple[np.ndarray, ...]:
    """Count the matching bytes just before, and starting at, the given positions in each pair of byte strings."""
    (data, offsets), (other_data, other_offsets) = get_bytes_and_offsets(
        texts
    ), get_bytes_and_offsets(other_texts)
    starts = offsets[:-1] + positions.to_numpy()
    other_starts = other_offsets[:-1] + other_positions.to_numpy()
    max_before = np.minimum(starts - offsets[:-1], other_starts - other_offsets[:-1])
    max_after = np.minimum(offsets[1:] - starts, other_offsets[1:] - other_starts)
    is_mismatch = (
        data[expand_ranges(starts - max_before, max_before + max_after)]
        != other_data[expand_ranges(other_starts - max_before, max_before + max_after)]
    )
    mismatch_positions = np.concatenate(
        [[-1], np.flatnonzero(is_mismatch), [len(is_mismatch)]]
    )
    aligned_positions = sizes_to_offsets(max_before + max_after)[:-1] + max_before
    next_mismatch = np.searchsorted(mismatch_positions, aligned_positions)
    matched_before = aligned_positions - mismatch_positions[next_mismatch - 1] - 1
    matched_after = mismatch_positions[next_mismatch] - aligned_positions
    return np.minimum(max_before, matched_before).astype(np.int32), np.minimum(
        max_after, matched_after
    ).astype(np.int32)


def _encode_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """Encode the ``size`` bytes at each position as an order-preserving integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(_GRAM_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(
        np.uint64
    ) >> np.uint64(64 - 8 * size)
