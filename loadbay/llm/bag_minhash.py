"""Multisets of word shingles and their BagMinHash signatures (Ertl, 2018)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from loadbay.llm.batches import Words, expand_ranges, mix, sizes_to_offsets

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = np.iinfo(np.uint64).max
_MAX_DRAWS = 32


@dataclass(frozen=True)
class Bags:
    """A batch of multisets. Multiset ``i`` is ``elements[offsets[i]:offsets[i + 1]]``, with counts in ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build a multiset of 64-bit word shingle hashes for each text.

        A text with fewer than ``shingle_size`` words yields one shingle; a blank text yields none.
        """
        words = Words.of(texts)
        word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        # Zero-pad between texts so that a short text still fills one shingle.
        starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
        padded = np.zeros(len(words.codes) + shingle_size * (len(texts) + 1), np.uint64)
        padded[expand_ranges(starts, words.sizes)] = hashes[words.codes]
        window_hashes = padded[:-shingle_size]
        for shift in range(1, shingle_size):
            window_hashes = (
                window_hashes * _GOLDEN_RATIO_64 + padded[shift : shift - shingle_size]
            )
        counts = np.minimum(words.sizes, np.maximum(words.sizes - shingle_size + 1, 1))
        shingles = mix(window_hashes[expand_ranges(starts, counts)])
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, offsets),
        )

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    @property
    def totals(self) -> np.ndarray:
        return np.diff(sizes_to_offsets(self.weights)[self.offsets])

    def overlap(self, index: int, other: "Bags", other_index: int) -> int:
        """Return the size of the intersection of two multisets."""
        left = slice(*self.offsets[index : index + 2])
        right = slice(*other.offsets[other_index : other_index + 2])
        _, left_idx, right_idx = np.intersect1d(
            self.elements[left], other.elements[right], True, True
        )
        return int(
            np.minimum(
                self.weights[left][left_idx], other.weights[right][right_idx]
            ).sum()
        )


def compute_signatures(bags: Bags, signature_size: int) -> np.ndarray:
    """Compute a signature of ``signature_size`` components for each multiset.

    Two signatures match in a component with probability equal to the weighted Jaccard similarity.

    Every element has a unit-rate Poisson process for each weight level 1, 2, 3, ..., and each point
    is assigned to a random component. A component keeps the earliest point among the levels up to the
    element's weight. Rather than simulating each level, the levels in (0, 1], (1, 2], (2, 4], ... share
    one process per interval, and random bits assign its points to levels. A weight w therefore needs
    log w processes, each of which stops as soon as it passes the latest point in the signature.
    """
    interval_counts = np.frexp(bags.weights - 1)[1] + 1
    interval = expand_ranges(np.zeros(len(interval_counts), np.int64), interval_counts)
    bag_idx, weight = np.repeat(bags.owners, interval_counts), np.repeat(
        bags.weights, interval_counts
    )
    seed = mix(np.repeat(bags.elements, interval_counts) + interval.astype(np.uint64))
    lower_bound = (1 << interval) >> 1
    levels = np.maximum(lower_bound, 1)
    covered = np.minimum(weight - lower_bound, levels)

    # Pack each point into 64 bits: its float32 time (whose bits preserve sort order) above a 32-bit id.
    min_points = np.full((len(bags.offsets) - 1, signature_size), _EMPTY_SLOT)
    elapsed, total_draws = np.zeros(len(seed)), 0
    while len(seed):
        draws = min(max(total_draws, 1), _MAX_DRAWS)
        steps = np.arange(total_draws + 1, total_draws + draws + 1, dtype=np.uint64)[
            :, None
        ]
        random_bits = mix(seed + steps * _GOLDEN_RATIO_64)
        uniform = ((random_bits >> np.uint64(32)).astype(np.int64) + 0.5) * 2.0**-32
        times = elapsed - np.cumsum(np.log(uniform), axis=0) / levels
        points = times.astype(np.float32).view(np.uint32).astype(
            np.uint64
        ) << np.uint64(32)
        last_time_bits = points[-1].copy()
        point_ids = random_bits & np.uint64(0xFFFFFFFF)
        points |= point_ids
        partial = np.flatnonzero(covered < levels)
        level = (mix(random_bits[:, partial]) >> np.uint64(1)).astype(
            np.int64
        ) % levels[partial]
        points[:, partial] = np.where(
            level < covered[partial], points[:, partial], _EMPTY_SLOT
        )
        component = (point_ids * np.uint64(signature_size) >> np.uint64(32)).astype(
            np.int64
        )
        np.minimum.at(
            min_points.ravel(),
            (bag_idx * signature_size + component).ravel(),
            points.ravel(),
        )

        active = np.flatnonzero(last_time_bits <= min_points.max(axis=1)[bag_idx])
        seed, bag_idx, levels, covered, elapsed = (
            a[active] for a in (seed, bag_idx, levels, covered, times[-1])
        )
        total_draws += draws
    return min_points.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each band."""
    keys = (
        np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
        * _GOLDEN_RATIO_64
    )
    for values in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = mix(keys + values)
    return keys.view(np.int64)
