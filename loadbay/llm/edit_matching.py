"""Approximate string matching: pigeonhole filtering, then verification with Myers' algorithm."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import regex

from loadbay.llm.batches import expand_ranges, sizes_to_offsets, split_ranges_by_size

_WORD_BITS = 64
_PIECES_PER_GROUP = 4
_HITS_PER_BATCH = 1 << 14

# The group filter maps characters to this many symbols. Collisions can only lower distances.
_ALPHABET_SIZE = 128

# Two adjacent characters of the same word. In scripts written without spaces, any position is a word boundary.
_WITHIN_WORD = regex.compile(
    r"[^\W\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]{2}"
)


def myers_scores(
    match_masks: Iterable, pattern_length, full_mask, high_bit
) -> Iterator:
    """Yield, for each text position, the minimum edit distance from a pattern to a substring ending there.

    Implements Myers' bit-parallel algorithm (1999). A character's match mask has a bit set for each
    position where it occurs in the pattern. ``full_mask`` has all ``pattern_length`` bits set and
    ``high_bit`` only the highest. Masks may be integers of any size, or uint64 arrays to vectorize
    many searches.
    """
    vertical_pos = full_mask
    vertical_neg = full_mask ^ full_mask
    score = pattern_length
    for match_mask in match_masks:
        x_vertical = match_mask | vertical_neg
        x_horizontal = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_mask
        horizontal_pos = vertical_neg | ~(x_horizontal | vertical_pos)
        horizontal_neg = vertical_pos & x_horizontal
        score = (
            score
            + ((horizontal_pos & high_bit) != 0)
            - ((horizontal_neg & high_bit) != 0)
        )
        horizontal_pos = horizontal_pos << 1
        horizontal_neg = horizontal_neg << 1
        vertical_pos = (horizontal_neg | ~(x_vertical | horizontal_pos)) & full_mask
        vertical_neg = horizontal_pos & x_vertical
        yield score


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    length = len(pattern)
    return min(
        myers_scores(
            map(masks.__getitem__, text), length, (1 << length) - 1, 1 << length - 1
        ),
        default=length,
    )


class PigeonholeMatcher:
    """Fuzzy matcher for non-empty patterns, each with its own edit budget smaller than its length.

    A pattern with a budget of k edits is split into k + 1 pieces, so any match contains at least one
    piece exactly. Short pieces also occur by chance, so each hit is first checked against its group
    of g adjacent pieces. By the same pigeonhole argument, some group must match with fewer than g
    edits, so the filter has no false negatives.
    """

    def __init__(self, patterns: list[str], edit_budgets: list[int]):
        self._patterns = patterns
        self._budgets = edit_budgets
        postings = defaultdict(list)
        groups = []
        for pattern_idx, (pattern, budget) in enumerate(zip(patterns, edit_budgets)):
            split_points = [
                len(pattern) * piece_idx // (budget + 1)
                for piece_idx in range(budget + 2)
            ]
            max_piece_length = -(-len(pattern) // (budget + 1))
            pieces_per_group = max(
                1, min(_PIECES_PER_GROUP, _WORD_BITS // max_piece_length)
            )
            for first_piece in range(0, budget + 1, pieces_per_group):
                bounds = split_points[first_piece : first_piece + pieces_per_group + 1]
                for start, end in pairwise(bounds):
                    postings[pattern[start:end]].append((len(groups), end - bounds[0]))
                groups.append(
                    (
                        pattern_idx,
                        bounds[0],
                        min(bounds[-1] - bounds[0], _WORD_BITS),
                        len(bounds) - 2,
                    )
                )

        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._pieces.add_word(piece, piece_id)
        self._pieces.make_automaton()
        self._use_offsets = sizes_to_offsets(
            [len(posting_list) for posting_list in postings.values()]
        )
        self._use_group, self._use_end = np.array(
            list(chain.from_iterable(postings.values()))
        ).T
        self._group_pattern, self._group_start, self._group_size, self._group_budget = (
            np.array(groups).T
        )
        self._group_masks = np.zeros((len(groups), _ALPHABET_SIZE), np.uint64)
        for masks, (pattern_idx, start, size, _) in zip(self._group_masks, groups):
            bits = np.uint64(1) << np.arange(size, dtype=np.uint64)
            np.bitwise_or.at(
                masks,
                _encode_symbols(patterns[pattern_idx][start : start + size]),
                bits,
            )

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, pattern index, minimum distance)`` for each match within the edit budget."""
        offsets = sizes_to_offsets([len(text) for text in texts])
        hits = [
            np.fromiter(chain.from_iterable(self._pieces.iter(text)), np.int64).reshape(
                -1, 2
            )
            for text in texts
        ]
        hit_text_indices = np.repeat(
            np.arange(len(texts)), [len(text_hits) for text_hits in hits]
        )
        last_positions, piece_ids = np.concatenate(hits).T
        posting_counts = np.diff(self._use_offsets)[piece_ids]
        symbols = _encode_symbols("".join(texts))

        candidate_starts = defaultdict(set)
        for lo, hi in split_ranges_by_size(posting_counts, _HITS_PER_BATCH):
            posting_ids = expand_ranges(
                self._use_offsets[piece_ids[lo:hi]], posting_counts[lo:hi]
            )
            text_indices = np.repeat(hit_text_indices[lo:hi], posting_counts[lo:hi])
            group_ids = self._use_group[posting_ids]
            group_positions = (
                np.repeat(last_positions[lo:hi], posting_counts[lo:hi])
                + 1
                - self._use_end[posting_ids]
            )
            passes_filter = self._groups_match(
                symbols, group_ids, offsets[text_indices] + group_positions
            )
            candidates = (
                text_indices,
                self._group_pattern[group_ids],
                group_positions - self._group_start[group_ids],
            )
            for text_idx, pattern_idx, start in zip(
                *(column[passes_filter].tolist() for column in candidates)
            ):
                candidate_starts[text_idx, pattern_idx].add(start)

        for (text_idx, pattern_idx), starts in candidate_starts.items():
            pattern, budget = self._patterns[pattern_idx], self._budgets[pattern_idx]
            windows = _merge_spans(
                (max(0, start - budget), start + len(pattern) + budget)
                for start in sorted(starts)
            )
            distance = min(
                min_edit_distance(pattern, texts[text_idx][start:end])
                for start, end in windows
            )
            if distance <= budget:
                yield text_idx, pattern_idx, distance

    def _groups_match(
        self, symbols: np.ndarray, group_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Check whether each group matches within budget near its position. Reading into an adjacent text is safe."""
        sizes = self._group_size[group_ids]
        padding = _PIECES_PER_GROUP - 1
        row_offsets = group_ids * _ALPHABET_SIZE
        masks = (
            self._group_masks.take(
                row_offsets + symbols.take(positions + offset, mode="clip")
            )
            for offset in range(-padding, sizes.max() + padding)
        )
        high_bits = np.uint64(1) << (sizes - 1).astype(np.uint64)
        min_distances = sizes.astype(np.int8)
        for scores in myers_scores(
            masks, min_distances, high_bits | (high_bits - np.uint64(1)), high_bits
        ):
            min_distances = np.minimum(min_distances, scores)
        return min_distances <= self._group_budget[group_ids]


class WholeWordMatcher:
    """Exact matcher for non-empty patterns. Matches must start and end on word boundaries."""

    def __init__(self, patterns: list[str]):
        self._numbers = defaultdict(list)
        self._patterns = ahocorasick.Automaton()
        for pattern_idx, pattern in enumerate(patterns):
            self._numbers[pattern].append(pattern_idx)
            self._patterns.add_word(pattern, pattern)
        self._patterns.make_automaton()

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, pattern index, distance)`` for each pattern found. The distance is always 0."""
        for text_idx, text in enumerate(texts):
            seen = set()
            for last_position, pattern in self._patterns.iter(text):
                start = last_position + 1 - len(pattern)
                end = last_position + 1
                if (
                    pattern not in seen
                    and _is_word_boundary(text, start)
                    and _is_word_boundary(text, end)
                ):
                    seen.add(pattern)
                    yield from (
                        (text_idx, pattern_idx, 0)
                        for pattern_idx in self._numbers[pattern]
                    )


def _is_word_boundary(text: str, position: int) -> bool:
    return position == 0 or not _WITHIN_WORD.match(text, position - 1)


def _encode_symbols(text: str) -> np.ndarray:
    return (np.frombuffer(text.encode("utf-32-le"), "<u4") % _ALPHABET_SIZE).astype(
        np.uint8
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be in ascending order of both start and end."""
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
