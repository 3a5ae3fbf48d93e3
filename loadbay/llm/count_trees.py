"""Hash-consed segment trees over term ids, storing the term counts of a single task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class CountForest:
    """One segment tree per row of a count matrix. Subtrees with identical counts share a node.

    Node ids are assigned per level, and node 0 is the all-zero subtree.
    ``children[depth][node]`` holds a node's two children, and ``leaf_counts[node]`` a leaf's count.
    """

    roots: np.ndarray
    children: list[np.ndarray]
    leaf_counts: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "CountForest":
        num_trees, num_terms = counts.shape
        padded = np.zeros(
            (num_trees + 1, 1 << max(num_terms - 1, 0).bit_length()), np.int64
        )
        padded[1:, :num_terms] = counts
        leaf_counts, node_ids = _factorize(padded.ravel())
        children = []
        while len(node_ids) > num_trees + 1:
            unique_pairs, node_ids = _factorize(
                _pack_pairs(node_ids[0::2], node_ids[1::2])
            )
            children.append(np.stack(_unpack_pairs(unique_pairs), axis=1))
        return cls(node_ids[1:], children[::-1], leaf_counts)

    @property
    def node_count(self) -> int:
        return len(self.leaf_counts) + sum(map(len, self.children))

    def meetings(
        self, tree_a: int, tree_b: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct leaf pairs of two trees, aligned by term, and the number of terms per pair.

        Both trees are traversed together, level by level. Node pairs are memoized per level, so each
        is expanded only once while its frequency is tracked. Term ranges that are empty in both
        trees are excluded.
        """
        pairs = _pack_pairs(self.roots[[tree_a]], self.roots[[tree_b]])
        frequencies = np.ones(1, np.int64)
        for level in self.children:
            nodes_a, nodes_b = _unpack_pairs(pairs)
            pairs, pair_indices = _factorize(
                _pack_pairs(level[nodes_a], level[nodes_b]).ravel()
            )
            frequencies = np.bincount(pair_indices, np.repeat(frequencies, 2)).astype(
                np.int64
            )
        non_empty = pairs != 0
        return *_unpack_pairs(pairs[non_empty]), frequencies[non_empty]


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of appearance and each key's index into them, using a hash table."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first << 32 | second


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF
