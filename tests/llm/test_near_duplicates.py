import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm import near_duplicates, queries
from loadbay.llm.bag_minhash import Bags, compute_signatures
from loadbay.llm.components import connected_components
from loadbay.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    edge_case_rows,
    generate_prose,
    row_multiset,
    sample_rows,
    very_long_text,
    replace_random_words,
    words,
)


def shingles(text):
    tokens = words(text)
    return Counter(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
    )


def reference_clusters(rows):
    """Yield (doc_id, minimum id in its cluster, cluster size) for each row, using an all-pairs comparison."""
    bags, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    sizes = [bag.total() for bag in bags]
    for a, b in combinations(range(len(rows)), 2):
        if 5 * min(sizes[a], sizes[b]) < 4 * max(sizes[a], sizes[b]):
            continue
        overlap = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if (rows[a][1] or "") == (rows[b][1] or "") or 5 * overlap >= 4 * (
            sizes[a] + sizes[b] - overlap
        ) > 0:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), label in zip(rows, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label
        ]
        yield doc_id, min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        ), len(member_ids)


def classes(result):
    return row_multiset(result, "doc_id", "class_id", "class_size")


@pytest.mark.parametrize(
    "weights, other",
    [
        ([1] * 40, [1] * 30),
        ([3], [7]),
        ([1, 2, 3, 50], [4, 2, 1, 37]),
        ([1000, 1], [600, 300]),
        ([5, 6], [5, 6]),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(weights, other):
    elements = np.concatenate([np.arange(len(weights)), np.arange(len(other))]).astype(
        np.uint64
    ) * np.uint64(2**40 + 77)
    bags = Bags(
        elements,
        np.array(weights + other),
        np.array([0, len(weights), len(weights) + len(other)]),
    )
    overlap = sum(map(min, weights, other))
    signature_a, signature_b = compute_signatures(bags, 4096)
    assert (signature_a == signature_b).mean() == pytest.approx(
        overlap / (sum(weights) + sum(other) - overlap), abs=0.025
    )


def test_signature_is_independent_of_batch():
    texts = [text for _, text in edge_case_rows()]
    batch_signatures = compute_signatures(Bags.of_shingles(pa.array(texts), 5), 160)
    for text, signature in zip(texts, batch_signatures):
        bags = Bags.of_shingles(pa.array([text], pa.string()), 5)
        assert sorted(bags.weights) == sorted(shingles(text).values())
        assert (compute_signatures(bags, 160)[0] == signature).all()


@pytest.mark.parametrize("task_links", [20, 1000])
def test_connected_components_of_chains(spark, task_links):
    nodes = list(range(60))
    random.Random(0).shuffle(nodes)
    chains = [nodes[:45], nodes[45:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    roots = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_links
    )
    assert row_multiset(roots, "node", "root") == Counter(
        (n, min(chain)) for chain in chains for n in chain if n != min(chain)
    )


def test_edge_case_rows(awkward_docs):
    assert classes(cluster_near_duplicates(awkward_docs)) == Counter(
        reference_clusters(edge_case_rows())
    )


def test_keeps_one_row_per_cluster(awkward_docs):
    deduplicated = drop_near_duplicates(awkward_docs)
    assert deduplicated.columns == awkward_docs.columns
    expected_ids = [1, 2, 4, 5, 6, 6, None, 7, 8, 9, 10, 11, 12, 13, -14]
    assert row_multiset(deduplicated, "doc_id", "key", "label") == Counter(
        (doc_id, "mine", "mine") for doc_id in expected_ids
    )


def test_tiling_finds_edges_missed_by_pivots(documents):
    """The shared passage is the pivot of most buckets but is not a near-duplicate of any text that extends it."""
    passage = generate_prose("common", 200)
    texts = [passage, "repeat me now " * 40, "repeat me now " * 70]
    for group in range(6):
        suffix = generate_prose(group, 70)
        texts += [
            f"{passage} {replace_random_words(suffix, edits, seed)}"
            for seed, edits in enumerate([0, 2, 4, 5, 6, 9])
        ]
    mutated_text = generate_prose("drift", 150)
    for step in range(8):
        texts.append(mutated_text := replace_random_words(mutated_text, 3, step))
    rows = list(enumerate(texts))
    config = NearDuplicateConfig(bands=24, band_rows=1, block_shingles=1000)
    assert classes(cluster_near_duplicates(documents(rows), config)) == Counter(
        reference_clusters(rows)
    )


def test_variants_of_one_text_are_clustered_without_tiling(documents, monkeypatch):
    """Most variants are below the similarity threshold; those with few edits are connected only through the original."""
    original = generate_prose("family", 300)
    rows = list(
        enumerate(
            [
                *(
                    replace_random_words(original, 10 if n % 5 else 5, n)
                    for n in range(150)
                ),
                original,
            ]
        )
    )
    monkeypatch.setattr(
        near_duplicates,
        "_tile_links",
        lambda *_: pytest.fail("the family was dealt into tiles"),
    )
    assert classes(cluster_near_duplicates(documents(rows))) == Counter(
        reference_clusters(rows)
    )


def test_very_long_texts_are_compared_without_truncation(documents):
    text = very_long_text()
    rows = [
        (1, text),
        (2, replace_random_words(text, 1000)),
        (3, text[: len(text) * 3 // 4]),
    ]
    assert classes(cluster_near_duplicates(documents(rows))) == Counter(
        [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
    )


def test_lower_threshold_clusters_less_similar_texts(documents):
    rows = [
        (1, generate_prose(1, 300)),
        (2, replace_random_words(generate_prose(1, 300), 15)),
        (3, generate_prose(3, 300)),
    ]
    config = NearDuplicateConfig(threshold=0.5, bands=64, band_rows=3)
    assert classes(cluster_near_duplicates(documents(rows), config)) == Counter(
        [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
    )
    assert {size for *_, size in reference_clusters(rows)} == {1}


def test_empty_table(documents):
    assert drop_near_duplicates(documents([])).count() == 0


def test_query_matches_reference(spark, larger_sample_dir):
    expected = Counter(reference_clusters(sample_rows(larger_sample_dir)))
    assert classes(queries.near_duplicate_classes(spark, larger_sample_dir)) == expected
