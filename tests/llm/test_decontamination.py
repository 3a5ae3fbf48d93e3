import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm import decontamination, queries
from loadbay.llm.decontamination import drop_contaminated, find_contamination, normalize
from loadbay.llm.edit_matching import PigeonholeMatcher, min_edit_distance
from tests.llm.corpus import (
    edge_case_rows,
    generate_prose,
    row_multiset,
    sample_rows,
    very_long_text,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_substring_distance(pattern, text):
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, using full dynamic programming."""
    code_points = np.array([ord(c) for c in text], int)
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(pattern, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def damaged(text, num_edits, rng):
    chars = list(text)
    for _ in range(num_edits):
        index = rng.randrange(len(chars))
        chars[index : index + rng.randint(0, 1)] = rng.choice(["", "x", "ü"])
    return "".join(chars)


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=150), st.text("abé", max_size=200))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_edit_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


@pytest.mark.parametrize("percent", [0, 3, 10, 25])
def test_candidate_filters_have_no_false_negatives(percent):
    rng = random.Random(percent)
    patterns = [generate_prose(seed, rng.randint(1, 40)) for seed in range(10)]
    edit_budgets = [len(pattern) * percent // 100 for pattern in patterns]
    texts = [""] + [
        rng.choice(["", generate_prose(-seed, 9)])
        + damaged(pattern, budget + seed % 3, rng)
        + rng.choice(["", " end"])
        for seed, (pattern, budget) in enumerate(list(zip(patterns, edit_budgets)) * 6)
    ]
    expected = {
        (text_index, pattern_index, distance)
        for text_index, text in enumerate(texts)
        for pattern_index, pattern in enumerate(patterns)
        if (distance := reference_substring_distance(pattern, text))
        <= edit_budgets[pattern_index]
    }
    assert len(expected) > 20
    assert set(PigeonholeMatcher(patterns, edit_budgets).search(texts)) == expected


def test_edge_case_rows_with_multi_block_benchmark(spark, awkward_docs):
    item = generate_prose("passage", 70)
    edited_item = item[:50].upper() + "\n  " + item[50:200] + item[205:]
    items = [(1, item), (1, item), (2, edited_item), (3, None), (4, "one")]
    items += [(None, generate_prose(5, 80)[:90]), (5, generate_prose("absent", 30))]
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    distance = reference_substring_distance(normalize(edited_item), normalize(item))
    matches_df = find_contamination(awkward_docs, benchmark_df, block_chars=500)
    expected = [
        (8, 1, 0),
        (9, 1, 0),
        (8, 2, distance),
        (9, 2, distance),
        (5, None, 0),
        (5, None, 0),
        (-14, 4, 0),
    ]
    assert row_multiset(matches_df, "doc_id", "item_id", "distance") == Counter(
        expected
    )

    clean_df = drop_contaminated(awkward_docs, benchmark_df)
    assert clean_df.columns == awkward_docs.columns
    assert row_multiset(clean_df, "doc_id", "text") == Counter(
        row for row in edge_case_rows() if row[0] not in (5, 8, 9, -14)
    )


@pytest.mark.parametrize("block_chars", [20, 1000])
def test_items_below_min_item_chars_require_exact_whole_word_match(
    spark, documents, block_chars
):
    # Synthetic items and texts; the misspellings are intentional.
    items = [
        (1, "Red  Fox"),
        (2, "red fox"),
        (3, "what is 12+2?"),
        (4, "日本語"),
        (5, " "),
        (6, "twenty chars exactly"),
    ]
    texts = [
        "A RED\nfox, a red fox.",
        "tired fox, red foxé",
        "red foxes (red fox)",
        "what is 12+2?14",
        "what is 12+3?",
    ]
    texts += ["これは日本語です", None, "twenty chars exectly"]
    docs_df = documents(list(enumerate(texts)))
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    matches_df = find_contamination(
        docs_df, benchmark_df, min_item_chars=20, block_chars=block_chars
    )
    expected = [
        (0, 1, 0),
        (0, 2, 0),
        (2, 1, 0),
        (2, 2, 0),
        (3, 3, 0),
        (5, 4, 0),
        (7, 6, 1),
    ]
    assert row_multiset(matches_df, "doc_id", "item_id", "distance") == Counter(
        expected
    )
    assert sorted(
        row.doc_id
        for row in drop_contaminated(docs_df, benchmark_df, min_item_chars=20).collect()
    ) == [1, 4, 6]


def test_matches_reference_across_item_lengths(spark, documents):
    rng = random.Random(0)
    items = [
        (length, normalize(generate_prose(length, 40))[:length].strip())
        for length in (3, 9, 10, 19, 20, 21, 64, 150)
    ]
    rows = [
        (n, f"{generate_prose(-n, 6)}{damaged(item, n % 4, rng)} end")
        for n, (_, item) in enumerate(items[1:] * 8)
    ]
    distances = (
        (doc_id, item_id, item, reference_substring_distance(item, normalize(text)))
        for doc_id, text in rows
        for item_id, item in items
    )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, item_id, item, distance in distances
        if distance <= len(item) // 10
    ]
    matches_df = find_contamination(
        documents(rows), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert row_multiset(matches_df, "doc_id", "item_id", "distance") == Counter(
        expected
    )
    assert (19, 1) in {match[1:] for match in expected}


def test_corpus_is_scanned_once_regardless_of_benchmark_block_count(
    spark, documents, monkeypatch
):
    monkeypatch.setattr(decontamination, "_SLICE_BYTES", 500)
    monkeypatch.setattr(decontamination, "_HELD_BYTES", 1000)
    rows = [(n, generate_prose(n, 40)) for n in range(60)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(rows).mapInArrow(count_rows, "doc_id long, text string")
    matches_df = find_contamination(
        docs_df, spark.createDataFrame(rows[::3], ITEM_SCHEMA), block_chars=300
    )
    assert row_multiset(matches_df, "doc_id", "item_id") == Counter(
        (n, n) for n, _ in rows[::3]
    )
    assert rows_read.value == len(rows)


def test_finds_item_at_end_of_very_long_text(spark, documents):
    benchmark_df = spark.createDataFrame(
        [(1, very_long_text()[-300:-200] + "??" + very_long_text()[-200:])], ITEM_SCHEMA
    )
    assert (
        find_contamination(documents([(1, very_long_text())]), benchmark_df)
        .first()
        .distance
        == 2
    )


def test_empty_tables(spark, documents):
    assert (
        find_contamination(
            documents([]),
            spark.createDataFrame([(1, generate_prose(1, 9))], ITEM_SCHEMA),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents([(1, "a")]), spark.createDataFrame([], ITEM_SCHEMA)
        ).count()
        == 1
    )


def test_benchmark_matches_query(spark, sample_dir):
    docs = dict(sample_rows(sample_dir))
    items = dict(sample_rows(sample_dir, "benchmark", ("item_id", "text")))
    matches = row_multiset(
        queries.benchmark_matches(spark, sample_dir), "doc_id", "item_id", "distance"
    )
    exact_matches = {
        (doc_id, item_id, 0)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    assert exact_matches and exact_matches <= set(matches)
    for doc_id, item_id, distance in matches:
        assert (
            distance
            == reference_substring_distance(
                normalize(items[item_id]), normalize(docs[doc_id])
            )
            <= len(items[item_id]) // 10
        )
