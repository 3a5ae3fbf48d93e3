import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm import queries, repeats
from loadbay.llm.repeats import mark_duplicate_spans, remove_duplicate_spans
from loadbay.llm.suffix_sorting import find_anchors, compute_bucket_pointers
from tests.llm.corpus import (
    edge_case_rows,
    generate_prose,
    row_multiset,
    sample_rows,
    very_long_text,
    replace_random_words,
)


def reference_repeated_spans(rows, length):
    """Yield (doc_id, duplicate spans, remaining bytes) for each row by counting every window of `length` bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def found(marked):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in marked.collect()
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=300), st.integers(1, 60))
def test_bucket_pointers_order_suffixes_by_prefix(values, depth):
    data = bytes(values)
    pointers = compute_bucket_pointers(np.frombuffer(data, np.uint8), depth)
    pairs = sorted(
        {
            (data[start : start + depth], pointers[start])
            for start in range(len(data) - depth + 1)
        }
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


def test_equal_windows_have_equal_anchors():
    passage = generate_prose(0, 200).encode()
    data = (
        generate_prose(1, 5000).encode()
        + passage
        + generate_prose(2, 300).encode()
        + passage
    )
    anchor_offsets = find_anchors(np.frombuffer(data, np.uint8), 200, 66) - np.arange(
        len(data) - 199
    )
    first = data.index(passage)
    second = data.rindex(passage)
    n_windows = len(passage) - 199
    assert (
        anchor_offsets[first : first + n_windows]
        == anchor_offsets[second : second + n_windows]
    ).all()
    assert anchor_offsets.min() >= 0 and anchor_offsets.max() <= 200 - 66


def test_edge_case_rows(awkward_docs):
    marked = mark_duplicate_spans(awkward_docs)
    assert found(marked) == Counter(reference_repeated_spans(edge_case_rows(), 200))
    assert set(row_multiset(marked, "key", "data", "bucket")) == {("mine",) * 3}


@pytest.mark.parametrize("length, max_bucket", [(1, 1000), (9, 1000), (40, 3)])
def test_small_alphabet_texts_match_reference(documents, length, max_bucket):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("abé", k=rng.randint(1, 50))) for _ in range(12)]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 5)))) for n in range(40)
    ]
    rows += [(40 + n, "".join(rng.choices("abcé", k=length + n))) for n in range(9)]
    assert found(mark_duplicate_spans(documents(rows), length, max_bucket)) == Counter(
        reference_repeated_spans(rows, length)
    )


def test_handles_bucket_overflow_from_passage_in_every_document(
    documents, no_broadcasts
):
    passage = generate_prose("shared", 60)
    short_passage = generate_prose("short", 60)[:170]
    rows = [
        (
            n,
            f"{generate_prose(n, 30)}{passage[n % 7 :]}{generate_prose(-n, 30)}{short_passage}{generate_prose(n / 2, 40)}",
        )
        for n in range(1, 60)
    ]
    assert found(mark_duplicate_spans(documents(rows), max_bucket=8)) == Counter(
        reference_repeated_spans(rows, 200)
    )


def test_many_near_duplicates_leave_few_segments_to_refine(documents, monkeypatch):
    base_text = generate_prose("original", 90)
    original_departing = repeats._departing
    segment_counts = []

    def departing_spy(compared, length):
        segment_counts.append((refined := original_departing(compared, length)).count())
        return refined

    monkeypatch.setattr(repeats, "_departing", departing_spy)
    rows = [(n, replace_random_words(base_text, 1, n % 5900)) for n in range(6000)]
    assert found(mark_duplicate_spans(documents(rows))) == Counter(
        reference_repeated_spans(rows, 200)
    )
    assert 0 < sum(segment_counts) < 5 * len(rows)


def test_finds_duplicate_span_in_very_long_text(documents):
    text = very_long_text()
    passage = text[2_000_000:2_000_500]
    start = len(text[:2_000_000].encode())
    size = len(passage.encode())
    spans = dict(
        mark_duplicate_spans(documents([(1, text), (2, passage)]))
        .select("doc_id", "spans")
        .collect()
    )
    assert spans == {1: [(start, start + size)], 2: [(0, size)]}


def test_removal_preserves_multibyte_characters_and_all_rows(documents):
    passage = "x" + generate_prose("cut", 80) + "x"
    docs = documents(
        [
            (1, f"Aä{passage}äB"),
            (2, f"CĤ{passage}öD"),
            (3, None),
            (4, passage),
            (5, "short"),
        ]
    )
    deduplicated = remove_duplicate_spans(docs.withColumn("n_chars", docs.doc_id))
    assert deduplicated.columns == ["doc_id", "text", "n_chars"]
    expected = [
        (1, "AääB", 4),
        (2, "CĤöD", 4),
        (3, None, None),
        (4, "", 0),
        (5, "short", 5),
    ]
    assert row_multiset(deduplicated, *deduplicated.columns) == Counter(expected)


def test_empty_table(documents):
    assert mark_duplicate_spans(documents([])).count() == 0


def test_query_matches_reference(spark, sample_dir):
    rows = sample_rows(sample_dir)
    expected = Counter(
        (
            doc_id,
            len(kept_bytes) + (n_removed := sum(end - start for start, end in spans)),
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in reference_repeated_spans(rows, 200)
    )
    result = queries.repeated_passages(spark, sample_dir)
    assert (
        row_multiset(result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
