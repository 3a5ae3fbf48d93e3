import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, pmod

from loadbay.llm import divergence, queries, queries_sql
from loadbay.llm.count_trees import CountForest
from loadbay.llm.divergence import AuditConfig, audit_sources
from tests.build import frame
from tests.llm.corpus import (
    assert_matches_sql,
    edge_case_rows,
    generate_prose,
    row_multiset,
    very_long_text,
)

COLUMNS = ("lang", "source", "part", "item", "value", "rank")
SCHEMA = "lang string, source string, text string"


def reference_divergence(rows, config=AuditConfig()):
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang, source].update(terms)
        doc_freqs[lang].update(set(terms))

    def smoothed_distribution(lang, counts):
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= config.min_documents
        ]
        total = sum(counts[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    for (lang, source), source_counts in term_counts.items():
        counts_by_source = {
            other: counts
            for (other_lang, other), counts in term_counts.items()
            if other_lang == lang
        }
        p, lang_dist = smoothed_distribution(
            lang, source_counts
        ), smoothed_distribution(lang, sum(counts_by_source.values(), Counter()))
        pair_divergences = {
            other: sum(
                (p[term] - q) ** 2 // q
                for term, q in smoothed_distribution(lang, counts).items()
            )
            for other, counts in counts_by_source.items()
            if other != source
        }
        terms = {
            term: (p[term] - q) ** 2 // q
            for term, q in lang_dist.items()
            if source_counts[term] and p[term] > q
        }
        for part, values, limit in (
            ("pair", pair_divergences, None),
            ("term", terms, config.top_terms),
        ):
            ranked = sorted(values, key=lambda item: (-values[item], item.encode()))[
                :limit
            ]
            yield from (
                (lang, source, part, item, values[item], rank)
                for rank, item in enumerate(ranked, 1)
            )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 0, 1, 2, 10**12]), st.integers(0, 2)), max_size=70
    )
)
def test_traversal_returns_frequency_of_each_count_pair(pairs):
    forest = CountForest.of(np.array(pairs, np.int64).reshape(-1, 2).T)
    leaves, other_leaves, frequencies = forest.meetings(0, 1)
    visited_pairs = list(
        zip(
            forest.leaf_counts[leaves].tolist(),
            forest.leaf_counts[other_leaves].tolist(),
        )
    )
    assert len(set(visited_pairs)) == len(visited_pairs)
    assert dict(zip(visited_pairs, frequencies)) == Counter(
        pair for pair in pairs if any(pair)
    )


def test_identical_subtrees_are_deduplicated():
    forest = CountForest.of(np.tile([3, 0, 1, 0], (5, 1024)))
    assert len(set(forest.roots)) == 1
    assert forest.node_count < 30


@pytest.mark.parametrize(
    "audit",
    [AuditConfig(), AuditConfig(2, 5, segment_terms=16, block_sources=2)],
    ids=["one", "many"],
)
def test_skewed_sources_match_reference_with_one_or_many_tiles(
    spark, no_broadcasts, audit
):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["a", "b", "é", "🙂", "\uffff", "", None]
    rows = [
        (
            rng.choice(["en", "de", None]),
            rng.choice(sources),
            generate_prose(n % 70, 30).title(),
        )
        for n in range(90)
    ]
    rows += [
        ("en", "silent", None),
        ("en", "digits", "12 34"),
        ("rare", "a", "one"),
        ("rare", "b", "two"),
    ]
    rows += [("alone", "a", "x y")] * 3 + [
        ("ties", source, f"{source}x {source}y c") for source in "aabbccc"
    ] * 2
    assert row_multiset(
        audit_sources(frame(spark, rows, SCHEMA), audit), *COLUMNS
    ) == Counter(reference_divergence(rows, audit))


def test_edge_case_rows_and_column_name_collisions(awkward_docs):
    colliding_columns = {
        name: lit("mine") for name in ("count", "term", "item", "value", "rank")
    }
    docs = awkward_docs.withColumns(
        {"source": pmod("doc_id", lit(3)), **colliding_columns}
    )
    rows = [
        (None, doc_id and str(doc_id % 3), text) for doc_id, text in edge_case_rows()
    ]
    assert row_multiset(audit_sources(docs), *COLUMNS) == Counter(
        reference_divergence(rows)
    )


def test_very_long_text_matches_reference(spark):
    rows = [
        ("en", "long", very_long_text()),
        *(("en", "short", generate_prose(n, 200)) for n in range(4)),
    ]
    assert row_multiset(audit_sources(frame(spark, rows, SCHEMA)), *COLUMNS) == Counter(
        reference_divergence(rows)
    )


def test_large_counts_do_not_overflow(spark):
    count = 7 * 10**12
    total = 9 * 10**12 + 1
    lang_count = 8 * 10**12
    lang_total = 10**14 + 3
    schema = "lang string, source string, term string, count long, total long, lang_count long, lang_total long"
    counts_df = frame(
        spark, [("en", "a", "the", count, total, lang_count, lang_total)], schema
    )
    p = 1 + 10**9 * (count + 1) // total
    q = 1 + 10**9 * (lang_count + 1) // lang_total
    assert divergence._compute_term_costs(counts_df).first().value == (p - q) ** 2 // q


def test_empty_table(spark):
    assert audit_sources(frame(spark, [], SCHEMA)).count() == 0


def test_query_matches_sql_and_uses_window_group_limit(spark, sample_dir):
    result = queries.source_divergence(spark, sample_dir)
    assert "WindowGroupLimit" in result._jdf.queryExecution().executedPlan().toString()
    assert result.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_matches_sql(result, queries_sql.SOURCE_DIVERGENCE, sample_dir)
