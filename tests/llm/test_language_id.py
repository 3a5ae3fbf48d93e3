import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadbay.llm import queries
from loadbay.llm.chain_crf import compute_marginals
from loadbay.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import (
    edge_case_rows,
    generate_prose,
    row_multiset,
    sample_rows,
    very_long_text,
    words,
)

# Two synthetic languages that share the word "da".
SYLLABLES_BY_LANGUAGE = {
    "ka": "ka lo mi nu pe ra so da".split(),
    "zh": "zhi shu chy wex yoq da".split(),
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(seed, 200, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(30)
    ]
    return fit_language_model(
        spark.createDataFrame(
            [*rows, (None, "xx"), ("123", "xx"), ("word", None)], LABELLED_SCHEMA
        )
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(size=(lengths.sum(), 3)) * 3
    transitions = rng.normal(size=(3, 3))
    expected_marginals = np.zeros_like(scores)
    expected_transition_counts = np.zeros_like(transitions)
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        paths = list(product(range(3), repeat=length)) if length else []
        positions = range(start, start + length)
        weights = np.exp(
            [
                scores[positions, p].sum()
                + sum(transitions[step] for step in pairwise(p))
                for p in paths
            ]
        )
        for path, weight in zip(paths, weights / weights.sum()):
            expected_marginals[positions, path] += weight
            for step in pairwise(path):
                expected_transition_counts[step] += weight
    actual = compute_marginals(scores, lengths, transitions)
    assert np.allclose(actual[0], expected_marginals) and np.allclose(
        actual[1], expected_transition_counts
    )


def test_code_switched_text_is_labelled_per_word(documents, model):
    ka_text, zh_text = (
        generate_prose("new", 20, syllables[:-1])
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    )
    row = identify_languages(
        documents([(1, f"{ka_text} da {ka_text} {zh_text} da {zh_text} {zh_text}")]),
        model,
    ).first()
    assert [tuple(segment) for segment in row.segments] == [
        ("ka", 0, 41),
        ("zh", 41, 102),
    ]
    assert (row.lang_pred, row.score) == ("zh", pytest.approx(61 / 102, abs=0.02))
    assert model.languages == ["ka", "zh"]


def test_edge_case_rows(awkward_docs, model):
    rows = identify_languages(awkward_docs, model).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert Counter(row.doc_id for row in rows if row.lang_pred == "und") == Counter(
        [2, 3, 4, 13, None]
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in rows
    )
    assert identify_languages(awkward_docs.limit(0), model).count() == 0


def test_model_fit_on_empty_table_predicts_undetermined(spark, documents):
    model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert row_multiset(
        identify_languages(documents([(1, "text")]), model), "lang_pred", "score"
    ) == Counter([("und", 0)])


def test_very_long_text_is_labelled_without_truncation(documents, model):
    row = (
        identify_languages(documents([(1, very_long_text())]), model)
        .drop("segments")
        .first()
    )
    assert (row.lang_pred, row.n_words) == ("ka", len(words(very_long_text())))


def test_tie_resolves_to_first_language(documents, model):
    uniform_model = replace(
        model, weights=model.weights * 0, transitions=model.transitions * 0
    )
    row = identify_languages(documents([(1, "zhi shu")]), uniform_model).first()
    assert (row.lang_pred, row.score) == ("ka", 0.5)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    held_out_ids = {
        doc_id
        for doc_id in table["doc_id"].to_pylist()
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    relabelled = [
        row | {"lang": "xx"} if row["doc_id"] in held_out_ids else row
        for row in table.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(relabelled, table.schema), tmp_path / "documents.parquet"
    )
    baseline_preds, relabelled_preds = (
        sorted(queries.document_languages(spark, str(path)).collect())
        for path in (sample_dir, tmp_path)
    )
    assert {row.doc_id for row in baseline_preds if row.held_out} == held_out_ids
    assert [row.lang_pred for row in relabelled_preds] == [
        row.lang_pred for row in baseline_preds
    ]
    assert [row.score for row in relabelled_preds] == pytest.approx(
        [row.score for row in baseline_preds]
    )


def test_held_out_accuracy(spark, larger_sample_dir):
    labels = dict(sample_rows(larger_sample_dir, columns=("doc_id", "lang")))
    rows = queries.document_languages(spark, larger_sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and len(is_correct) == pytest.approx(
        len(rows) / 4, rel=0.2
    )
    assert np.mean(is_correct) > 0.97
