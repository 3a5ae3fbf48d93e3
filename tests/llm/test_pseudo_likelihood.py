import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm import pseudo_likelihood, queries
from loadbay.llm.pseudo_likelihood import (
    score_documents,
    score_texts,
    train_masked_model,
)
from loadbay.llm.tables import read_table
from loadbay.llm.window_network import WindowNetwork, fast_exp, rough_exp
from tests.llm.corpus import (
    edge_case_rows,
    generate_prose,
    sample_rows,
    very_long_text,
    words,
)


def generate_sentences(seed, count):
    """Generate "open<i> word<i> close<j> tail<j>" sentences: left context determines two words, right context the other two."""
    rng = random.Random(seed)
    pairs = ((rng.randrange(6), rng.randrange(6)) for _ in range(count))
    return " ".join(f"open{i} word{i} close{j} tail{j}" for i, j in pairs)


@pytest.fixture(scope="module")
def model(documents):
    return train_masked_model(
        documents([(seed, generate_sentences(seed, 300)) for seed in range(400)])
    )


def test_gradient_matches_finite_differences():
    network = WindowNetwork(symbols=5, classes=4, embedding=3, hidden=6)
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=len(network.initial(np.full(4, 0.25))))
    contexts = rng.integers(5, size=(9, 4))
    targets = rng.integers(4, size=9)

    def loss(delta):
        return -network.log_probabilities(parameters + delta, contexts, targets).mean()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(len(parameters)) * 1e-6
    ]
    assert np.allclose(
        network.gradient(parameters, contexts, targets), numerical_gradient, atol=1e-6
    )


def test_hierarchical_softmax_is_normalized_and_has_correct_gradient():
    network = WindowNetwork(symbols=5, classes=4, embedding=3, hidden=6, groups=3)
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=len(network.initial(np.full(4, 0.25))))
    priors = rng.normal(size=(3, 4))
    contexts = rng.integers(5, size=(12, 4))
    targets = np.arange(12)
    assert np.exp(
        network.log_probabilities(parameters, contexts[[0] * 12], targets, priors)
    ).sum() == pytest.approx(1)

    def loss(delta):
        return -network.log_probabilities(
            parameters + delta, contexts, targets, priors
        ).mean()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(len(parameters)) * 1e-6
    ]
    assert np.allclose(
        network.gradient(parameters, contexts, targets, priors),
        numerical_gradient,
        atol=1e-6,
    )


def test_exp_approximations_are_within_error_bounds():
    values = np.linspace(-40, 0, 10_000, dtype=np.float32)
    rough_exp(values, approximation := np.empty_like(values))
    assert np.allclose(approximation, np.exp(values), rtol=0.03, atol=0)
    assert np.allclose(fast_exp(values * 9), np.exp(values * 9), rtol=0, atol=1e-5)


def test_context_distinguishes_words_with_same_suffix_and_frequency(documents):
    # Synthetic text in which 560 words are more frequent than the 40 that end in "ing".
    phrases = [f"filler{n} filler{n}" for n in range(520)] + [
        f"cue{n} word{n}ing cue{n}" for n in range(40)
    ]
    docs = documents(
        [
            (seed, " ".join(random.Random(seed).sample(phrases, 560)))
            for seed in range(800)
        ]
    )
    texts = [
        f"cue{n} word{(n + shift) % 40}ing cue{n}"
        for shift in (0, 1)
        for n in range(40)
    ]
    matched_scores, mismatched_scores = score_texts(
        pa.array(texts), train_masked_model(docs)
    )[1].reshape(2, -1)
    assert (
        np.mean(matched_scores - mismatched_scores) > 0.1
        and np.mean(matched_scores > mismatched_scores + 1e-3) > 0.75
    )


def test_held_out_words_are_predicted_from_bidirectional_context(documents, model):
    text = generate_sentences("held out", 200)
    shuffled = " ".join(random.Random(0).sample(text.split(), 800))
    scored = score_documents(documents([(1, text), (2, shuffled)]), model)
    ordered_perplexity, shuffled_perplexity = (
        row.pseudo_perplexity for row in scored.orderBy("doc_id").collect()
    )
    # With one-sided context, every other word has six equally likely candidates, so perplexity is at best sqrt(6).
    assert ordered_perplexity < 1.5 < math.sqrt(6) < 24 < shuffled_perplexity


def test_word_probabilities_are_normalized(model):
    token_counts, scores = score_texts(model.vocabulary, model)
    assert set(token_counts) == {1} and 0.8 < np.exp(scores).sum() <= 1 + 1e-4
    assert model.counts.sum() == 400 * 1200


def test_score_is_independent_of_other_documents_in_batch(model):
    texts = [generate_sentences(seed, 3) for seed in range(5)]
    individual_scores = [score_texts(pa.array([text]), model)[1][0] for text in texts]
    assert score_texts(pa.array(texts), model)[1] == pytest.approx(
        individual_scores, abs=1e-3
    )


def test_edge_case_rows_and_out_of_vocabulary_words(awkward_docs):
    model = train_masked_model(awkward_docs, vocabulary_size=100)
    assert model.counts.sum() + model.unlisted.sum() == sum(
        len(words(text)) for _, text in edge_case_rows()
    )
    rows = score_documents(awkward_docs, model).collect()
    expected = Counter((doc_id, len(words(text))) for doc_id, text in edge_case_rows())
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == expected
    for row in rows:
        assert (
            -math.inf < row.log_pseudo_likelihood < 0
            if row.n_tokens
            else row[2:] == (0, None)
        )


@pytest.mark.parametrize("stem", ["", "long" * 20], ids=["rare", "long"])
def test_out_of_vocabulary_words_keep_individual_counts(documents, stem):
    # Synthetic words with the same letters, class and group, so only their counts distinguish them.
    seen_three_times, seen_once, unseen = (
        f"{stem}{letters}ing" for letters in ("abcdefg", "afedcbg", "dgafebc")
    )
    common_text = " ".join(f"common{n}" for n in range(600))
    docs = documents(
        [(1, common_text)] * 4
        + [
            (2, f"{seen_three_times} {seen_once} {seen_three_times}"),
            (3, seen_three_times),
        ]
    )
    scores = score_texts(
        pa.array([seen_three_times, seen_once, unseen]),
        train_masked_model(docs, vocabulary_size=600),
    )[1]
    assert scores[0] - scores[1] == pytest.approx(math.log(3), abs=1e-4)
    assert scores[1] > scores[2] > -math.inf


def test_scores_are_independent_of_vocabulary_size(awkward_docs):
    small_vocab_model, full_vocab_model = (
        train_masked_model(awkward_docs, vocabulary_size=size)
        for size in (100, 100_000)
    )
    assert (
        small_vocab_model.unlisted.sum() > 10_000
        and full_vocab_model.unlisted.sum() == 1
    )
    join_scores, broadcast_scores = (
        [
            row.log_pseudo_likelihood
            for row in score_documents(awkward_docs, model)
            .sort("doc_id", "n_tokens")
            .collect()
        ]
        for model in (small_vocab_model, full_vocab_model)
    )
    assert join_scores == pytest.approx(broadcast_scores, rel=1e-6)


def test_model_is_independent_of_partitioning_and_batch_size(
    documents, larger_sample_dir, settings, monkeypatch
):
    monkeypatch.setattr(pseudo_likelihood, "use_all_cores", lambda df: df)
    docs = documents(sample_rows(larger_sample_dir))
    model = train_masked_model(docs.repartition(4))
    with settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    ):
        assert np.array_equal(
            train_masked_model(docs.repartition(32)).parameters, model.parameters
        )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, largest_sample_dir):
    docs = read_table(spark, largest_sample_dir, "documents")
    model = train_masked_model(docs.where("doc_id % 20 > 0"))
    unigram_baseline = replace(
        model,
        parameters=model.network.initial(model.class_counts / model.class_counts.sum()),
    )

    def loss(scorer):
        scored = score_documents(docs.where("doc_id % 20 = 0"), scorer)
        total, n_tokens = (
            scored.groupBy().sum("log_pseudo_likelihood", "n_tokens").first()
        )
        return -total / n_tokens

    assert loss(model) < loss(unigram_baseline) - 0.1


def test_score_matches_per_token_reference(documents):
    rows = [(seed, generate_prose(seed, 2000)) for seed in range(20)]
    model = train_masked_model(documents(rows), vocabulary_size=600, context_words=100)
    counts = Counter(word for _, text in rows for word in words(text.lower()))
    cell_by_word, symbol_by_word = (
        dict(zip(counts, ids)) for ids in model.describe(pa.array(counts))[:2]
    )
    cell_counts = np.bincount(
        list(cell_by_word.values()), list(counts.values()), 64 * 32
    ).reshape(64, 32)
    cell_counts[32:] += 1
    embeddings, hidden_weights, output_weights = model.network._layers(model.parameters)
    tokens, expected = words(rows[0][1].lower()), 0
    padded_symbols = [0, 0, *map(symbol_by_word.get, tokens), 0, 0]
    for i, token in enumerate(tokens):
        hidden = np.maximum(
            hidden_weights
            @ embeddings[
                padded_symbols[i : i + 2] + padded_symbols[i + 3 : i + 5]
            ].ravel(),
            0,
        )
        exp_logits, (class_id, group_id) = np.exp(
            output_weights @ np.append(1, hidden[1:])
        ), divmod(cell_by_word[token], 32)
        class_scores = exp_logits[:64]
        group_scores = exp_logits[64:] * cell_counts[class_id]
        prob_in_group = counts[token] / cell_counts[class_id, group_id]
        expected += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * group_scores[group_id]
            / group_scores.sum()
            * prob_in_group
        )
    (scored,) = score_documents(documents(rows[:1]), model).collect()
    assert scored.log_pseudo_likelihood == pytest.approx(expected, rel=1e-5)


def test_very_long_text_is_trained_on_and_scored_without_truncation(documents):
    docs = documents([(1, very_long_text())])
    assert score_documents(docs, train_masked_model(docs)).first().n_tokens == len(
        words(very_long_text())
    )


def test_empty_table(documents):
    model = train_masked_model(documents([]))
    assert score_documents(documents([]), model).count() == 0
    assert (
        score_documents(documents([(1, "unseen words")]), model)
        .first()
        .log_pseudo_likelihood
        < 0
    )


def test_query_gives_low_quality_documents_higher_perplexity(spark, larger_sample_dir):
    rows = queries.pseudo_likelihood_scores(spark, larger_sample_dir).collect()
    perplexity = {row.doc_id: row.pseudo_perplexity for row in rows}
    labels = sample_rows(larger_sample_dir, "labels", ("doc_id", "quality"))
    low_quality_median, high_quality_median = (
        np.median([perplexity[doc_id] for doc_id, label in labels if label == quality])
        for quality in (0, 1)
    )
    assert (
        len(perplexity) == len(sample_rows(larger_sample_dir))
        and low_quality_median > high_quality_median
    )
