"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its affixes, its byte n-grams and its entry in a lexicon of common words.
Learned transitions use neighbouring words to resolve ambiguity while still allowing code-switching.
Labels are document-level, so training sequences are built by concatenating passages of different languages.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from loadbay.llm.batches import (
    Words,
    get_bytes_and_offsets,
    expand_ranges,
    list_array,
    mix,
    sizes_to_offsets,
    slice_batches,
)
from loadbay.llm.chain_crf import compute_marginals
from loadbay.llm.columns import let, text_or_empty, split_words
from loadbay.plans.evaluation import use_all_cores
from loadbay.plans.joins import lookup_join

UNDETERMINED = "und"

_NUM_HASHED_FEATURES = 1 << 16
_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (2, 3, 4)

_PASSAGE_WORDS = 16
_PASSAGE_CHARS = 1024
_PASSAGES_PER_SEQUENCE = 3
_SEQUENCES_PER_STEP = 64

# Size budget per batch slice: bytes of text multiplied by the number of languages.
_SLICE_CELLS = 24 << 20

_PREDICTIONS_SCHEMA = (
    "doc_id long, lang_pred string, score double, n_words long, "
    "segments array<struct<lang:string,start:long,end:long>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. ``weights`` has one row per language: hashed features, then one column per ``lexicon`` word."""

    languages: list[str]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, features: "_Features") -> np.ndarray:
        return np.stack(
            [features.summed(weights) for weights in self.weights], axis=1
        ).astype(np.float32)


def fit_language_model(
    labelled_df: DataFrame,
    passages_per_language: int = 4000,
    epochs: int = 3,
    learning_rate: float = 0.2,
) -> LanguageModel:
    """Fit the CRF on a bounded sample of ``text`` and ``lang``, maximising conditional likelihood with Adagrad.

    Up to ``passages_per_language`` 16-word passages per language are sampled by hash from any position
    in the texts. Only this sample is collected to the driver, and the lexicon is every word that occurs
    in it at least twice. Rows with a null ``lang`` or no letters are ignored. If no usable rows remain,
    the model has no languages.
    """
    sample = _sample_passages(labelled_df, passages_per_language)
    languages = sorted(set(sample["lang"].to_pylist()))
    words = _tokenize_words(sample["passage"].combine_chunks())
    lexicon = words.distinct.filter(
        pa.array(np.bincount(words.codes, minlength=len(words.distinct)) > 1)
    )
    weights = np.zeros((len(languages), _NUM_HASHED_FEATURES + len(lexicon)))
    model = LanguageModel(languages, lexicon, weights, np.zeros((len(languages),) * 2))

    labels = pc.index_in(sample["lang"], pa.array(languages, pa.string())).to_numpy()
    weight_accumulator = np.full(weights.shape, 1.0)
    transition_accumulator = np.full(model.transitions.shape, 1.0)
    rng = np.random.default_rng(0)
    passages_per_step = _SEQUENCES_PER_STEP * _PASSAGES_PER_SEQUENCE
    for _ in range(epochs):
        shuffled_indices = rng.permutation(np.flatnonzero(words.sizes))
        for start in range(0, len(shuffled_indices), passages_per_step):
            passage_indices = shuffled_indices[start : start + passages_per_step]
            gradients = _compute_gradients(
                model, words, passage_indices, labels[passage_indices]
            )
            for params, gradient, accumulator in zip(
                (model.weights, model.transitions),
                gradients,
                (weight_accumulator, transition_accumulator),
            ):
                accumulator += gradient**2
                params -= learning_rate * gradient / np.sqrt(accumulator)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``n_words`` and ``segments`` per row, predicted from text alone.

    Words are tokens that are delimited by ASCII whitespace and contain a letter. Forward-backward computes
    language probabilities for each word. ``lang_pred`` is the language with the highest mean probability
    (the first in model order on ties) and ``score`` is that mean. ``segments`` are the spans of consecutive
    words with the same most likely language.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model has
    no languages. Null and duplicate ids are passed through unchanged. Even a very long text is labelled
    as one sequence by a single task, so runtime grows with its word count.
    """
    # Broadcast plain values so executors can deserialise them without this package installed.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    slice_bytes = _SLICE_CELLS // max(4, len(model.languages))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(**broadcast_model.value)
        for batch in slice_batches(batches, "text", slice_bytes):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **label_texts(batch["text"], local_model)}
            )

    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return use_all_cores(texts_df).mapInArrow(predict_batches, _PREDICTIONS_SCHEMA)


def label_texts(
    texts: pa.Array, model: LanguageModel
) -> dict[str, pa.Array | np.ndarray]:
    """Compute the prediction columns of :func:`identify_languages` for an array of texts."""
    words = _tokenize_words(
        texts if model.languages else pa.nulls(len(texts), pa.string())
    )
    label_names = pa.array([*model.languages, UNDETERMINED])
    mean_probs = np.zeros((len(texts), len(label_names)))
    word_labels = np.zeros(0, np.int64)
    if len(words.codes):
        scores = model.word_scores(_Features(words.distinct, model.lexicon)).take(
            words.codes, axis=0
        )
        probs, _ = compute_marginals(scores, words.sizes, model.transitions)
        non_empty = words.sizes > 0
        prob_sums = np.add.reduceat(probs, words.offsets[:-1][non_empty], dtype=float)
        mean_probs[non_empty, :-1], word_labels = prob_sums / words.sizes[
            non_empty, None
        ], probs.argmax(axis=1)

    boundaries = np.union1d(np.flatnonzero(np.diff(word_labels)) + 1, words.offsets)
    doc_starts = words.offsets[
        np.searchsorted(words.offsets, boundaries[:-1], "right") - 1
    ]
    segments = [
        label_names.take(word_labels[boundaries[:-1]]),
        boundaries[:-1] - doc_starts,
        boundaries[1:] - doc_starts,
    ]
    return {
        "lang_pred": label_names.take(
            np.where(words.sizes > 0, mean_probs.argmax(axis=1), len(model.languages))
        ),
        "score": mean_probs.max(axis=1).clip(0, 1),
        "n_words": words.sizes,
        "segments": list_array(
            np.searchsorted(boundaries, words.offsets),
            pa.StructArray.from_arrays(segments, ["lang", "start", "end"]),
        ),
    }


class _Features:
    """Sparse word-by-feature matrix, stored as groups of (word index, feature index) pairs."""

    def __init__(self, words: pa.Array, lexicon: pa.Array):
        data, offsets = get_bytes_and_offsets(words)
        self._count, sizes = len(words), np.diff(offsets)
        word_indices = np.repeat(np.arange(len(words)), sizes)
        remaining_bytes = offsets[1:][word_indices] - np.arange(len(data))
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        byte_windows = np.ndarray(len(data), "<u4", padded, strides=1).astype(np.uint64)

        def hash_ngrams(
            feature_type: int, size: int, positions: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            keys = byte_windows[positions] & np.uint64((1 << 8 * size) - 1) | np.uint64(
                feature_type << 32
            )
            return word_indices[positions], (
                mix(keys) & np.uint64(_NUM_HASHED_FEATURES - 1)
            ).astype(np.int64)

        lexicon_ids = pc.index_in(words, lexicon).fill_null(-1).to_numpy()
        self._groups = [
            *(
                hash_ngrams(1, size, np.flatnonzero(remaining_bytes >= size))
                for size in _NGRAM_SIZES
            ),
            *(
                hash_ngrams(2, size, offsets[:-1][sizes >= size])
                for size in _AFFIX_SIZES
            ),
            *(
                hash_ngrams(3, size, offsets[1:][sizes >= size] - size)
                for size in _AFFIX_SIZES
            ),
            (
                np.flatnonzero(lexicon_ids >= 0),
                _NUM_HASHED_FEATURES + lexicon_ids[lexicon_ids >= 0].astype(np.int64),
            ),
        ]

    def summed(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights for each word (matrix-vector product)."""
        return sum(
            np.bincount(word_idx, weights[feature_idx], self._count)
            for word_idx, feature_idx in self._groups
        )

    def spread(self, word_values: np.ndarray, num_features: int) -> np.ndarray:
        """Return, for each feature, the sum of ``word_values`` over the words that have it (transposed product)."""
        word_idx, feature_idx = map(np.concatenate, zip(*self._groups))
        return np.bincount(feature_idx, word_values[word_idx], num_features)


def _compute_gradients(
    model: LanguageModel, words: Words, passage_indices: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature and transition gradients (expected minus observed counts) over sequences of concatenated passages."""
    sizes = words.sizes[passage_indices]
    features = _Features(
        words.distinct.take(
            words.codes[expand_ranges(words.offsets[passage_indices], sizes)]
        ),
        model.lexicon,
    )
    targets = np.repeat(labels, sizes)
    sequence_lengths = np.add.reduceat(
        sizes, np.arange(0, len(sizes), _PASSAGES_PER_SEQUENCE)
    )
    score_grad, transition_grad = compute_marginals(
        model.word_scores(features), sequence_lengths, model.transitions
    )
    score_grad[np.arange(len(targets)), targets] -= 1
    non_start_positions = np.setdiff1d(
        np.arange(len(targets)), sizes_to_offsets(sequence_lengths)
    )
    np.subtract.at(
        transition_grad,
        (targets[non_start_positions - 1], targets[non_start_positions]),
        1,
    )
    return (
        np.stack(
            [features.spread(column, model.weights.shape[1]) for column in score_grad.T]
        ),
        transition_grad,
    )


def _tokenize_words(texts: pa.Array) -> Words:
    """Return the words that contain a letter, lowercased and stripped of surrounding ASCII punctuation."""
    words = Words.of(texts)
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.codes]
    normalized = pc.ascii_trim(
        pc.utf8_lower(words.distinct), string.punctuation
    ).dictionary_encode()
    return Words(
        normalized.dictionary,
        normalized.indices.to_numpy()[words.codes[has_letter]],
        sizes_to_offsets(has_letter)[words.offsets],
    )


def _sample_passages(labelled_df: DataFrame, passages_per_language: int) -> pa.Table:
    """Collect a deterministic sample of passages, stratified by language.

    Texts are downsampled by hash before being split, so no language shuffles much more than its sample to one task.
    """
    valid_df = labelled_df.select(
        col("lang").cast("string").alias("lang"), "text"
    ).dropna()
    valid_df = valid_df.where(col("text").rlike(r"\p{L}"))

    def uniform_hash(column: str) -> Column:
        return shiftrightunsigned(xxhash64(column), 11) / float(1 << 53)

    # Floor the sampling fraction at the minimum hash so a language whose texts are all duplicates is still sampled.
    fractions_df = valid_df.groupBy("lang").agg(
        greatest(passages_per_language / count("*"), F.min(uniform_hash("text"))).alias(
            "share"
        )
    )
    sampled_texts_df = lookup_join(
        valid_df, fractions_df, ["lang"], spread_by=["text"]
    ).where(uniform_hash("text") <= col("share"))

    def split_into_passages(words: Column) -> Column:
        starts = sequence(lit(1), F.size(words), lit(_PASSAGE_WORDS))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, _PASSAGE_WORDS), " ")
        )

    chunks = regexp_extract_all("passage", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    passages_df = (
        sampled_texts_df.select(
            "lang",
            explode(let(split_words(col("text")), split_into_passages)).alias(
                "passage"
            ),
        )
        .select("lang", explode(chunks).alias("passage"))
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(uniform_hash("passage"), "passage")
    )
    sample_df = passages_df.withColumn("place", row_number).where(
        col("place") <= passages_per_language
    )
    return sample_df.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
