"""Document scoring by masked pseudo-likelihood, using a model trained on the whole corpus.

Each word is masked in turn and predicted from its left and right context:

    P(word | context) = P(class | context) * P(group | class, context) * P(word | class, group)

A :class:`WindowNetwork` predicts the first two factors. The last comes from exact word counts over all
documents. Counts of the most frequent words are broadcast, and the rest are joined in Spark. Words never
seen in the corpus fall back to a byte-level model, so every word has a score.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    concat,
    conv,
    desc,
    exp,
    from_json,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    try_divide,
    xxhash64,
)

from loadbay.llm.batches import (
    Words,
    get_bytes_and_offsets,
    list_array,
    mix,
    sizes_to_offsets,
    slice_batches,
)
from loadbay.llm.columns import text_or_empty
from loadbay.llm.replica_training import TOKEN_DTYPE, store_by_phase, train_network
from loadbay.llm.scratch import hint_shuffle_hash_if_small, store
from loadbay.llm.window_network import BATCH_TOKENS, WindowNetwork
from loadbay.plans.evaluation import use_all_cores

_SLICE_BYTES = 4 << 20
_MAX_BUFFERED_WORDS = 1_000_000
_MAX_VOCAB_ENTRY_BYTES = 64
_ENCODED_SCHEMA = "doc_id long, lot long, data binary, n_tokens long, score double, words array<string>, times array<int>"

# The most frequent words get a dedicated class, and a larger set gets a dedicated input symbol. All other
# words are hashed by suffix into shared classes and symbols. Symbol 0 is padding beyond the ends of a text.
_OWN_CLASSES, _SHARED_CLASSES = 32, 32
_SHARED_SYMBOLS = 512

# Each shared class is split into groups by a hash of the whole word. A cell is a (class, group) pair.
_NUM_GROUPS = 32
_NUM_CELLS = (_OWN_CLASSES + _SHARED_CLASSES) * _NUM_GROUPS


@dataclass(frozen=True)
class MaskedModel:
    """Masked language model made up of corpus statistics and network parameters.

    ``word_counts`` holds the ``count`` of every ``word`` in the corpus and is never collected to the driver.
    ``vocabulary`` holds the most frequent words, in descending order of ``counts``.
    ``unlisted`` holds the total count of out-of-vocabulary (OOV) words per cell.
    """

    word_counts: DataFrame | None
    vocabulary: pa.Array
    counts: np.ndarray
    unlisted: np.ndarray
    byte_log_probabilities: np.ndarray
    context_words: int
    parameters: np.ndarray | None = None

    @property
    def network(self) -> WindowNetwork:
        return WindowNetwork(
            1 + self.context_words + _SHARED_SYMBOLS,
            _NUM_CELLS // _NUM_GROUPS,
            groups=_NUM_GROUPS,
        )

    @cached_property
    def cell_totals(self) -> np.ndarray:
        """Token count per cell. Shared cells add a pseudo-count, split among unseen words by byte-level probability."""
        cells, _ = _compute_cells_and_symbols(
            self.vocabulary, np.arange(len(self.vocabulary))
        )
        return (
            np.bincount(cells, self.counts, _NUM_CELLS)
            + self.unlisted
            + (np.arange(_NUM_CELLS) >= _OWN_CLASSES * _NUM_GROUPS)
        )

    @property
    def class_counts(self) -> np.ndarray:
        return self.cell_totals.reshape(-1, _NUM_GROUPS).sum(axis=1)

    @cached_property
    def priors(self) -> np.ndarray:
        """Log priors that make the untrained network predict each group's relative frequency within its class."""
        group_probs = self.cell_totals.reshape(-1, _NUM_GROUPS).T / np.maximum(
            self.class_counts, 1
        )
        # Clamp empty groups to a negligible probability, because infinities hit the slow path of exp().
        return np.log(np.maximum(group_probs, 1e-18)).astype(np.float32, order="C")

    def describe(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's cell, input symbol and vocabulary rank (-1 if out of vocabulary)."""
        ranks = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        return *_compute_cells_and_symbols(words, ranks, self.context_words), ranks

    def spell(self, word: Column) -> Column:
        """Return the byte-level log-probability of a word, including its end-of-word marker."""
        log_probs = from_json(
            lit(json.dumps(self.byte_log_probabilities.tolist())), "array<double>"
        )
        hex_bytes = regexp_extract_all(F.hex(concat(word, lit(" "))), lit(".."), 0)
        return aggregate(
            hex_bytes,
            lit(0.0),
            lambda acc, byte: acc + log_probs[conv(byte, 16, 10).cast("int")],
        )

    def ship(self) -> Broadcast:
        """Broadcast the bounded-size fields as plain values, so executors can deserialise them without this package."""
        field_values = [getattr(self, field.name) for field in fields(self)[1:]]
        return self.word_counts.sparkSession.sparkContext.broadcast(field_values)


def train_masked_model(
    docs: DataFrame,
    vocabulary_size: int = 65_536,
    epochs: int = 1,
    context_words: int = 511,
) -> MaskedModel:
    """Count all words, then train on every token of every document once per epoch.

    The model depends only on the rows, not on their partitioning; see :mod:`~loadbay.llm.replica_training`.
    Only the parameters and the ``vocabulary_size`` most frequent words are collected to the driver. That size
    controls how many words are scored without a join and does not affect scores. As context, each of the
    ``context_words`` most frequent words has its own eight-parameter embedding; other words are hashed by suffix.

    Null and blank texts contribute nothing, duplicate rows are counted each time, and empty input gives a
    uniform model. A very long text is processed in full by a single replica.
    """
    return _encode_and_train(docs, vocabulary_size, epochs, context_words)[0]


def train_and_score(
    docs: DataFrame,
    vocabulary_size: int = 65_536,
    epochs: int = 1,
    context_words: int = 511,
) -> DataFrame:
    """Run :func:`train_masked_model` and :func:`score_documents` on the same documents, encoding them only once."""
    return _score_encoded(
        *_encode_and_train(docs, vocabulary_size, epochs, context_words)
    )


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_pseudo_likelihood`` and ``pseudo_perplexity`` for every row.

    Tokens are lowercased words. The score is the sum of their conditional log-probabilities, and the
    perplexity is ``exp(-score / n_tokens)``. A null or blank text scores 0 and has a null perplexity.
    Null and duplicate ids are passed through unchanged. A very long text is scored in full by a single task.
    """
    return _score_encoded(model, store(_encode_documents(docs, model)))


def score_texts(texts: pa.Array, model: MaskedModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and log pseudo-likelihood of each text."""
    docs = model.word_counts.sparkSession.createDataFrame(
        pa.table({"doc_id": np.arange(len(texts)), "text": texts})
    )
    scores = score_documents(docs, model).toArrow().sort_by("doc_id")
    return scores["n_tokens"].to_numpy(), scores["log_pseudo_likelihood"].to_numpy()


def _encode_and_train(
    docs: DataFrame, vocabulary_size: int, epochs: int, context_words: int
) -> tuple[MaskedModel, DataFrame]:
    """Return the trained model and the materialised encoded documents."""
    if (
        not _OWN_CLASSES
        <= context_words
        < np.iinfo(TOKEN_DTYPE["symbol"]).max - _SHARED_SYMBOLS
    ):
        raise ValueError(f"context_words can't be {context_words}")
    model = _count_words(
        use_all_cores(docs.select(text_or_empty().alias("text"))),
        vocabulary_size,
        context_words,
    )
    initial_params = model.network.initial(
        (model.class_counts + 1) / (model.class_counts + 1).sum()
    )
    num_tokens = int(model.counts.sum() + model.unlisted.sum())
    encoded_df = store_by_phase(_encode_documents(docs, model), num_tokens)
    trained_params = train_network(
        encoded_df, num_tokens, model.network, initial_params, model.priors, epochs
    )
    return replace(model, parameters=trained_params), encoded_df


def _encode_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Encode each text for training and scoring. The ``lot`` hash includes the id to spread out duplicate texts."""
    broadcast_model = model.ship()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = MaskedModel(None, *broadcast_model.value)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            columns = _encode_texts(batch["text"], local_model)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lot": batch["lot"], **columns}
            )

    texts_df = use_all_cores(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
    )
    encoded_df = texts_df.withColumn("lot", xxhash64("doc_id", "text")).mapInArrow(
        encode_batches, _ENCODED_SCHEMA
    )
    # Ids may be null or duplicated, so add a surrogate key. It is stable only once the result is materialised.
    return encoded_df.withColumn("row", monotonically_increasing_id())


def _score_encoded(model: MaskedModel, encoded_df: DataFrame) -> DataFrame:
    network = model.network
    parameters = model.parameters
    priors = model.priors

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data", _SLICE_BYTES):
            tokens, sizes = (
                get_bytes_and_offsets(batch["data"])[0].view(TOKEN_DTYPE),
                batch["n_tokens"].to_numpy(),
            )
            padded, positions = network.laid_out(tokens["symbol"], sizes)
            token_scores = np.empty(len(tokens))
            for minibatch in (
                slice(start, start + BATCH_TOKENS)
                for start in range(0, len(tokens), BATCH_TOKENS)
            ):
                contexts = network.contexts(padded, positions[minibatch])
                token_scores[minibatch] = network.log_probabilities(
                    parameters, contexts, tokens["target"][minibatch], priors
                )
            doc_scores = np.bincount(
                np.repeat(np.arange(len(batch)), sizes), token_scores, len(batch)
            ).astype(float)
            yield batch.drop_columns("data").append_column(
                "predicted", pa.array(doc_scores)
            )

    predictions_df = encoded_df.select(
        "row", "doc_id", "n_tokens", "score", "data"
    ).mapInArrow(
        predict_batches,
        "row long, doc_id long, n_tokens long, score double, predicted double",
    )
    oov_words_df = encoded_df.select(
        "row", inline(arrays_zip("words", "times")).alias("word", "times")
    )
    oov_counts_df = oov_words_df.join(
        hint_shuffle_hash_if_small(model.word_counts), "word", "left"
    )
    word_score = coalesce(log("count"), model.spell(col("word")))
    oov_scores_df = oov_counts_df.select(
        "row", (col("times") * word_score).alias("score")
    )
    oov_scores_df = oov_scores_df.groupBy("row").agg(F.sum("score").alias("rest"))
    total_score = (col("score") + col("predicted") + coalesce("rest", lit(0.0))).alias(
        "log_pseudo_likelihood"
    )
    scored_df = predictions_df.join(oov_scores_df, "row", "left").select(
        "doc_id", "n_tokens", total_score
    )
    return scored_df.withColumn(
        "pseudo_perplexity", exp(-try_divide("log_pseudo_likelihood", "n_tokens"))
    )


def _encode_texts(
    texts: pa.Array, model: MaskedModel
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's encoded tokens, OOV words and partial count-based score.

    The score omits the log counts of OOV words, which are joined in later.
    """
    words = _tokenize(texts)
    token_lookup = np.empty(len(words.distinct), TOKEN_DTYPE)
    token_lookup["target"], token_lookup["symbol"], ranks = model.describe(
        words.distinct
    )
    byte_offsets = (words.offsets * TOKEN_DTYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_lookup.view("<u4")[words.codes]),
    ]
    token_scores = np.log(
        np.append(model.counts, 1)[ranks] / model.cell_totals[token_lookup["target"]]
    )[words.codes]

    doc_indices = words.owners
    is_oov = (ranks < 0)[words.codes]
    doc_word_keys, oov_counts = np.unique(
        doc_indices[is_oov] << 32 | words.codes[is_oov], return_counts=True
    )
    oov_offsets = sizes_to_offsets(
        np.bincount(doc_word_keys >> 32, minlength=len(texts))
    )
    return {
        "data": pa.Array.from_buffers(pa.binary(), len(texts), buffers),
        "n_tokens": words.sizes,
        "score": np.bincount(doc_indices, token_scores, len(texts)).astype(float),
        "words": list_array(
            oov_offsets, words.distinct.take(doc_word_keys & 0xFFFFFFFF)
        ),
        "times": list_array(oov_offsets, oov_counts.astype(np.int32)),
    }


def _count_words(
    texts_df: DataFrame, vocabulary_size: int, context_words: int
) -> MaskedModel:
    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            words = _tokenize(batch["text"])
            buffer.append(
                pa.table({"word": words.distinct, "count": np.bincount(words.codes)})
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
                yield from _sum_counts(buffer)
                buffer = []
        yield from _sum_counts(buffer) if buffer else ()

    partial_counts_df = texts_df.mapInArrow(
        count_partition_words, "word string, shared_cell int, count long"
    )
    # Each task has already pre-aggregated its counts, so repartition first to skip Spark's map-side aggregation.
    counts_df = store(
        partial_counts_df.repartition("word")
        .groupBy("word", "shared_cell")
        .agg(F.sum("count").alias("count"))
    )
    eligible_words_df = counts_df.where(octet_length("word") <= _MAX_VOCAB_ENTRY_BYTES)
    top_words = (
        eligible_words_df.orderBy(desc("count"), "word")
        .limit(max(vocabulary_size, context_words))
        .toArrow()
    )
    vocabulary = top_words["word"].combine_chunks()
    frequencies = top_words["count"].to_numpy()

    oov_totals = -np.bincount(
        top_words["shared_cell"].to_numpy(), frequencies, _NUM_CELLS
    ).astype(float)
    for shared_cell, total in counts_df.groupBy("shared_cell").sum("count").collect():
        oov_totals[shared_cell] += total
    word_counts_df = counts_df.select("word", "count")
    return MaskedModel(
        word_counts_df,
        vocabulary,
        frequencies,
        oov_totals,
        _fit_byte_log_probs(counts_df),
        context_words,
    )


def _fit_byte_log_probs(counts_df: DataFrame) -> np.ndarray:
    """Estimate each byte's log-probability over all distinct words, using a space as the end-of-word marker."""

    def count_partition_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        byte_counts = np.zeros(256, np.int64)
        for batch in batches:
            byte_counts += np.bincount(
                get_bytes_and_offsets(batch["word"])[0], minlength=256
            )
            byte_counts[ord(" ")] += len(batch)
        yield pa.record_batch({"byte": np.arange(256), "count": byte_counts})

    smoothed_counts = np.ones(256)
    partial_counts_df = counts_df.select("word").mapInArrow(
        count_partition_bytes, "byte long, count long"
    )
    for byte, total in store(
        partial_counts_df.groupBy("byte").agg(F.sum("count").alias("count"))
    ).collect():
        smoothed_counts[byte] += total
    return np.log(smoothed_counts / smoothed_counts.sum())


def _sum_counts(count_tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    totals = (
        pa.concat_tables(count_tables)
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    for batch in slice_batches(
        totals.to_batches(max_chunksize=100_000), "word", _SLICE_BYTES
    ):
        cells, _ = _compute_cells_and_symbols(batch["word"], np.full(len(batch), -1))
        yield pa.record_batch(
            {
                "word": batch["word"],
                "shared_cell": cells.astype(np.int32),
                "count": batch["count_sum"],
            }
        )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts))


def _compute_cells_and_symbols(
    words: pa.Array, ranks: np.ndarray, context_words: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cell and input symbol. ``ranks`` holds vocabulary ranks, with -1 for OOV words."""
    data, offsets = get_bytes_and_offsets(words)

    def hash_suffix(suffix_length: int, num_buckets: int) -> np.ndarray:
        packed = np.zeros(len(words), np.uint64)
        for offset_from_end in range(1, suffix_length + 1):
            packed = (
                packed << np.uint64(8)
                | data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
            )
        return (mix(packed) % np.uint64(num_buckets)).astype(np.int64)

    byte_positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    hash_prefix_sums = np.append(
        np.uint64(0), np.cumsum(mix((byte_positions << 8 | data).astype(np.uint64)))
    )
    groups = (mix(np.diff(hash_prefix_sums[offsets])) % np.uint64(_NUM_GROUPS)).astype(
        np.int64
    )
    shared_cells = (
        _OWN_CLASSES + hash_suffix(2, _SHARED_CLASSES)
    ) * _NUM_GROUPS + groups
    cells = np.where(
        (0 <= ranks) & (ranks < _OWN_CLASSES), ranks * _NUM_GROUPS, shared_cells
    )
    symbols = np.where(
        (0 <= ranks) & (ranks < context_words),
        ranks,
        context_words + hash_suffix(3, _SHARED_SYMBOLS),
    )
    return cells.astype(np.int16), (symbols + 1).astype(np.int16)
