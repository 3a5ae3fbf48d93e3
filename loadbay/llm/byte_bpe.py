"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. Documents are split into pre-tokens ("words") and stored in dictionary-encoded blocks. Each block
   holds its distinct words and the dictionary index of the word at every document position.
2. The words are exploded and shuffled by word hash, with one row per block and bucket, in dictionary
   order. All occurrences of a word reach the same task, which encodes it once. Even the most frequent
   word is sent only once per block, so there are no hot keys.
3. The token ids are cogrouped with their blocks, which are not reshuffled, and put in document order.
"""

import base64
import json
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    get,
    lit,
    raise_error,
    transform,
)

from loadbay.llm.batches import (
    expand_ranges,
    list_array,
    sizes_to_offsets,
    split_ranges_by_size,
    slice_batches,
)
from loadbay.llm.columns import text_or_empty
from loadbay.llm.scratch import estimate_partition_count, store_bucketed
from loadbay.llm.split_classes import RegexSplitter, splitter_for

# The pre-tokenization pattern that the byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCKS_SCHEMA = "block string, doc_ids array<long>, sizes array<int>, positions binary, buckets array<int>, words array<string>"
_WORDS_SCHEMA = "bucket int, block string, words array<string>"
_IDS_SCHEMA = "bucket int, block string, sizes array<int>, ids array<int>"

_SLICE_BYTES = 1 << 20
_SLICE_WORDS = 1 << 17
_PARTITION_INPUT_BYTES = 16 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its id per line."""
    with open(path, "rb") as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }


def encode_documents(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize each row and return its ``doc_id`` and token ``ids``. No special tokens are recognized.

    A null or empty text yields no tokens. Null and duplicate document ids are preserved, one output row
    per input row. A very long text is pre-tokenized by one task, but its words are encoded across many.
    """
    num_partitions = estimate_partition_count(docs, _PARTITION_INPUT_BYTES)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    splitter = splitter_for(pattern)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_bytes = [], 0
        for batch in slice_batches(batches, "text", min(_SLICE_BYTES, block_bytes)):
            chunks.append(_pre_tokenize(batch, splitter))
            buffered_bytes += batch.nbytes
            if buffered_bytes >= block_bytes:
                yield _build_block(chunks, num_partitions)
                chunks, buffered_bytes = [], 0
        if chunks:
            yield _build_block(chunks, num_partitions)

    def explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, buckets, words in zip(*batch.columns):
                yield _group_words_by_bucket(
                    block.as_py(), buckets.values.to_numpy(), words.values
                )

    def encode_bucket(bucket_rows: pa.Table) -> pa.Table:
        return _encode_distinct_words(bucket_rows, broadcast_ranks.value)

    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    blocks_df = store_bucketed(
        texts_df.mapInArrow(build_blocks, _BLOCKS_SCHEMA), "block", num_partitions
    )
    words_df = blocks_df.select("block", "buckets", "words").mapInArrow(
        explode_words, _WORDS_SCHEMA
    )
    ids_df = words_df.groupBy("bucket").applyInArrow(encode_bucket, _IDS_SCHEMA)
    cogrouped = (
        blocks_df.drop("words").groupBy("block").cogroup(ids_df.groupBy("block"))
    )
    return cogrouped.applyInArrow(_reassemble_documents, "doc_id long, ids array<int>")


def decode_documents(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode the token ``ids`` of each row into a new binary column, ``decoded``.

    The lookup is map-side: the token table is only as large as the vocabulary and is indexed by
    token id. Null ``ids`` decode to empty bytes; an out-of-vocabulary id raises an error.
    """
    tokens_by_id: list[str | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens_by_id[rank] = base64.b64encode(token).decode()
    # The table is constant-folded. Spark's concat_ws only accepts strings, but preserves their bytes.
    vocab = from_json(lit(json.dumps(tokens_by_id)), "array<binary>").cast(
        "array<string>"
    )
    unknown_id_error = raise_error("an id is not in the vocabulary")
    tokens = transform(
        "ids", lambda token_id: coalesce(get(vocab, token_id), unknown_id_error)
    )
    return encoded_df.withColumn("decoded", concat_ws("", tokens).cast("binary"))


def _pre_tokenize(
    batch: pa.RecordBatch, splitter: RegexSplitter
) -> tuple[pa.Array, list[int], pa.DictionaryArray]:
    word_lists = splitter.split(batch["text"])
    words = pa.array(list(chain.from_iterable(word_lists)), pa.string())
    return (
        pa.concat_arrays([batch["doc_id"]]),
        list(map(len, word_lists)),
        words.dictionary_encode(),
    )


def _build_block(
    chunks: list[tuple[pa.Array, list[int], pa.DictionaryArray]], num_buckets: int
) -> pa.RecordBatch:
    doc_ids, sizes, words = zip(*chunks)
    unified = pa.concat_arrays(
        [chunk.dictionary for chunk in words]
    ).dictionary_encode()
    code_maps = np.split(
        unified.indices.to_numpy(),
        np.cumsum([len(chunk.dictionary) for chunk in words])[:-1],
    )
    counts = np.zeros(len(unified.dictionary), np.int64)
    for chunk, code_map in zip(words, code_maps):
        counts[code_map] += np.bincount(
            chunk.indices.to_numpy(), minlength=len(code_map)
        )

    # Give frequent words small indices and split the indices into byte planes to improve compression.
    word_counts = pa.table({"count": counts, "word": unified.dictionary})
    order = pc.sort_indices(
        word_counts, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    vocab = unified.dictionary.take(order)
    indices = np.argsort(order).astype("<u4")
    offsets = sizes_to_offsets([len(chunk) for chunk in words])
    planes = np.empty((_index_width_bytes(len(vocab)), offsets[-1]), np.uint8)
    for chunk, code_map, start, end in zip(words, code_maps, offsets, offsets[1:]):
        planes[:, start:end] = (
            indices[code_map][chunk.indices.to_numpy()]
            .view(np.uint8)
            .reshape(-1, 4)
            .T[: len(planes)]
        )

    hashes = map(
        xxhash.xxh32_intdigest, vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return pa.record_batch(
        {
            "block": [uuid.uuid4().hex],
            "doc_ids": _singleton_list_array(pa.concat_arrays(doc_ids)),
            "sizes": _singleton_list_array(
                pa.array(chain.from_iterable(sizes), pa.int32())
            ),
            "positions": pa.array([planes.tobytes()], pa.binary()),
            "buckets": _singleton_list_array(
                (np.fromiter(hashes, np.int64, len(vocab)) % num_buckets).astype(
                    np.int32
                )
            ),
            "words": _singleton_list_array(vocab),
        }
    )


def _index_width_bytes(num_words: int) -> int:
    return num_words.bit_length() // 8 + 1


def _group_words_by_bucket(
    block: str, buckets: np.ndarray, words: pa.Array
) -> pa.RecordBatch:
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    grouped = list_array(
        sizes_to_offsets(sizes), words.take(np.argsort(buckets, kind="stable"))
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "block": pa.repeat(block, len(bucket_ids)),
            "words": grouped,
        }
    )


def _encode_distinct_words(bucket_rows: pa.Table, ranks: dict[bytes, int]) -> pa.Table:
    encoder = tiktoken.Encoding(
        "word", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    word_lists = bucket_rows["words"].combine_chunks()
    words = word_lists.flatten().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    ids = pa.array(
        map(encoder.encode_ordinary, distinct), pa.list_(pa.int32()), size=len(distinct)
    )
    encoded_words = ids.take(words.indices)
    sizes = pc.list_value_length(encoded_words)
    row_offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    return pa.table(
        {
            "bucket": bucket_rows["bucket"],
            "block": bucket_rows["block"],
            "sizes": list_array(row_offsets, sizes),
            "ids": list_array(
                sizes_to_offsets(sizes.to_numpy())[row_offsets], encoded_words.flatten()
            ),
        }
    )


def _reassemble_documents(block: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("bucket")
    sizes, ids = (
        pc.list_flatten(answers[name]).to_numpy() for name in ("sizes", "ids")
    )
    dictionary_order = np.argsort(
        np.argsort(block["buckets"][0].values.to_numpy(), kind="stable")
    )
    starts, sizes = sizes_to_offsets(sizes)[dictionary_order], sizes[dictionary_order]
    planes = np.frombuffer(block["positions"][0].as_buffer(), np.uint8).reshape(
        _index_width_bytes(len(sizes)), -1
    )
    doc_ids = block["doc_ids"][0].values
    doc_sizes = block["sizes"][0].values.to_numpy()
    bounds = sizes_to_offsets(doc_sizes)

    def build_batch(start: int, end: int) -> pa.RecordBatch:
        word_idx = sum(
            plane[bounds[start] : bounds[end]].astype(np.int64) << 8 * i
            for i, plane in enumerate(planes)
        )
        offsets = sizes_to_offsets(sizes[word_idx])[
            bounds[start : end + 1] - bounds[start]
        ]
        token_ids = list_array(
            offsets, ids[expand_ranges(starts[word_idx], sizes[word_idx])]
        )
        return pa.record_batch({"doc_id": doc_ids[start:end], "ids": token_ids})

    return pa.Table.from_batches(
        [build_batch(*span) for span in split_ranges_by_size(doc_sizes, _SLICE_WORDS)]
    )


def _singleton_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    return list_array(np.array([0, len(values)]), values)
