"""Bit-packed token id files with random access.

A token store is a directory of ``.tokens`` files plus a Parquet ``manifest`` that lists them in
order. Files are staged until all are written, so a failed task leaves no partial output. File layout:

=========  ====================================================================================
blocks     token ids of whole documents, ``width`` bits each, LSB first; padded to a full byte
index      block byte offsets, block token offsets and document token offsets (each followed by
           the end offset), then the document ids and their null mask
trailer    ``_TRAILER_FORMAT``: index offset, block count, document count, width, magic
=========  ====================================================================================

All numbers are little-endian.
"""

import os
import string
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from loadbay import storage
from loadbay.llm.batches import (
    Words,
    list_array,
    sizes_to_offsets,
    split_ranges_by_size,
    slice_batches,
)
from loadbay.llm.columns import text_or_empty
from loadbay.llm.scratch import store, estimate_size_bytes
from loadbay.sinks.drafts import Drafts, drafts_for

_MAGIC = b"LBTOKEN1"
_TRAILER_FORMAT = "<qqqq8s"
_MANIFEST_SCHEMA = "file string, number int, n_documents long, n_tokens long, min_doc_id long, max_doc_id long"
_ID_LIST_TYPE = pa.list_(pa.uint32())

_BLOCK_TOKENS = 1 << 18
_SLICE_BYTES = 4 << 20
_INPUT_BYTES_PER_FILE = 128 << 20
_CACHED_WORDS = 2_000_000
_CLOSING_PUNCTUATION = ".,;:!?"


def bits_per_token(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Pack each id into ``width`` bits, least significant bit first."""
    if len(ids) and not 0 <= ids.min() <= int(ids.max()) < 1 << width:
        raise ValueError(f"an id does not fit in {width} bits")
    id_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return id_bytes[:, : width // 8].tobytes()
    return np.packbits(
        np.unpackbits(id_bytes, axis=1, count=width, bitorder="little"),
        bitorder="little",
    ).tobytes()


def unpack_ids(data: bytes, width: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack ``count`` ids, starting ``bit_offset`` bits into ``data``."""
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    bit_positions = np.arange(count, dtype=np.int64) * width + bit_offset
    shifted = uint64_windows[bit_positions >> 3] >> (bit_positions & 7).astype(
        np.uint64
    )
    return (shifted & np.uint64((1 << width) - 1)).astype(np.uint32)


class TokenFile:
    """Random-access reader for an open token file. Reads only the index and the requested bytes."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = source.read_at(source.size() - trailer_offset, trailer_offset)
        index_offset, num_blocks, num_documents, self.width, magic = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        if magic != _MAGIC:
            raise ValueError("not a token file")
        index = np.frombuffer(
            source.read_at(trailer_offset - index_offset, index_offset), "<i8"
        )
        sections = np.split(
            index,
            np.cumsum(
                [num_blocks + 1, num_blocks + 1, num_documents + 1, num_documents]
            ),
        )
        (
            self.block_bytes,
            self.block_tokens,
            self.document_tokens,
            doc_ids,
            null_mask,
        ) = sections
        self.doc_ids = pa.array(doc_ids, mask=null_mask.astype(bool))

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)``, relative to this file."""
        chunks = [np.empty(0, np.uint32)]
        while start < end:
            block_index = np.searchsorted(self.block_tokens, start, "right") - 1
            count = int(min(end, self.block_tokens[block_index + 1]) - start)
            byte_offset, bit_offset = divmod(
                int(start - self.block_tokens[block_index]) * self.width, 8
            )
            data = self._source.read_at(
                (bit_offset + count * self.width + 7) // 8,
                int(self.block_bytes[block_index]) + byte_offset,
            )
            chunks.append(unpack_ids(data, self.width, count, bit_offset))
            start += count
        return np.concatenate(chunks)

    def document(self, number: int) -> np.ndarray:
        return self.tokens(
            self.document_tokens[number], self.document_tokens[number + 1]
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    by_word: bool = False,
    uncased: bool = False,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids in ascending ``doc_id`` order.

    ``tokenizer_path`` is a Hugging Face tokenizers JSON file; no special tokens are added. Set
    ``by_word`` if the tokenizer drops whitespace and never merges across it: each distinct word is then
    encoded once per task, which gives the same ids many times faster. Also set ``uncased`` if its only
    preprocessing of ASCII letters is to lowercase them and split off trailing punctuation: "Word," and
    "word" then share a cache entry, and purely alphabetic words go directly to the tokenizer's model.

    A null or empty text is stored as just ``eos_id``. Null document ids sort first, ties are broken
    by text hash, and duplicate rows are kept. Empty input produces a store with no token files. A very
    long text is encoded without truncation into its own block. Raises ``FileExistsError`` if a store
    already exists at ``path``.
    """
    spark = docs.sparkSession
    manifest_path = f"{path}/manifest"
    if storage.exists(spark, manifest_path):
        raise FileExistsError(f"a token store already exists at {path}")
    with open(tokenizer_path, encoding="utf-8") as source:
        tokenizer_json = source.read()
    width = bits_per_token(
        max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(
        staging: Drafts, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "text", _SLICE_BYTES)
        if (first_slice := next(slices, None)) is None:
            return
        encoder = _Encoder(
            Tokenizer.from_str(tokenizer_broadcast.value), eos_id, by_word, uncased
        )
        writer = _FileWriter(width)
        partition_id = TaskContext.get().partitionId()
        encoded_batches = (
            (batch["doc_id"], *encoder.encode(batch["text"]))
            for batch in chain([first_slice], slices)
        )
        staged_file, size_bytes = staging.write(writer.pieces(encoded_batches))
        manifest_row = writer.manifest_row(
            f"part-{partition_id:06d}.tokens", partition_id
        )
        yield manifest_row.append_column(
            "draft", pa.array([staged_file])
        ).append_column("size_bytes", pa.array([size_bytes]))

    sort_keys = ["doc_id", xxhash64("text")]
    # Writing fewer, larger files also improves the hit rate of each task's word cache.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(docs) // _INPUT_BYTES_PER_FILE,
    )
    sorted_df = (
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with drafts_for(spark, path) as staging:
        files_df = store(
            sorted_df.mapInArrow(
                partial(write_partition, staging),
                f"{_MANIFEST_SCHEMA}, draft string, size_bytes long",
            )
        )
        staging.commit(files_df.withColumnRenamed("file", "name"))
    files_df.drop("draft", "size_bytes").write.parquet(manifest_path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file, adding ``start``, the total token count of all preceding files."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        storage.literal_path(f"{path}/manifest")
    )
    return manifest_df.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("number")) - col("n_tokens")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, suitable for ``numpy.frombuffer``.
    """
    folder = storage.Folder.of(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in (row for batch in batches for row in batch.to_pylist()):
            with folder.open(manifest_row["file"]) as source:
                token_file = TokenFile(source)
                for doc_start, doc_end in split_ranges_by_size(
                    np.diff(token_file.document_tokens), _BLOCK_TOKENS
                ):
                    offsets = token_file.document_tokens[doc_start : doc_end + 1]
                    ids = token_file.tokens(offsets[0], offsets[-1]).astype("<u4")
                    buffers = [
                        None,
                        pa.py_buffer((4 * (offsets - offsets[0])).astype(np.int32)),
                        pa.py_buffer(ids),
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": token_file.doc_ids[doc_start:doc_end],
                            "start": offsets[:-1] + manifest_row["start"],
                            "n_tokens": np.diff(offsets),
                            "ids": pa.Array.from_buffers(
                                pa.binary(), doc_end - doc_start, buffers
                            ),
                        }
                    )

    manifest_df = read_manifest(spark, path)
    num_partitions = max(1, manifest_df.count())
    return manifest_df.repartition(num_partitions).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class _Encoder:
    """Encodes texts into a flat array of token ids and a token count per text."""

    def __init__(
        self, tokenizer: Tokenizer, eos_id: int, by_word: bool, uncased: bool = False
    ):
        # Each task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._end_id = eos_id
        self._by_word = by_word
        self._model_alone = Tokenizer(tokenizer.model) if uncased else None
        self._known: list[tuple[pa.Array, pa.ListArray]] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_word:
            words = Words.of(texts)
            encoded = self._encode_words(words.distinct).take(words.codes)
            text_bounds = words.offsets
        else:
            encoded = self._encode_each(texts)
            text_bounds = np.arange(len(texts) + 1)
        offsets = encoded.offsets.to_numpy()[text_bounds].astype(np.int64)
        return (
            np.insert(encoded.values.to_numpy(), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if self._model_alone is None:
            return self._encode_cached(words)
        words = words.cast(pa.string())
        letters = pc.ascii_rtrim(words, _CLOSING_PUNCTUATION)
        punctuation = pc.ascii_ltrim(words, string.ascii_letters)
        normalized = pc.binary_join_element_wise(
            pc.ascii_lower(letters), punctuation, " "
        )
        pretokens = Words.of(pc.if_else(pc.ascii_is_alpha(letters), normalized, words))
        encoded = self._encode_cached(pretokens.distinct).take(pretokens.codes)
        return list_array(encoded.offsets.to_numpy()[pretokens.offsets], encoded.values)

    def _encode_cached(self, words: pa.Array) -> pa.ListArray:
        if sum(len(chunk) for chunk, _ in self._known) > _CACHED_WORDS:
            self._known = []
        cached_words = pa.chunked_array([chunk for chunk, _ in self._known], words.type)
        word_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cached_ids = pa.chunked_array(
            [ids for _, ids in self._known], _ID_LIST_TYPE
        ).filter(pa.array(word_indices >= 0))
        hit_indices = word_indices[word_indices >= 0]
        miss_indices = np.setdiff1d(
            np.arange(len(words)), hit_indices, assume_unique=True
        )
        new_words = words.take(miss_indices)
        self._known.append((new_words, self._encode_new(new_words)))
        return pa.concat_arrays([*cached_ids.chunks, self._known[-1][1]]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        if self._model_alone is None:
            return self._encode_each(words)
        is_lower_alpha = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        encoded = [self._encode_each(words.filter(pc.invert(is_lower_alpha)))]
        for word_batch in batched(
            words.filter(is_lower_alpha).to_numpy(zero_copy_only=False), 512
        ):
            encoding = self._model_alone.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.intp), minlength=len(word_batch)
            )
            encoded.append(
                list_array(
                    sizes_to_offsets(token_counts), np.array(encoding.ids, np.uint32)
                )
            )
        return pa.concat_arrays(encoded).take(
            pc.sort_indices(pc.sort_indices(is_lower_alpha))
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        encodings = (
            encoding
            for start in range(0, len(strings), 256)
            for encoding in self._tokenizer.encode_batch_fast(
                strings[start : start + 256], add_special_tokens=False
            )
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)


class _FileWriter:
    """Serializes one token file as a byte stream, keeping only its index in memory."""

    def __init__(self, width: int):
        self._width = width
        self._doc_ids: list[pa.Array] = []
        self._document_sizes: list[np.ndarray] = []

    def pieces(
        self, encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]
    ) -> Iterator[bytes]:
        block_bytes, block_tokens = [], []
        for doc_ids, ids, token_counts in encoded_batches:
            self._doc_ids.append(pa.concat_arrays([doc_ids]))
            self._document_sizes.append(token_counts)
            offsets = sizes_to_offsets(token_counts)
            for doc_start, doc_end in split_ranges_by_size(token_counts, _BLOCK_TOKENS):
                block = pack_ids(
                    ids[offsets[doc_start] : offsets[doc_end]], self._width
                )
                block_bytes.append(len(block))
                block_tokens.append(offsets[doc_end] - offsets[doc_start])
                yield block
        doc_ids = pa.concat_arrays(self._doc_ids)
        index = [
            sizes_to_offsets(block_bytes),
            sizes_to_offsets(block_tokens),
            sizes_to_offsets(np.concatenate(self._document_sizes)),
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        yield np.concatenate(index).astype("<i8").tobytes()
        yield struct.pack(
            _TRAILER_FORMAT,
            sum(block_bytes),
            len(block_bytes),
            len(doc_ids),
            self._width,
            _MAGIC,
        )

    def manifest_row(self, name: str, number: int) -> pa.RecordBatch:
        doc_ids = pa.concat_arrays(self._doc_ids)
        return pa.record_batch(
            {
                "file": [name],
                "number": pa.array([number], pa.int32()),
                "n_documents": [len(doc_ids)],
                "n_tokens": [
                    int(
                        sum(token_counts.sum() for token_counts in self._document_sizes)
                    )
                ],
                "min_doc_id": doc_ids[:1],
                "max_doc_id": doc_ids[-1:],
            }
        )
