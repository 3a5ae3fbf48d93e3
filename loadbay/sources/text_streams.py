"""Sequential readers for non-splittable text: compressed files and archive members."""

import bz2
import codecs
import gzip
import io
import lzma
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa

BLOCK_BYTES = 4 << 20

# Exceptions that the decompressors raise for corrupt or truncated input.
DECOMPRESSION_ERRORS = (zlib.error, lzma.LZMAError, EOFError, OSError)

# Magic bytes of the compression formats that have them.
_CODEC_SIGNATURES = {
    "gzip": rb"\x1f\x8b\x08",
    "bzip2": rb"BZh[1-9](?:1AY&SY|\x17rE8P\x90)",
    "xz": rb"\xfd7zXZ\x00",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "lz4": rb"\x04\x22\x4d\x18",
}

# Hadoop formats without magic bytes, which are detected by file extension.
_CODEC_BY_EXTENSION = {".deflate": "deflate", ".snappy": "snappy", ".lz4": "lz4_raw"}


def detect_codec(name: str, file: pa.NativeFile) -> str | None:
    """Return the file's compression codec, or None. Magic bytes take precedence over the file extension."""
    head = file.read(16)
    file.seek(0)
    matching_codecs = (
        codec
        for codec, signature in _CODEC_SIGNATURES.items()
        if re.match(signature, head)
    )
    return next(
        matching_codecs,
        _CODEC_BY_EXTENSION.get(posixpath.splitext(name)[1]) if head else None,
    )


def iter_decompressed_blocks(
    file: pa.NativeFile, codec: str | None, size: int = BLOCK_BYTES
) -> Iterator[bytes]:
    """Iterate over the file's decompressed content in blocks of about ``size`` bytes."""
    match codec:
        case "deflate":
            return _decompress_deflate(file, size)
        case "snappy" | "lz4_raw":
            return _decompress_hadoop_blocks(file, codec)
        case "zstd" | "lz4":
            return iter_blocks(pa.CompressedInputStream(file, codec), size)
        case "gzip" | "bzip2" | "xz":
            return iter_blocks(
                {"gzip": gzip, "bzip2": bz2, "xz": lzma}[codec].open(file), size
            )
    return iter_blocks(file, size)


def iter_blocks(stream: BinaryIO, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    return iter(partial(stream.read, size), b"")


def iter_line_chunks(
    blocks: Iterable[bytes],
    size: int = BLOCK_BYTES,
    min_lines: int = 1,
    encoding: str = "utf-8",
) -> Iterator[tuple[int, str]]:
    """Yield (first line number, complete lines joined by LF) chunks. Input lines may end in LF, CRLF or CR.

    Every chunk but the last has about ``size`` characters or more, and at least ``min_lines`` lines.
    """
    decoder = io.IncrementalNewlineDecoder(
        codecs.getincrementaldecoder(encoding)("replace"), translate=True
    )
    buffer = []
    buffered_size = 0
    newline_count = 0
    line_no = 1
    for block in blocks:
        buffer.append(text := decoder.decode(block))
        buffered_size = buffered_size + len(text)
        newline_count = newline_count + text.count("\n")
        if buffered_size >= size and newline_count >= min_lines:
            complete_lines, _, remainder = "".join(buffer).rpartition("\n")
            yield line_no, complete_lines
            buffer, buffered_size, newline_count, line_no = (
                [remainder],
                len(remainder),
                0,
                line_no + newline_count,
            )
    if remainder := "".join(buffer) + decoder.decode(b"", final=True):
        yield line_no, remainder.removesuffix("\n")


def _decompress_deflate(file: pa.NativeFile, size: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    for compressed in iter_blocks(file, size):
        while compressed:
            if decompressor.eof:
                decompressor = zlib.decompressobj()
            yield decompressor.decompress(compressed, size)
            compressed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise EOFError("the deflate stream is cut off")


def _decompress_hadoop_blocks(file: pa.NativeFile, codec: str) -> Iterator[bytes]:
    """Decompress Hadoop blocks, each framed as its uncompressed length followed by length-prefixed chunks."""

    def read_exactly(size: int) -> bytes:
        if size > file.size() - file.tell():
            raise EOFError(f"the {codec} stream is cut off")
        return file.read(size)

    while file.tell() < file.size():
        remaining = int.from_bytes(read_exactly(4))
        while remaining > 0:
            chunk = read_exactly(int.from_bytes(read_exactly(4)))
            length = (
                _snappy_uncompressed_length(chunk)
                if codec == "snappy"
                else _lz4_uncompressed_length(chunk)
            )
            yield pa.decompress(chunk, min(length, remaining), codec, asbytes=True)
            remaining -= length


def _snappy_uncompressed_length(chunk: bytes) -> int:
    """Decode the uncompressed length from the varint at the start of a Snappy chunk."""
    varint = re.match(rb"(?s)[\x80-\xff]{0,4}.?", chunk)[0]
    return sum((byte & 0x7F) << 7 * index for index, byte in enumerate(varint))


def _lz4_uncompressed_length(chunk: bytes) -> int:
    """Sum the literal and match lengths of an LZ4 chunk, since it doesn't store its uncompressed length."""
    offset = total = 0

    def read_extended_length(length: int) -> int:
        nonlocal offset
        has_more = length == 15
        while has_more and offset < len(chunk):
            length, has_more, offset = (
                length + chunk[offset],
                chunk[offset] == 255,
                offset + 1,
            )
        return length

    while offset < len(chunk):
        token, offset = chunk[offset], offset + 1
        literal_length = read_extended_length(token >> 4)
        offset += literal_length + 2
        total += literal_length + (
            read_extended_length(token & 15) + 4 if offset <= len(chunk) else 0
        )
    return total
