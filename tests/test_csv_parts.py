"""Tests for reading a CSV table from multiple part files. The corrupt files are synthetic."""

import bz2
import gzip
import logging
import lzma
import zlib

import pyarrow as pa
import pytest

from loadbay.errors import InvalidFileError, InvalidPartFilesError
from loadbay.jobs.convert_file import CsvFile
from loadbay.sources import csv_parts, files, text_streams
from loadbay.sources.listing import list_files
from tests.brute_force import decode_lines
from tests.build import archive, write_files

COMPRESSORS = {
    "gzip": gzip.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "deflate": zlib.compress,
    "zstd": lambda data: pa.compress(data, "zstd", asbytes=True),
    "lz4": lambda data: pa.compress(data, "lz4", asbytes=True),
}


def collect_typed_rows(table: CsvFile) -> list[tuple]:
    return sorted(map(tuple, table.typed(table.infer_types()).collect()))


def test_reads_all_parts_regardless_of_name_or_codec(spark, tmp_path, caplog):
    content = {
        f"part.{codec}": compress(f"a,b\r\n{n},{codec}".encode())
        for n, (codec, compress) in enumerate(COMPRESSORS.items())
    }
    content |= {
        "part-00001": "a,b\n6,bare",
        "sub/_a.csv": gzip.compress(b"a,b\n7,hidden"),
        "c.gz": "a,b\n8,plain",
    }
    content |= {
        "_SUCCESS": "{}",
        ".c.gz.crc": b"crc\0",
        "empty": "",
        "blank.gz": gzip.compress(b"\n \n"),
        "h": "a,b",
    }
    with caplog.at_level(logging.INFO, "loadbay"):
        table = CsvFile.read_parts(spark, write_files(tmp_path, content))
    assert collect_typed_rows(table) == list(
        enumerate([*COMPRESSORS, "bare", "hidden", "plain"])
    )
    assert "passed over 4 marker and blank files" in caplog.text


def test_header_is_first_non_blank_line_of_each_part(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(files, "RANGE_BYTES", 5000)
    content = {
        "1": "\na,b\n1,2",
        "2": "\ufeff  \r\n" + " \n" * 20_000 + '"a",b\n\n3,4\na,b\n',
        "3": gzip.compress("\ufeff\r\ra,b\r5,6".encode()),
    }
    directory = write_files(tmp_path, content)
    table = CsvFile.read_parts(spark, directory)
    assert (table.names, collect_typed_rows(table)) == (
        ["a", "b"],
        [("1", "2"), ("3", "4"), ("5", "6"), ("a", "b")],
    )
    part_metadata = (
        csv_parts.describe_parts(directory, list_files(spark, directory))
        .orderBy("path")
        .collect()
    )
    assert [(row.codec, row.header_line_no) for row in part_metadata] == [
        (None, 2),
        (None, 20_002),
        ("gzip", 3),
    ]
    assert collect_typed_rows(CsvFile.read(spark, f"{directory}/3")) == [(5, 6)]


def test_round_trips_spark_output_for_all_codecs(spark, tmp_path):
    codecs = ["none", "gzip", "bzip2", "deflate", "snappy", "lz4"]
    source_df = spark.range(0, 30_000, 1, 2).selectExpr(
        "id", "repeat(hex(hash(id)), if(id = 5, 90000, 3)) AS text"
    )
    for codec in codecs:
        source_df.write.csv(str(tmp_path / codec), header=True, compression=codec)
    table = CsvFile.read_parts(spark, str(tmp_path))
    counts_df = (
        table.typed({"id": "bigint", "text": "string"}).groupBy("id", "text").count()
    )
    assert (
        counts_df.count()
        == counts_df.where(f"count = {len(codecs)}")
        .join(source_df, ["id", "text"])
        .count()
        == 30_000
    )


def test_reports_invalid_parts_by_file_name(spark, tmp_path):
    content = {
        **{f"{n}.csv": f"n\n{n}" for n in (1, 2)},
        "0 readme.txt": "These are numbers.",
        "old.zip": archive(("a.csv", "n\n3")),
        "wide.txt": "n\n4".encode("utf-16"),
        "cut.gz": gzip.compress(b"n\n5")[:11],
    }
    directory = write_files(tmp_path, content)
    with pytest.raises(
        InvalidPartFilesError, match=r"old\.zip \(not_text\)"
    ) as exc_info:
        CsvFile.read_parts(spark, directory)
    expected_reasons = {
        "0 readme.txt": "different_headers",
        "cut.gz": "damaged",
        "old.zip": "not_text",
        "wide.txt": "not_text",
    }
    assert exc_info.value.parts == expected_reasons
    assert collect_typed_rows(CsvFile.read_parts(spark, directory, r"\.csv$")) == [
        (1,),
        (2,),
    ]
    with pytest.raises(InvalidFileError, match="no_columns"):
        CsvFile.read_parts(spark, directory, "absent")


def test_reports_parts_truncated_far_past_header(spark, tmp_path):
    text = "\n".join(["n", *map(str, range(400_000))]).encode()
    content = {
        f"cut.{codec}": compress(text)[:-5] for codec, compress in COMPRESSORS.items()
    }
    with pytest.raises(InvalidPartFilesError) as exc_info:
        CsvFile.read_parts(spark, write_files(tmp_path, content | {"whole": "n\n1"}))
    assert set(exc_info.value.parts) == set(content)


@pytest.mark.parametrize("codec", COMPRESSORS)
def test_decompresses_concatenated_streams(codec):
    concatenated = pa.BufferReader(
        COMPRESSORS[codec](b"one" * 50) + COMPRESSORS[codec](b"two")
    )
    assert (
        b"".join(text_streams.iter_decompressed_blocks(concatenated, codec, 7))
        == b"one" * 50 + b"two"
    )


@pytest.mark.parametrize("size", [1, 2, 3, 100])
@pytest.mark.parametrize(
    "text",
    ["", "\n", "a", "é\r\n\r\nb\rc\n\n🙂", "a\r", "long line without an end" * 3],
)
def test_chunks_preserve_lines_and_line_numbers_across_block_boundaries(text, size):
    chunks = text_streams.iter_line_chunks(
        text_streams.iter_blocks(pa.BufferReader(text.encode()), size), size
    )
    actual = [
        line
        for first_line_no, chunk in chunks
        for line in enumerate(chunk.split("\n"), first_line_no)
    ]
    assert actual == list(enumerate(decode_lines(text.encode()), 1))
