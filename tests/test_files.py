"""Tests for listing, reading and writing files on the local filesystem."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from loadbay.jobs import clean_text
from loadbay.sinks import text_files
from loadbay.sources import files
from loadbay.sources.exports import Exports
from loadbay.sources.listing import list_files
from loadbay.storage import Folder
from tests.build import make_export_lines, exports, frame, read_files, write_files


def test_listing_includes_empty_hidden_and_special_character_files(spark, tmp_path):
    content = {
        "zero.csv": "",
        "_hidden.csv": "a",
        "sub/.dot": "é",
        "sub/deep/x y+100%.txt": "abc",
        "[a]*.csv": "1",
    }
    directory = write_files(tmp_path / "a [b] 5%", content)
    listing_df = list_files(spark, directory)
    assert {row.path: row.size_bytes for row in listing_df.collect()} == {
        k: len(v.encode()) for k, v in content.items()
    }
    assert {
        row.path: row.text for row in files.read_chunks(directory, listing_df).collect()
    } == {path: text for path, text in content.items() if text}


def test_listing_paginates_flat_directory(spark, tmp_path, monkeypatch):
    directory = write_files(tmp_path, {f"{n}.csv": "x" * (n % 9) for n in range(250)})
    (tmp_path / "dangling").symlink_to("nowhere")
    assert list(map(len, Folder.of(spark, directory).pages("", 100))) == [100, 100, 51]
    monkeypatch.setattr("loadbay.sources.listing.PAGE_ENTRIES", 100)
    listing_df = list_files(spark, directory)
    assert {row.path: row.size_bytes for row in listing_df.collect()} == {
        f"{n}.csv": n % 9 for n in range(250)
    }
    assert listing_df.select(spark_partition_id()).distinct().count() == 3


def test_listing_skips_spark_temporary_directory_with_warning(spark, tmp_path, caplog):
    directory = write_files(
        tmp_path,
        {
            "a/part-0": "1",
            "a/_temporary/0/attempt_1/part-0": "1",
            "_temporary.csv": "2",
        },
    )
    assert {row.path for row in list_files(spark, directory).collect()} == {
        "a/part-0",
        "_temporary.csv",
    }
    assert "a/_temporary" in caplog.text


def test_line_numbers_are_independent_of_byte_ranges(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    lines = {
        name: [
            rng.choice(["", "begin table header", "x" * rng.randint(1, 300)])
            for _ in range(count)
        ]
        + ["last"]
        for name, count in (
            ("lf.csv", 900),
            ("run_7/cr lf+100%.csv", 500),
            ("größe/cr.csv", 2),
        )
    }
    content = {
        name: line_ending.join(file_lines)
        for (name, file_lines), line_ending in zip(lines.items(), ("\n", "\r\n", "\r"))
    }
    directory = write_files(
        tmp_path / "a [b] 5%", {**content, "empty.csv": "", "_SUCCESS": "skipped"}
    )
    monkeypatch.setattr(files, "RANGE_BYTES", 101)
    monkeypatch.setattr(files, "_PROBE_BYTES", 7)
    source = Exports.from_directory(spark, directory)
    lines_df = source.lines.join(source.files, "file_id").select(
        "path", "line_no", "line"
    )
    expected = [
        (name, line_no, text)
        for name, file_lines in lines.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    assert sorted(map(tuple, lines_df.collect())) == sorted(expected)
    preambles_df = source.preambles.join(source.files, "file_id").select(
        "path", "line_no", "line"
    )
    assert sorted(map(tuple, preambles_df.collect())) == sorted(
        row for row in expected if row[1] <= 5
    )
    run_ids = {row.path: row.run_id for row in source.files.collect()}
    assert run_ids == {
        "lf.csv": 0,
        "run_7/cr lf+100%.csv": 7,
        "größe/cr.csv": 0,
        "empty.csv": 0,
    }


def test_empty_directory_has_no_files_or_lines(spark, tmp_path):
    source = Exports.from_directory(spark, str(tmp_path))
    assert source.files.count() == source.lines.count() == 0
    with pytest.raises(FileNotFoundError):
        Exports.from_directory(spark, str(tmp_path / "absent"))


def test_cleaned_text_preserves_line_order_across_blocks(spark, tmp_path):
    body = [f"{number},a\\b" for number in range(50_000)]
    source = exports(
        spark,
        {
            "big.csv": make_export_lines("n,t", "Int,Text", *body),
            "../up.csv": ["x"],
            "empty.csv": [],
        },
    )
    for _ in range(2):
        assert clean_text.save_cleaned_text(source, str(tmp_path / "out")) == 2
    written = sorted(read_files(tmp_path / "out/text").values(), key=len)
    assert written == [
        b"x\n",
        "\n".join([*make_export_lines("n,t", "Int,Text", *body), ""])
        .replace("\\", "_")
        .encode(),
    ]


def test_cleaned_text_round_trips_special_file_names_and_bom(spark, tmp_path):
    lines = {"a.csv.gz": ["\ufeffa", ""], "a.csv._COPYING_": ["b"], "_c/.d": ["c\\"]}
    clean_text.save_cleaned_text(exports(spark, lines), str(tmp_path))
    actual = sorted(
        map(tuple, clean_text.read_cleaned_text(spark, str(tmp_path)).collect())
    )
    assert actual == [
        ("_c/.d", 1, "c_"),
        ("a.csv._COPYING_", 1, "b"),
        ("a.csv.gz", 1, "\ufeffa"),
        ("a.csv.gz", 2, ""),
    ]


def test_blocks_of_long_lines_are_split_by_size(spark, monkeypatch):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", 2500)
    lines = [(1, line_no, str(line_no) * 1000) for line_no in range(1, 10)]
    blocks = sorted(
        text_files.concat_lines_into_blocks(
            frame(spark, lines, "export_lines"), "file_id"
        ).collect()
    )
    assert max(len(row.text) for row in blocks) < 3500
    assert "\n".join(row.text for row in blocks) == "\n".join(
        line for *_, line in lines
    )
