"""Tests for CSV part files with schema drift and Hive-style partitions. The corrupt files are synthetic."""

import gzip
from datetime import date

import pytest

from loadbay import cli
from loadbay.errors import InvalidFileError, InvalidPartFilesError
from loadbay.jobs.convert_file import CsvFile
from loadbay.sources.drifting_parts import read_by_name
from loadbay.sources.listing import list_files
from tests.build import frame, write_files


def collect_typed_rows(table: CsvFile) -> list[tuple]:
    return sorted(map(tuple, table.typed(table.infer_types(), inferred=True).collect()))


def test_merges_columns_by_name_and_infers_types_across_parts(spark, tmp_path):
    content = {
        "0 rare": ' Note ,ID,price,note\n"a,b",1,2.5,twin',
        "1": "id,price\n2,3,surplus\n3",
        "2": gzip.compress(b"\nid,price\r\n4,5"),
        "day=2024-03-01/price=high/3": "price,id\n6,5,surplus",
        "header only": "spare",
        "_SUCCESS": "",
    }
    table = CsvFile.read_parts_by_name(spark, write_files(tmp_path, content))
    assert table.names == [
        "id",
        "price",
        "Note",
        "note_c3",
        "day",
        "price_folder",
        "spare",
    ]
    assert collect_typed_rows(table) == [
        (1, 2.5, "a,b", "twin", None, None, None),
        (2, 3.0, None, None, None, None, None),
        (3, None, None, None, None, None, None),
        (4, 5.0, None, None, None, None, None),
        (5, 6.0, None, None, date(2024, 3, 1), "high", None),
    ]


def test_round_trips_spark_partition_values(spark, tmp_path, no_broadcasts):
    rows = list(
        enumerate(["a/b=c", "1+1 %41", 'say "x",\\', '\\"', '"', "12:30", None])
    )
    frame(spark, rows, "id int, key string").write.partitionBy("key").csv(
        str(tmp_path / "t"), header=True
    )
    write_files(tmp_path, {"t/key=100%/by hand": "id\n7"})
    assert collect_typed_rows(
        CsvFile.read_parts_by_name(spark, str(tmp_path / "t"))
    ) == [*rows, (7, "100%")]


def test_unreadable_parts_raise_or_are_fully_quarantined(spark, tmp_path):
    # The first chunks of this file decompress without error.
    truncated_gzip = gzip.compress(b"n,lost\n" + (b"9," + b"x" * 5000 + b"\n") * 2000)[
        :-5
    ]
    directory = write_files(
        tmp_path / "in",
        {"a": "n\n1", "b": "m,n\n2,3", "cut": truncated_gzip, "image": b"\x89\x00"},
    )
    with pytest.raises(InvalidPartFilesError) as exc_info:
        CsvFile.read_parts_by_name(spark, directory)
    assert set(exc_info.value.parts) == {"cut", "image"}

    output_path = str(tmp_path / "out")
    quarantine_path = str(tmp_path / "refused")
    assert (
        cli.main(
            [
                "merge-parts",
                directory,
                output_path,
                "--filetype",
                "parquet",
                "--refused",
                quarantine_path,
            ],
            spark,
        )
        == 0
    )
    assert sorted(map(tuple, spark.read.parquet(output_path).collect())) == [
        (1, None),
        (3, 2),
    ]
    assert dict(spark.read.parquet(quarantine_path).collect()) == exc_info.value.parts


def test_enforces_column_limit_on_headerless_parts(spark, tmp_path):
    directory = write_files(tmp_path, {str(n): f"{n},{n}.5" for n in range(3)})
    with pytest.raises(InvalidFileError, match="too_many_columns"):
        read_by_name(directory, list_files(spark, directory), max_columns=5)
