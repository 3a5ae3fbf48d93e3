from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from loadbay.errors import InvalidFileError, ColumnNotFoundError
from loadbay.jobs import convert_bucket
from loadbay.jobs.convert_file import (
    CsvFile,
    convert_file,
    convert_object,
    convert_records,
)
from loadbay.operators import csv_records
from loadbay.queries import converter, converter_sql
from loadbay.sinks.table_set import TableSet
from loadbay.sources import files
from loadbay.sources.bucket import with_size
from tests.build import at, frame, read_files, read_rows, write_files, write_table
from tests.compare import assert_same_rows, run_sql

ALL_TYPES_CSV = (
    "i,l,big,d,b,dt,ts,z,e,a.b\n"
    '1,3000000000,123456789012345678901,1.5,true,2024-01-02,2024-01-02 03:04:05,007,,"x, \\"y\\""\n'
    "\n"
    " -2 ,1,+1,2,FALSE,,2024-01-03\n"
)
TYPES = "int bigint decimal(21,0) double boolean date timestamp_ntz int string string".split()
DAY = date(2024, 1, 2)
MOMENT = datetime(2024, 1, 2, 3, 4, 5)
RECORDS = [
    (
        1,
        3000000000,
        Decimal(123456789012345678901),
        1.5,
        True,
        DAY,
        MOMENT,
        7,
        None,
        'x, "y"',
    ),
    (-2, 1, Decimal(1), 2.0, False, None, datetime(2024, 1, 3), None, None, None),
]
OBJECTS = {
    "in/types.v1.csv": ALL_TYPES_CSV,
    "_hidden 5%.TXT": "a,A,\n1,2,3\n",
    "header.csv": "a,b",
    "two.csv": "a\n",
    "zero.csv": "",
    "data.json": '{"a":1}',
    "blank.csv": "\n \n\n",
}


@pytest.fixture
def bucket(tmp_path):
    return write_files(tmp_path / "bucket", OBJECTS)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("filetype", ["parquet", None])
def test_inferred_types_round_trip(spark, bucket, tmp_path, filetype):
    conversion = convert_object(
        spark, bucket, "in/types.v1.csv", str(tmp_path), filetype=filetype
    )
    assert conversion.output == f"{tmp_path}/out_in/types.{filetype or 'csv'}"
    assert [column.dataType.simpleString() for column in conversion.schema] == TYPES
    assert conversion.row_count == len(conversion.preview) == 2
    assert collect_sorted_rows(conversion.read(spark)) == sorted(RECORDS, key=repr)


@pytest.mark.parametrize(
    ("key", "verdict"),
    [
        ("TWO.csv", "missing"),
        ("in", "missing"),
        ("two.csv", "too_small"),
        ("zero.csv", "too_small"),
        ("data.json", "bad_extension"),
        ("blank.csv", "no_columns"),
    ],
)
def test_invalid_objects_produce_no_output(spark, bucket, tmp_path, key, verdict):
    with pytest.raises(InvalidFileError) as exc_info:
        convert_object(spark, bucket, key, str(tmp_path / "out"))
    assert exc_info.value.verdict == verdict
    assert not (tmp_path / "out").exists()


def test_overwrites_parquet_but_not_csv(spark, bucket, tmp_path):
    path = f"{bucket}/in/types.v1.csv"
    root = tmp_path / "out"
    convert_file(spark, path, str(root), "i", "parquet")
    assert convert_file(spark, path, str(root), "A.B", "parquet").read(
        spark
    ).columns == ["a.b"]
    convert_file(spark, path, str(root), "e")
    files_before = read_files(root)
    with pytest.raises(FileExistsError):
        convert_file(spark, path, str(root))
    with pytest.raises(ColumnNotFoundError):
        convert_file(spark, path, str(root), "a", "parquet")
    assert read_files(root) == files_before


def test_converts_hidden_file_with_duplicate_column_names(spark, bucket, tmp_path):
    conversion = convert_file(
        spark, f"{bucket}/_hidden 5%.TXT", str(tmp_path), filetype="parquet"
    )
    assert conversion.read(spark).first().asDict() == {"a": 1, "A_c1": 2, "_c2": 3}


def test_drops_only_first_header_line_of_split_file(spark, tmp_path, settings):
    write_files(tmp_path, {"big.csv": "\n\nn,t\n" + "1,x\nn,t\n" * 3000})
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "2048",
            "spark.sql.files.openCostInBytes": "0",
        }
    ):
        conversion = convert_file(
            spark, str(tmp_path / "big.csv"), str(tmp_path), filetype="parquet"
        )
    assert sorted(
        map(tuple, conversion.read(spark).groupBy("n").count().collect())
    ) == [("1", 3000), ("n", 3000)]


cell = st.text(st.sampled_from('a ,"\\#é'), max_size=6).filter(
    lambda text: not text.endswith("\\")
)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(cell, cell), min_size=150, max_size=150))
def test_text_round_trips_through_both_csv_writers(spark, tmp_path_factory, records):
    lines = [
        "x,y",
        *(
            ",".join('"' + text.replace('"', '\\"') + '"' for text in record)
            for record in records
        ),
    ]
    expected = sorted(
        (tuple(text.strip(" ") or None for text in record) for record in records),
        key=repr,
    )
    root = str(tmp_path_factory.mktemp("csv"))
    file = CsvFile.from_lines(
        frame(spark, list(enumerate(lines, 1)), "feed_lines"), "a.csv"
    )
    conversion = convert_records(file, f"{root}/one", "csv")
    assert collect_sorted_rows(conversion.read(spark)) == expected
    objects = with_size(
        frame(spark, [("a.csv", at(), "\n".join(lines))], "bucket_objects")
    )
    convert_bucket.convert_requests(
        frame(spark, [(1, "a.csv", None, None, at())], "convert_requests"),
        objects,
        root,
    )
    assert collect_sorted_rows(TableSet(spark, root).read("1/out_a")) == expected


def test_each_request_gets_its_own_typed_output(spark, bucket, tmp_path):
    request_specs = [
        ("in/types.v1.csv", None, "parquet"),
        ("in/types.v1.csv", "", "Parquet"),
        ("in/types.v1.csv", "E", None),
        ("_hidden 5%.TXT", "A", "parquet"),
        ("header.csv", None, None),
        ("data.json", None, None),
        ("absent.csv", None, None),
    ]
    requests = frame(
        spark,
        [(n, *request, at()) for n, request in enumerate(request_specs)],
        "convert_requests",
    )
    report = convert_bucket.convert_directory(
        spark, bucket, requests, str(tmp_path / "out")
    )
    report = report.orderBy("request_id").collect()
    assert [row.verdict for row in report] == ["ok"] * 5 + ["bad_extension", "missing"]
    assert [row.row_count for row in report] == [2, 2, 2, 1, 0, None, None]
    assert report[3].preview == [["1", "2", "3"]]
    tables = TableSet(spark, str(tmp_path / "out"))
    parquet_df = spark.read.parquet(f"{tmp_path}/out/{report[0].folder}")
    assert [column.dataType.simpleString() for column in parquet_df.schema] == TYPES
    assert (
        collect_sorted_rows(parquet_df)
        == collect_sorted_rows(tables.read(report[1].table))
        == sorted(RECORDS, key=repr)
    )
    assert collect_sorted_rows(tables.read(report[2].table)) == [(None,), (None,)]
    assert collect_sorted_rows(tables.read(report[3].table)) == [(1,)]
    assert list(read_files(tmp_path / "out" / report[4].folder).values()) == [b"a,b\n"]
    assert read_files(tmp_path / "bucket") == {
        key: content.encode() for key, content in OBJECTS.items()
    }


def test_replay_keeps_latest_parquet_and_earliest_csv_per_target(spark, tmp_path):
    objects = with_size(
        frame(
            spark,
            [("a.1.csv", at(), "n\n1"), ("a.2.csv", at(), "n\n2")],
            "bucket_objects",
        )
    )

    def replay(*request_specs):
        requests = [
            (n, key, None, filetype, at(-n))
            for n, (key, filetype) in enumerate(request_specs)
        ]
        convert_bucket.replay_requests(
            frame(spark, requests, "convert_requests"), objects, str(tmp_path)
        )
        rejected_ids = [
            row.request_id
            for row in spark.read.parquet(f"{tmp_path}/refused").collect()
        ]
        tables = TableSet(spark, str(tmp_path))
        return (
            collect_sorted_rows(tables.read("out_a.parquet")),
            collect_sorted_rows(tables.read("out_a.csv")),
            rejected_ids,
        )

    first_result = replay(
        ("a.1.csv", "parquet"),
        ("a.2.csv", "parquet"),
        ("a.1.csv", "csv"),
        ("a.2.csv", "csv"),
    )
    assert first_result == ([(1,)], [(2,)], [2])
    assert replay(("a.1.csv", "csv"), ("a.2.csv", "parquet")) == ([(2,)], [(2,)], [0])


@pytest.mark.parametrize(
    ("content", "record"), [("a,a,a_c1\n1,2,3", (1, 2, 3)), ("_c1,\nx,5", ("x", 5))]
)
def test_generated_column_names_do_not_collide_with_existing_columns(
    spark, tmp_path, content, record
):
    bucket = write_files(tmp_path / "bucket", {"a.csv": content})
    assert convert_object(
        spark, bucket, "a.csv", str(tmp_path), filetype="parquet"
    ).read(spark).collect() == [record]
    requests = frame(spark, [(1, "a.csv", None, "parquet", at())], "convert_requests")
    convert_bucket.convert_directory(spark, bucket, requests, str(tmp_path / "batch"))
    assert TableSet(spark, str(tmp_path / "batch")).read("1/out_a").collect() == [
        record
    ]


def test_explicit_string_type_preserves_numeric_text(spark, tmp_path):
    write_table(tmp_path, "feed_lines", [(1, "ship.note"), (2, " 007 "), (3, "1")])
    assert sorted(converter.convert_feed_column(spark, str(tmp_path)).collect()) == [
        (" 007 ",),
        ("1",),
    ]


def test_large_hidden_file_is_converted_in_byte_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "RANGE_BYTES", 64)
    records = [(number, "x" * (number % 90 + 1)) for number in range(300)]
    content = "\n" * 200 + "n,t\r\n" + "\r\n".join(f"{n},{t}" for n, t in records)
    bucket = write_files(tmp_path / "bucket", {"_x.csv": content})
    assert (
        CsvFile.read(spark, f"{bucket}/_x.csv")
        .records.select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    assert (
        sorted(
            convert_object(spark, bucket, "_x.csv", str(tmp_path)).read(spark).collect()
        )
        == records
    )
    requests = frame(spark, [(1, "_x.csv", None, "parquet", at())], "convert_requests")
    report = convert_bucket.convert_directory(
        spark, bucket, requests, str(tmp_path / "batch")
    ).first()
    assert (report.row_count, report.preview) == (
        300,
        [["0", "x"], ["1", "xx"], ["2", "xxx"]],
    )
    assert (
        sorted(TableSet(spark, str(tmp_path / "batch")).read(report.table).collect())
        == records
    )


def test_read_parts_requires_matching_headers(spark, tmp_path):
    directory = write_files(
        tmp_path, {"1.csv": "n\n1\n\n2", "2.csv": "n\n3.5", "_SUCCESS": ""}
    )
    parts = CsvFile.read_parts(spark, directory)
    assert sorted(parts.typed(parts.infer_types()).collect()) == [
        (1.0,),
        (2.0,),
        (3.5,),
    ]
    with pytest.raises(InvalidFileError, match="different_headers"):
        CsvFile.read_parts(spark, write_files(tmp_path, {"3.csv": "m\n4"}))


def test_find_lossy_columns_counts_zero_padded_and_merged_values(spark):
    content = "n,n,f,t,ok\n7,-0,7,07,1\n07,0,7.0,x,2\n 7 ,,07,7,3"
    objects = with_size(frame(spark, [("a.csv", at(), content)], "bucket_objects"))
    actual = sorted(
        tuple(row)[1:] for row in csv_records.find_lossy_columns(objects).collect()
    )
    assert actual == [
        (0, "n", "int", 3, 1, 1),
        (1, "n", "int", 2, 0, 1),
        (2, "f", "double", 3, 1, 2),
    ]


def test_sample_feed_converted_from_file_matches_reference_sql(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "RANGE_BYTES", 5000)
    lines = sorted(read_rows(sample_dir, "feed_lines"), key=lambda row: row["line_no"])
    bucket = write_files(
        tmp_path / "bucket", {"feed.csv": "\n".join(row["line"] for row in lines)}
    )
    output_df = convert_object(
        spark, bucket, "feed.csv", str(tmp_path), filetype="parquet"
    ).read(spark)
    assert_same_rows(
        output_df.withColumnRenamed("ship.note", "ship_note"),
        run_sql(converter_sql.TYPED_FEED, sample_dir),
    )
