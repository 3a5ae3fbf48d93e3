"""Tests for the extract command, from saved API responses to output tables."""

import json
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from loadbay.errors import NoValidHeaderError
from loadbay.jobs import extract, runs
from loadbay.jobs.extract_downloads import MemberRange, extract_downloads
from loadbay.queries import archives, service_sql
from loadbay.sinks.table_set import TableSet
from loadbay.sinks.tables import ParquetTable
from loadbay.sources.downloads import INDEX_COLUMNS
from loadbay.sources.tables import LOOKUP_COLUMNS, read_table
from tests.brute_force import parse_member_file, read_archive_members
from tests.build import (
    archive,
    at,
    make_export_lines,
    exports,
    frame,
    read_rows,
    write_files,
)
from tests.compare import assert_same_rows, run_sql


def replies(spark, links):
    """Build synthetic API responses from a mapping of run ID to link. A run is ready if it has a link."""
    rows = []
    for run_id, href in links.items():
        bodies = {
            "catalog": {"items": [{"table_name": "a"}]},
            "task": {"taskId": 1},
            "links": {"items": [{"links": [{"href": href}]}]},
        }
        for kind, body in bodies.items():
            rows.append((len(rows), run_id, kind, 200, "done", at(), json.dumps(body)))
    return frame(spark, rows, "api_responses")


def stored(spark, path, *columns):
    return sorted(map(tuple, spark.read.parquet(str(path)).select(*columns).collect()))


def test_loads_each_ready_run_from_latest_readable_archive(spark, data_dir):
    latest_archives, expected = {}, []
    for row in sorted(
        read_rows(data_dir, "export_archives"),
        key=itemgetter("downloaded_at", "archive_id"),
    ):
        if (members := read_archive_members(row["content"])) is not None:
            latest_archives[row["href"]] = row["archive_id"], {
                name: parse_member_file(data) for name, data in members.items()
            }
    for run in run_sql(service_sql.RUN_VERDICTS, data_dir).to_pylist():
        archive_id, members = latest_archives.get(run["href"], (None, {}))
        if valid_files := {name: file for name, file in members.items() if file.names}:
            widest_file = valid_files[
                max(
                    valid_files,
                    key=lambda name: (
                        len(valid_files[name].names),
                        valid_files[name].names,
                        name,
                    ),
                )
            ]
            string_columns = {
                name
                for name, data_type in zip(widest_file.names, widest_file.kinds)
                if data_type == "string"
            }
            expected += [
                {"run_id": run["run_id"], "archive_id": archive_id}
                | {
                    name: row[name] if name in string_columns else None
                    for name in (*LOOKUP_COLUMNS, "label")
                }
                for file in valid_files.values()
                for row in file.load_into(widest_file, "", "$%^*\\")
            ]
    assert_same_rows(archives.extract_archives_to_tables(spark, data_dir), expected)


def test_extract_archives_sorts_tables_reports_failures_and_overwrites(
    spark, tmp_path, no_broadcasts
):
    parts_csv = "\n".join(
        make_export_lines("Model,Qty", "String,Int", "m2,$1", "m1,2", "m3,x")
    )
    downloads = [
        (1, "shared", at(1), archive(("a.csv", parts_csv))),
        (2, "shared", at(2), b"an error page"),
        (3, "headless", at(), archive(("a.csv", "1\n2\n3\n4\n5\n6"))),
    ]
    links = {1: "shared", 2: "shared", 3: "headless", 4: "lost", 5: None}
    tables = TableSet(spark, str(tmp_path))
    archives_df = frame(spark, downloads, "export_archives")
    extract.extract_archives(
        replies(spark, links), archives_df, str(tmp_path), LOOKUP_COLUMNS, "$"
    )
    assert (
        tables.read("run_1").collect()
        == tables.read("run_2").collect()
        == [("m1", 2), ("m2", 1)]
    )
    assert (
        pq.read_metadata(tables.read("run_1").inputFiles()[0].removeprefix("file:"))
        .row_group(0)
        .sorting_columns
    )
    not_loaded = stored(spark, tmp_path / "not_loaded", "run_id", "reason")
    assert not_loaded == [(3, "no_sound_header"), (4, "no_readable_archive")]
    assert stored(spark, tmp_path / "rejected", "run_id", "member_name", "reason") == [
        (1, "a.csv", "bad_value"),
        (2, "a.csv", "bad_value"),
        (3, "a.csv", "bad_header"),
    ]
    extract.extract_archives(
        replies(spark, {1: "lost"}), archives_df, str(tmp_path), LOOKUP_COLUMNS
    )
    assert (tables.read("run_1").count(), tables.read("run_2").count()) == (0, 2)


def test_loads_latest_valid_export_per_source_table(spark, tmp_path):
    files = {
        "run_1/a.csv": make_export_lines("n", "Int", "1"),
        "run_1/b.csv": make_export_lines("n", "Int", "2", "x"),
        "run_2/a.csv": make_export_lines("n", "Int", "3"),
        "run_2/b.csv": make_export_lines("n", "Broken", "4"),
        "run_3/a.csv": make_export_lines("n", "Int", "5"),
    }
    source = exports(spark, files)
    target = ParquetTable(spark, str(tmp_path / "table"))
    report = extract.extract_into_target(
        replies(spark, {1: "x", 2: "y", 3: None}), source, target, str(tmp_path)
    )
    assert (report.files, report.rows_loaded, report.rows_rejected) == (2, 2, 1)
    assert stored(spark, tmp_path / "not_ready", "run_id", "verdict") == [
        (3, "no_link")
    ]
    assert stored(spark, tmp_path / "left_out", "path", "reason") == [
        ("run_1/a.csv", "superseded"),
        ("run_2/b.csv", "bad_header"),
        ("run_3/a.csv", "run_not_ready"),
    ]
    with pytest.raises(NoValidHeaderError):
        extract.extract_into_target(
            replies(spark, {9: "z"}), source, target, str(tmp_path)
        )
    assert stored(spark, tmp_path / "table", "n") == [(2,), (3,)]


def test_rerun_with_invalid_header_or_no_files_truncates_table(spark, tmp_path):
    responses_df = replies(spark, {1: "x", 2: "y"})
    tables = TableSet(spark, str(tmp_path))
    runs.extract_and_load(
        responses_df,
        exports(
            spark, {f"run_{n}/a": make_export_lines("n", "Int", "1") for n in (1, 2)}
        ),
        str(tmp_path),
    )
    assert [tables.read(f"run_{n}").count() for n in (1, 2)] == [1, 1]
    runs.extract_and_load(
        responses_df,
        exports(spark, {"run_1/a": make_export_lines("n", "Broken", "1")}),
        str(tmp_path),
    )
    assert [tables.read(f"run_{n}").count() for n in (1, 2)] == [0, 0]


def write_downloads(spark, folder, downloads):
    """Write (archive_id, href, downloaded_at, content) rows as files, skipping None content. Return the directory and index."""
    directory = write_files(
        folder, {f"{row[0]}.zip": row[3] for row in downloads if row[3] is not None}
    )
    index = [
        (archive_id, f"{archive_id}.zip", *metadata)
        for archive_id, *metadata, _ in downloads
    ]
    return directory, frame(spark, index, INDEX_COLUMNS)


def make_member(name, *lines):
    return name, "\n".join(make_export_lines(*lines))


def test_loads_latest_archive_members_of_ready_runs_into_one_table(
    spark, data_dir, tmp_path
):
    links, latest_members = {
        run["href"] for run in run_sql(service_sql.RUN_VERDICTS, data_dir).to_pylist()
    }, {}
    downloads = sorted(
        read_rows(data_dir, "export_archives"),
        key=itemgetter("downloaded_at", "archive_id"),
    )
    for row in downloads:
        if row["href"] in links:
            latest_members |= {
                name: parse_member_file(data)
                for name, data in (read_archive_members(row["content"]) or {}).items()
            }
    _, _, widest_name = max(
        (len(file.names), file.names, name)
        for name, file in latest_members.items()
        if file.names
    )
    dir_and_index = write_downloads(
        spark, tmp_path / "zips", [tuple(row.values()) for row in downloads]
    )
    target = ParquetTable(spark, str(tmp_path / "table"), LOOKUP_COLUMNS)
    extract_downloads(
        read_table(spark, data_dir, "api_responses"),
        *dir_and_index,
        target,
        str(tmp_path),
    )
    assert_same_rows(
        target.read(),
        [
            row
            for file in latest_members.values()
            for row in file.load_into(latest_members[widest_name])
        ],
    )


def test_limit_and_offset_select_members_in_name_order(spark):
    members_df = frame(spark, [(name,) for name in "dcba"], "member_name string")
    expected = {
        MemberRange(): "abcd",
        MemberRange(2): "ab",
        MemberRange(offset=1): "bcd",
        MemberRange(2, 1): "bc",
        MemberRange(0): "",
        MemberRange(9, 3): "d",
    }
    assert {
        member_range: "".join(
            sorted(row[0] for row in member_range.of(members_df).collect())
        )
        for member_range in expected
    } == expected
    with pytest.raises(ValueError):
        MemberRange(offset=-2)
