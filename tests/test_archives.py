import json

import pytest

from loadbay.errors import NoValidHeaderError
from loadbay.jobs import archives as jobs
from loadbay.queries import archives, streams
from loadbay.sinks.tables import ParquetTable
from loadbay.sources import archives as zips
from loadbay.sources.tables import read_table
from tests.brute_force import decode_lines, parse_member_file, read_archive_members
from tests.build import (
    archive,
    at,
    make_export_lines,
    frame,
    read_files,
    read_rows,
    write_files,
)
from tests.compare import as_dicts, assert_same_rows


def unzip_archives(data_dir):
    """Map each archive ID, in ascending order, to its members, or to None if the archive is unreadable."""
    rows = sorted(
        read_rows(data_dir, "export_archives"), key=lambda row: row["archive_id"]
    )
    return {row["archive_id"]: read_archive_members(row["content"]) for row in rows}


def all_members(data_dir):
    return [
        (i, name, data)
        for i, members in unzip_archives(data_dir).items()
        for name, data in (members or {}).items()
    ]


def test_scan_returns_all_lines_of_readable_archives(spark, data_dir):
    expected = [
        {
            "archive_id": archive_id,
            "member_name": name,
            "line_no": line_no,
            "line": line,
        }
        for archive_id, name, data in all_members(data_dir)
        for line_no, line in enumerate(decode_lines(data), 1)
    ]
    assert_same_rows(archives.zip_scan(spark, data_dir), expected)


def test_line_numbers_are_preserved_across_chunks(spark, tmp_path):
    lines = [f"{number:0100d}" for number in range(1, 2 * zips.CHUNK_BYTES // 100)]
    content = archive(("big.txt", "\r\n".join(lines)))
    source = frame(spark, [(1, "link", at(), content)], "export_archives")
    scanned_df = jobs.scan_lines(
        source, ParquetTable(spark, str(tmp_path / "unreadable"))
    )
    assert zips.stage_chunks(source).rows.where("text IS NOT NULL").count() > 1
    assert (
        scanned_df.where("line_no = bigint(line)").count()
        == scanned_df.count()
        == len(lines)
    )


def test_inventory(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "export_archives"):
        members = read_archive_members(row["content"])
        is_readable = members is not None
        expected.append(
            {
                "archive_id": row["archive_id"],
                "state": (
                    "ok" if members else "no_members" if is_readable else "unreadable"
                ),
                "packed_bytes": len(row["content"]),
                "member_count": len(members) if is_readable else None,
                "unpacked_bytes": (
                    sum(map(len, members.values())) if is_readable else None
                ),
                "sound_count": (
                    sum(bool(parse_member_file(d).names) for d in members.values())
                    if is_readable
                    else None
                ),
                "first_member": min(members) if members else None,
            }
        )
    assert_same_rows(archives.archive_inventory(spark, data_dir), expected)


def test_unpack_writes_only_members_with_safe_paths(spark, data_dir, tmp_path):
    expected_rows, expected_files = [], {}
    for archive_id, name, data in all_members(data_dir):
        is_safe = not (name.startswith("/") or "\\" in name or ".." in name.split("/"))
        path = f"{archive_id}/{name}" if is_safe else None
        size = len(data) if is_safe else None
        expected_rows.append(
            {
                "archive_id": archive_id,
                "member_name": name,
                "written": is_safe,
                "out_path": path,
                "size_bytes": size,
            }
            | {"reason": None if is_safe else "unsafe_name"}
        )
        if is_safe:
            expected_files[f"deep/root/{path}"] = data
    source = read_table(spark, data_dir, "export_archives")
    unreadable_table = ParquetTable(spark, str(tmp_path / "bad"))
    rejected_table = ParquetTable(spark, str(tmp_path / "refused"))
    for _ in range(2):
        assert_same_rows(
            jobs.unpack(
                source,
                str(tmp_path / "out/deep/root"),
                unreadable_table,
                rejected_table,
            ),
            expected_rows,
        )
        assert read_files(tmp_path / "out") == expected_files
    reported_ids = {row.archive_id for row in unreadable_table.read().collect()}
    assert reported_ids == {
        archive_id
        for archive_id, members in unzip_archives(data_dir).items()
        if members is None
    }


def test_unpack_rejects_path_collisions_and_invalid_names(spark, tmp_path):
    expected_paths = {"./a": "1/a", "b": "1/b", "d//x": "1/d/x", "e/f/g": "1/e/f/g"}
    expected_reasons = {
        **dict.fromkeys(["a", "b/c", "d/x"], "path_taken"),
        **dict.fromkeys(["", ".", "h/.", "nul\0byte"], "unsafe_name"),
        "é" * 128: "name_too_long",
    }
    names = [*expected_reasons, *expected_paths]
    content = archive(
        *((name.replace("\0", "?"), f"in {name}") for name in names), compression=0
    )
    source = frame(
        spark,
        [(1, "link", at(), content.replace(b"nul?", b"nul\0"))],
        "export_archives",
    )
    unreadable_table, rejected_table = (
        ParquetTable(spark, str(tmp_path / name)) for name in ("bad", "refused")
    )
    unpacked = (
        jobs.unpack(source, str(tmp_path / "out"), unreadable_table, rejected_table)
        .where("written")
        .collect()
    )
    assert {row.out_path: row.size_bytes for row in unpacked} == {
        f"1/{name}": len(name) + 3 for name in expected_paths
    }
    assert read_files(tmp_path / "out") == {
        path: f"in {name}".encode() for name, path in expected_paths.items()
    }
    assert {
        row.member_name: row.reason for row in rejected_table.read().collect()
    } == expected_reasons
    assert jobs.find_invalid_members(["e/f", "e/./f/g"]) == {"e/f": "path_taken"}


def test_load_uses_schema_from_first_valid_header(spark, data_dir):
    files = [parse_member_file(data) for _, _, data in all_members(data_dir)]
    schema_file = next(file for file in files if file.names)
    loaded_df = archives.load_archive(spark, data_dir)
    expected = [
        {name: row.get(name) for name in loaded_df.columns}
        for file in files
        for row in file.load_into(schema_file, "_")
    ]
    assert expected
    assert_same_rows(loaded_df, expected)


def test_load_directory_reports_counts_and_writes_all_outputs(spark, tmp_path):
    wide = "\n".join(
        make_export_lines(
            "Model,Qty,Label",
            "String,Int,String",
            "m1,2,left\\right",
            "m2,x,bad",
            "m3,None,No\\ne",
        )
    )
    narrow = "\r\n".join(make_export_lines("Model", "String", "m4", "m4"))
    wider = "\n".join(make_export_lines("a,b,c,d", "Text,Int,Text,Text", "m5,1,c,d"))
    input_files = {
        "1.zip": archive(("b.csv", narrow), ("a.csv", wide)),
        "sub/2.ZIP": archive(("../a.csv", wider)),
        "3.zip": b"not an archive",
        "notes.txt": b"ignored",
    }
    directory = write_files(tmp_path / "downloads", input_files)
    target = ParquetTable(spark, str(tmp_path / "table"))
    report = jobs.load_archive_directory(
        spark, directory, target, str(tmp_path / "work")
    )
    assert (
        report.members,
        report.unreadable_archives,
        report.rows_loaded,
        report.rows_rejected,
    ) == (3, 1, 4, 2)
    assert sorted(map(tuple, target.read().collect())) == [
        ("m1", 2, "left_right"),
        ("m3", None, "No_ne"),
        ("m4", None, ""),
        ("m4", None, ""),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "work/rejected")).select(
        "member_name", "line_no", "reason"
    )
    assert sorted(map(tuple, rejected_df.collect())) == [
        ("../a.csv", 6, "too_wide"),
        ("a.csv", 7, "bad_value"),
    ]
    cleaned_files = read_files(tmp_path / "work/cleaned")
    assert len(cleaned_files) == 3
    assert cleaned_files["1/a.csv"].decode() == wide.replace("\\", "_") + "\n"
    assert read_files(tmp_path / "downloads") == input_files


def test_load_without_valid_header_leaves_target_unchanged(spark, tmp_path):
    target = ParquetTable(spark, str(tmp_path / "table"))
    target.replace(spark.range(3))
    source = frame(
        spark, [(1, "link", at(), archive(("readme.txt", "hello")))], "export_archives"
    )
    with pytest.raises(NoValidHeaderError):
        jobs.load_archives(source, target, str(tmp_path / "work"))
    assert target.read().count() == 3


def test_stream_loads_each_archive_with_its_own_schema(spark, data_dir):
    expected = []
    for archive_id, members in unzip_archives(data_dir).items():
        files = {
            name: parse_member_file(data) for name, data in (members or {}).items()
        }
        schema_member = next((name for name, file in files.items() if file.names), None)
        rows_loaded = schema_member and sum(
            len(file.load_into(files[schema_member], "_")) for file in files.values()
        )
        expected.append(
            {
                "archive_id": archive_id,
                "state": (
                    "loaded"
                    if schema_member
                    else "unreadable" if members is None else "no_schema"
                ),
                "schema_member": schema_member,
                "rows_loaded": rows_loaded,
                "rows_rejected": schema_member
                and sum(len(file.body) for file in files.values()) - rows_loaded,
            }
        )
    assert_same_rows(streams.stream_load_archives(spark, data_dir), expected)


def test_download_audit(spark, data_dir):
    latest_body_by_run, run_id_by_href = {}, {}
    for response in sorted(
        read_rows(data_dir, "api_responses"),
        key=lambda r: (r["received_at"], r["response_id"]),
    ):
        if response["kind"] == "links":
            latest_body_by_run[response["run_id"]] = response["body"]
    for run_id in sorted(latest_body_by_run, reverse=True):
        try:
            run_id_by_href[
                json.loads(latest_body_by_run[run_id])["items"][0]["links"][0]["href"]
            ] = run_id
        except (ValueError, LookupError, TypeError):
            continue
    downloads = sorted(
        read_rows(data_dir, "export_archives"),
        key=lambda a: (a["downloaded_at"], a["archive_id"]),
    )
    expected = []
    for href in ({*run_id_by_href} | {row["href"] for row in downloads}) - {None}:
        href_downloads = [row for row in downloads if row["href"] == href]
        readable_ids = [
            row["archive_id"]
            for row in href_downloads
            if read_archive_members(row["content"]) is not None
        ]
        state = (
            "stray"
            if href not in run_id_by_href
            else "missing" if not href_downloads else "ok" if readable_ids else "broken"
        )
        archive_id = readable_ids[-1] if readable_ids else None
        expected.append(
            {
                "href": href,
                "run_id": run_id_by_href.get(href),
                "download_count": len(href_downloads),
                "archive_id": archive_id,
                "state": state,
            }
        )
    assert_same_rows(as_dicts(archives.download_audit(spark, data_dir)), expected)
