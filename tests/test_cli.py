import gzip
import json

from loadbay.cli import main
from loadbay.jobs.table_versions import VersionedTables
from loadbay.sinks.tables import ParquetTable
from tests.build import archive, make_export_lines, write_files

PARTS_EXPORT = "\n".join(make_export_lines("Model,Qty", "String,Int", "m1,1", "m2,x"))


def test_convert_reports_record_count_or_error(spark, tmp_path, capsys):
    command = [
        "convert",
        write_files(tmp_path, {"a.csv": "n,t\n1,x\n2,y"}),
        "a.csv",
        str(tmp_path),
    ]
    assert main([*command, "--column", "n"], spark) == 0
    assert "2 records written" in capsys.readouterr().out
    assert main(command, spark) == 1
    assert "never overwritten" in capsys.readouterr().err


def test_load_commands(spark, tmp_path):
    directory = write_files(tmp_path / "downloads", {"a.csv": PARTS_EXPORT})
    assert (
        main(
            [
                "load-directory",
                directory,
                "cli_parts",
                str(tmp_path),
                "--catalog",
                "--strict",
            ],
            spark,
        )
        == 1
    )
    assert (
        main(
            ["load-directory", directory, "cli_parts", str(tmp_path), "--catalog"],
            spark,
        )
        == 0
    )
    archive_dir = write_files(
        tmp_path / "zips", {"a.zip": archive(("a.csv", PARTS_EXPORT))}
    )
    assert (
        main(["load-archives", archive_dir, f"{tmp_path}/table", str(tmp_path)], spark)
        == 0
    )
    assert (
        spark.table("cli_parts").collect()
        == spark.read.parquet(f"{tmp_path}/table").collect()
        == [("m1", 1)]
    )


def test_convert_parts_reports_rejected_file(spark, tmp_path, capsys):
    directory = write_files(
        tmp_path / "in", {"1.gz": gzip.compress(b"n\n1"), "2": "n\n2", "notes": "text"}
    )
    command = ["convert-parts", directory, f"{tmp_path}/out", "--filetype", "parquet"]
    assert main(command, spark) == 1
    assert "notes (different_headers)" in capsys.readouterr().err
    assert main([*command, "--pattern", "^[0-9]"], spark) == 0
    assert sorted(spark.read.parquet(f"{tmp_path}/out").collect()) == [(1,), (2,)]


def test_version_commands_retain_restore_and_list_expired(spark, tmp_path, capsys):
    table = ParquetTable(spark, f"{tmp_path}/table")
    table.replace(spark.range(1))
    assert main(["undo", table.path], spark) == 1
    table.replace(spark.range(2))
    assert (
        main(["undo", table.path], spark)
        == main(["expired", table.path, "--days", "0"], spark)
        == 0
    )
    assert (
        table.read().count(),
        spark.read.parquet(capsys.readouterr().out.strip()).count(),
    ) == (1, 2)

    directory = write_files(
        tmp_path / "in",
        {"1/a.csv": PARTS_EXPORT, "2/a.csv": PARTS_EXPORT.replace("m1", "bad")},
    )
    assert main(["keep-versions", directory, f"{tmp_path}/kept"], spark) == 0
    assert main(["restore-version", f"{tmp_path}/kept", "a", "1"], spark) == 0
    assert VersionedTables(spark, f"{tmp_path}/kept").read("a").collect() == [("m1", 1)]


def test_query_command_writes_output(spark, sample_dir, tmp_path):
    assert (
        main(
            ["query", "exports.column_ddl", sample_dir, "--output", f"{tmp_path}/ddl"],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/ddl").count() > 0
