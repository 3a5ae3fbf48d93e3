"""Tests for the jobs that write one table per run or source table, and for resumable loads."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, length, when

from loadbay.errors import SchemaChangedError
from loadbay.jobs import publish, runs
from loadbay.jobs.resume import JournaledTable, resume_load
from loadbay.operators.headers import stage_headers
from loadbay.queries import loaders_sql
from loadbay.sinks import table_set
from loadbay.sinks.table_set import TableSet
from loadbay.sources.exports import Exports
from loadbay.sources.tables import read_table
from tests.brute_force import read_export_files
from tests.build import make_export_lines, exports, read_files
from tests.compare import assert_same_rows, run_sql


def make_int_export(*body: str) -> list[str]:
    return make_export_lines("n", "Int", *body)


def values(df) -> list:
    return sorted(row[0] for row in df.collect())


def test_each_ready_run_gets_table_with_own_schema(spark, awkward_dir, tmp_path):
    responses = read_table(spark, awkward_dir, "api_responses")
    source = Exports.from_tables(spark, awkward_dir)
    report = runs.extract_and_load(responses, source, str(tmp_path)).collect()
    tables = TableSet(spark, str(tmp_path))
    loaded_run_ids = [row.run_id for row in report if row.column_names]
    assert values(tables.catalog().dropna(subset="names")) == sorted(
        f"run_{n}" for n in loaded_run_ids
    )
    assert values(tables.catalog()) == sorted(
        f"run_{row.run_id}" for row in report if row.ready
    )
    assert values(spark.read.parquet(f"{tmp_path}/downloads")) == sorted(
        row.run_id for row in report if row.ready
    )
    files = read_export_files(awkward_dir)
    for run_id in loaded_run_ids:
        valid_files = {
            row["path"]: file
            for row, file in files
            if row["run_id"] == run_id and file.names
        }
        widest_path = max(
            valid_files,
            key=lambda path: (
                len(valid_files[path].names),
                valid_files[path].names,
                path,
            ),
        )
        expected = [
            row
            for file in valid_files.values()
            for row in file.load_into(valid_files[widest_path])
        ]
        assert_same_rows(tables.read(f"run_{run_id}"), expected)


def test_invalid_file_aborts_only_its_run_and_rerun_overwrites_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_set, "PART_ROWS", 4)
    monkeypatch.setattr(table_set, "_STRETCH_LINES", 1)
    files = {
        "run_1/a": make_int_export(*"123456789"),
        "run_1/b": make_int_export("10", "x"),
        "run_1/c": make_int_export("11"),
        "run_2/a": make_int_export("12"),
        "run_3/a": make_int_export("13", ""),
    }
    tables = TableSet(spark, str(tmp_path))
    runs.commit_files(exports(spark, files), str(tmp_path))
    assert [values(tables.read(f"run_{n}")) for n in (1, 2, 3)] == [
        list(range(1, 10)),
        [12],
        [],
    ]
    assert len(tables.read("run_1").inputFiles()) == 3
    assert len(tables.read("run_2").inputFiles()) == 1
    failures_df = spark.read.parquet(f"{tmp_path}/stopped").select(
        "path", "bad_line_no"
    )
    assert sorted(map(tuple, failures_df.collect())) == [("run_1/b", 7), ("run_3/a", 7)]
    runs.commit_files(exports(spark, {"run_1/a": make_int_export("14")}), str(tmp_path))
    assert [values(tables.read(f"run_{n}")) for n in (1, 2)] == [[14], [12]]
    runs.commit_files(
        exports(spark, {"run_1/a": make_export_lines("n", "Broken", "15")}),
        str(tmp_path),
    )
    assert [values(tables.read(f"run_{n}")) for n in (1, 2)] == [[], [12]]


def test_large_rows_reduce_rows_per_part_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_set, "PART_ROWS", 2000)
    body = [f"{i:03d}" * (30_000 if i % 2 else 1) for i in range(200)]
    runs.commit_files(
        exports(spark, {"run_1/a": make_export_lines("t", "Text", *body)}),
        str(tmp_path),
    )
    df = TableSet(spark, str(tmp_path)).read("run_1")
    assert values(df) == body
    sizes = values(
        df.groupBy(input_file_name())
        .agg(F.sum(length("t")).alias("size"))
        .select("size")
    )
    assert sizes[0] == 300 and sizes[-1] < 2000 * table_set.PART_ROW_BYTES


def test_invalid_delivery_leaves_published_rows_unchanged(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    deliveries = {"1/größe 1%.csv": make_int_export("1\\0", "2")}
    publish.publish_latest_valid(exports(spark, deliveries), tables)
    published_files = read_files(tmp_path)
    deliveries["2/größe 1%.csv"] = make_int_export("3", "x")
    assert (
        publish.publish_latest_valid(exports(spark, deliveries), tables).first().state
        == "stale"
    )
    assert read_files(tmp_path) == published_files
    assert values(tables.read("größe 1%")) == [2, 10]
    deliveries["3/größe 1%.csv"] = make_export_lines("t", "Text", "new")
    assert (
        publish.publish_latest_valid(exports(spark, deliveries), tables).first().state
        == "current"
    )
    assert values(tables.read("größe 1%")) == ["new"]


def test_interrupted_load_resumes_without_losing_or_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    source = exports(
        spark, {f"{n}.csv": make_int_export(str(n), str(n), "bad") for n in range(1, 9)}
    )
    table, original_record = JournaledTable(spark, str(tmp_path)), JournaledTable.record
    remaining_commits = 1

    def record_or_interrupt(self, attempt, entries):
        nonlocal remaining_commits
        if not remaining_commits:
            raise KeyboardInterrupt
        remaining_commits -= 1
        original_record(self, attempt, entries)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(JournaledTable, "record", record_or_interrupt)
        resume_load(source, table, commits=3)
    committed, files_before = values(table.last_commits()), read_files(tmp_path)
    assert 0 < len(committed) < 8

    report = resume_load(source, table)
    assert values(report.where("action = 'kept'")) == committed
    assert files_before.items() <= read_files(tmp_path).items()
    assert values(table.read().select("row.n")) == sorted([*range(1, 9)] * 2)
    assert table.rejected().count() == 8

    files_before = read_files(tmp_path)
    assert resume_load(source, table).where("action = 'loaded'").count() == 0
    assert read_files(tmp_path) == files_before


def test_file_modified_after_commit_is_reloaded(spark, tmp_path):
    table = JournaledTable(spark, str(tmp_path))
    resume_load(
        exports(spark, {"a": make_int_export("1", "2"), "b": make_int_export("3")}),
        table,
    )
    changed = exports(spark, {"a": make_int_export("4"), "b": make_int_export("5")})
    new_mtime = when(col("path") == "a", expr("TIMESTAMP_NTZ '2999-01-01'")).otherwise(
        col("modified_at")
    )
    resume_load(
        replace(changed, files=changed.files.withColumn("modified_at", new_mtime)),
        table,
    )
    assert values(table.read().select("row.n")) == [3, 4]
    with pytest.raises(SchemaChangedError):
        resume_load(exports(spark, {"a": make_export_lines("n,m", "Int,Int")}), table)


def test_resumed_sample_load_matches_full_rebuild(spark, sample_dir, tmp_path):
    source = Exports.from_tables(spark, sample_dir)
    table = JournaledTable(spark, str(tmp_path))
    widest_id = stage_headers(source.headers()).metrics["widest"].file_id
    resume_load(
        replace(
            source,
            files=source.files.where(f"file_id % 2 = 0 OR file_id = {widest_id}"),
        ),
        table,
    )
    assert set(values(resume_load(source, table).select("action"))) == {
        "kept",
        "loaded",
    }
    assert_same_rows(
        table.read().select("row.*"), run_sql(loaders_sql.REBUILT_TABLE, sample_dir)
    )
