"""Tests for commit atomicity: a load sees all files of a delivery or none, wherever the writer crashed.

The crashes are simulated, and the hand-written commit markers are synthetic.
"""

import os
from contextlib import suppress

import pytest
from loadbay.errors import IncompleteCommitError
from loadbay.jobs.convert_file import CsvFile
from loadbay.sinks.drafts import drafts_for, finish_commit
from loadbay.sinks.tables import ParquetTable
from loadbay.sinks.text_files import stage_text_files, write_text_files
from loadbay.sources.listing import list_files
from tests.build import make_export_lines, frame, read_files, write_files

FILE_NAMES = ("a.csv", "b.csv", "sub/c.csv")


class SimulatedCrash(Exception):
    pass


def make_export_text(value):
    return "\n".join(make_export_lines("n", "Int", str(value)))


def make_blocks_df(spark, value, names=FILE_NAMES):
    return frame(
        spark,
        [(name, 1, make_export_text(value)) for name in names],
        "name string, block long, text string",
    )


def interrupt_commit(spark, root, value, moved_files=("a.csv",), inside=False):
    with suppress(SimulatedCrash), drafts_for(spark, str(root), inside) as staging:
        manifest = stage_text_files(make_blocks_df(spark, value), staging)
        with staging.committing(manifest):
            staging.place_all(manifest.where(manifest["name"].isin(list(moved_files))))
            raise SimulatedCrash


def read_file_values(root):
    return [int((root / name).read_text().split()[-1]) for name in FILE_NAMES]


@pytest.fixture
def root(tmp_path):
    output_dir = tmp_path / "out [1]"
    write_files(output_dir, dict.fromkeys(FILE_NAMES, make_export_text(1)))
    return output_dir


@pytest.fixture
def tables(spark, tmp_path):
    return [ParquetTable(spark, str(tmp_path / name)) for name in ("table", "rejected")]


@pytest.mark.parametrize(("placed", "inside"), [((), False), (FILE_NAMES, True)])
def test_finish_commit_is_idempotent_with_no_or_all_files_moved(
    spark, root, placed, inside
):
    interrupt_commit(spark, root, 2, placed, inside)
    assert [finish_commit(spark, str(root)) for _ in range(2)] == [3, 0]
    assert read_file_values(root) == [2, 2, 2]


def test_next_commit_finishes_interrupted_commit_before_overwriting(spark, root):
    interrupt_commit(spark, root, 2)
    interrupt_commit(spark, root, 3)
    assert read_file_values(root) == [3, 2, 2]
    write_text_files(make_blocks_df(spark, 4, ["b.csv"]), str(root))
    assert (read_file_values(root), finish_commit(spark, str(root))) == ([3, 4, 3], 0)


def test_failed_move_preserves_staged_files(spark, tmp_path):
    (conflicting_dir := tmp_path / "out/b.csv").mkdir(parents=True)
    with pytest.raises(Exception, match="b.csv"):
        write_text_files(make_blocks_df(spark, 2), str(tmp_path / "out"))
    conflicting_dir.rmdir()
    assert (
        finish_commit(spark, str(tmp_path / "out")),
        read_file_values(tmp_path / "out"),
    ) == (3, [2, 2, 2])


def test_successful_commit_leaves_only_output_files(spark, root):
    write_text_files(make_blocks_df(spark, 2), str(root))
    assert set(read_files(root.parent)) == {
        f"{root.name}/{name}" for name in FILE_NAMES
    }


def test_crash_while_writing_commit_marker_moves_no_files(spark, root):
    write_files(root, {"_commit-1.begun": ""})
    assert finish_commit(spark, str(root)) == 0
    assert sorted(row.path for row in list_files(spark, str(root)).collect()) == list(
        FILE_NAMES
    )


def test_commit_with_missing_staged_files_stays_incomplete(spark, root):
    write_files(root, {"_commit-1.begun": "_drafts-" + "0" * 32})
    with pytest.raises(IncompleteCommitError, match="its drafts are gone"):
        finish_commit(spark, str(root))
    with pytest.raises(IncompleteCommitError):
        list_files(spark, str(root))


def test_file_modified_after_listing_is_not_converted(spark, tmp_path):
    csv_file = CsvFile.read(spark, write_files(tmp_path, {"a.csv": "n\n1"}) + "/a.csv")
    write_files(tmp_path, {"a.csv": "n\n12\n3"})
    with pytest.raises(Exception, match="has changed since it was listed"):
        csv_file.infer_types()
