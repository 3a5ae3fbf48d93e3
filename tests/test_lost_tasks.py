"""Tasks that write files and are then killed must leave the result of one clean attempt."""

import os

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from loadbay.jobs import clean_text, runs
from loadbay.sinks import drafts
from loadbay.sinks.drafts import Drafts, drafts_for
from loadbay.sinks.table_set import TableSet
from loadbay.sinks.text_files import write_text_files
from loadbay.sources.listing import list_files
from tests.build import at, make_export_lines, exports, frame, read_files, write_files

FILES = {
    f"run_{n % 3}/{n}.csv": make_export_lines("n", "Int", str(n), str(n))
    for n in range(12)
}
INT_EXPORT_BYTES = "\n".join(make_export_lines("n", "Int", "1", "2", "3")).encode()


@pytest.fixture(params=["during a write", "after a write", "after a commit"])
def killed_writers(request, monkeypatch, tmp_path):
    """Every task's process ends at its first file, without any clean-up, and the task is run again."""
    write = Drafts.write
    place = Drafts.place
    moment = request.param
    losses = tmp_path / "losses"

    def die_if(now):
        if now == moment and not TaskContext.get().attemptNumber():
            losses.touch()
            os._exit(1)

    def cut_off(pieces):
        content = b"".join(pieces)
        yield content[:-2]
        die_if("during a write")
        yield content[-2:]

    def unreliable_write(self, pieces):
        written = write(self, cut_off(pieces))
        die_if("after a write")
        return written

    def unreliable_place(self, *draft):
        place(self, *draft)
        die_if("after a commit")

    for travelling in (die_if, cut_off, unreliable_write, unreliable_place):
        travelling.__module__ = drafts.__name__
    monkeypatch.setattr(Drafts, "write", unreliable_write)
    monkeypatch.setattr(Drafts, "place", unreliable_place)
    yield
    assert losses.exists()
    assert not list(tmp_path.rglob("_drafts-*"))


def test_table_sets(spark, tmp_path, killed_writers):
    runs.commit_files(exports(spark, FILES), str(tmp_path / "out"))
    tables = TableSet(spark, str(tmp_path / "out"))
    assert sorted(row.n for row in tables.read("run_1").collect()) == [
        1,
        1,
        4,
        4,
        7,
        7,
        10,
        10,
    ]
    assert [row.row_count for row in tables.catalog().collect()] == [8, 8, 8]
    assert len(read_files(tmp_path / "out/data")) == 3


def test_text_files(spark, tmp_path, killed_writers):
    assert clean_text.save_cleaned_text(
        exports(spark, FILES), str(tmp_path / "out")
    ) == len(FILES)
    written = sorted(read_files(tmp_path / "out/text").values())
    assert written == sorted(
        "\n".join([*lines, ""]).encode() for lines in FILES.values()
    )


@pytest.mark.parametrize("inside", [False, True])
def test_the_drafts_of_an_unfinished_job_are_in_no_listing(spark, tmp_path, inside):
    write_files(tmp_path, {"out/a.csv": INT_EXPORT_BYTES})
    with drafts_for(spark, str(tmp_path / "out"), inside) as unfinished:
        unfinished.write([INT_EXPORT_BYTES[:-2]])
        assert (
            len(read_files(tmp_path)) == 2
            and len(read_files(tmp_path / "out")) == 1 + inside
        )
        assert [row.path for row in list_files(spark, str(tmp_path)).collect()] == [
            "out/a.csv"
        ]
        assert (
            len(spark.read.text(str(tmp_path), recursiveFileLookup=True).inputFiles())
            == 1
        )
    assert read_files(tmp_path) == {"out/a.csv": INT_EXPORT_BYTES}


def test_a_failed_job_changes_no_file(spark, tmp_path, monkeypatch, no_broadcasts):
    def full_disk(self, pieces, write=Drafts.write):
        if (content := b"".join(pieces)) == b"7\n":
            raise OSError("made to fail")
        return write(self, [content])

    full_disk.__module__ = drafts.__name__
    monkeypatch.setattr(Drafts, "write", full_disk)
    number = col("id").cast("string")
    blocks = spark.range(20).select(
        number.alias("name"), lit(0).alias("block"), number.alias("text")
    )
    with pytest.raises(Exception, match="made to fail"):
        write_text_files(blocks, write_files(tmp_path / "out", {"1": "old"}))
    assert read_files(tmp_path) == {"out/1": b"old"}


def test_a_draft_that_is_gone_without_being_placed_is_an_error(spark, tmp_path):
    with drafts_for(spark, str(tmp_path / "out")) as job:
        draft, size = job.write([b"whole"])
        for _ in range(2):
            job.place(draft, size, "a")
        with pytest.raises(OSError):
            job.place(draft, size, "b")
