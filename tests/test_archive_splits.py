"""Large archives on disk. Their damage is made up."""

import io
import struct
import zipfile

import pyarrow as pa
import pytest
from pyspark import TaskContext

from loadbay.jobs import archives as jobs
from loadbay.sinks.tables import ParquetTable
from loadbay.sources import archives as zips
from loadbay.sources.tables import read_table
from tests.build import archive, make_export_lines, read_files, read_rows, write_files
from tests.compare import assert_same_rows

MEMBERS = [
    (f"{n:02d}.csv", "\n".join(make_export_lines("n", "Int", *[f"{n + 700}"] * 200)))
    for n in range(40)
]
LARGE_ARCHIVE = archive(*MEMBERS, compression=zipfile.ZIP_STORED)
SMALL_ARCHIVE = archive(("a.csv", "\n".join(make_export_lines("t", "Text", "kept"))))


@pytest.fixture(autouse=True)
def small_splits(monkeypatch):
    monkeypatch.setattr(zips, "SPLIT_BYTES", 10_000)


def test_many_tasks_share_one_archive_and_inflate_each_member_once(
    spark, tmp_path, monkeypatch
):
    blocks = zips._Archive._blocks
    log = tmp_path / "inflated"

    def logged(self, entry):
        with open(log, "a") as lines:
            lines.write(f"{entry.filename} {TaskContext.get().partitionId()}\n")
        yield from blocks(self, entry)

    logged.__module__ = zips.__name__
    monkeypatch.setattr(zips._Archive, "_blocks", logged)
    source = zips.archives_from_directory(
        spark, write_files(tmp_path / "zips", {"large.zip": LARGE_ARCHIVE})
    )
    found = jobs.scan_lines(
        source, ParquetTable(spark, str(tmp_path / "unreadable"))
    ).collect()
    assert sorted(found) == [
        (1, name, *line)
        for name, text in MEMBERS
        for line in enumerate(text.split("\n"), 1)
    ]
    names, tasks = zip(*map(str.split, log.read_text().splitlines()))
    assert sorted(names) == [name for name, _ in MEMBERS] and len(set(tasks)) > 2


@pytest.mark.parametrize(
    "broken", [[b"700"], [b"739"], [b"705", b"730"]], ids=["first", "last", "two"]
)
def test_damage_in_any_split_withdraws_the_whole_archive(spark, tmp_path, broken):
    content = LARGE_ARCHIVE
    for number in broken:
        content = content.replace(b"\n" + number + b"\n", b"\n999\n", 1)
    directory = write_files(
        tmp_path / "zips", {"1.zip": content, "2.zip": SMALL_ARCHIVE}
    )
    tables = [
        ParquetTable(spark, str(tmp_path / name))
        for name in ("table", "unreadable", "refused")
    ]
    report = jobs.load_archive_directory(
        spark, directory, tables[0], str(tmp_path / "work")
    )
    assert (report.members, report.unreadable_archives, report.rows_rejected) == (
        1,
        1,
        0,
    )
    assert [row.asDict() for row in tables[0].read().collect()] == [{"t": "kept"}]
    jobs.unpack(
        zips.archives_from_directory(spark, directory),
        str(tmp_path / "out"),
        *tables[1:],
    )
    assert list(read_files(tmp_path / "out")) == ["2/a.csv"]


def test_awkward_archives_read_from_disk_in_splits_as_they_do_whole(
    spark, awkward_dir, tmp_path, monkeypatch
):
    content = {
        f"{row['archive_id']:03d}.zip": row["content"]
        for row in read_rows(awkward_dir, "export_archives")
    }
    monkeypatch.setattr(zips, "SPLIT_BYTES", 1)
    from_disk = jobs.summarize_archives(
        zips.archives_from_directory(spark, write_files(tmp_path, content))
    )
    monkeypatch.undo()
    assert_same_rows(
        from_disk,
        jobs.summarize_archives(read_table(spark, awkward_dir, "export_archives")),
    )


def test_a_failing_disk_is_not_taken_for_damage():
    class Failing(io.BytesIO):
        def read(self, size=-1):
            raise OSError("the disk is gone")

    with pytest.raises(OSError, match="the disk is gone"):
        list(
            zips._Archive(
                1, zips._Watched(pa.PythonFile(Failing(SMALL_ARCHIVE), "r"))
            ).rows(None)
        )
    wild_offset = SMALL_ARCHIVE[:-6] + struct.pack("<IH", 2**31, 0)
    (row,) = zips._Archive(1, zips._Watched(pa.BufferReader(wild_offset))).rows(None)
    assert row["damage"]


def test_the_splits_of_two_downloads_are_never_mixed(spark, tmp_path, monkeypatch):
    directory = write_files(tmp_path / "zips", {"large.zip": LARGE_ARCHIVE})
    planned = zips._planned

    def downloaded_again(archives):
        splits = planned(archives)
        write_files(
            tmp_path / "zips", {"large.zip": archive(("new.csv", ""), *MEMBERS)}
        )
        return splits

    monkeypatch.setattr(zips, "_planned", downloaded_again)
    with pytest.raises(Exception, match=r"large\.zip in .* has changed"):
        zips.stage_chunks(zips.archives_from_directory(spark, directory))
