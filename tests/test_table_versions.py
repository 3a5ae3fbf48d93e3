"""Tests for storing each source table's nightly exports as numbered versions."""

import os
from datetime import UTC, timedelta

import pytest

from loadbay import storage
from loadbay.errors import VersionNotFoundError
from loadbay.jobs.table_versions import VersionedTables
from loadbay.sinks.table_set import TableSet
from tests.build import at, make_export_lines, read_files, write_files

WEEK = timedelta(days=7)


def day(offset):
    return at(offset * 1440)


@pytest.fixture
def tables(spark, tmp_path):
    return VersionedTables(spark, str(tmp_path / "versions"))


@pytest.fixture
def deliver(tables, tmp_path):
    """Return a function that writes ``{(day, name): lines}`` to an export directory and loads it."""

    def load(files, directory="exports", retention=WEEK):
        for (day_offset, name), lines in files.items():
            write_files(tmp_path / directory, {name: "\n".join(lines)})
            os.utime(
                tmp_path / directory / name,
                (day(day_offset).replace(tzinfo=UTC).timestamp(),) * 2,
            )
        history = tables.load_directory(str(tmp_path / directory), retention)
        return [
            (row.path, row.state)
            for row in history.orderBy("source_table", "version_no").collect()
        ]

    return load


def make_int_export(*body):
    return make_export_lines("n", "Int", *body)


def test_time_travel_by_version_or_timestamp_uses_that_versions_schema(
    tables, deliver, tmp_path
):
    files = {
        (0, "0/parts.csv"): make_int_export("0", "x"),
        (3, "3/parts.csv"): make_int_export("3"),
        (5, "5/parts.csv"): make_export_lines(
            "Label,N", "Text,Double", "a\\b,5", "short"
        ),
        (6, "6/parts.csv"): make_export_lines("n", "Broken", "6"),
        (10, "10/parts.csv"): make_int_export(),
        (1, "1/old.csv"): make_int_export("1"),
    }
    states = [
        ("1/old.csv", "current"),
        ("0/parts.csv", "expired"),
        ("3/parts.csv", "retained"),
    ]
    assert deliver(files) == [
        *states,
        ("5/parts.csv", "retained"),
        ("10/parts.csv", "current"),
    ]
    assert [row.asDict() for row in tables.read("parts", 3).collect()] == [
        {"label": "ab", "n": 5.0}
    ]
    assert tables.read("parts", as_of=day(3)).collect() == [(3,)]
    assert (tables.read("parts").columns, tables.read("parts").count()) == (["n"], 0)
    for read_kwargs in (
        {"version_no": 1},
        {"version_no": 5},
        {"as_of": day(2.9)},
        {"as_of": day(-1)},
    ):
        with pytest.raises(VersionNotFoundError):
            tables.read("parts", **read_kwargs)

    data_files = read_files(tmp_path / "versions/tables/data")
    assert len(deliver({})) == 5 and len(data_files) == 3
    assert read_files(tmp_path / "versions/tables/data") == data_files
    assert sorted(tables.rejected().select("path", "reason").collect()) == [
        ("0/parts.csv", "bad_value"),
        ("5/parts.csv", "field_count"),
        ("6/parts.csv", "bad_header"),
    ]


def test_later_runs_expire_versions_and_list_deletable_locations(
    spark, tables, deliver
):
    deliver({(0, "parts.csv"): make_int_export("0")})
    deliver({(4, "parts.csv"): make_int_export("4")})
    assert tables.expired_locations().count() == 0
    history = deliver(
        {
            (2, "late/parts.csv"): make_int_export("2"),
            (9, "9/parts.csv"): make_int_export("9"),
        },
        "elsewhere",
    )
    assert [state for _, state in history] == [
        "expired",
        "retained",
        "retained",
        "current",
    ]
    assert [tables.read("parts", version_no).first().n for version_no in (2, 3)] == [
        2,
        4,
    ]
    (expired,) = tables.expired_locations().collect()
    assert spark.read.parquet(expired.location).collect() == [(0,)]
    assert deliver({}, retention=10 * WEEK) == history


def test_restored_version_stays_current_until_next_export(tables, deliver):
    deliver(
        {
            (0, "0/parts.csv"): make_int_export("0"),
            (1, "1/parts.csv"): make_int_export("-1"),
        }
    )
    assert tables.restore("parts", 1, day(1.5)) == tables.restore("parts", 1) == 3
    assert [
        tables.read("parts", as_of=day(offset)).first().n for offset in (1.2, 1.5)
    ] == [-1, 0]
    history = deliver({(20, "20/prices.csv"): make_int_export("5")})
    assert history[:3] == [
        ("0/parts.csv", "expired"),
        ("1/parts.csv", "expired"),
        ("0/parts.csv", "current"),
    ]
    assert (
        tables.read("parts").collect() == [(0,)]
        and tables.expired_locations().count() == 1
    )
    with pytest.raises(VersionNotFoundError):
        tables.restore("parts", 2)


@pytest.mark.parametrize(
    "stop", ["before the rows", "within the switch", "before the expiry"]
)
def test_interrupted_run_leaves_table_readable_and_next_run_recovers(
    tables, deliver, monkeypatch, stop
):
    def interrupt(*_):
        raise KeyboardInterrupt

    def rename_or_interrupt(session, source, destination, original=storage.rename):
        (interrupt if "history.incoming-" in source else original)(
            session, source, destination
        )

    patches = {
        "before the rows": (TableSet, "write_rows", interrupt),
        "within the switch": (storage, "rename", rename_or_interrupt),
        "before the expiry": (TableSet, "retire", interrupt),
    }
    deliver({(0, "0/parts.csv"): make_int_export("0")})
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(*patches[stop])
        deliver({(1, "1/parts.csv"): make_int_export("1", "x")}, retention=timedelta(0))
    assert tables.read("parts").collect() == [(int(stop == "before the expiry"),)]
    assert deliver({}, retention=timedelta(0)) == [
        ("0/parts.csv", "expired"),
        ("1/parts.csv", "current"),
    ]
    assert (tables.read("parts").collect(), tables.rejected().count()) == ([(1,)], 1)
