"""Tests for upserts whose changes are too large to broadcast. All rows are synthetic."""

from collections import Counter

import pytest

from loadbay.jobs.merge import merge_exports
from loadbay.sinks.tables import ParquetTable
from tests.build import make_export_lines, exports, frame
from tests.work import measured

COLUMNS = "model string, part string, qty int, label string"


@pytest.fixture
def merge(spark, tmp_path, no_broadcasts):
    """Return a function that upserts lines into ``merge.table`` and returns a Counter of the result rows."""

    def run_merge(*body):
        source = exports(
            spark,
            {"a.csv": make_export_lines("model,part,qty", "String,String,Int", *body)},
        )
        rejected = ParquetTable(spark, str(tmp_path / "rejected"))
        return Counter(
            map(
                tuple,
                merge_exports(
                    source, run_merge.table, ["model", "part"], rejected
                ).collect(),
            )
        )

    run_merge.table = ParquetTable(spark, str(tmp_path / "table"))
    return run_merge


def test_merge_scans_old_table_twice_and_new_table_once(spark, merge):
    merge.table.replace(
        frame(spark, [("M", f"P{i}", 0, "old") for i in range(5000)], COLUMNS)
    )
    with measured(spark) as metrics:
        merged = merge("M,P1,1", "M,new,2")
    assert Counter(action for *_, action in merged) == {
        "untouched": 4999,
        "updated": 1,
        "inserted": 1,
    }
    assert 3 * 5000 <= metrics.rows_read < 4 * 5000


def test_merge_preserves_rows_with_duplicate_null_and_empty_keys(spark, merge):
    old = {
        ("M", "P", 0, "a"): 50,
        ("M", "P", 1, None): 1,
        ("M", None, 0, "b"): 50,
        (None, "M", 0, "c"): 50,
    }
    merge.table.replace(
        frame(
            spark,
            [*Counter(old).elements(), ("", "", 0, "d"), (None, None, 0, "e")],
            COLUMNS,
        )
    )
    assert merge(
        "M,P,5", "M,P,None", "M,None,6", ",,7", "N,P,8", "N,P,9", "N,P,bad", ""
    ) == {
        ("M", "P", None, "a", "updated"): 50,
        ("M", "P", None, None, "updated"): 1,
        ("M", None, 0, "b", "untouched"): 50,
        (None, "M", 0, "c", "untouched"): 50,
        ("", "", 7, "d", "updated"): 1,
        (None, None, 0, "e", "untouched"): 1,
        ("N", "P", 9, None, "inserted"): 1,
    }


def test_merge_handles_empty_target_and_empty_source(spark, merge):
    merge.table.replace(frame(spark, [], COLUMNS))
    assert merge("M,P,1") == {("M", "P", 1, None, "inserted"): 1}
    assert merge() == {("M", "P", 1, None, "untouched"): 1}
