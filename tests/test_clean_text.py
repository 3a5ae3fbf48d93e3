"""Tests for saving and reading cleaned text when the file listing is too large to broadcast. All data is synthetic."""

from collections import Counter

from loadbay.jobs.clean_text import read_cleaned_text, save_cleaned_text
from loadbay.sinks import text_files
from loadbay.sources.exports import Exports
from tests.build import at, exports, frame
from tests.work import measured


def test_lines_are_shuffled_once_on_write_and_not_on_read(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(text_files, "BLOCK_LINES", 700)
    source = exports(
        spark, {"a.csv": [f"{number}\\" for number in range(5000)], "b.csv": ["b"]}
    )
    with measured(spark) as write_metrics:
        save_cleaned_text(source, str(tmp_path))
    with measured(spark) as read_metrics:
        actual = sorted(map(tuple, read_cleaned_text(spark, str(tmp_path)).collect()))
    assert actual == [
        *(("a.csv", number + 1, f"{number}_") for number in range(5000)),
        ("b.csv", 1, "b"),
    ]
    assert 5000 < write_metrics.rows_shuffled < 5500
    assert read_metrics.rows_shuffled < 500


def test_handles_null_duplicate_and_unmatched_rows(spark, tmp_path, no_broadcasts):
    paths = [
        (1, "a"),
        (2, "b"),
        (2, "b again"),
        (3, "empty"),
        (None, "no id"),
        (5, "twice"),
        (6, "twice"),
    ]
    lines = [
        (1, None, "first"),
        (1, 1, "x"),
        (1, 1, "x"),
        (1, 2, None),
        (1, 50_000, ""),
        (2, 1, "b"),
    ]
    lines += [(4, 1, "unlisted"), (None, 1, "no id"), (5, 1, "p"), (6, 2, "q")]
    listing_df = frame(
        spark, [(file_id, 0, path, at()) for file_id, path in paths], "export_files"
    )
    save_cleaned_text(
        Exports(listing_df, frame(spark, lines, "export_lines")), str(tmp_path)
    )
    unique_rows = [
        ("a", 1, "first"),
        ("a", 2, "x"),
        ("a", 3, "x"),
        ("a", 4, ""),
        ("a", 5, ""),
    ]
    unique_rows += [("b", 1, "b"), ("b again", 1, "b")]
    expected = Counter([*unique_rows, *[("twice", 1, "p"), ("twice", 2, "q")] * 4])
    assert (
        Counter(map(tuple, read_cleaned_text(spark, str(tmp_path)).collect()))
        == expected
    )
