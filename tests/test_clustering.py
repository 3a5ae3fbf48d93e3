"""Tests for table sets clustered on multiple lookup columns."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import input_file_name

from loadbay.operators import lookups
from loadbay.sinks import table_set
from loadbay.sinks.clustering import z_order_row_groups
from loadbay.sinks.table_set import TableSet
from loadbay.sources.tables import LOOKUP_COLUMNS, read_table
from tests.compare import assert_same_rows


def stored(df, directory):
    tables = TableSet(df.sparkSession, str(directory), LOOKUP_COLUMNS)
    tables.write_table("parts", df)
    return tables.read("parts")


def matching_row_groups(directory, column, value):
    """Yield a list per file indicating whether each row group's min/max range contains the value."""
    for path in directory.glob("data/*/*/*.parquet"):
        metadata = pq.read_metadata(path)
        row_groups = map(metadata.row_group, range(metadata.num_row_groups))
        column_stats = (
            group.column(metadata.schema.names.index(column)).statistics
            for group in row_groups
        )
        yield [
            stats.has_min_max and stats.min <= value <= stats.max
            for stats in column_stats
        ]


def test_search_on_any_lookup_column_skips_files_row_groups_and_pages(spark, tmp_path):
    parts_df = spark.range(700_000).selectExpr(
        "concat('m', id % 500) AS model",
        "concat('g', id % 7) AS attrgroup",
        "concat('p', id) AS partnumber",
    )
    clustered_df = stored(parts_df, tmp_path)
    for column, value, expected_count in (
        ("model", "m7", 1400),
        ("attrgroup", "g3", 100_000),
        ("partnumber", "p77777", 1),
    ):
        result_df = lookups.search(clustered_df, **{column: value})
        assert result_df.toArrow().num_rows == expected_count
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        row_group_matches = list(matching_row_groups(tmp_path, column, value))
        assert scan.metrics().apply("numOutputRows").value() < 700_000 / 4
        assert np.concatenate(row_group_matches).mean() < 1 / 3
    assert not all(map(any, matching_row_groups(tmp_path, "model", "m7")))


def test_each_lookup_column_skips_row_groups_on_sample_data(
    spark, largest_sample_dir, tmp_path
):
    df = read_table(spark, largest_sample_dir, "attr_stage")
    assert_same_rows(stored(df, tmp_path), df)
    lookup_rows = df.dropna(subset=LOOKUP_COLUMNS).sample(0.001, seed=0).collect()
    for column in LOOKUP_COLUMNS:
        row_group_matches = [
            np.concatenate(list(matching_row_groups(tmp_path, column, row[column])))
            for row in lookup_rows
        ]
        assert np.mean(row_group_matches) < 0.55


def test_file_sizes_are_balanced_with_skewed_key_and_missing_column(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(table_set, "PART_ROWS", 2000)
    df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 'hot', concat('m', nullif(id % 99, 1))) AS model",
        "string(if(id % 2 = 0, 0, id)) AS partnumber",
    )
    clustered_df = stored(df, tmp_path)
    assert_same_rows(clustered_df, df)
    rows_per_file = [
        count for _, count in clustered_df.groupBy(input_file_name()).count().collect()
    ]
    assert len(rows_per_file) == 10 and max(rows_per_file) < 2300


def test_row_groups_align_with_z_order_cells():
    grid = pa.table({"x": np.arange(64) % 8, "y": [f"y{n // 8}" for n in range(64)]})
    groups = list(z_order_row_groups(grid, ["x", "y"], 5))
    assert [len(set(group[name].to_pylist())) for group in groups for name in "xy"] == [
        2
    ] * 32
    assert [(row["x"], row["y"]) for row in groups[1].to_pylist()] == [
        (0, "y2"),
        (0, "y3"),
        (1, "y2"),
        (1, "y3"),
    ]
    nulls = pa.table({"x": pa.nulls(7, pa.string())})
    assert list(map(len, z_order_row_groups(nulls, ["x"], 3))) == [3, 3, 1]
    assert not list(z_order_row_groups(nulls[:0], ["x"], 3))
