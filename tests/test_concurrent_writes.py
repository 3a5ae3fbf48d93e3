"""Tests that a read-modify-write of a table does not lose another job's concurrent writes."""

import pytest

from loadbay.errors import ConcurrentModificationError
from loadbay.jobs.merge import merge_exports
from loadbay.sinks.tables import CatalogTable, ParquetTable
from tests.build import make_export_lines, exports


def collect_ids(table):
    return sorted(row.id for row in table.read().collect())


@pytest.mark.parametrize("in_catalog", [False, True])
def test_replace_rejects_stale_snapshot_and_accepts_current_snapshot(
    spark, tmp_path, in_catalog
):
    path = str(tmp_path / "table")
    table = (
        CatalogTable(spark, "contested", path=path)
        if in_catalog
        else ParquetTable(spark, path)
    )
    table.replace(spark.range(1))
    for concurrent_write, expected in ((table.append, [0, 5]), (table.replace, [5])):
        stale_df = table.read()
        concurrent_write(spark.range(5, 6))
        with pytest.raises(ConcurrentModificationError):
            table.replace(spark.range(9, 10), based_on=stale_df)
        assert collect_ids(table) == expected
    assert sum(not version.is_complete for version in table.versions()) == 2
    current_df = table.read()
    table.replace(current_df.selectExpr("id + 1 AS id"), based_on=current_df)
    assert collect_ids(table) == [6]


def test_merge_preserves_concurrently_appended_rows(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"))
    table.replace(spark.range(1))

    class ConcurrentAppendTable(ParquetTable):
        def replace(self, rows):
            return table.append(spark.range(5, 6))

    source = exports(spark, {"a.csv": make_export_lines("id", "Bigint", "7")})
    rejected_path = str(tmp_path / "rejected")
    with pytest.raises(ConcurrentModificationError):
        merge_exports(
            source, table, ["id"], ConcurrentAppendTable(spark, rejected_path)
        )
    merge_exports(source, table, ["id"], ParquetTable(spark, rejected_path))
    assert collect_ids(table) == [0, 5, 7]
