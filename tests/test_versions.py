"""Tests for replacing a target table: crash safety, rollback and version expiry."""

from contextlib import suppress
from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql import SparkSession

from loadbay import storage
from loadbay.errors import VersionNotFoundError
from loadbay.sinks import tables, versions
from loadbay.sinks.tables import CatalogTable, ParquetTable
from tests.build import read_files

FAILURE_POINTS = [
    (SparkSession, "sql"),
    (storage, "rename"),
    (storage, "touch"),
    (tables, "write_counted"),
]
TABLE_NAMES = (f"versioned_{i}" for i in count())


@pytest.fixture(params=["folder", "catalog", "quoted name at a path"])
def target(request, spark, tmp_path):
    if request.param == "folder":
        return ParquetTable(spark, str(tmp_path / "table"))
    if request.param == "catalog":
        return CatalogTable(spark, next(TABLE_NAMES))
    return CatalogTable(
        spark, f"`default`.`{next(TABLE_NAMES)}`", path=str(tmp_path / "a [b]`c")
    )


def content(df):
    return df.columns, sorted(map(tuple, df.collect()))


def test_replace_is_atomic_when_interrupted_at_any_step(spark, target, monkeypatch):
    old_df = spark.range(2)
    new_df = spark.range(3).selectExpr("string(id) AS id", "1 AS added")

    def inject_failure(func, step_counter, fail_at):
        def wrapper(*args, **kwargs):
            if next(step_counter) >= fail_at:
                raise KeyboardInterrupt
            result = func(*args, **kwargs)
            if next(step_counter) >= fail_at:
                raise KeyboardInterrupt
            return result

        return wrapper

    target.replace(old_df)
    snapshots = []
    for fail_at in count():
        with monkeypatch.context() as patch, suppress(KeyboardInterrupt):
            step_counter = count()
            for owner, name in FAILURE_POINTS:
                patch.setattr(
                    owner,
                    name,
                    inject_failure(getattr(owner, name), step_counter, fail_at),
                )
            target.replace(new_df)
        snapshots.append(
            content(
                spark.table(target.name)
                if isinstance(target, CatalogTable)
                else target.read()
            )
        )
        if snapshots[-1] != content(old_df):
            break
    assert len(snapshots) > 4 and snapshots[-1] == content(new_df)
    assert (
        content(
            spark.read.parquet(
                storage.literal_path(versions.previous(target.versions()).location)
            )
        )
        == snapshots[0]
    )


def test_restore_rolls_back_bad_load(spark, target):
    for df in (spark.range(1), spark.range(2), spark.range(3).toDF("bad")):
        target.replace(df)
    target.restore(versions.previous(target.versions()))
    assert content(target.read()) == content(spark.range(2))
    target.restore(versions.previous(target.versions()))
    assert target.read().columns == ["bad"]
    with pytest.raises(VersionNotFoundError):
        target.restore(versions.Version("elsewhere", None))


def test_only_superseded_unreferenced_versions_expire(spark, target, tmp_path):
    for row_count in (1, 2, 3):
        target.replace(spark.range(row_count))
    files_before = read_files(tmp_path)
    assert (
        len(target.versions()) == 3
        and versions.expired(target.versions(), timedelta(hours=1)) == []
    )
    expired = versions.expired(target.versions(), timedelta(0))
    assert [
        spark.read.parquet(storage.literal_path(version.location)).count()
        for version in expired
    ] == [1, 2]
    active_dirs = {path.split("/")[-2] for path in target.read().inputFiles()}
    assert active_dirs and not active_dirs & {
        version.location.split("/")[-1] for version in expired
    }
    assert read_files(tmp_path) == files_before


def test_listing_versions_raises_for_table_missing_from_catalog(spark, tmp_path):
    CatalogTable(spark, next(TABLE_NAMES), path=str(tmp_path)).replace(spark.range(1))
    with pytest.raises(VersionNotFoundError):
        CatalogTable(spark, next(TABLE_NAMES), path=str(tmp_path)).versions()


def test_versions_are_stored_under_database_location(spark, tmp_path):
    database = next(TABLE_NAMES)
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/lake 5%'")
    CatalogTable(spark, f"{database}.Parts").replace(spark.range(1))
    assert (
        len(list(tmp_path.glob("lake 5%/parts.versions/version-*")))
        == spark.table(f"{database}.parts").count()
        == 1
    )


def test_catalog_table_reads_have_snapshot_isolation(spark):
    table = CatalogTable(spark, next(TABLE_NAMES))
    table.append(spark.range(2))
    snapshot_df = table.read()
    assert table.replace(table.read().selectExpr("id + 10 AS id")) == 2
    table.append(spark.range(1).selectExpr("int(id) AS ID"))
    assert content(snapshot_df) == content(spark.range(2))
    assert content(spark.sql(f"SELECT * FROM {table.name}")) == (
        ["id"],
        [(0,), (10,), (11,)],
    )
    with pytest.raises(Exception, match="other"):
        table.append(spark.range(1).toDF("other"))


def test_existing_unversioned_table_is_backed_up_on_replace(spark):
    name = next(TABLE_NAMES)
    spark.range(2).write.saveAsTable(name)
    assert CatalogTable(spark, name).append(spark.range(5, 6)) == 1
    assert content(spark.table(name)) == (["id"], [(0,), (1,), (5,)])
    CatalogTable(spark, name).replace(spark.range(1).toDF("new"))
    assert content(spark.table(name)) == (["new"], [(0,)])
    assert spark.table(f"{name}_unversioned").count() == 3
