"""Versioned target tables, stored as a Parquet directory or registered in the Spark catalog."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from loadbay import storage
from loadbay.errors import ConcurrentModificationError, VersionNotFoundError
from loadbay.functions.values import column_named
from loadbay.plans.evaluation import write_counted
from loadbay.sinks.versions import (
    VERSION_ID_PATTERN,
    Version,
    marked_at,
    new_version_id,
)


class Table(Protocol):
    """Interface for a loader's target table. Write methods return the number of rows written."""

    def replace(self, rows: DataFrame) -> int: ...

    def append(self, rows: DataFrame) -> int: ...

    def read(self) -> DataFrame: ...


def cluster_for_lookups(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return clustered rows and Parquet options that enable data skipping on any one of ``columns``.

    This substitutes for per-column indexes. Rows are partitioned across files by the first column
    and sorted within them by the second, which should have low cardinality, to make row-group and
    page statistics selective; per-column Bloom filters cover what the sort order doesn't. Adaptive
    query execution splits skewed partitions, and no sampling pass is needed to compute ranges.
    """
    cluster_cols = [name for name in columns if name in rows.columns]
    if not cluster_cols:
        return rows, {}
    partition_col, *other_cols = cluster_cols
    sort_cols = [*other_cols[:1], partition_col]
    rebalanced_df = rows.hint("rebalance", column_named(partition_col))
    options = {f"parquet.bloom.filter.enabled#{name}": "true" for name in cluster_cols}
    options["parquet.bloom.filter.adaptive.enabled"] = "true"
    return rebalanced_df.sortWithinPartitions(*map(column_named, sort_cols)), options


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files, optionally clustered by ``lookup_columns``.

    An overwrite writes to a sibling directory and swaps it in with two renames, so a failure never loses
    existing data. The old version is retained as ``<path>.earlier-<time>`` and can be restored until deleted.
    """

    spark: SparkSession
    path: str
    lookup_columns: Sequence[str] = ()

    def replace(self, rows: DataFrame, based_on: DataFrame | None = None) -> int:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        Pass the :meth:`read` result they derive from as ``based_on`` to raise an error if another job
        has written since, preventing a lost update. This is an optimistic concurrency check made just
        before the swap, not a lock.
        """
        staging_path = f"{self._path}.incoming-{new_version_id()}"
        row_count = self._write(rows, "errorifexists", staging_path)
        _require_unchanged(self, self.path, based_on)
        self._switch(staging_path)
        return row_count

    def append(self, rows: DataFrame) -> int:
        return self._write(rows, "append", self._location() or self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(
            storage.literal_path(self._location() or self.path)
        )

    def exists(self) -> bool:
        return self._location() is not None

    def versions(self) -> list[Version]:
        current_path = self._location()
        retired_versions = [
            Version(path, marked_at(path))
            for path in self._beside("earlier")
            if path != current_path
        ]
        incomplete_versions = [
            Version(path, marked_at(path), is_complete=False)
            for path in self._beside("incoming")
        ]
        return [
            *incomplete_versions,
            *retired_versions,
            *([Version(current_path, None)] if current_path else []),
        ]

    def restore(self, version: Version) -> None:
        """Roll back to an earlier version. The current version becomes the most recently retired one."""
        self._switch(_restorable_location(version, self.versions()))

    @property
    def _path(self) -> str:
        return self.path.rstrip("/")

    def _switch(self, location: str) -> None:
        if storage.exists(self.spark, self._path):
            storage.rename(
                self.spark, self._path, f"{self._path}.earlier-{new_version_id()}"
            )
        storage.rename(self.spark, location, self._path)

    def _location(self) -> str | None:
        """Return the current data path, or the latest retired version's if a swap was interrupted between renames."""
        return (
            self._path
            if storage.exists(self.spark, self._path)
            else max(self._beside("earlier"), default=None)
        )

    def _beside(self, kind: str) -> list[str]:
        return list(
            filter(
                marked_at,
                storage.matches(
                    self.spark, f"{storage.literal_path(self._path)}.{kind}-*"
                ),
            )
        )

    def _write(self, rows: DataFrame, mode: str, path: str) -> int:
        clustered_df, options = cluster_for_lookups(rows, self.lookup_columns)
        return write_counted(
            clustered_df, lambda writer: writer.options(**options).parquet(path, mode)
        )


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table that SQL can query by ``name``, which may be qualified and quoted.

    Each version has its own directory under ``path`` (by default ``<table>.versions`` in the database
    directory), and the name is a view over the current one. Changing a table's location and schema takes
    separate statements, whereas a view changes both atomically, so an interrupted load leaves either the old
    or the new version visible. Files are never renamed, which suits object stores and in-flight queries.
    """

    spark: SparkSession
    name: str
    lookup_columns: Sequence[str] = ()
    path: str | None = None

    def replace(self, rows: DataFrame, based_on: DataFrame | None = None) -> int:
        """Overwrite the table as in :meth:`ParquetTable.replace`; ``rows`` may have a different schema."""
        location = f"{self._home}/version-{new_version_id()}"
        row_count = ParquetTable(self.spark, location, self.lookup_columns).append(rows)
        _require_unchanged(self, self.name, based_on)
        self._switch(location)
        return row_count

    def append(self, rows: DataFrame) -> int:
        """Append rows to the current version, matching columns by name. Raises if the columns differ."""
        if not self.spark.catalog.tableExists(self.name):
            return self.replace(rows)
        existing_df = self.read()
        aligned_df = existing_df.limit(0).unionByName(rows).to(existing_df.schema)
        if (current_path := self._current()) is None:
            return write_counted(
                aligned_df, lambda writer: writer.insertInto(self.name)
            )
        row_count = ParquetTable(self.spark, current_path, self.lookup_columns).append(
            aligned_df
        )
        self.spark.catalog.refreshTable(self.name)
        return row_count

    def read(self) -> DataFrame:
        migration_interrupted = not self.spark.catalog.tableExists(
            self.name
        ) and self.spark.catalog.tableExists(self._adopted)
        return self.spark.table(self._adopted if migration_interrupted else self.name)

    def versions(self) -> list[Version]:
        """List the table's versions. A directory that was never current is reported as incomplete."""
        if (current_path := self._current()) is None:
            # One of the directories could still be the current version in another catalog.
            raise VersionNotFoundError(
                f"this session's catalog has no versioned table {self.name}"
            )
        version_glob = (
            f"{storage.literal_path(current_path.rpartition('/')[0])}/version-*"
        )
        markers = storage.matches(self.spark, f"{version_glob}/_retired-*")
        retired_at_by_path = {
            marker.rpartition("/")[0]: marked_at(marker) for marker in markers
        }
        retired_at_by_path[current_path] = None
        version_paths = filter(marked_at, storage.matches(self.spark, version_glob))
        return [
            Version(
                path,
                retired_at_by_path.get(path, marked_at(path)),
                path in retired_at_by_path,
            )
            for path in version_paths
        ]

    def restore(self, version: Version) -> None:
        """Roll back to an earlier version by atomically repointing the view."""
        self._switch(_restorable_location(version, self.versions()))

    def _switch(self, location: str) -> None:
        name = _quote_identifier(*self._parts)
        view_definition = f"VIEW {name} AS SELECT * FROM {_quote_identifier('parquet', storage.literal_path(location))}"
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(f"CREATE {view_definition}")
        elif self.spark.catalog.getTable(name).tableType == "VIEW":
            if previous_path := self._current():
                storage.touch(
                    self.spark, f"{previous_path}/_retired-{new_version_id()}"
                )
            self.spark.sql(f"ALTER {view_definition}")
        else:
            # One-time migration: rename the existing table, since catalogs cannot convert a table into a view.
            self.spark.sql(f"ALTER TABLE {name} RENAME TO {self._adopted}")
            try:
                self.spark.sql(f"CREATE {view_definition}")
            except BaseException:
                self.spark.sql(f"ALTER TABLE {self._adopted} RENAME TO {name}")
                raise

    def _current(self) -> str | None:
        """Return the version directory the view reads, or None if the name is not a versioned view."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        metadata_json = self.spark.sql(
            f"DESCRIBE EXTENDED {_quote_identifier(*self._parts)} AS JSON"
        ).first()[0]
        match = re.search(
            rf"`parquet`\.`(.*/version-{VERSION_ID_PATTERN})`\Z",
            json.loads(metadata_json).get("view_text", ""),
        )
        return match and re.sub(r"\\(.)|`(`)", r"\1\2", match[1])

    @property
    def _parts(self) -> list[str]:
        parts = (
            self.spark._jsparkSession.sessionState()
            .sqlParser()
            .parseMultipartIdentifier(self.name)
        )
        return [parts.apply(index) for index in range(parts.size())]

    @property
    def _adopted(self) -> str:
        *namespace, table = self._parts
        return _quote_identifier(*namespace, f"{table}_unversioned")

    @property
    def _home(self) -> str:
        if self.path:
            return storage.qualify(self.spark, self.path)
        *namespace, table = self._parts
        database = self.spark.catalog.getDatabase(
            _quote_identifier(*namespace or [self.spark.catalog.currentDatabase()])
        )
        return storage.qualify(
            self.spark, f"{unquote(database.locationUri)}/{table.lower()}.versions"
        )


def _require_unchanged(table: Table, name: str, based_on: DataFrame | None) -> None:
    """Raise if the table has changed since ``based_on`` was read.

    Comparing input files is enough: a read snapshots its file listing, and every write uses new file names.
    """
    if based_on is not None and set(based_on.inputFiles()) != set(
        table.read().inputFiles()
    ):
        raise ConcurrentModificationError(
            f"another job has written to {name} since it was read; run this one again"
        )


def _restorable_location(version: Version, versions: Sequence[Version]) -> str:
    if not any(
        v.location == version.location and v.is_complete and v.retired_at
        for v in versions
    ):
        raise VersionNotFoundError(
            f"{version.location} is no earlier version of this table"
        )
    return version.location


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
