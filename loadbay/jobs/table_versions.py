"""Store each export of a source table as a numbered version, so a bad rebuild can be rolled back.

Version data is stored as immutable tables in a :class:`~loadbay.sinks.table_set.TableSet`. A small
history table records when each version was current. A run writes its new rows first and then
replaces the history atomically, so an interruption at any point leaves every source table readable
at either its old or its new version. Only one job at a time may write to a root.

Versioning uses event time, not wall-clock time: "now" is the latest ``modified_at`` listed. A paused
feed therefore expires nothing, and a rerun produces the same history.
"""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    greatest,
    isnull,
    left,
    lit,
    sha2,
    struct,
    when,
)

from loadbay.errors import VersionNotFoundError
from loadbay.functions.export_format import source_table
from loadbay.operators import rows
from loadbay.operators.headers import is_valid_header
from loadbay.plans.evaluation import run_concurrently
from loadbay.plans.joins import lookup_join
from loadbay.plans.ordering import number_rows, with_adjacent_row
from loadbay.plans.staging import Staged, checkpoint, stage
from loadbay.sinks.table_set import TableSet
from loadbay.sinks.tables import ParquetTable
from loadbay.sources.exports import Exports

log = logging.getLogger(__name__)

# A file redelivered under the same path counts as a new export.
_EXPORT_KEY = ["path", "modified_at"]
_VERSION_KEY = ["source_table", "version_no"]

# ``restore_no`` is 0 for a delivered export, and orders the restores that follow it.
_ENTRY_COLUMNS = ("source_table", "file_id", *_EXPORT_KEY, "valid_from", "restore_no")
_HISTORY_SCHEMA = (
    "source_table string, file_id bigint, path string, modified_at timestamp_ntz, valid_from timestamp_ntz, "
    "restore_no bigint, version_no bigint, valid_to timestamp_ntz, state string"
)


@dataclass(frozen=True)
class VersionedTables:
    """Versioned source tables. ``root`` holds the ``history``, the version ``tables`` and all ``rejected`` lines."""

    spark: SparkSession
    root: str

    def load_directory(self, directory: str, retention: timedelta) -> DataFrame:
        """Run :meth:`load` on the files in an export directory, without modifying them."""
        return self.load(Exports.from_directory(self.spark, directory), retention)

    def load(self, exports: Exports, retention: timedelta) -> DataFrame:
        """Add each new export with a valid header as a version, expire old versions, and return the history.

        A version expires once it has been superseded for at least ``retention``; one that is already expired
        on arrival is never stored. A late-arriving file is inserted in time order, which renumbers later
        versions. Removing files from the directory does not affect their versions.
        """
        files = stage(
            exports.headers_with_sizes(), now=F.max("modified_at").cast("string")
        )
        previous_history = checkpoint(self.history())
        new_files = stage(files.rows.join(previous_history, _EXPORT_KEY, "left_anti"))
        new_entries = new_files.rows.where(is_valid_header()).withColumns(
            {
                "source_table": source_table(col("path")),
                "valid_from": col("modified_at"),
                "restore_no": lit(0),
            }
        )
        entries = previous_history.select(*_ENTRY_COLUMNS, "state").unionByName(
            new_entries.select(*_ENTRY_COLUMNS), allowMissingColumns=True
        )
        history = _build_history(
            entries, lit(files.metrics["now"]).cast("timestamp_ntz") - lit(retention)
        )
        if new_files.count:
            self._store(exports, new_files, history)
        self._history.replace(history)
        self._tables.retire(
            self._tables.catalog().join(
                _get_retained_tables(history), "table", "left_anti"
            )
        )
        return history

    def history(self) -> DataFrame:
        """Return the export, ``valid_from``, ``valid_to`` and ``state`` per source_table and ``version_no``.

        The state is ``current``, ``retained`` or ``expired``. Versions are ordered by time, then path.
        """
        return (
            self._history.read()
            if self._history.exists()
            else self.spark.createDataFrame([], _HISTORY_SCHEMA).limit(0)
        )

    def read(
        self, table: str, version_no: int | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Read a source table at its current version, at a given version, or as of a timestamp."""
        return self._tables.read(self._version(table, version_no, as_of).table)

    def restore(self, table: str, version_no: int, at: datetime | None = None) -> int:
        """Run :meth:`restore_all` for one source table and return its current version number."""
        self.restore_all(
            self.spark.range(1).select(lit(table), lit(version_no)).toDF(*_VERSION_KEY),
            at,
        )
        return self._version(table).version_no

    def restore_all(
        self, requested_versions: DataFrame, at: datetime | None = None
    ) -> int:
        """Atomically restore each source_table to a retained ``version_no``, without copying any rows.

        A restore creates a new version, so reads as of earlier times don't change. It is valid from ``at``
        (by default the latest time in the history), but never from before the version it replaces. Restoring
        data that is already current creates no version. Returns the number of tables changed.
        """
        history = checkpoint(self.history())
        current = history.where("state = 'current'").select(
            "source_table",
            _table_name().alias("current_table"),
            col("valid_from").alias("current_from"),
        )
        targets = stage(
            requested_versions.select(*_VERSION_KEY)
            .distinct()
            .join(history, _VERSION_KEY, "left")
            .join(current, "source_table", "left"),
            tables=count_if(_table_name() != col("current_table")),
            unknown=F.min(
                when(
                    isnull("state") | (col("state") == "expired"), struct(*_VERSION_KEY)
                )
            ),
        )
        if unknown := targets.metrics["unknown"]:
            raise VersionNotFoundError(
                f"version {unknown.version_no} of {unknown.source_table} is unknown or has expired"
            )
        if (
            duplicate := targets.rows.groupBy("source_table")
            .count()
            .where("count > 1")
            .first()
        ):
            raise ValueError(
                f"several versions of {duplicate.source_table} can't all be restored"
            )
        if targets.metrics["tables"]:
            now, max_restore_no = history.agg(
                F.max("valid_from"), F.max("restore_no")
            ).first()
            restore_columns = {
                "valid_from": greatest("current_from", _to_timestamp_ntz(at or now)),
                "restore_no": lit(max_restore_no + 1),
            }
            entries = targets.rows.where(
                _table_name() != col("current_table")
            ).withColumns(restore_columns)
            self._history.replace(
                _build_history(
                    history.union(entries.select(*history.columns)),
                    _to_timestamp_ntz(None),
                )
            )
        return targets.metrics["tables"]

    def shrunken(self, percent: int) -> DataFrame:
        """Return each retained version whose successor is current and has less than ``percent`` of its rows."""
        table_counts = self._tables.catalog().select("table", "row_count")
        version_counts = (
            self.history()
            .withColumn("table", _table_name())
            .join(table_counts, "table")
        )
        successors = version_counts.where("state = 'current'").select(
            "source_table",
            (col("version_no") - 1).alias("version_no"),
            col("row_count").alias("rows_now"),
        )
        version_pairs = version_counts.where("state = 'retained'").join(
            successors, _VERSION_KEY
        )
        return version_pairs.where(
            100 * col("rows_now") < percent * col("row_count")
        ).select(*_VERSION_KEY)

    def row_counts(self) -> DataFrame:
        """Return the history with each version's ``row_count``, read back from its files; null if expired."""
        history = self.history()
        retained_tables = self._tables.catalog().join(
            _get_retained_tables(history), "table", "left_semi"
        )
        counts = (
            self._tables.read_text_columns(retained_tables, []).groupBy("table").count()
        )
        row_count = when(col("state") != "expired", coalesce("count", lit(0))).alias(
            "row_count"
        )
        with_counts = history.withColumn("table", _table_name()).join(
            counts, "table", "left"
        )
        return with_counts.select(*history.columns, row_count)

    def rejected(self) -> DataFrame:
        return self._rejected.read()

    def expired_locations(self) -> DataFrame:
        """Return the folders of versions that earlier runs stored and that are no longer referenced."""
        return self._tables.expired_locations(timedelta(0))

    def _store(self, exports: Exports, new_files: Staged, history: DataFrame) -> None:
        """Validate the lines of all new files once, and write the rows of the unexpired versions."""
        retained_tables = _get_retained_tables(history).withColumn(
            "is_wanted", lit(True)
        )
        metadata_columns = {
            "table": _table_name(),
            "format": lit("parquet"),
            "origin": col("path"),
        }
        table_metadata = new_files.rows.withColumns(metadata_columns).withColumnRenamed(
            "body_lines", "table_lines"
        )
        files = stage(table_metadata.join(retained_tables, "table", "left"))
        context = files.select(
            *rows.FILE_CONTEXT_COLUMNS,
            "table",
            "table_lines",
            "is_wanted",
            target_names="names",
            target_types="spark_types",
        )
        validated = rows.validate_against_row_target(exports.body(context)).where(
            "is_wanted OR reason IS NOT NULL"
        )
        accepted, rejected = rows.split_accepted_rejected(
            validated, rows.table_set_columns("file_id"), ["file_id"]
        )

        def write_rejected() -> None:
            quarantined = lookup_join(
                rejected,
                files.select("file_id", *_EXPORT_KEY),
                ["file_id"],
                spread_by=["line_no"],
            )
            if self._rejected.exists():
                quarantined = quarantined.unionByName(
                    self.rejected().join(files.rows, _EXPORT_KEY, "left_anti")
                )
            log.info(
                "%d lines are set aside in %s",
                self._rejected.replace(quarantined),
                self._rejected.path,
            )

        run_concurrently(
            self.spark,
            lambda: self._tables.write_rows(files.rows.where("is_wanted"), accepted),
            write_rejected,
        )

    def _version(
        self, table: str, version_no: int | None = None, as_of: datetime | None = None
    ) -> Row:
        versions = (
            self.history()
            .where(col("source_table") == table)
            .withColumn("table", _table_name())
        )
        if version_no is not None:
            versions = versions.where(col("version_no") == version_no)
        if as_of is not None:
            versions = versions.where(col("valid_from") <= _to_timestamp_ntz(as_of))
        version = versions.orderBy(desc("version_no")).first()
        if version is None:
            raise VersionNotFoundError(f"{table} has no such version in {self.root}")
        if version.state == "expired":
            raise VersionNotFoundError(
                f"version {version.version_no} of {table} has expired"
            )
        return version

    @property
    def _history(self) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/history")

    @property
    def _rejected(self) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/rejected")

    @property
    def _tables(self) -> TableSet:
        return TableSet(self.spark, f"{self.root}/tables")


def _build_history(entries: DataFrame, cutoff: Column) -> DataFrame:
    """Build the version history from entries. Expired versions stay expired, since their rows may be deleted."""
    sort_columns = ["source_table", "valid_from", "restore_no", "path"]
    ordered = number_rows(
        entries.select(*_ENTRY_COLUMNS, "state"), sort_columns, "position"
    )
    first_positions = ordered.groupBy("source_table").agg(
        F.min("position").alias("first")
    )
    with_valid_to = with_adjacent_row(
        ordered, "position", 1, ["source_table"], valid_to="valid_from"
    )
    state = (
        when(isnull("valid_to"), "current")
        .when((col("valid_to") <= cutoff) | (col("state") == "expired"), "expired")
        .otherwise("retained")
    )
    version_no = (col("position") - col("first") + 1).alias("version_no")
    joined = lookup_join(
        with_valid_to, first_positions, ["source_table"], spread_by=["position"]
    )
    return checkpoint(
        joined.select(*_ENTRY_COLUMNS, version_no, "valid_to", state.alias("state"))
    )


def _table_name() -> Column:
    """Derive the storage table name from the export key, so it is stable when versions are renumbered."""
    digest = left(sha2(concat_ws(" ", "modified_at", "path"), 256), lit(32))
    return concat_ws("/", source_table(col("path")), digest)


def _get_retained_tables(history: DataFrame) -> DataFrame:
    return (
        history.where("state <> 'expired'")
        .select(_table_name().alias("table"))
        .distinct()
    )


def _to_timestamp_ntz(timestamp: datetime | None) -> Column:
    """Convert a datetime to a timestamp_ntz literal, independent of the session time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")
