"""A resumable directory load that can be interrupted at any point.

Storage is append-only, with one partition per attempt, and each row carries its file_id::

    <root>/rows/attempt=<id>/
    <root>/rejected/attempt=<id>/
    <root>/journal/

An attempt commits by appending its files to the journal. A file's rows are read from the latest
attempt that committed it, so output from interrupted or superseded attempts is never read.
"""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadbay import storage
from loadbay.errors import SchemaChangedError
from loadbay.functions.times import utc_now
from loadbay.jobs.load import check_by_position
from loadbay.operators import rows
from loadbay.operators.headers import header_to_schema, stage_headers
from loadbay.plans.evaluation import run_concurrently
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import Staged
from loadbay.sources.exports import Exports

log = logging.getLogger(__name__)

_JOURNAL_SCHEMA = (
    "file_id bigint, outcome string, logged_at timestamp_ntz, attempt bigint"
)


@dataclass(frozen=True)
class JournaledTable:
    spark: SparkSession
    root: str

    def journal(self) -> DataFrame:
        path = f"{self.root}/journal"
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], _JOURNAL_SCHEMA).limit(0)
        return self.spark.read.schema(_JOURNAL_SCHEMA).parquet(
            storage.literal_path(path)
        )

    def last_commits(self) -> DataFrame:
        """Return the latest ``attempt`` and ``committed_at`` for each committed file."""
        return (
            self.journal()
            .where("outcome = 'committed'")
            .groupBy("file_id")
            .agg(
                F.max("attempt").alias("attempt"),
                F.max("logged_at").alias("committed_at"),
            )
        )

    def row_schema(self) -> StructType | None:
        """Return the schema of the rows written so far, or None before the first commit."""
        if not storage.exists(self.spark, f"{self.root}/journal"):
            return None
        return self._all_attempts("rows").schema["row"].dataType

    def read(self) -> DataFrame:
        """Return the committed rows: file_id, line_no and the struct ``row``."""
        return self._committed("rows")

    def rejected(self) -> DataFrame:
        return self._committed("rejected")

    def write_attempt(self, attempt: int, validated: DataFrame, files: Staged) -> None:
        """Write the validated lines of ``files``. They are not visible until :meth:`record` commits the files."""
        accepted, rejected = rows.split_accepted_rejected(
            validated, ["file_id", "line_no", "row"], ["file_id"]
        )
        rejected_with_paths = rows.with_paths(rejected, files)
        run_concurrently(
            self.spark,
            lambda: accepted.write.parquet(f"{self.root}/rows/attempt={attempt}"),
            lambda: rejected_with_paths.write.parquet(
                f"{self.root}/rejected/attempt={attempt}"
            ),
        )

    def record(self, attempt: int, entries: DataFrame) -> None:
        """Append entries with file_id, outcome and logged_at to the journal."""
        with_attempt = entries.withColumn("attempt", lit(attempt).cast("bigint"))
        journal_rows = with_attempt.select("file_id", "outcome", "logged_at", "attempt")
        journal_rows.write.parquet(f"{self.root}/journal", "append")

    def _all_attempts(self, folder: str) -> DataFrame:
        stored = self.spark.read.parquet(storage.literal_path(f"{self.root}/{folder}"))
        return stored.withColumn("attempt", col("attempt").cast("bigint"))

    def _committed(self, folder: str) -> DataFrame:
        latest_attempts = self.last_commits().select("file_id", "attempt")
        stored = self._all_attempts(folder)
        return lookup_join(
            stored, latest_attempts, ["file_id", "attempt"], spread_by=["line_no"]
        ).drop("attempt")


def resume_load(exports: Exports, table: JournaledTable, commits: int = 1) -> DataFrame:
    """Load every listed file that has not been committed since it was last modified.

    The result equals an uninterrupted load using the widest valid header. The work is committed
    in ``commits`` batches, so another interruption loses at most one batch. Returns, for each
    file, whether it was kept or loaded, and its row count in the final table.
    """
    is_committed = coalesce(col("committed_at") >= col("modified_at"), lit(False))
    files = stage_headers(
        exports.headers()
        .join(table.last_commits(), "file_id", "left")
        .withColumn("is_done", is_committed)
        .withColumn(
            "share", when(~col("is_done"), pmod(xxhash64("file_id"), lit(commits)))
        ),
        shares=collect_set("share"),
    )
    schema = header_to_schema(files.metrics["widest"])
    if (
        stored_schema := table.row_schema()
    ) and stored_schema.simpleString() != schema.simpleString():
        raise SchemaChangedError(
            f"{table.root} holds {stored_schema.simpleString()}; load into a new table"
        )
    for batch_id in sorted(files.metrics["shares"]):
        _load_batch(exports, files.where(col("share") == batch_id), schema, table)
    counts = table.read().groupBy("file_id").agg(count("*").alias("row_count"))
    action = when(col("is_done"), "kept").otherwise("loaded").alias("action")
    return (
        files.rows.select("file_id", action)
        .join(counts, "file_id", "left")
        .fillna(0, ["row_count"])
    )


def _load_batch(
    exports: Exports, files: Staged, schema: StructType, table: JournaledTable
) -> None:
    attempt = time.time_ns() // 1000
    table.write_attempt(attempt, check_by_position(exports, files, schema), files)
    # Allow for clock skew: the commit time must not be earlier than the file's modification time.
    logged_at = greatest(utc_now(), "modified_at").alias("logged_at")
    table.record(
        attempt,
        files.rows.select("file_id", lit("committed").alias("outcome"), logged_at),
    )
    log.info("committed attempt %d of %s", attempt, table.root)
