"""Incrementally compacted state that a stream looks up in later micro-batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from loadbay import storage
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import Staged, stage


def stage_file_ids(files_df: DataFrame) -> Staged:
    """Stage one row per file_id, with the min and max ID that :meth:`BatchHistory.of_files` needs."""
    return stage(files_df, least=F.min("file_id"), greatest=F.max("file_id"))


@dataclass(frozen=True)
class BatchHistory:
    """A history of records by file_id. Every micro-batch must call :meth:`add`, even if it has no rows.

    Batch n compacts its rows and those of the previous 2**k - 1 batches into the directory ``through=n``,
    where 2**k is the largest power of two that divides n + 1. Reading n batches therefore takes at most
    log2(n) + 1 directories, and a row is written at most that many times. Data files are sorted by file_id,
    so lookups of recent IDs skip older rows. A replayed batch overwrites its own directory from the same inputs.

    If ``key`` is set, reads and compaction deduplicate on it, keeping the latest row.
    """

    spark: SparkSession
    path: str
    columns: str
    key: Sequence[str] = ()

    def add(self, df: DataFrame, batch_id: int) -> None:
        merged_df = df.withColumn("batch", lit(batch_id).cast("bigint"))
        if (first_batch_id := batch_id & (batch_id + 1)) < batch_id:
            merged_df = self._latest(
                merged_df.unionByName(self._scan(first_batch_id, batch_id))
            ).hint("rebalance", "file_id")
        merged_df.sortWithinPartitions("file_id").write.parquet(
            f"{self.path}/through={batch_id}", "overwrite"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all completed batches, or only those with an ID below ``before``."""
        if before is None:
            success_markers = storage.matches(
                self.spark, f"{storage.literal_path(self.path)}/through=*/_SUCCESS"
            )
            before = 1 + max(
                (
                    int(path.rpartition("=")[2].partition("/")[0])
                    for path in success_markers
                ),
                default=-1,
            )
        return self._latest(self._scan(0, before)).drop("batch")

    def of_files(
        self, staged_files: Staged, before: int, spread_by: Sequence[str]
    ) -> DataFrame:
        """Read the rows for ``staged_files`` (from :func:`stage_file_ids`) in batches with an ID below ``before``."""
        in_range = col("file_id").between(
            lit(staged_files.metrics["least"]), lit(staged_files.metrics["greatest"])
        )
        candidates_df = self._scan(0, before).where(in_range)
        matched_df = lookup_join(
            candidates_df,
            staged_files.select("file_id"),
            ["file_id"],
            spread_by=spread_by,
        )
        return self._latest(matched_df).drop("batch")

    def _latest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        return (
            df.groupBy(*self.key)
            .agg(max_by(struct("*"), "batch").alias("row"))
            .select("row.*")
        )

    def _scan(self, first_batch_id: int, before: int) -> DataFrame:
        schema = f"{self.columns}, batch bigint"
        paths = [
            storage.literal_path(f"{self.path}/through={batch_id}")
            for batch_id in _covering_batch_ids(first_batch_id, before)
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)


def _covering_batch_ids(first_batch_id: int, before: int) -> Iterator[int]:
    """Yield the last batch ID of each directory needed to cover the range ``[first_batch_id, before)``."""
    while before > first_batch_id:
        yield before - 1
        before &= before - 1
