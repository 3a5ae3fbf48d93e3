"""Streaming aggregations over the export service's responses.

Duplicate or late responses can arrive after any delay, so deduplication uses no watermark and
keeps one ID per response in state. On a cluster, use the RocksDB state store provider.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.times import hour_start
from loadbay.operators.replies import has_success_status, task_id, task_verdict
from loadbay.sinks.batch_table import BatchTable
from loadbay.streaming.runner import start_stream


@dataclass(frozen=True)
class HourlyResponseCounts:
    """Counts responses, unsuccessful status codes and unanswered requests by hour and kind."""

    spark: SparkSession
    root: str

    def start(self, responses: DataFrame, every: str | None = None) -> StreamingQuery:
        status = col("status_code")
        counts = (
            responses.select(
                "response_id",
                hour_start(col("received_at")).alias("hour_start"),
                "kind",
                status,
            )
            .dropDuplicates(["response_id"])
            .groupBy("hour_start", "kind")
            .agg(
                count("*").alias("reply_count"),
                count_if(~has_success_status(status)).alias("bad_status_count"),
                count_if(status.isNull()).alias("no_answer_count"),
            )
        )
        return start_stream(counts, self.root, self._table.write, "update", every)

    def read(self) -> DataFrame:
        return self._table.latest(["hour_start", "kind"])

    @property
    def _table(self) -> BatchTable:
        schema = (
            "hour_start timestamp_ntz, kind string, reply_count bigint, "
            "bad_status_count bigint, no_answer_count bigint"
        )
        return BatchTable(self.spark, f"{self.root}/counts", schema)


@dataclass(frozen=True)
class LatestTaskStatuses:
    """Maintains one row per run with the status of its latest task response and its attempt count."""

    spark: SparkSession
    root: str

    def start(self, responses: DataFrame, every: str | None = None) -> StreamingQuery:
        # Parse response bodies first to keep them out of the shuffle and the state store.
        task_responses = (
            responses.where(col("kind") == "task")
            .withColumn("task_id", task_id(col("body")))
            .withColumn("verdict", task_verdict(col("task_id"), col("task_status")))
        )
        response_columns = ("received_at", "response_id", "verdict", "task_id")
        latest_statuses = (
            task_responses.select("run_id", *response_columns)
            .dropDuplicates(["response_id"])
            .groupBy("run_id")
            .agg(
                F.max(struct(*response_columns)).alias("latest"),
                count("*").alias("attempts"),
            )
            .select(
                "run_id",
                "latest.response_id",
                "latest.verdict",
                "latest.task_id",
                "attempts",
            )
        )
        return start_stream(
            latest_statuses, self.root, self._table.write, "update", every
        )

    def read(self) -> DataFrame:
        return self._table.latest(["run_id"])

    @property
    def _table(self) -> BatchTable:
        schema = "run_id bigint, response_id bigint, verdict string, task_id string, attempts bigint"
        return BatchTable(self.spark, f"{self.root}/verdicts", schema)
