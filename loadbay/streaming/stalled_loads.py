"""Alerts for file loads that started but neither committed nor failed within the time limit.

Journal entries arrive out of order, so an alert may need to be retracted or updated long
after it was raised. State is therefore kept in tables, where a heavily skewed file can be
distributed across tasks, and each micro-batch re-evaluates only the files it references.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.times import epoch_minutes, seconds_between
from loadbay.plans.evaluation import run_concurrently
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import checkpoint
from loadbay.sinks.batch_history import BatchHistory, stage_file_ids
from loadbay.streaming.runner import start_stream

END_OUTCOMES = ("committed", "failed")


@dataclass(frozen=True)
class StalledLoadMonitor:
    spark: SparkSession
    root: str
    limit_seconds: int = 600

    def start(self, journal: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_stream(journal, self.root, self._update, every=every)

    def read(self) -> DataFrame:
        """Return the open alerts: entry_id, file_id, started_at, and ended_at if the load ended late."""
        return self._alerts.read().where("is_open").drop("is_open")

    def _update(self, entries: DataFrame, batch_id: int) -> None:
        new_end_events = entries.where(col("outcome").isin(*END_OUTCOMES)).select(
            "file_id", "logged_at"
        )
        batch_file_ids, _ = run_concurrently(
            self.spark,
            lambda: stage_file_ids(entries.select("file_id").distinct()),
            lambda: self._ends.add(new_end_events.distinct(), batch_id),
        )
        end_events = self._ends.of_files(batch_file_ids, batch_id + 1, ["logged_at"])
        # A load that ended in time cannot become stalled, so only evaluate new start events and open alerts.
        new_start_events = entries.where(col("outcome") == "started").select(
            "entry_id",
            "file_id",
            col("logged_at").alias("started_at"),
            lit(False).alias("was_open"),
        )
        open_alerts = self._alerts.of_files(
            batch_file_ids, batch_id, ["entry_id"]
        ).where("is_open")
        start_events = checkpoint(
            new_start_events.union(
                open_alerts.select("entry_id", "file_id", "started_at", lit(True))
            )
            .groupBy("entry_id", "file_id", "started_at")
            .agg(bool_or("was_open").alias("was_open"))
        )
        duration_seconds = seconds_between(col("started_at"), col("ended_at"))
        alert_updates = (
            with_next_end_time(start_events, end_events)
            .withColumn(
                "is_open", isnull("ended_at") | (duration_seconds > self.limit_seconds)
            )
            .where("is_open OR was_open")
        )
        self._alerts.add(alert_updates.drop("was_open"), batch_id)

    @property
    def _ends(self) -> BatchHistory:
        return BatchHistory(
            self.spark, f"{self.root}/ends", "file_id bigint, logged_at timestamp_ntz"
        )

    @property
    def _alerts(self) -> BatchHistory:
        schema = (
            "entry_id bigint, file_id bigint, started_at timestamp_ntz, "
            "ended_at timestamp_ntz, is_open boolean"
        )
        return BatchHistory(self.spark, f"{self.root}/alerts", schema, ["entry_id"])


def with_next_end_time(start_events: DataFrame, end_events: DataFrame) -> DataFrame:
    """Add ``ended_at``, the time of the same file's first end event at or after ``started_at``.

    This forward as-of join searches within each minute first, then across a file's minutes. To limit
    skew, each window partition holds at most one minute's distinct timestamps or one row per minute.
    """
    event_time, end_time = col("at"), col("end")
    timeline = (
        start_events.select(
            "file_id", col("started_at").alias("at"), lit(False).alias("is_end")
        )
        .union(end_events.select("file_id", "logged_at", lit(True)))
        .groupBy("file_id", "at")
        .agg(
            when(bool_or("is_end"), event_time).alias("end"),
            bool_and("is_end").alias("only_end"),
        )
        .withColumn("minute", epoch_minutes(event_time))
    )
    within_minute_window = Window.partitionBy("file_id", "minute").orderBy(
        event_time.desc()
    )
    later_minutes_window = (
        Window.partitionBy("file_id")
        .orderBy(desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_end_after_minute = (
        timeline.groupBy("file_id", "minute")
        .agg(F.min(end_time).alias("end"))
        .select(
            "file_id",
            "minute",
            F.min(end_time).over(later_minutes_window).alias("later_end"),
        )
    )
    next_end_times = (
        timeline.withColumn("end", F.min(end_time).over(within_minute_window))
        .where(~col("only_end"))
        .join(next_end_after_minute, ["file_id", "minute"])
        .select(
            "file_id",
            event_time.alias("started_at"),
            coalesce(end_time, "later_end").alias("ended_at"),
        )
    )
    return lookup_join(
        start_events, next_end_times, ["file_id", "started_at"], spread_by=["entry_id"]
    )
