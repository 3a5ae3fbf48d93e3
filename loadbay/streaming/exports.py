"""Streaming directory loader: cast lines to the target schema and append them as they arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadbay.operators import rows
from loadbay.plans.evaluation import run_concurrently
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import Staged, stage
from loadbay.sinks.batch_history import BatchHistory, stage_file_ids
from loadbay.sinks.batch_table import BatchTable
from loadbay.sources.exports import Exports, is_preamble
from loadbay.sources.tables import SCHEMAS
from loadbay.streaming.runner import start_stream

_INCOMPLETE = "problem <=> 'too_short'"


@dataclass(frozen=True)
class ExportStream:
    """Loads the lines of ``files`` into a table with the schema ``columns``, mapping fields by position.

    Body lines that arrive before their file's preamble is complete are buffered in a table and
    processed only in the micro-batch that completes it. Unlike per-file streaming state, this
    avoids skewing a large file's buffered lines into a single task.
    """

    spark: SparkSession
    root: str
    files: DataFrame
    columns: str

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_stream(lines, self.root, self._load, every=every)

    def read(self) -> DataFrame:
        """Return the loaded rows with their file_id and line_no."""
        return self._loaded.read()

    def rejected(self) -> DataFrame:
        return self._rejected.read()

    def waiting(self) -> DataFrame:
        """Return the buffered lines of files whose preamble is still incomplete."""
        headers = Exports(self.files, self._lines("preambles").read()).headers()
        incomplete_file_ids = headers.where(_INCOMPLETE).select("file_id")
        return lookup_join(
            self._lines("held").read(),
            incomplete_file_ids,
            ["file_id"],
            spread_by=["line_no"],
        )

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        headers = self._mentioned_headers(lines, batch_id)
        line_buffer = self._lines("held")
        if batch_id and headers.metrics["completed"]:
            ready_file_ids = stage_file_ids(
                headers.rows.where("completed").select("file_id")
            )
            lines = lines.unionByName(
                line_buffer.of_files(ready_file_ids, batch_id, ["line_no"])
            )
        body_lines = Exports(self.files, lines).body(
            headers.select(*rows.FILE_CONTEXT_COLUMNS)
        )
        validated_rows = rows.cast_by_position(
            body_lines, StructType.fromDDL(self.columns)
        )
        accepted_rows, invalid_rows = rows.split_accepted_rejected(
            validated_rows, ["file_id", "line_no", "row.*"], ["file_id", "problem"]
        )
        rejected_rows = invalid_rows.where(~expr(_INCOMPLETE)).drop("problem")
        run_concurrently(
            self.spark,
            lambda: self._loaded.write(accepted_rows, batch_id),
            lambda: self._rejected.write(
                rows.with_paths(rejected_rows, headers), batch_id
            ),
            lambda: line_buffer.add(
                invalid_rows.where(_INCOMPLETE).select("file_id", "line_no", "line"),
                batch_id,
            ),
        )

    def _mentioned_headers(self, lines: DataFrame, batch_id: int) -> Staged:
        """Return the current headers of the batch's files; ``completed`` flags those this batch completed."""
        preambles = self._lines("preambles")
        batch_file_ids, _ = run_concurrently(
            self.spark,
            lambda: stage_file_ids(
                lines.groupBy("file_id").agg(
                    bool_or(is_preamble()).alias("got_preamble")
                )
            ),
            lambda: preambles.add(lines.where(is_preamble()), batch_id),
        )
        batch_files = lookup_join(self.files, batch_file_ids, ["file_id"])
        preamble_lines = preambles.of_files(batch_file_ids, batch_id + 1, ["line_no"])
        is_newly_completed = (col("got_preamble") & ~expr(_INCOMPLETE)).alias(
            "completed"
        )
        headers = (
            Exports(batch_files, preamble_lines)
            .headers()
            .select(*rows.FILE_CONTEXT_COLUMNS, "path", is_newly_completed)
        )
        return stage(headers, completed=count_if("completed"))

    def _lines(self, name: str) -> BatchHistory:
        return BatchHistory(self.spark, f"{self.root}/{name}", SCHEMAS["export_lines"])

    @property
    def _loaded(self) -> BatchTable:
        schema = f"file_id bigint, line_no bigint, {self.columns}"
        return BatchTable(self.spark, f"{self.root}/table", schema)

    @property
    def _rejected(self) -> BatchTable:
        schema = f"file_id bigint, path string, {rows.REJECTED_SCHEMA}"
        return BatchTable(self.spark, f"{self.root}/rejected", schema)
