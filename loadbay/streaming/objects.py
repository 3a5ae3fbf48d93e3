"""Streaming converter: convert each incoming object to a Parquet table exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.object_keys import output_name
from loadbay.jobs.convert_bucket import ParsedObjects
from loadbay.plans.evaluation import use_all_cores
from loadbay.sinks.batch_table import BatchTable
from loadbay.sinks.table_set import TableSet
from loadbay.sources.bucket import with_size
from loadbay.streaming.runner import start_stream


@dataclass(frozen=True)
class ObjectStream:
    """Converts each object into a table in ``tables``, named after its object key."""

    spark: SparkSession
    root: str

    @property
    def tables(self) -> TableSet:
        return TableSet(self.spark, f"{self.root}/tables")

    def start(self, objects: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_stream(with_size(objects), self.root, self._convert, every=every)

    def read(self) -> DataFrame:
        """Return each object's conversion status, with output row and column counts if it was converted."""
        return self._verdicts.read()

    def _convert(self, objects: DataFrame, batch_id: int) -> None:
        parsed = ParsedObjects.from_rows(use_all_cores(objects))
        summary = parsed.summary.rows
        table_specs = summary.where("verdict = 'ok'").withColumns(
            {
                "table": col("object_key"),
                "format": lit("parquet"),
                "column_no": lit(None).cast("int"),
            }
        )
        written_tables = parsed.write(table_specs, self.tables).select(
            col("table").alias("object_key"),
            output_name(col("table")).alias("out_name"),
            array_size("names").alias("column_count"),
            "row_count",
        )
        statuses = summary.select("object_key", "verdict").replace(
            "ok", "converted", "verdict"
        )
        self._verdicts.write(
            statuses.join(written_tables, "object_key", "left"), batch_id
        )

    @property
    def _verdicts(self) -> BatchTable:
        schema = "object_key string, verdict string, out_name string, column_count int, row_count bigint"
        return BatchTable(self.spark, f"{self.root}/verdicts", schema)
