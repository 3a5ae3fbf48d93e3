"""Streaming archive loader: load each archive into its own table, using its first header as the schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.export_format import UNDERSCORE_BACKSLASH
from loadbay.jobs.archives import MEMBER_KEY, get_member_body_lines, unzip
from loadbay.operators import rows
from loadbay.operators.headers import first_header
from loadbay.plans.evaluation import run_concurrently
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import stage
from loadbay.sinks.batch_table import BatchTable
from loadbay.sinks.table_set import TableSet
from loadbay.streaming.runner import start_stream


@dataclass(frozen=True)
class ArchiveStream:
    """Loads each archive into the table ``archive_<archive_id>`` in ``tables``."""

    spark: SparkSession
    root: str

    @property
    def tables(self) -> TableSet:
        return TableSet(self.spark, f"{self.root}/tables")

    def start(self, archives: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_stream(archives, self.root, self._load, every=every)

    def read(self) -> DataFrame:
        """Return each archive's load state, with row counts if loaded or the read error if unreadable."""
        return self._states.read()

    def rejected(self) -> DataFrame:
        return self._rejected.read()

    def _load(self, archives: DataFrame, batch_id: int) -> None:
        chunks = unzip(archives).rows
        targets = stage(
            chunks.groupBy("archive_id")
            .agg(
                F.max("damage").alias("damage"),
                F.sum("lines").alias("table_lines"),
                first_header("member_name").alias("first"),
            )
            .select(
                "archive_id",
                "damage",
                "table_lines",
                concat(lit("archive_"), "archive_id").alias("table"),
                col("first.member_name").alias("schema_member"),
                col("first.names").alias("target_names"),
                col("first.spark_types").alias("target_types"),
            )
        )
        target_columns = ("table", "table_lines", "target_names", "target_types")
        chunks_with_target = lookup_join(
            chunks,
            targets.select("archive_id", *target_columns),
            ["archive_id"],
            spread_by=["member_name", "first_line_no"],
        )
        lines = get_member_body_lines(chunks_with_target, *target_columns)
        validated_rows = rows.validate_against_row_target(lines, UNDERSCORE_BACKSLASH)
        table_specs = targets.rows.where(isnotnull("schema_member")).select(
            "table",
            "table_lines",
            lit("parquet").alias("format"),
            col("target_names").alias("names"),
            col("target_types").alias("spark_types"),
            col("schema_member").alias("origin"),
        )
        accepted_rows = rows.filter_accepted(validated_rows).select(
            rows.table_set_columns("member_name")
        )
        written_tables, _ = run_concurrently(
            self.spark,
            lambda: self.tables.write_rows(table_specs, accepted_rows),
            lambda: self._rejected.write(
                rows.rejected(validated_rows, *MEMBER_KEY), batch_id
            ),
        )
        self._states.write(
            self._outcomes(targets.rows, written_tables, batch_id), batch_id
        )

    def _outcomes(
        self, targets: DataFrame, written_tables: DataFrame, batch_id: int
    ) -> DataFrame:
        is_loaded = isnotnull("schema_member")
        state = (
            when(is_loaded, "loaded")
            .when(isnull("damage"), "no_schema")
            .otherwise("unreadable")
        )
        rejected_counts = (
            self._rejected.read_batch(batch_id).groupBy("archive_id").count()
        )
        return (
            targets.join(written_tables.select("table", "row_count"), "table", "left")
            .join(rejected_counts, "archive_id", "left")
            .select(
                "archive_id",
                state.alias("state"),
                "schema_member",
                col("row_count").alias("rows_loaded"),
                when(is_loaded, coalesce("count", lit(0))).alias("rows_rejected"),
                "damage",
            )
        )

    @property
    def _states(self) -> BatchTable:
        schema = (
            "archive_id bigint, state string, schema_member string, rows_loaded bigint, "
            "rows_rejected bigint, damage string"
        )
        return BatchTable(self.spark, f"{self.root}/states", schema)

    @property
    def _rejected(self) -> BatchTable:
        schema = f"archive_id bigint, member_name string, {rows.REJECTED_SCHEMA}"
        return BatchTable(self.spark, f"{self.root}/rejected", schema)
