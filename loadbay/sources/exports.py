"""Represent a download directory of export files as a file listing and numbered lines."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    when,
)

from loadbay.functions.export_format import (
    NAMES_LINE,
    PREAMBLE_LINES,
    TYPES_LINE,
    header_columns,
)
from loadbay.functions.values import DECLARED_TYPES
from loadbay.plans.evaluation import use_all_cores
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import Staged, stage
from loadbay.sources import files
from loadbay.sources.listing import list_files
from loadbay.sources.tables import read_table

log = logging.getLogger(__name__)

_RUN_DIR_PATTERN = r"\Arun_([0-9]{1,18})/"


def is_preamble() -> Column:
    return col("line_no") <= PREAMBLE_LINES


@dataclass(frozen=True)
class Exports:
    """Export ``files`` (file_id, run_id, path, modified_at) and their ``lines`` (file_id, line_no, line).

    Lines of unlisted files are ignored. ``declared_types`` maps the type names allowed in
    headers to Spark types. ``preambles`` optionally holds the first lines of each file, for
    sources where reading them separately is cheaper.
    """

    files: DataFrame
    lines: DataFrame
    declared_types: Mapping[str, str] = field(default_factory=DECLARED_TYPES.copy)
    preambles: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Exports":
        """Load exports from the landing tables."""
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("export_files", "export_lines")
            )
        )

    @classmethod
    def from_nightly_tables(cls, spark: SparkSession, data_dir: str) -> "Exports":
        """Load the nightly landing tables, which hold many exports per source table. All files get run_id 0."""
        listing, lines = (
            read_table(spark, data_dir, name)
            for name in ("nightly_files", "nightly_lines")
        )
        return cls(listing.withColumn("run_id", lit(0).cast("bigint")), lines)

    @classmethod
    def from_directory(cls, spark: SparkSession, directory: str) -> "Exports":
        """Load the files under ``directory``. Files in a ``run_<n>`` folder get run_id n; all others get 0.

        Only ``_SUCCESS`` and ``.<name>.crc`` files are skipped, and their count is logged.
        """
        is_marker = files.is_marker(col("path"))
        all_files = stage(list_files(spark, directory), markers=count_if(is_marker))
        if all_files.metrics["markers"]:
            log.info(
                "passed over %d marker and checksum files in %s",
                all_files.metrics["markers"],
                directory,
            )
        listing = files.with_file_ids(all_files.rows.where(~is_marker))
        run_id = (
            concat(lit("0"), regexp_extract("path", _RUN_DIR_PATTERN, 1))
            .cast("bigint")
            .alias("run_id")
        )
        return cls(
            listing.select("file_id", run_id, "path", "modified_at"),
            files.read_lines(directory, listing),
            preambles=files.read_first_lines(directory, listing, PREAMBLE_LINES),
        )

    @property
    def spark(self) -> SparkSession:
        return self.files.sparkSession

    def headers(self) -> DataFrame:
        """Return the listing with each file's names, types, spark_types, width and problem.

        Only preamble lines are read and shuffled.
        """

        def line_at(line_no: int) -> Column:
            return F.max(when(col("line_no") == line_no, col("line")))

        preambles = (
            (self.lines if self.preambles is None else self.preambles)
            .where(is_preamble())
            .groupBy("file_id")
            .agg(
                count("*").alias("preamble_lines"),
                line_at(NAMES_LINE).alias("names_line"),
                line_at(TYPES_LINE).alias("types_line"),
            )
        )
        preamble_columns = ("preamble_lines", "names_line", "types_line")
        header_exprs = header_columns(*map(col, preamble_columns), self.declared_types)
        return (
            self.files.join(preambles, "file_id", "left")
            .withColumns(header_exprs)
            .drop(*preamble_columns)
        )

    def headers_with_sizes(self) -> DataFrame:
        """Return :meth:`headers` with each file's ``body_lines`` count, computed without reading the line text."""
        line_counts = (
            self.lines.where(~is_preamble())
            .groupBy("file_id")
            .agg(count("*").alias("body_lines"))
        )
        return (
            self.headers()
            .join(line_counts, "file_id", "left")
            .fillna(0, ["body_lines"])
        )

    def body(self, per_file: DataFrame | Staged) -> DataFrame:
        """Return the non-preamble lines of the files in ``per_file``, each joined to its file's row."""
        lines = use_all_cores(self.lines.where(~is_preamble()))
        return lookup_join(lines, per_file, ["file_id"], spread_by=["line_no"])
