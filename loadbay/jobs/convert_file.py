"""Convert a single CSV file of any size: validate it, infer its schema and write Parquet or CSV."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, get, lit
from pyspark.sql.types import StructType

from loadbay import storage
from loadbay.errors import InvalidFileError, ColumnNotFoundError
from loadbay.functions import object_keys, plain_csv
from loadbay.functions.values import parse_value, string_array
from loadbay.operators.csv_records import PREVIEW_RECORDS, infer_columns, with_fields
from loadbay.plans.evaluation import use_all_cores, write_counted
from loadbay.sinks.tables import Table
from loadbay.sources import csv_parts, drifting_parts, files, text_streams
from loadbay.sources.listing import list_files

log = logging.getLogger(__name__)

_CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


@dataclass(frozen=True)
class ConversionResult:
    """The output path, format, schema, row count and preview of a converted file."""

    output: str
    format: str
    schema: StructType
    row_count: int
    preview: list[Row]

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(self.schema).options(**_CSV_OPTIONS)
        return reader.load(storage.literal_path(self.output), self.format)


@dataclass(frozen=True)
class CsvFile:
    """A plain CSV file: its header ``names`` and its ``records`` (line_no, plus either line or raw fields)."""

    names: list[str]
    records: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame, path: str) -> "CsvFile":
        """Split the (line_no, line) rows of the file at ``path`` into a header and records."""
        line, line_no = col("line"), col("line_no")
        non_blank_df = lines.where(plain_csv.is_filled(line))
        candidates_df = non_blank_df.withColumn(
            "names",
            plain_csv.make_unique_column_names(plain_csv.parse_header_names(line)),
        )
        # Any non-blank line gives an upper bound on the header's line number, and usually is the header.
        header = candidates_df.first()
        if header is None:
            raise InvalidFileError(path, "no_columns")
        if header.line_no > 1:
            header = (
                candidates_df.where(line_no <= header.line_no).orderBy(line_no).first()
            )
        return cls(header.names, non_blank_df.where(line_no > header.line_no))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "CsvFile":
        """Read a single file, which may be compressed."""
        directory, _, name = storage.qualify(spark, path).rpartition("/")
        with storage.Folder.of(spark, directory).open(name) as file:
            codec = text_streams.detect_codec(name, file)
            size = file.size()
        if codec is None:
            return cls.from_lines(files.read_file_lines(spark, path), path)
        listing = spark.range(1).select(
            lit(name).alias("path"), lit(size).cast("bigint").alias("size_bytes")
        )
        return cls(*csv_parts.read_table(directory, listing))

    @classmethod
    def read_parts(
        cls, spark: SparkSession, directory: str, pattern: str = ""
    ) -> "CsvFile":
        """Read the part files under ``directory`` as one table, optionally filtering paths by the regex ``pattern``.

        All parts must have the same header; see :func:`loadbay.sources.csv_parts.read_table` for validation rules.
        """
        listing = list_files(spark, directory).where(col("path").rlike(pattern))
        return cls(*csv_parts.read_table(directory, listing))

    @classmethod
    def read_parts_by_name(
        cls,
        spark: SparkSession,
        directory: str,
        pattern: str = "",
        rejected_table: Table | None = None,
    ) -> "CsvFile":
        """Like :meth:`read_parts`, but support schema drift and partition directories such as ``day=2024-03-01``.

        See :func:`loadbay.sources.drifting_parts.read_by_name`. Files excluded by ``pattern`` are never opened.
        """
        listing = list_files(spark, directory).where(col("path").rlike(pattern))
        return cls(*drifting_parts.read_by_name(directory, listing, rejected_table))

    def position(self, column: str) -> int:
        """Return the index of the first column with this name, ignoring case."""
        lowercase_names = [name.lower() for name in self.names]
        if column.lower() not in lowercase_names:
            raise ColumnNotFoundError(f"{column!r} is not among {self.names}")
        return lowercase_names.index(column.lower())

    def infer_types(self, column: str | None = None) -> dict[str, str]:
        """Infer the Spark type of every column, or only of ``column``, with a full scan of the records."""
        column_index = self.position(column) if column else None
        records_df = use_all_cores(self.records).withColumn(
            "names", string_array(self.names)
        )
        inferred_types = dict(
            infer_columns(records_df, only=column_index)
            .select("col_no", "spark_type")
            .collect()
        )
        selected_indexes = (
            range(len(self.names)) if column_index is None else [column_index]
        )
        return {
            self.names[index]: inferred_types.get(index, "string")
            for index in selected_indexes
        }

    def typed(self, types: dict[str, str], inferred: bool = False) -> DataFrame:
        """Select and cast the columns in ``types``. Values that are invalid for their type become null.

        Set ``inferred`` to skip validation when the types were inferred from these records and so fit every value.
        """
        typed_columns = []
        for name, spark_type in types.items():
            text = plain_csv.field_value(get("fields", self.position(name)))
            value = (
                text.try_cast(spark_type) if inferred else parse_value(text, spark_type)
            )
            typed_columns.append(value.alias(name))
        return with_fields(self.records).select(*typed_columns)


def convert_object(
    spark: SparkSession,
    bucket: str,
    key: str,
    output_root: str,
    column: str | None = None,
    filetype: str | None = None,
) -> ConversionResult:
    """Convert the object ``key`` in a bucket or directory, validating its metadata before reading it.

    The object must exist, be at least 3 bytes and end in .csv or .txt. The output is
    ``out_<key up to its first dot>.<format>`` under ``output_root``; see :func:`convert_records`.
    """
    path = f"{bucket.rstrip('/')}/{key}"
    size = lit(storage.file_size(spark, path)).cast("bigint")
    exprs = (
        object_keys.validate_object(lit(key), size),
        object_keys.output_name(lit(key)),
        object_keys.output_format(lit(filetype).cast("string")),
    )
    status, out_name, out_format = spark.range(1).select(*exprs).first()
    if status != "ok":
        raise InvalidFileError(path, status)
    output = f"{output_root.rstrip('/')}/{out_name}.{out_format}"
    return convert_records(CsvFile.read(spark, path), output, out_format, column)


def convert_file(
    spark: SparkSession,
    path: str,
    output_root: str,
    column: str | None = None,
    filetype: str | None = None,
) -> ConversionResult:
    """Run :func:`convert_object` on the file at ``path``."""
    folder, _, name = storage.qualify(spark, path).rpartition("/")
    return convert_object(spark, folder, name, output_root, column, filetype)


def convert_records(
    csv_file: CsvFile,
    output: str,
    out_format: str,
    column: str | None = None,
    types: dict[str, str] | None = None,
) -> ConversionResult:
    """Write a file's records with inferred types, selecting only ``column`` if it is given.

    Existing Parquet output is overwritten; existing CSV output raises an error. The input is read
    twice, for schema inference and for the write, which also provides the row count. Passing
    ``types`` skips inference and selects those columns instead.
    """
    if out_format == "csv" and storage.exists(csv_file.records.sparkSession, output):
        raise FileExistsError(f"{output} exists, and CSV output is never overwritten")
    records_df = (
        csv_file.typed(types)
        if types
        else csv_file.typed(csv_file.infer_types(column), inferred=True)
    )
    preview = records_df.take(PREVIEW_RECORDS)
    log.info("first records: %s", preview)
    if out_format == "parquet":
        row_count = write_counted(
            records_df, lambda writer: writer.parquet(output, "overwrite")
        )
    else:
        # In single-column output, write nulls as "" so that they do not produce blank lines.
        options = {
            **_CSV_OPTIONS,
            "nullValue": '""' if len(records_df.columns) == 1 else "",
        }
        row_count = write_counted(
            records_df, lambda writer: writer.options(**options).csv(output)
        )
    log.info("wrote %d records to %s", row_count, output)
    return ConversionResult(output, out_format, records_df.schema, row_count, preview)
