"""Read a CSV table split across part files, regardless of file names or compression.

Every file is either read or rejected with its path reported. Each file is first probed for its codec
and header (the first non-blank line). Uncompressed parts are then read by byte range. Each compressed
part is decompressed once, by a single task, into materialized chunks that later steps read in parallel.
"""

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    when,
)

from loadbay import storage
from loadbay.errors import InvalidFileError, InvalidPartFilesError
from loadbay.functions import plain_csv
from loadbay.plans.evaluation import estimate_task_count
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import Staged, materialize, stage
from loadbay.sources import files, text_streams

log = logging.getLogger(__name__)

_PROBE_BYTES = 16 << 10
_COMPRESSED_BYTES_PER_TASK = 32 << 20
_MAX_PATHS_IN_ERROR = 20
_IS_COMPRESSED = "verdict = 'ok' AND codec IS NOT NULL"

# Used to detect binary files: a valid header contains no control characters other than tabs.
_CONTROL_CHAR_PATTERN = r"[\x00-\x08\x0b-\x1f]"

_FILE_PROBE_SCHEMA = pa.schema(
    {
        "path": "string",
        "codec": "string",
        "header_line_no": "int64",
        "header": "string",
        "problem": "string",
    }
)
_CHUNK_SCHEMA = pa.schema(
    {"path": "string", "first_line_no": "int64", "text": "string", "problem": "string"}
)


def describe_parts(directory: str, listing: DataFrame) -> DataFrame:
    """Return each file's path, size_bytes, ``codec``, ``header_line_no``, header ``names`` and ``verdict``.

    The verdict is ``ok``, ``blank`` (no header), ``marker`` (a Hadoop success or checksum file),
    ``not_text`` or ``damaged``. Files are only read as far as their header.
    """
    folder = storage.Folder.of(listing.sparkSession, directory)

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = [
                {"path": path, **_probe_file(folder, path)}
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(probes, _FILE_PROBE_SCHEMA).append_column(
                "size_bytes", batch["size_bytes"]
            )

    schema = "path string, codec string, header_line_no bigint, header string, problem string, size_bytes bigint"
    probed = (
        listing.select("path", "size_bytes")
        .repartition(estimate_task_count(listing.sparkSession))
        .mapInArrow(probe_batches, schema)
    )
    names = plain_csv.make_unique_column_names(
        plain_csv.parse_header_names(col("header"))
    )
    verdict = coalesce("problem", when(isnull("header"), "blank").otherwise("ok"))
    return probed.select(
        "path",
        "size_bytes",
        "codec",
        "header_line_no",
        names.alias("names"),
        verdict.alias("verdict"),
    )


@dataclass(frozen=True)
class Parts:
    """A directory's file metadata from :func:`describe_parts`, plus the ``chunks`` of its compressed files."""

    directory: str
    described: Staged
    chunks: Staged | None = None

    @classmethod
    def of(cls, directory: str, listing: DataFrame) -> "Parts":
        """Probe the listed files and log how many marker and blank files are skipped for having no records."""
        is_compressed = expr(_IS_COMPRESSED)
        described = stage(
            files.with_file_ids(describe_parts(directory, listing)),
            passed_over=count_if(col("verdict").isin("marker", "blank")),
            packed=count_if(is_compressed),
            packed_bytes=F.sum(when(is_compressed, col("size_bytes"))),
        )
        if described.metrics["passed_over"]:
            log.info(
                "passed over %d marker and blank files in %s",
                described.metrics["passed_over"],
                directory,
            )
        return cls(directory, described)

    def inflate(self) -> "Parts":
        """Decompress the compressed parts into staged chunks. Corruption past the header is only detected here."""
        if not self.described.metrics["packed"]:
            return self
        return replace(
            self,
            chunks=_stage_decompressed_parts(
                self.directory, self.described.where(_IS_COMPRESSED)
            ),
        )

    def problems(self) -> DataFrame:
        """Return the ``path`` and ``problem`` of every file known to be binary or corrupt."""
        invalid_files = self.described.rows.where(
            "verdict IN ('not_text', 'damaged')"
        ).selectExpr("path", "verdict AS problem")
        return (
            invalid_files.union(self.chunks.rows.select("path", "problem").dropna())
            if self.chunks
            else invalid_files
        )

    def records(self, part_metadata: DataFrame | Staged) -> DataFrame:
        """Return the records joined to ``part_metadata`` (file_id, header_line_no). Call :meth:`inflate` first."""
        lines = files.read_lines(
            self.directory,
            self.described.rows.where("verdict = 'ok' AND codec IS NULL"),
        )
        if self.chunks:
            lines = lines.union(files.chunks_to_lines(self.chunks.rows))
        joined = lookup_join(lines, part_metadata, ["file_id"], spread_by=["line_no"])
        return joined.where(
            (col("line_no") > col("header_line_no")) & plain_csv.is_filled(col("line"))
        )


def read_table(directory: str, listing: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the header's column names and the records as ``line_no`` (within the part) and ``line``.

    Marker and blank files are skipped. Any other file raises an error if it is binary or corrupt,
    or if its header differs from the most common one.
    """
    parts = Parts.of(directory, listing)
    valid_parts = parts.described.rows.where("verdict = 'ok'")
    header_counts = valid_parts.groupBy("names").agg(
        count("*").alias("parts"), F.min("path").alias("path")
    )
    header = header_counts.orderBy(desc("parts"), "path").first()
    if (header.parts if header else 0) + parts.described.metrics[
        "passed_over"
    ] < parts.described.count:
        mismatched = valid_parts.where(
            col("names") != lit(header.names if header else None)
        )
        raise build_rejection_error(
            directory,
            parts.problems().union(mismatched.select("path", lit("different_headers"))),
        )
    if header is None:
        raise InvalidFileError(directory, "no_columns")
    parts = parts.inflate()
    if parts.chunks and parts.chunks.metrics["damaged"]:
        raise build_rejection_error(directory, parts.problems())
    return header.names, parts.records(
        parts.described.select("file_id", "header_line_no")
    ).select("line_no", "line")


def build_rejection_error(directory: str, problems: DataFrame) -> InvalidPartFilesError:
    return InvalidPartFilesError(
        directory,
        dict(problems.orderBy("path").take(_MAX_PATHS_IN_ERROR)),
        problems.count(),
    )


def _probe_file(folder: storage.Folder, path: str) -> dict:
    if re.fullmatch(files.MARKER_FILE_PATTERN, path.rpartition("/")[2]):
        return {"problem": "marker"}
    with folder.open(path) as file:
        metadata = {"codec": text_streams.detect_codec(path, file)}
        try:
            blocks = text_streams.iter_decompressed_blocks(
                file, metadata["codec"], _PROBE_BYTES
            )
            for first_line_no, text in text_streams.iter_line_chunks(
                blocks, 1, encoding="utf-8-sig"
            ):
                for line_no, line in enumerate(text.split("\n"), first_line_no):
                    if re.search(_CONTROL_CHAR_PATTERN, line):
                        return metadata | {"problem": "not_text"}
                    if line.strip(" "):
                        return metadata | {"header_line_no": line_no, "header": line}
        except text_streams.DECOMPRESSION_ERRORS if metadata["codec"] else ():
            return metadata | {"problem": "damaged"}
    return metadata


def _stage_decompressed_parts(directory: str, parts: Staged) -> Staged:
    spark = parts.rows.sparkSession
    folder = storage.Folder.of(spark, directory)

    def iter_chunks(path: str, codec: str) -> Iterator[dict]:
        with folder.open(path) as file:
            try:
                blocks = text_streams.iter_decompressed_blocks(file, codec)
                for line_no, text in text_streams.iter_line_chunks(
                    blocks, encoding="utf-8-sig"
                ):
                    yield {"path": path, "first_line_no": line_no, "text": text}
            except text_streams.DECOMPRESSION_ERRORS as error:
                yield {"path": path, "problem": f"damaged: {error}"}

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            yield from (
                pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)
                for chunk in iter_chunks(**part)
            )

    target_tasks = max(
        spark.sparkContext.defaultParallelism,
        parts.metrics["packed_bytes"] // _COMPRESSED_BYTES_PER_TASK,
    )
    repartitioned = parts.rows.select("path", "codec").repartition(
        min(target_tasks, parts.metrics["packed"])
    )
    decompressed = repartitioned.mapInArrow(
        decompress_batches,
        "path string, first_line_no bigint, text string, problem string",
    )
    return stage(decompressed, materialize, damaged=count("problem"))
