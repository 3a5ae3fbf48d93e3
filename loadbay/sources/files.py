"""Read the lines of text files in parallel by byte range.

Spark's built-in text reader skips or decompresses files based on their names. This module reads every
listed file as is, regardless of name or size.

A file's header and byte ranges are read at different times. Each read therefore ends by checking the
file's size and modification time against the listing, and fails the job rather than mix two file versions.
"""

import re
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay import storage
from loadbay.errors import FileChangedError
from loadbay.plans.evaluation import estimate_task_count
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import Staged, checkpoint, stage

RANGE_BYTES = 8 << 20

# Success markers and checksum files that Hadoop writes alongside data files.
MARKER_FILE_PATTERN = r"_SUCCESS|\.[^/]*\.crc"

_TASK_BYTES = 128 << 20
_PROBE_BYTES = 16 << 10
_LINE_END_PATTERN = rb"\r\n?|\n"
_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
    }
)


def is_marker(path: Column) -> Column:
    return path.rlike(rf"(?:\A|/)(?:{MARKER_FILE_PATTERN})\z")


def file_id(path: Column) -> Column:
    """Hash a relative path into an id that is stable across runs."""
    return xxhash64(path)


def read_lines(
    directory: str,
    listing: DataFrame,
    keep_bom: bool = False,
    per_file: DataFrame | None = None,
) -> DataFrame:
    """Read the files in ``listing`` (``path``, ``size_bytes``) as rows of file_id, line_no and line.

    Large files are split across tasks. To assign line numbers, a first pass counts the lines in every
    range but the last; no text is copied or shuffled. ``per_file`` adds string columns keyed by file_id.
    It is joined to the ranges before they are read, so the join doesn't shuffle the lines either.
    """
    ranges, tasks = _plan_byte_ranges(listing)
    numbered_ranges = _with_first_line_numbers(directory, ranges, tasks)
    passthrough_columns = []
    if per_file is not None:
        passthrough_columns = per_file.drop("file_id").columns
        ranges_with_ids = numbered_ranges.withColumn("file_id", file_id(col("path")))
        numbered_ranges = lookup_join(
            ranges_with_ids, per_file, ["file_id"], spread_by=["start"]
        )
    chunks = _read_ranges(
        directory,
        numbered_ranges.repartition(tasks, "path", "start"),
        keep_bom,
        kept=passthrough_columns,
    )
    return chunks_to_lines(chunks, *passthrough_columns)


def read_first_lines(directory: str, listing: DataFrame, count: int) -> DataFrame:
    """Like :func:`read_lines`, but read only the first ``count`` lines of each file."""
    bounds = lit(0).alias("start"), col("size_bytes").alias("end")
    whole_file_ranges = listing.select(
        "path", *bounds, _initial_line_no(), _listing_metadata(listing)
    )
    return chunks_to_lines(
        _read_ranges(
            directory,
            whole_file_ranges.repartition(
                estimate_task_count(listing.sparkSession), "path"
            ),
            lines=count,
        )
    )


def read_chunks(directory: str, listing: DataFrame) -> DataFrame:
    """Read the listed files as chunks: ``path``, byte offset ``start`` and ``text`` (complete lines joined by LF)."""
    ranges, tasks = _plan_byte_ranges(listing)
    repartitioned = ranges.rows.select("*", _initial_line_no()).repartition(
        tasks, "path", "start"
    )
    return _read_ranges(directory, repartitioned).drop("first_line_no")


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a single file in parallel. ``line_no`` increases from 1 but is not consecutive.

    A range cannot start more lines than it has bytes, so numbering from its offset preserves line order.
    """
    folder, _, name = storage.qualify(spark, path).rpartition("/")
    if (size := storage.file_size(spark, path)) is None:
        raise FileNotFoundError(f"there is no file {path}")
    tasks = max(
        size // _TASK_BYTES,
        min(size // RANGE_BYTES + 1, spark.sparkContext.defaultParallelism),
    )
    start = col("id").alias("start")
    ranges = spark.range(0, size, RANGE_BYTES, tasks).select(
        lit(name).alias("path"),
        start,
        (start + RANGE_BYTES).alias("end"),
        (start + 1).alias("first_line_no"),
    )
    ranges = ranges.withColumn(
        "listed", struct(lit(size).cast("bigint").alias("size_bytes"))
    )
    return chunks_to_lines(_read_ranges(folder, ranges)).drop("file_id")


def with_file_ids(files: DataFrame) -> DataFrame:
    """Add :func:`file_id` to a listing, raising an error on a hash collision between paths."""
    files = checkpoint(files.withColumn("file_id", file_id(col("path"))))
    paths_by_id = files.groupBy("file_id").agg(
        F.min("path").alias("a"), F.max("path").alias("b")
    )
    if collision := paths_by_id.where("a <> b").first():
        raise ValueError(
            f"{collision.a} and {collision.b} get the same file id; rename one of them"
        )
    return files


def chunks_to_lines(chunks: DataFrame, *kept: str) -> DataFrame:
    """Explode chunks (``path``, ``first_line_no``, ``text``) into file_id, line_no, line and the ``kept`` columns."""
    lines = chunks.select(
        file_id(col("path")).alias("file_id"),
        "first_line_no",
        *kept,
        posexplode(split("text", "\n")).alias("place", "line"),
    )
    return lines.select(
        "file_id", (col("first_line_no") + col("place")).alias("line_no"), "line", *kept
    )


def _initial_line_no() -> Column:
    return lit(1).cast("bigint").alias("first_line_no")


def _listing_metadata(listing: DataFrame) -> Column:
    return struct(
        *(name for name in ("size_bytes", "modified_at") if name in listing.columns)
    ).alias("listed")


def _plan_byte_ranges(listing: DataFrame) -> tuple[Staged, int]:
    """Return the byte ranges (``path``, ``start``, ``end``, whether ``followed`` by another) and the task count."""
    size, start = col("size_bytes"), col("start")
    starts = sequence(lit(0).cast("bigint"), size - 1, lit(RANGE_BYTES).cast("bigint"))
    ranges = listing.where(size > 0).withColumn("start", explode(starts))
    end = least(start + RANGE_BYTES, size)
    staged = stage(
        ranges.select(
            "path",
            start,
            end.alias("end"),
            (end < size).alias("followed"),
            _listing_metadata(listing),
        ),
        bytes=F.sum(col("end") - start),
        followed=count_if("followed"),
    )
    return staged, max(
        estimate_task_count(listing.sparkSession, staged.count),
        (staged.metrics["bytes"] or 0) // _TASK_BYTES,
    )


def _with_first_line_numbers(directory: str, ranges: Staged, tasks: int) -> DataFrame:
    """Add ``first_line_no`` to each range. Each window partition holds only one small row per range of a file."""
    if not ranges.metrics["followed"]:
        return ranges.rows.select("*", _initial_line_no())
    non_final_ranges = (
        ranges.rows.where("followed")
        .select("*", _initial_line_no())
        .repartition(tasks, "path", "start")
    )
    line_count = octet_length("text") - octet_length(replace("text", lit("\n"))) + 1
    counts = _read_ranges(directory, non_final_ranges).select(
        "path", "start", line_count.alias("lines")
    )
    ranges_with_counts = ranges.rows.join(counts, ["path", "start"], "left").fillna(
        0, ["lines"]
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("path").orderBy("start")
    ) - col("lines")
    return checkpoint(
        ranges_with_counts.withColumn("first_line_no", preceding_lines + 1)
    )


def _read_ranges(
    directory: str,
    ranges: DataFrame,
    keep_bom: bool = False,
    lines: int | None = None,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Read the ``text`` of the lines starting in each range, or only the first ``lines``. Omit ranges with none."""
    folder = storage.Folder.of(ranges.sparkSession, directory)
    output_schema = pa.schema(
        [*_CHUNK_SCHEMA, *(pa.field(name, pa.string()) for name in kept)]
    )

    def read_range_text(path: str, start: int, end: int) -> str | None:
        with folder.open(path) as file:
            start = _find_line_start(file, start)
            if lines is not None:
                end = start
                for _ in range(lines):
                    end = _find_line_start(file, end + 1)
            data = (
                file.read_at(_find_line_start(file, end) - start, start)
                if start < end
                else b""
            )
        text = data.decode(
            "utf-8-sig" if start == 0 and not keep_bom else "utf-8", "replace"
        )
        return (
            text.replace("\r\n", "\n").replace("\r", "\n").removesuffix("\n")
            if data
            else None
        )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_size = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            if (
                text := read_range_text(row["path"], row["start"], row["end"])
            ) is not None:
                buffer.append({**row, "text": text})
                buffered_size += len(text) + len(row["path"])
            _require_unchanged(folder, row["path"], **row["listed"])
            if buffered_size >= RANGE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, output_schema)
                buffer, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, output_schema)

    input_ranges = ranges.select(
        "path", "start", "end", "first_line_no", "listed", *kept
    )
    return input_ranges.mapInArrow(read_batches, from_arrow_schema(output_schema))


def _require_unchanged(
    folder: storage.Folder,
    path: str,
    size_bytes: int,
    modified_at: datetime | None = None,
) -> None:
    (current,) = folder.describe([path])
    # Object stores report more precise timestamps in listings than in single-object metadata.
    precision = (
        timedelta(microseconds=1)
        if folder.filesystem.type_name == "local"
        else timedelta(seconds=1)
    )
    mtime_changed = (
        modified_at
        and current.mtime
        and abs(current.mtime - modified_at.replace(tzinfo=UTC)) >= precision
    )
    if current.size != size_bytes or mtime_changed:
        raise FileChangedError(
            f"{path} in {folder.uri} has changed since it was listed"
        )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for probe_offset in range(offset - 1, file.size(), _PROBE_BYTES):
        # Read one extra byte to tell whether a trailing CR is part of a CRLF.
        line_end = re.search(
            _LINE_END_PATTERN, file.read_at(_PROBE_BYTES + 1, probe_offset)
        )
        if line_end and line_end.start() < _PROBE_BYTES:
            return probe_offset + line_end.end()
    return file.size()
