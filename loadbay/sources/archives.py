"""Reader for ZIP archives, which Spark does not support natively. Tasks stream them without extracting to disk.

An archive is readable if its entry names are unique and every entry decompresses with a valid
checksum. Its members are the non-directory entries. A corrupt archive produces no member rows.

An archive on disk is divided into splits using its central directory, so a large one can be read
in parallel. Every entry is decompressed once and validated as it is read. A task buffers the rows of
a small archive until all of it has been validated. Rows of a large archive are staged as they are read
and filtered out afterwards if any of its splits is corrupt. If an archive is downloaded again while its
splits are being read, the job fails unless the entries are unchanged.
"""

import hashlib
import io
import struct
import zipfile
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count_if,
    get,
    least,
    lit,
    min_by,
    posexplode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay import storage
from loadbay.errors import FileChangedError
from loadbay.functions.export_format import (
    NAMES_LINE,
    PREAMBLE_LINES,
    TYPES_LINE,
    header_columns,
)
from loadbay.plans.evaluation import estimate_task_count, use_all_cores
from loadbay.plans.joins import lookup_join
from loadbay.plans.ordering import number_rows
from loadbay.plans.staging import Staged, checkpoint, materialize, stage
from loadbay.sources import text_streams
from loadbay.sources.listing import list_files

CHUNK_BYTES = text_streams.BLOCK_BYTES

# Target uncompressed size of a split. Entries are not splittable, so a larger one gets its own split.
SPLIT_BYTES = 8 << 20

# Fixed cost per entry, so that archives with many small entries are also split.
_ENTRY_OVERHEAD_BYTES = 2048
_SPLITS_PER_TASK = 16

# Exceptions that zipfile and its decompressors raise for corrupt or unsupported content.
_CORRUPTION_ERRORS = (
    *text_streams.DECOMPRESSION_ERRORS,
    zipfile.BadZipFile,
    struct.error,
    OverflowError,
    RuntimeError,
    ValueError,
)

_ARCHIVE_STATUS_SCHEMA = "archive_id bigint, packed_bytes bigint, damage string, is_late boolean, member_name string"
_SPLIT_SCHEMA = "archive_id bigint, directory string, path string, fingerprint string, first bigint, last bigint, bytes double"


@dataclass(frozen=True)
class Member:
    """A file in an archive. ``blocks`` streams its content once; ``siblings`` lists all of the archive's member names."""

    archive_id: int
    name: str
    size_bytes: int
    blocks: Iterator[bytes]
    siblings: list[str]


MemberReader = Callable[[Member], Iterator[dict]]


def archives_from_directory(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``.zip`` files under ``directory``. They are read in place, so there is no size limit.

    Archive IDs are assigned in path order.
    """
    zip_files_df = list_files(spark, directory).where(
        col("path").rlike(r"\.(?i:zip)\z")
    )
    return number_rows(zip_files_df, ["path"], "archive_id").select(
        "archive_id", "path", lit(storage.qualify(spark, directory)).alias("directory")
    )


def map_members(
    archives: DataFrame, read_member: MemberReader | None = None, columns: str = ""
) -> DataFrame:
    """Apply ``read_member`` to every member and checkpoint its output for the readable archives.

    ``archives`` has archive_id and either binary ``content`` or a ``directory`` and ``path``.
    Each archive produces one status row with a null member_name, its ``packed_bytes`` and, if it
    is unreadable, the error in ``damage``. ``read_member`` adds rows with the given ``columns``.
    It also runs on members that precede a corrupt one, so it should only write to a staging area.
    """
    return _stage_readable_archives(
        _scan(archives, read_member, columns), checkpoint
    ).rows


def stage_chunks(
    archives: DataFrame, with_text: bool = True, **metrics: Column
) -> Staged:
    """Materialize the members as line-aligned chunks, each with its member's size and export header.

    ``text`` holds ``lines`` LF-separated lines starting at ``first_line_no``. Every member has a
    chunk at line 1, whose text is null if the member is empty or ``with_text`` is false.
    Archive status rows are the same as in :func:`map_members`.
    """
    chunks = _scan(
        archives,
        partial(_read_member_chunks, with_text=with_text),
        "size_bytes bigint, preamble array<string>, first_line_no bigint, lines bigint, text string",
    )
    preamble = col("preamble")
    header_cols = header_columns(
        array_size(preamble),
        get(preamble, NAMES_LINE - 1),
        get(preamble, TYPES_LINE - 1),
    )
    return _stage_readable_archives(
        chunks.withColumns(header_cols).drop("preamble"), materialize, **metrics
    )


def explode_chunk_lines(chunks: DataFrame, *kept: str) -> DataFrame:
    """Explode chunks into one row per line, with the ``kept`` columns, ``line_no`` and ``line``."""
    lines = posexplode(F.split("text", "\n")).alias("place", "line")
    line_no = (col("first_line_no") + col("place")).alias("line_no")
    return chunks.select(*kept, "first_line_no", lines).select(*kept, line_no, "line")


def unreadable(rows: DataFrame) -> DataFrame:
    """Return ``archive_id`` and ``damage`` for each unreadable archive in the output of :func:`map_members`."""
    return rows.where(col("damage").isNotNull()).select("archive_id", "damage")


class _CorruptArchiveError(Exception):
    """Raised for corrupt archive content, as opposed to a file system or member reader failure."""


@dataclass
class _Archive:
    archive_id: int
    file: io.IOBase

    @cached_property
    def opened(self) -> zipfile.ZipFile:
        with self._watching():
            zip_file = zipfile.ZipFile(self.file)
            if len(set(map(_raw_filename, zip_file.infolist()))) < len(
                zip_file.infolist()
            ):
                raise zipfile.BadZipFile("two entries have the same name")
        return zip_file

    @cached_property
    def member_names(self) -> list[str]:
        return [
            name
            for name in map(_raw_filename, self.opened.infolist())
            if not name.endswith("/")
        ]

    @cached_property
    def fingerprint(self) -> str | None:
        """A digest of all entry names, sizes and checksums, or None if the archive cannot be opened."""
        try:
            entries = [
                (_raw_filename(entry), entry.file_size, entry.CRC)
                for entry in self.opened.infolist()
            ]
        except _CorruptArchiveError:
            return None
        return hashlib.sha256(ascii(entries).encode()).hexdigest()

    def splits(self) -> list[dict]:
        """Return entry ranges ``[first, last)``. An archive that cannot be opened gets one, so its error is reported."""
        try:
            sizes = list(map(_estimate_entry_bytes, self.opened.infolist()))
        except _CorruptArchiveError:
            sizes = []
        boundaries, split_bytes = [0], 0
        for index, size in enumerate(sizes):
            if split_bytes and split_bytes + size > SPLIT_BYTES:
                boundaries.append(index)
                split_bytes = 0
            split_bytes += size
        return [
            {"first": start, "last": end, "bytes": float(sum(sizes[start:end]))}
            for start, end in pairwise([*boundaries, len(sizes)])
        ]

    def rows(
        self, read_member: MemberReader | None, first: int = 0, last: int | None = None
    ) -> Iterator[dict]:
        """Yield the rows of one split. An error row sets ``is_late`` if the archive may already have emitted rows."""
        status_row = {
            "archive_id": self.archive_id,
            "packed_bytes": self.file.seek(0, io.SEEK_END),
        }
        is_late = False
        try:
            entries = self.opened.infolist()[first:last]
            is_late = (
                len(entries) < len(self.opened.infolist())
                or sum(map(_estimate_entry_bytes, entries)) > SPLIT_BYTES
            )
            member_rows = chain.from_iterable(
                self._entry_rows(entry, read_member) for entry in entries
            )
            yield from member_rows if is_late else list(member_rows)
        except _CorruptArchiveError as error:
            yield {**status_row, "damage": str(error), "is_late": is_late}
            return
        if first == 0:
            yield status_row

    def _entry_rows(
        self, entry: zipfile.ZipInfo, read_member: MemberReader | None
    ) -> Iterator[dict]:
        name = _raw_filename(entry)
        blocks = self._blocks(entry)
        if read_member and not name.endswith("/"):
            for row in read_member(
                Member(
                    self.archive_id, name, entry.file_size, blocks, self.member_names
                )
            ):
                yield {"archive_id": self.archive_id, "member_name": name, **row}
        # Drain the entry, since zipfile only verifies the checksum at EOF.
        deque(blocks, maxlen=0)

    def _blocks(self, entry: zipfile.ZipInfo) -> Iterator[bytes]:
        with self._watching(), self.opened.open(entry) as stream:
            yield from text_streams.iter_blocks(stream)

    @contextmanager
    def _watching(self) -> Iterator[None]:
        try:
            yield
        except _CORRUPTION_ERRORS as error:
            # File system errors must fail the task rather than be reported as archive corruption.
            if isinstance(self.file, _Watched) and self.file.failure:
                raise self.file.failure from None
            raise _CorruptArchiveError(f"{type(error).__name__}: {error}") from error


class _Watched(io.RawIOBase):
    """A file wrapper that records read errors, which zipfile would otherwise report as corrupt content."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._at = 0
        self.failure = None

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := offset + (0, self._at, self._size)[whence]) < 0:
            raise OSError("an offset lies before the start of the file")
        self._at = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._size - self._at, 0)
        try:
            data = (
                self._file.read_at(
                    remaining if size < 0 else min(size, remaining), self._at
                )
                if remaining
                else b""
            )
        except OSError as error:
            self.failure = error
            raise
        self._at += len(data)
        return data


def _scan(
    archives: DataFrame, read_member: MemberReader | None, columns: str
) -> DataFrame:
    schema = StructType.fromDDL(
        f"{_ARCHIVE_STATUS_SCHEMA}, {columns}" if columns else _ARCHIVE_STATUS_SCHEMA
    )
    if "content" in archives.columns:
        splits_df, folders = use_all_cores(archives.select("archive_id", "content")), {}
    else:
        splits_df, folders = _planned(archives)

    def read_split(archive: _Archive, split: dict) -> Iterator[dict]:
        if folders and archive.fingerprint != split["fingerprint"]:
            raise FileChangedError(
                f"{split['path']} in {split['directory']} has changed since it was listed"
            )
        return archive.rows(read_member, split.get("first", 0), split.get("last"))

    return _map_splits(splits_df, folders, read_split, schema)


def _planned(archives: DataFrame) -> tuple[DataFrame, dict[str, storage.Folder]]:
    """Plan splits for archives on disk and distribute them across tasks. Only central directories are read."""
    spark = archives.sparkSession
    listing = stage(
        archives.select("archive_id", "directory", "path"),
        directories=collect_set("directory"),
    )
    folders = {
        directory: storage.Folder.of(spark, directory)
        for directory in listing.metrics["directories"]
    }

    def plan_splits(archive: _Archive, location: dict) -> Iterator[dict]:
        return (
            location | split | {"fingerprint": archive.fingerprint}
            for split in archive.splits()
        )

    repartitioned_df = listing.rows.repartition(
        estimate_task_count(spark, listing.count)
    )
    capped_bytes = F.sum(least("bytes", lit(SPLIT_BYTES * _SPLITS_PER_TASK)))
    splits = stage(
        _map_splits(
            repartitioned_df, folders, plan_splits, StructType.fromDDL(_SPLIT_SCHEMA)
        ),
        bytes=capped_bytes,
    )
    num_partitions = max(
        estimate_task_count(spark, splits.count),
        int(splits.metrics["bytes"] or 0) // (SPLIT_BYTES * _SPLITS_PER_TASK),
    )
    return (
        splits.rows.repartition(num_partitions).sortWithinPartitions(
            "archive_id", "first"
        ),
        folders,
    )


def _map_splits(
    splits_df: DataFrame,
    folders: Mapping[str, storage.Folder],
    process_split: Callable[[_Archive, dict], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``process_split`` to each split, emitting size-bounded batches. Consecutive splits reuse their open archive."""
    arrow_schema = to_arrow_schema(schema)

    def process_rows(rows: Iterator[dict]) -> Iterator[dict]:
        if not folders:
            for row in rows:
                yield from process_split(
                    _Archive(row["archive_id"], io.BytesIO(row["content"])), row
                )
            return
        for (archive_id, directory, path), archive_splits in groupby(
            rows, itemgetter("archive_id", "directory", "path")
        ):
            with folders[directory].open(path) as file:
                yield from chain.from_iterable(
                    map(
                        partial(process_split, _Archive(archive_id, _Watched(file))),
                        archive_splits,
                    )
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in process_rows(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffered_bytes += 100 + len(row.get("text") or "")
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return splits_df.mapInArrow(process_partition, schema)


def _stage_readable_archives(
    scanned_df: DataFrame, persist: Callable[[DataFrame], DataFrame], **metrics: Column
) -> Staged:
    """Stage the rows, then filter out those emitted by archives later found corrupt, keeping one error row each."""
    staged = stage(scanned_df, persist, late=count_if("is_late"), **metrics).select(
        *scanned_df.drop("is_late").columns
    )
    if not staged.metrics["late"]:
        return staged
    error_row = min_by(F.struct(*staged.rows.columns), "damage").alias("report")
    corrupt_archives = stage(
        staged.rows.dropna(subset="damage")
        .groupBy("archive_id")
        .agg(error_row)
        .select("report.*")
    )
    flagged_df = lookup_join(
        staged.rows,
        corrupt_archives.select("archive_id", withdrawn="damage"),
        ["archive_id"],
        "left",
    )
    result_df = (
        flagged_df.where("withdrawn IS NULL")
        .drop("withdrawn")
        .unionByName(corrupt_archives.rows)
    )
    recomputed_metrics = (
        result_df.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict()
        if metrics
        else {}
    )
    return replace(staged, rows=result_df, metrics=recomputed_metrics)


def _read_member_chunks(member: Member, with_text: bool) -> Iterator[dict]:
    chunks = text_streams.iter_line_chunks(member.blocks, CHUNK_BYTES, PREAMBLE_LINES)
    first_chunk = next(chunks, None)
    preamble = (
        first_chunk[1].split("\n", PREAMBLE_LINES)[:PREAMBLE_LINES]
        if first_chunk
        else []
    )
    metadata = {
        "size_bytes": member.size_bytes,
        "preamble": preamble,
        "first_line_no": 1,
    }
    if not (first_chunk and with_text):
        yield metadata
        return
    for line_no, text in chain([first_chunk], chunks):
        yield {
            **metadata,
            "first_line_no": line_no,
            "lines": text.count("\n") + 1,
            "text": text,
        }


def _estimate_entry_bytes(entry: zipfile.ZipInfo) -> int:
    return entry.file_size + _ENTRY_OVERHEAD_BYTES


def _raw_filename(entry: zipfile.ZipInfo) -> str:
    """Return the full entry name; ``ZipInfo.filename`` is truncated at the first NUL."""
    return entry.orig_filename if "\0" in entry.orig_filename else entry.filename
