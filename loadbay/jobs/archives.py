"""Jobs that load, extract, scan and validate downloaded ZIP archives without modifying them."""

import logging
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from loadbay.functions.export_format import BACKSLASH, UNDERSCORE_BACKSLASH, clean_text
from loadbay.functions.object_keys import sanitize_path
from loadbay.operators import rows
from loadbay.operators.headers import first_header, is_valid_header, header_to_schema
from loadbay.plans.evaluation import run_concurrently
from loadbay.plans.staging import Staged
from loadbay.sinks.drafts import Drafts, drafts_for
from loadbay.sinks.tables import ParquetTable, Table
from loadbay.sinks.text_files import write_text_files
from loadbay.sources import archives as zips
from loadbay.sources.exports import is_preamble

log = logging.getLogger(__name__)

MEMBER_KEY = ("archive_id", "member_name")

_MAX_PATH_COMPONENT_BYTES = 255
_MAX_PATH_BYTES = 4095


@dataclass(frozen=True)
class ArchiveReport:
    members: int
    unreadable_archives: int
    rows_loaded: int
    rows_rejected: int
    elapsed_seconds: float


def load_archive_directory(
    spark: SparkSession,
    directory: str,
    target: Table,
    work_root: str,
    characters: str = BACKSLASH,
) -> ArchiveReport:
    """Run :func:`load_archives` on the ZIP files in a download directory.

    The table ``<work_root>/archives`` maps each archive_id to its path.
    """
    archives = zips.archives_from_directory(spark, directory)
    ParquetTable(spark, f"{work_root}/archives").replace(
        archives.select("archive_id", "path")
    )
    return load_archives(archives, target, work_root, characters)


def load_archives(
    archives: DataFrame, target: Table, work_root: str, characters: str = BACKSLASH
) -> ArchiveReport:
    """Overwrite ``target`` with the rows of all members, using the first valid header as the schema.

    Columns are matched by position, members with fewer columns are padded, and ``characters`` are
    replaced with underscores. Writes the ``rejected`` and ``unreadable`` tables under ``work_root``,
    and each member's text under ``<work_root>/cleaned``. If no header is valid, raises an error and
    leaves the existing table unchanged.
    """
    start_time = time.monotonic()
    spark = archives.sparkSession
    chunks = unzip(archives)
    unreadable_count = report_unreadable(
        chunks.rows, ParquetTable(spark, f"{work_root}/unreadable")
    )
    schema = header_to_schema(chunks.metrics["first"])
    validated_df = rows.cast_by_position(
        get_member_body_lines(chunks.rows),
        schema,
        UNDERSCORE_BACKSLASH,
        characters=characters,
    )
    cleaned_df = chunks.rows.where(isnotnull("member_name")).select(
        concat_ws(
            "/", "archive_id", sanitize_path(col("member_name"), flat=True)
        ).alias("name"),
        col("first_line_no").alias("block"),
        clean_text(col("text"), UNDERSCORE_BACKSLASH, characters).alias("text"),
    )
    quarantine = ParquetTable(spark, f"{work_root}/rejected")
    loaded_count, rejected_count, _ = run_concurrently(
        spark,
        lambda: target.replace(rows.filter_accepted(validated_df).select("row.*")),
        lambda: quarantine.replace(rows.rejected(validated_df, *MEMBER_KEY)),
        lambda: write_text_files(cleaned_df, f"{work_root}/cleaned"),
    )
    report = ArchiveReport(
        chunks.metrics["members"],
        unreadable_count,
        loaded_count,
        rejected_count,
        time.monotonic() - start_time,
    )
    log.info("%s", report)
    return report


def unzip(archives: DataFrame) -> Staged:
    """Decompress the archives once and stage chunks of lines for downstream steps to read in parallel.

    Collects two metrics: ``members`` (the member count) and ``first`` (the first valid header).
    """
    return zips.stage_chunks(
        archives,
        members=count_if(col("first_line_no") == 1),
        first=first_header(*MEMBER_KEY),
    )


def get_member_body_lines(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode chunks into body lines, each with its member's ``width`` and ``problem`` columns."""
    return zips.explode_chunk_lines(
        chunks, *MEMBER_KEY, "width", "problem", *extra_columns
    ).where(~is_preamble())


def report_unreadable(scanned_df: DataFrame, report_table: Table) -> int:
    """Write the ID and error of each unreadable archive to ``report_table`` and return the count."""
    count = report_table.replace(zips.unreadable(scanned_df))
    if count:
        log.warning("%d archives are unreadable; see %s", count, report_table)
    return count


def scan_lines(archives: DataFrame, unreadable_table: Table) -> DataFrame:
    """Return all lines of all members. Unreadable archives are reported and skipped."""
    chunks = unzip(archives).rows
    report_unreadable(chunks, unreadable_table)
    return zips.explode_chunk_lines(chunks, *MEMBER_KEY)


def summarize_archives(archives: DataFrame) -> DataFrame:
    """Return one row per archive with its integrity status, member counts and sizes in bytes."""
    is_readable = F.count("damage") == 0
    member_count = F.count("member_name")
    state = (
        when(~is_readable, "unreadable")
        .when(member_count == 0, "no_members")
        .otherwise("ok")
    )
    return (
        zips.stage_chunks(archives, with_text=False)
        .rows.groupBy("archive_id")
        .agg(
            state.alias("state"),
            F.max("packed_bytes").alias("packed_bytes"),
            when(is_readable, member_count).alias("member_count"),
            when(is_readable, coalesce(F.sum("size_bytes"), lit(0))).alias(
                "unpacked_bytes"
            ),
            when(is_readable, count_if(is_valid_header())).alias("sound_count"),
            F.min("member_name").alias("first_member"),
        )
    )


def unpack(
    archives: DataFrame, root: str, unreadable_table: Table, rejected_table: Table
) -> DataFrame:
    """Extract every member to ``<root>/<archive_id>/<member_name>``, byte for byte.

    Members are written to a staging area, and those from readable archives are committed once all
    writes finish. Members flagged by :func:`find_invalid_members` are skipped and recorded in
    ``rejected_table`` with the reason.
    Returns one row per member, with out_path and size_bytes if it was ``written``, else its ``reason``.
    """
    with drafts_for(archives.sparkSession, root, inside=True) as staging_area:
        schema = "draft string, name string, out_path string, size_bytes bigint, reason string"
        extracted_df = zips.map_members(
            archives, _MemberExtractor(staging_area), schema
        )
        staging_area.commit(extracted_df.dropna(subset="draft"))
    run_concurrently(
        archives.sparkSession,
        lambda: report_unreadable(extracted_df, unreadable_table),
        lambda: rejected_table.replace(
            extracted_df.dropna(subset="reason").select(*MEMBER_KEY, "reason")
        ),
    )
    return extracted_df.where(isnotnull("member_name")).select(
        *MEMBER_KEY,
        isnull("reason").alias("written"),
        "out_path",
        "size_bytes",
        "reason",
    )


def find_invalid_members(names: Iterable[str]) -> dict[str, str]:
    """Map each member of an archive that cannot be extracted to its rejection reason.

    * ``unsafe_name``: the name could allow path traversal, or does not refer to a file.
    * ``name_too_long``: a path component exceeds the file system's length limit in bytes.
    * ``path_taken``: a member that sorts earlier has the same path, or is its descendant or ancestor.
    """
    invalid_members = {}
    file_paths = set()
    dir_paths = set()
    for name in sorted(names):
        components, path = name.split("/"), _pieces(name)
        parent_dirs = {path[:depth] for depth in range(1, len(path))}
        if (
            not name
            or name.startswith("/")
            or {"\\", "\0"} & set(name)
            or ".." in components
            or components[-1] == "."
        ):
            invalid_members[name] = "unsafe_name"
        elif any(
            len(component.encode()) > _MAX_PATH_COMPONENT_BYTES
            for component in components
        ):
            invalid_members[name] = "name_too_long"
        elif path in file_paths or path in dir_paths or parent_dirs & file_paths:
            invalid_members[name] = "path_taken"
        else:
            file_paths.add(path)
            dir_paths |= parent_dirs
    return invalid_members


def _pieces(name: str) -> tuple[str, ...]:
    return tuple(
        component for component in name.split("/") if component not in ("", ".")
    )


class _MemberExtractor:
    """Writes members to the staging area. Expects members to arrive grouped by archive."""

    def __init__(self, staging_area: Drafts):
        self._drafts = staging_area
        self._siblings = None
        self._refused = {}

    def __call__(self, member: zips.Member) -> Iterator[dict]:
        if member.siblings is not self._siblings:
            self._siblings, self._refused = member.siblings, find_invalid_members(
                member.siblings
            )
        name = "/".join((str(member.archive_id), *_pieces(member.name)))
        if member.name in self._refused:
            yield {"reason": self._refused[member.name]}
        elif len(self._drafts.output.path(name).encode()) > _MAX_PATH_BYTES:
            yield {"reason": "name_too_long"}
        else:
            staged_file, size = self._drafts.write(member.blocks)
            yield {
                "draft": staged_file,
                "name": name,
                "out_path": f"{member.archive_id}/{member.name}",
                "size_bytes": size,
            }
