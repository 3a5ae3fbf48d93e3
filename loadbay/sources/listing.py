"""List a directory tree on the executors, in pages of bounded size.

The tree is listed breadth-first, and very large flat folders are parallelized too. On stores with
sorted listings, such as S3, the rest of the folder is split into key ranges for the next level. On
mounted disks, where names are cheap but each size needs a stat call, the files are repartitioned first.
"""

import logging
import os
import posixpath
import re
from collections.abc import Iterator
from datetime import UTC
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, regexp_replace, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay import storage
from loadbay.errors import IncompleteCommitError
from loadbay.plans.evaluation import estimate_task_count
from loadbay.plans.staging import checkpoint, stage
from loadbay.sinks.drafts import STAGING_DIR_PATTERN
from loadbay.storage import commit_markers

log = logging.getLogger(__name__)

PAGE_ENTRIES = 1000
PAGES_PER_KEY_RANGE = 50

# Staging directories where this library, Hadoop committers and Spark keep uncommitted files.
_UNCOMMITTED_DIR_PATTERN = (
    rf"{STAGING_DIR_PATTERN}|_temporary|__magic(?:_job-.*)?|\.spark-staging-.*"
)
_MARKER_CHECKSUM_PATTERN = rf"\.{commit_markers.COMMIT_MARKER_PATTERN}\.crc"

# Each row is a file, a commit marker or its checksum, a staging directory, or a folder whose key range
# from ``after`` (exclusive) to ``through`` (inclusive) has yet to be listed.
_ENTRY_SCHEMA = "path string, size_bytes bigint, modified_at timestamp_ntz, kind string, after string, through string"


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the files under ``directory`` as relative ``path``, ``size_bytes`` and ``modified_at``.

    Unlike Spark's built-in listing, this includes empty files and names that start with an underscore or
    a dot. Only the staging directories of running or killed writers are skipped, with a warning.
    Raises an error if a commit to the directory, an ancestor or a descendant is only partially applied.
    """
    if not storage.exists(spark, directory):
        raise FileNotFoundError(
            f"there is no directory {storage.qualify(spark, directory)}"
        )
    folder = storage.Folder.of(spark, directory)
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_range in (row for batch in batches for row in batch.to_pylist()):
            yield from (
                pa.RecordBatch.from_pylist(page, schema)
                for page in _list_key_range(folder, **key_range)
            )

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in (batch["path"].to_pylist() for batch in batches):
            existing_files = [
                _to_listing_entry(path, info)
                for path, info in zip(paths, folder.describe(paths))
                if info.is_file
            ]
            yield pa.RecordBatch.from_pylist(existing_files, schema)

    kind = col("kind")
    metrics = {
        "folders": count_if(kind == "folder"),
        "markers": count_if(kind == "marker"),
        "bare": count_if((kind == "file") & isnull("size_bytes")),
        "uncommitted": F.min(when(kind == "uncommitted", col("path"))),
    }
    levels = [
        stage(
            spark.sql("SELECT '' AS path").mapInArrow(list_folders, _ENTRY_SCHEMA),
            **metrics,
        )
    ]
    while pending_count := levels[-1].metrics["folders"]:
        key_ranges = (
            levels[-1].rows.where(kind == "folder").select("path", "after", "through")
        )
        repartitioned = key_ranges.repartition(
            min(pending_count, 4 * spark.sparkContext.defaultParallelism)
        )
        levels.append(
            stage(repartitioned.mapInArrow(list_folders, _ENTRY_SCHEMA), **metrics)
        )
    if uncommitted_dir := next(
        filter(None, (level.metrics["uncommitted"] for level in levels)), None
    ):
        log.warning(
            "passed over uncommitted files in %s, such as those in %s",
            directory,
            uncommitted_dir,
        )
    entries = reduce(DataFrame.union, (level.rows for level in levels))
    if any(level.metrics["markers"] for level in levels):
        _require_finished_commits(directory, entries.where(kind == "marker"))
    file_entries = entries.where(kind == "file")
    if missing_size_count := sum(level.metrics["bare"] for level in levels):
        tasks = min(missing_size_count // PAGE_ENTRIES + 1, estimate_task_count(spark))
        file_entries = checkpoint(
            file_entries.select("path")
            .repartition(tasks)
            .mapInArrow(stat_files, _ENTRY_SCHEMA)
        )
    # Check this last to also detect commits that started during the listing.
    commit_markers.require_no_pending_commit(spark, directory)
    return file_entries.select("path", "size_bytes", "modified_at")


def _require_finished_commits(directory: str, markers: DataFrame) -> None:
    path = col("path")
    commits = markers.groupBy(regexp_replace(path, r"\.\w+\z", "").alias("commit"))
    states = commits.agg(
        bool_or(path.endswith(commit_markers.FINISHED)).alias("is_finished")
    )
    if unfinished := states.where("NOT is_finished").orderBy("commit").first():
        raise IncompleteCommitError(
            posixpath.dirname(posixpath.join(directory, unfinished.commit))
        )


def _list_key_range(
    folder: storage.Folder,
    path: str,
    after: str | None = None,
    through: str | None = None,
) -> Iterator[list[dict]]:
    """Yield the pages of a folder's key range. For a large range, yield the first pages and subranges for the rest."""
    first_key, alphabet = None, set()
    for page_no, page in enumerate(folder.pages(path, PAGE_ENTRIES, after, through), 1):
        yield [
            _to_listing_entry(posixpath.join(path, child.base_name), child)
            for child in page
        ]
        if page and folder.lists_in_order:
            keys = sorted(
                child.base_name + ("" if child.is_file else "/") for child in page
            )
            first_key = first_key or keys[0]
            alphabet.update(*keys)
            if page_no >= PAGES_PER_KEY_RANGE:
                split_keys = [
                    key
                    for key in _guess_split_keys(first_key, keys[-1], alphabet - {"/"})
                    if through is None or key < through
                ]
                key_ranges = pairwise([keys[-1], *split_keys, through])
                yield [
                    {"path": path, "kind": "folder", "after": start, "through": end}
                    for start, end in key_ranges
                ]
                return


def _guess_split_keys(first_key: str, last_key: str, alphabet: set[str]) -> list[str]:
    """Guess split keys after ``last_key`` by raising each character, up to where it differs from ``first_key``.

    A poor guess only costs an empty page or a large range that is split again; no key is ever missed.
    """
    positions = range(
        min(len(os.path.commonprefix([first_key, last_key])) + 1, len(last_key))
    )
    return sorted(
        last_key[:position] + character
        for position in positions
        for character in alphabet
        if character > last_key[position]
    )


def _to_listing_entry(path: str, info: FileInfo) -> dict:
    if not info.is_file:
        return {
            "path": path,
            "kind": (
                "uncommitted"
                if re.fullmatch(_UNCOMMITTED_DIR_PATTERN, info.base_name)
                else "folder"
            ),
        }
    if re.fullmatch(commit_markers.COMMIT_MARKER_PATTERN, info.base_name):
        return {"path": path, "kind": "marker"}
    if re.fullmatch(_MARKER_CHECKSUM_PATTERN, info.base_name):
        return {"path": path, "kind": "checksum"}
    modified_at = info.mtime and info.mtime.astimezone(UTC)
    return {
        "path": path,
        "kind": "file",
        "size_bytes": info.size,
        "modified_at": modified_at,
    }
