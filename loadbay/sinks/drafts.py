"""Staging and commit protocol for files that tasks write directly.

Tasks write their files to a per-job staging directory, separate from the data. Spark keeps the output
rows of exactly one attempt per task, so the staged files that those rows reference are complete, and
all others can be discarded. The commit moves the referenced files into place. The job then deletes its
staging directory, including anything left by killed, retried or speculative task attempts.

If the whole job is killed, the directory remains but is excluded from listings: Spark skips it because
of its leading underscore, and this library because it matches :data:`STAGING_DIR_PATTERN`.

Multiple files can't be moved atomically, so a commit first writes a rename log to the staging directory
and adds a commit marker to the output; see :mod:`~loadbay.storage.commit_markers`. A job interrupted
before that point leaves the output unchanged. A job interrupted after it leaves its staged files behind,
and this library refuses to list the output until :func:`finish_commit`, or the next commit to that
output, has applied the remaining renames. Only one job may write to an output at a time.
"""

import logging
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import IncompleteCommitError
from loadbay.plans.evaluation import estimate_task_count, write_counted
from loadbay.storage import Folder, exists, literal_path
from loadbay.storage.access import split_uri
from loadbay.storage.commit_markers import BEGUN, committing, find_pending_commit
from loadbay.storage.paths import temporary_folder

log = logging.getLogger(__name__)

_STAGING_PREFIX = "_drafts-"
_RENAME_LOG_NAME = "moves"
STAGING_DIR_PATTERN = rf"{_STAGING_PREFIX}[0-9a-f]{{32}}"
MANIFEST_SCHEMA = "name string, draft string, size_bytes bigint"


@dataclass(frozen=True)
class Drafts:
    """A job's ``output`` directory and its private staging ``folder`` on the same file system."""

    output: Folder
    folder: Folder

    def write(self, chunks: Iterable[bytes]) -> tuple[str, int]:
        """Write a new staged file and return its name and size. Runs in a task."""
        file_uuid = uuid.uuid4().hex
        # Not recursive, so a task that outlives its job can't recreate the deleted staging directory.
        self.folder.filesystem.create_dir(
            self.folder.path(file_uuid[:2]), recursive=False
        )
        staged_name = f"{file_uuid[:2]}/{file_uuid[2:]}"
        return staged_name, self.folder.write(staged_name, chunks)

    def place(self, staged_name: str, size_bytes: int, target_name: str) -> None:
        """Move a staged file to ``target_name``, overwriting any existing file. Idempotent; runs in a task."""
        filesystem = self.output.filesystem
        target_path = self.output.path(target_name)
        filesystem.create_dir(posixpath.dirname(target_path))
        try:
            filesystem.move(self.folder.path(staged_name), target_path)
        except OSError:
            (source_info,), (target_info,) = self.folder.describe(
                [staged_name]
            ), self.output.describe([target_name])
            if source_info.is_file or target_info.size != size_bytes:
                raise

    def commit(self, manifest_df: DataFrame) -> None:
        """Move each staged file (``draft``, ``size_bytes``) to its ``name``; later listings see all files or none.

        ``manifest_df`` must be materialized, so that all staged files are complete before the first is published.
        """
        with self.committing(manifest_df):
            self.place_all(manifest_df)

    @contextmanager
    def committing(self, manifest_df: DataFrame) -> Iterator[None]:
        """Finish any interrupted commit, then log the renames that the ``with`` block will perform."""
        spark = manifest_df.sparkSession
        finish_commit(spark, self.output.uri)
        manifest_df.select("draft", "size_bytes", "name").write.parquet(
            f"{self.folder.uri}/{_RENAME_LOG_NAME}"
        )
        with committing(spark, self.output.uri, posixpath.basename(self.folder.uri)):
            yield

    def place_all(self, manifest_df: DataFrame) -> int:
        """Call :meth:`place` for every manifest row in parallel and return the number of files."""

        def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    self.place(row["draft"], row["size_bytes"], row["name"])
                yield batch.select(["name"])

        moved_df = manifest_df.select("draft", "size_bytes", "name").mapInArrow(
            move_files, "name string"
        )
        return write_counted(
            moved_df, lambda writer: writer.save(format="noop", mode="append")
        )


@contextmanager
def drafts_for(
    spark: SparkSession, root: str, inside: bool = False
) -> Iterator[Drafts]:
    """Yield a staging area for files under ``root``; uncommitted files are discarded on exit.

    The staging directory is a sibling of ``root`` by default. It is created under ``root`` if ``inside``
    is set, which suits data stored in subdirectories, or if files can't be moved in from a sibling.
    """
    output = Folder.of(spark, root)

    def has_pending_commit(staging_uri: str) -> bool:
        commit = find_pending_commit(spark, output.uri)
        return commit is not None and commit.note() == posixpath.basename(staging_uri)

    parent_uri = (
        output.uri
        if inside or _is_effective_root(output.uri)
        else _parent_uri(output.uri)
    )
    with temporary_folder(
        spark, parent_uri, _STAGING_PREFIX, has_pending_commit
    ) as temp_uri:
        yield Drafts(output, replace(output, uri=temp_uri))


def finish_commit(spark: SparkSession, root: str) -> int:
    """Complete an interrupted commit to ``root`` and return the number of files in it.

    Returns 0 if no commit is pending. No data is recomputed or rewritten, and recovery is itself safe to
    interrupt and retry. The interrupted job's staging directory is left in place, and its path is logged.
    """
    output = Folder.of(spark, root)
    if (commit := find_pending_commit(spark, output.uri)) is None:
        return 0
    file_count = 0
    if re.fullmatch(STAGING_DIR_PATTERN, staging_dir_name := commit.note()):
        candidate_uris = (
            f"{parent.rstrip('/')}/{staging_dir_name}"
            for parent in (output.uri, _parent_uri(output.uri))
        )
        if (
            staging_uri := next(
                (
                    uri
                    for uri in candidate_uris
                    if exists(spark, f"{uri}/{_RENAME_LOG_NAME}")
                ),
                None,
            )
        ) is None:
            raise IncompleteCommitError(
                root,
                f"its drafts are gone, so remove {commit.marker(BEGUN)} and rerun the job",
            )
        renames_df = spark.read.parquet(
            literal_path(f"{staging_uri}/{_RENAME_LOG_NAME}")
        ).repartition(estimate_task_count(spark))
        file_count = Drafts(output, replace(output, uri=staging_uri)).place_all(
            renames_df
        )
        log.warning(
            "finished a stopped commit of %d files; nothing needs %s any more",
            file_count,
            staging_uri,
        )
    commit.mark_finished()
    return file_count


def _parent_uri(uri: str) -> str:
    return uri.rstrip("/").rpartition("/")[0]


def _is_effective_root(uri: str) -> bool:
    """Return whether a directory is a bucket root, is a mount point, or has a parent this user can't write to."""
    scheme, _, path = split_uri(uri)
    parent = posixpath.dirname(path)
    if scheme == "file" and os.path.exists(path):
        return os.stat(path).st_dev != os.stat(parent).st_dev or not os.access(
            parent, os.W_OK
        )
    return not path.strip("/")
