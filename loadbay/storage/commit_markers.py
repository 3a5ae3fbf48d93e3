"""Commit markers that flag a folder whose files are being replaced and may be a mix of old and new.

A commit creates ``_commit-<n>.begun`` in its folder before moving the first file and deletes it after
moving the last. An interrupted job's marker is never deleted; the job that recovers the commit adds
``_commit-<n>.finished``. Commit numbers are consecutive from 1, so finding markers needs no directory listing.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import SparkSession

from loadbay.errors import IncompleteCommitError
from loadbay.storage import paths

BEGUN, FINISHED = ".begun", ".finished"
COMMIT_MARKER_PATTERN = rf"_commit-[0-9]+(?:\{BEGUN}|\{FINISHED})"


@dataclass(frozen=True)
class Commit:
    spark: SparkSession
    folder: str
    number: int

    def is_begun(self) -> bool:
        return paths.is_visible(self.spark, self.marker(BEGUN))

    def is_finished(self) -> bool:
        return paths.exists(self.spark, self.marker(FINISHED))

    def note(self) -> str:
        """Return the text written by :func:`committing`; if empty, the job stopped before moving any files."""
        return paths.read_marker_text(self.spark, self.marker(BEGUN))

    def mark_finished(self) -> None:
        paths.touch(self.spark, self.marker(FINISHED))

    def marker(self, suffix: str) -> str:
        return f"{self.folder.removesuffix('/')}/_commit-{self.number}{suffix}"


def find_pending_commit(spark: SparkSession, folder: str) -> Commit | None:
    """Return the in-progress or interrupted commit in ``folder``, if any. A pending commit blocks new ones."""
    started_commits = _list_started_commits(spark, folder)
    return (
        started_commits[-1]
        if started_commits and not started_commits[-1].is_finished()
        else None
    )


def require_no_pending_commit(spark: SparkSession, directory: str) -> None:
    """Raise if ``directory`` or any of its ancestors has a pending commit."""
    uri_prefix, path = re.fullmatch(
        r"(?s)([^/]*(?://[^/]*)?)(.*)", paths.qualify(spark, directory)
    ).groups()
    segments = path.rstrip("/").split("/")
    for depth in range(len(segments), 0, -1):
        if commit := find_pending_commit(
            spark, uri_prefix + ("/".join(segments[:depth]) or "/")
        ):
            raise IncompleteCommitError(commit.folder)


@contextmanager
def committing(spark: SparkSession, folder: str, note: str) -> Iterator[None]:
    """Mark a commit as in progress for the duration of the block, leaving it pending if the block raises."""
    if find_pending_commit(spark, folder):
        raise IncompleteCommitError(folder)
    with paths.note_until_done(
        spark,
        Commit(spark, folder, len(_list_started_commits(spark, folder)) + 1).marker(
            BEGUN
        ),
        note,
    ):
        yield


def _list_started_commits(spark: SparkSession, folder: str) -> list[Commit]:
    return list(
        takewhile(
            Commit.is_begun, (Commit(spark, folder, number) for number in count(1))
        )
    )
