"""Exceptions that callers can handle."""


class LoadbayError(Exception):
    """Base class for all exceptions raised explicitly by this package."""


class InvalidFileError(LoadbayError):
    """A file failed the converter's validation; nothing was written."""

    def __init__(self, path: str, verdict: str):
        super().__init__(f"{path}: {verdict}")
        self.path = path
        self.verdict = verdict


class InvalidPartFilesError(InvalidFileError):
    """A directory contains invalid part files; ``parts`` maps the first few paths to their errors."""

    def __init__(self, directory: str, parts: dict[str, str], count: int):
        details = ", ".join(f"{path} ({reason})" for path, reason in parts.items())
        super().__init__(
            directory,
            details + (f" and {count - len(parts)} more" if count > len(parts) else ""),
        )
        self.parts = parts


class UnsupportedFileSystemError(LoadbayError):
    """A path is on a file system supported only by Spark's built-in readers and writers."""


class IncompleteCommitError(LoadbayError):
    """A running or interrupted job has replaced only some of the files in ``folder``; nothing was read."""

    def __init__(
        self,
        folder: str,
        hint: str = "wait for its job, or if that has stopped, run finish-commit",
    ):
        super().__init__(f"a commit into {folder} is unfinished; {hint}")
        self.folder = folder


class FileChangedError(LoadbayError):
    """A file was replaced, appended to or deleted after it was listed. Raised in tasks, so the job fails."""


class ColumnNotFoundError(LoadbayError):
    """The requested column is not in the file's header; nothing was written."""


class NoValidHeaderError(LoadbayError):
    """No input file has a valid header; the target table is unchanged."""


class RejectedLinesError(LoadbayError):
    """A strict load found invalid lines; the target table is unchanged."""


class SchemaChangedError(LoadbayError):
    """The schema of the input files no longer matches that of the partially loaded table."""


class ConcurrentModificationError(LoadbayError):
    """Another job wrote to a table while it was being read for a rewrite; that job's rows are preserved."""


class VersionNotFoundError(LoadbayError):
    """The requested table version never existed or has expired."""


class RowCountMismatchError(LoadbayError):
    """The row count in the database differs from the number of rows written."""
